"""The text-file jobs on real files: the sample graphs written as plain, CRLF and gzip files."""

import gzip
import os

import pytest

from trianglekit.plans import textfiles
from trianglekit.sources.text import scan_edge_lists_tagged

from test_golden import EXPECTED, SAMPLES


@pytest.fixture(scope="module")
def sample_dir(tmp_path_factory):
    """The sample graphs as files: g2 with CRLF endings, g4 gzipped, g6 with a BOM, g5 in a subfolder."""
    root = tmp_path_factory.mktemp("samples")
    (root / "sub dir").mkdir()
    for name, lines in SAMPLES.items():
        if name == "g2":
            (root / "g2.txt").write_bytes(("\r\n".join(lines) + "\r\n").encode())
        elif name == "g4":
            with gzip.open(root / "g4.txt.gz", "wt") as f:
                f.write("\n".join(lines) + "\n")
        elif name == "g6":
            (root / "g6.txt").write_text("\ufeff" + "\n".join(lines) + "\n", encoding="utf-8")
        elif name == "g5":
            (root / "sub dir" / "g5.txt").write_text("\n".join(lines) + "\n")
        else:
            (root / f"{name}.txt").write_text("\n".join(lines) + "\n")
    (root / "empty.txt").write_text("")
    (root / "bad.txt").write_text("A,B\n\nB,C\n")
    return str(root)


def _tri(rows, by=None):
    if by:
        return {(r[by], r.a + r.b + r.c) for r in rows}
    return {r.a + r.b + r.c for r in rows}


def test_single_file_jobs(spark, sample_dir):
    for name, path in (("g2", "g2.txt"), ("g4", "g4.txt.gz"), ("g6", "g6.txt"), ("g1", "g1.txt")):
        got = _tri(textfiles.triangles_in_file(spark, os.path.join(sample_dir, path)).collect())
        assert got == EXPECTED[name]
    assert textfiles.triangle_count_in_file(spark, os.path.join(sample_dir, "empty.txt")).first().n_triangles == 0


def test_merged_job_finds_triangles_spanning_files(spark, sample_dir):
    paths = [os.path.join(sample_dir, "g3.txt"), os.path.join(sample_dir, "sub dir", "g5.txt")]
    got = _tri(textfiles.triangles_in_merged_files(spark, paths).collect())
    assert got == {"ABD", "ACD"}
    assert _tri(textfiles.triangles_in_each_file(spark, paths).collect(), "graph_id") == set()


def test_per_file_counts_with_total(spark, sample_dir):
    paths = [os.path.join(sample_dir, p) for p in ("g0.txt", "g4.txt.gz", "empty.txt", "sub dir/", "g0.txt")]
    rows = {r.graph_id: (r.n_triangles, r.n_all_graphs)
            for r in textfiles.triangle_counts_in_each_file(spark, paths).collect()}
    assert rows == {paths[0]: (1, 5), paths[1]: (4, 5), paths[2]: (0, 5), paths[3]: (0, 5)}


def test_two_spellings_are_two_graphs(spark, sample_dir):
    paths = [os.path.join(sample_dir, "g0.txt"), os.path.join(sample_dir, ".", "g0.txt")]
    got = _tri(textfiles.triangles_in_each_file(spark, paths).collect(), "graph_id")
    assert got == {(paths[0], "ABC"), (paths[1], "ABC")}


def test_malformed_line_fails_or_is_dropped(spark, sample_dir):
    path = os.path.join(sample_dir, "bad.txt")
    with pytest.raises(Exception, match="malformed edge-list line"):
        textfiles.triangles_in_file(spark, path).collect()
    assert textfiles.triangle_count_in_file(spark, path, "drop").first().n_triangles == 0


def test_argument_checks(spark, sample_dir):
    with pytest.raises(TypeError):
        scan_edge_lists_tagged(spark, os.path.join(sample_dir, "g0.txt"))
    with pytest.raises(ValueError):
        scan_edge_lists_tagged(spark, [os.path.join(sample_dir, "_hidden.txt")])
