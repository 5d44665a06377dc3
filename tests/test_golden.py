"""The seven classroom sample graphs and their combinations."""

from pyspark.sql import functions as F

from trianglekit.operators.edges import clean_edges
from trianglekit.operators.parse import parse_edges
from trianglekit.operators.triangles import count_per_graph, triangle_tuples, triangles

from helpers import lines_frame

SAMPLES = {
    "g0": ["A,B", "B,C", "A,C"],
    "g1": ["A,B", "A,B", "A,C", "A,D", "B,C", "B,D", "C,D"],
    "g2": [f"{x},{y}" for x, y in zip("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "BCDEFGHIJKLMNOPQRSTUVWXYZA")]
    + [f"{x},{y}" for x, y in zip("ACEGIKMOQSUWY", "CEGIKMOQSUWYA")],
    "g3": ["A,B", "A,C", "A,D", "A,F", "F,F", "F,A"],
    "g4": ["A,B", "B,C", "C,D", "D,E", "E,F", "F,A", "A,C", "C,E", "E,A"],
    "g5": ["A,B", "B,D", "C,D", "A,C", "D,B", "A,A"],
    "g6": ["A,B", "B,D", "C,D", "A,C", "D,B", "A,A", "D,A"],
}
EXPECTED = {
    "g0": {"ABC"},
    "g1": {"ABC", "ABD", "ACD", "BCD"},
    "g2": {"ABC", "AYZ", "CDE", "EFG", "GHI", "IJK", "KLM", "MNO", "OPQ", "QRS", "STU", "UVW", "WXY"},
    "g3": set(),
    "g4": {"ABC", "ACE", "AEF", "CDE"},
    "g5": set(),
    "g6": {"ABD", "ACD"},
}


def _raw(spark, names):
    lines = lines_frame(spark, {n: SAMPLES[n] for n in names})
    return parse_edges(lines, "error")


def _as_strings(rows, by=None):
    if by:
        return {(r[by], r["a"] + r["b"] + r["c"]) for r in rows}
    return {r["a"] + r["b"] + r["c"] for r in rows}


def test_each_sample_alone(spark):
    for name, expected in EXPECTED.items():
        tri = triangles(clean_edges(_raw(spark, [name]).select("src", "dst")))
        assert _as_strings(tri.collect()) == expected, name


def test_all_samples_per_graph_in_one_job(spark):
    raw = _raw(spark, list(SAMPLES)).withColumnRenamed("path", "graph_id")
    tri = triangles(clean_edges(raw.select("graph_id", "src", "dst"), ["graph_id"]), ["graph_id"])
    got = _as_strings(tri.collect(), "graph_id")
    assert got == {(g, t) for g, ts in EXPECTED.items() for t in ts}




def test_g3_with_g5_merged_gives_two_triangles(spark):
    tri = triangles(clean_edges(_raw(spark, ["g3", "g5"]).select("src", "dst")))
    assert _as_strings(tri.collect()) == {"ABD", "ACD"}


def test_g2_g4_g6_merged(spark):
    tri = triangles(clean_edges(_raw(spark, ["g2", "g4", "g6"]).select("src", "dst")))
    got = _as_strings(tri.collect())
    assert len(got) == 19
    assert {"ADE", "BCD"} <= got
    assert EXPECTED["g2"] | EXPECTED["g4"] | EXPECTED["g6"] <= got


def test_counts_per_graph_include_zeros(spark):
    raw = _raw(spark, ["g0", "g1", "g3", "g5"]).withColumnRenamed("path", "graph_id")
    tri = triangles(clean_edges(raw.select("graph_id", "src", "dst"), ["graph_id"]), ["graph_id"])
    ids = spark.createDataFrame([("g0",), ("g1",), ("g3",), ("g5",), ("empty",)], "graph_id string")
    got = {r["graph_id"]: r["n_triangles"] for r in count_per_graph(tri, ids, ["graph_id"]).collect()}
    assert got == {"g0": 1, "g1": 4, "g3": 0, "g5": 0, "empty": 0}


def test_classic_layout_puts_the_apex_last(spark):
    tri = triangles(clean_edges(_raw(spark, ["g6"]).select("src", "dst")))
    got = {tuple(r) for r in triangle_tuples(tri).collect()}
    assert got == {("B", "D", "A"), ("C", "D", "A")}
    assert all(r["v3"] < r["v1"] < r["v2"] for r in triangle_tuples(tri).collect())


def test_count_of_empty_graph_is_zero(spark):
    raw = _raw(spark, ["g3"]).where(F.lit(False)).select("src", "dst")
    assert triangles(clean_edges(raw)).count() == 0
