"""Jobs on small made-up files against rows written by hand."""

import pytest
from pyspark.sql import functions as F

from trianglekit.plans import arguments, corpus, quality


def save_corpus(spark, folder, files):
    """Writes the tables ``edge_lines`` and ``edge_files`` for ``files``, which maps paths to lines."""
    lines = [(i * 10_000 + n, path, n, v) for i, (path, values) in enumerate(files.items()) for n, v in enumerate(values, 1)]
    spark.createDataFrame(lines, "line_id long, path string, line_no long, value string").write.parquet(
        f"{folder}/edge_lines.parquet")
    listing = spark.createDataFrame([(path, "c", "none") for path in files], "path string, collection string, codec string")
    listing.withColumn("modified_at", F.timestamp_seconds(F.lit(1))).write.parquet(f"{folder}/edge_files.parquet")


def test_sorted_adjacency_comes_in_code_point_order(spark, scratch):
    save_corpus(spark, scratch, {"f": ["b,a", "9,a", "10,9", "10,Z", "Z,a", "é,z", "a,b", "10,10"]})
    rows = [(r.vertex, sorted(r.neighbors)) for r in arguments.sorted_forward_adjacency(spark, scratch, "f").collect()]
    assert rows == [("10", ["9", "Z"]), ("9", ["a"]), ("Z", ["a"]), ("a", ["b"]), ("z", ["é"])]


def test_strict_jobs_fail_on_missing_arguments_and_malformed_lines(spark, scratch):
    save_corpus(spark, scratch, {"f": ["a,b"], "bad": ["a,b", "no edge"]})
    with pytest.raises(ValueError, match="listed in") as failed:
        arguments.triangles_one_file(spark, scratch, "nowhere", on_malformed="error")
    assert [r.arg for r in spark.read.parquet(str(failed.value).split()[-1]).collect()] == ["nowhere"]
    with pytest.raises(Exception, match="bad.*2"):
        arguments.triangles_one_file(spark, scratch, "bad", on_malformed="error").collect()


def test_labels_that_look_alike(spark, scratch):
    composed, decomposed = "café", "café"
    save_corpus(spark, scratch, {
        "f": [f"{composed},{decomposed}", "x,CAFÉ", "STRASSE,x", "x,straße", "b ,b", "one,two"], "other": ["X,y"],
    })
    found = {(r.path, tuple(r.labels), r.n_labels) for r in quality.label_lookalikes(spark, scratch).collect()}
    assert found == {
        ("f", ("CAFÉ", decomposed, composed), 3), ("f", ("STRASSE", "straße"), 2), ("f", ("b", "b "), 2),
    }


def test_triangles_through_a_vertex(spark, scratch):
    save_corpus(spark, scratch, {"f": ["5,0", "0,3", "3,5", "3,9", "5,9", "0,0"], "g": ["0,1", "1,2"]})
    assert [tuple(r) for r in corpus.triangles_through_vertex(spark, scratch, "0").collect()] == [("f", "0", "3", "5")]
    both = {tuple(r) for r in corpus.triangles_through_vertex(spark, scratch, "5").collect()}
    assert both == {("f", "0", "3", "5"), ("f", "3", "5", "9")}


def test_estimates_stay_near_exact_values(spark, scratch):
    star = [f"hub,{i}" for i in range(3000)] + [f"{i},{i + 1}" for i in range(0, 600, 2)]
    save_corpus(spark, scratch, {"star": star, "pair": ["a,b", "b,a"]})
    sizes = {r.path: r.n_vertices_est for r in corpus.approx_distinct_vertices(spark, scratch).collect()}
    assert sizes["pair"] == 2 and abs(sizes["star"] - 3001) < 0.02 * 3001
    degrees = {tuple(r) for r in corpus.approx_degree_quantiles(spark, scratch).select(
        "path", "p50", "p90", "p99", "max_degree").collect()}
    assert degrees == {("star", 1, 2, 2, 3000), ("pair", 1, 1, 1, 1)}
