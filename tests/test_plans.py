"""Plan shape: pushed filters, no Python or Cartesian products in the core."""

from trianglekit.operators.edges import clean_edges
from trianglekit.operators.triangles import triangles
from trianglekit.plans import common


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plan_has_no_python_or_cartesian(spark, data_root):
    edges = common.file_graphs(spark, f"{data_root}/sf0.001")
    plan = _plan(triangles(edges, ["path"]))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_line_scan_reads_only_needed_columns(spark, data_root):
    lines = common.line_edges(spark, f"{data_root}/sf0.001").select("path", "src", "dst")
    plan = _plan(lines)
    assert "ReadSchema: struct<path:string,line_no:bigint,value:string>" in plan


def test_parsing_runs_the_strip_once_per_line(spark):
    raw = spark.createDataFrame([(" A,B",)], "value string")
    from trianglekit.operators.parse import parse_edges

    plan = _plan(clean_edges(parse_edges(raw, "drop")))
    assert plan.count("regexp_replace") <= 1


def test_as_of_filter_reaches_the_feed_scan(spark, data_root):
    from pyspark.sql import functions as F

    from trianglekit.plans.feed import DEFAULT_AS_OF, feed_edges, records

    feed = records(spark, f"{data_root}/sf0.001").where(F.col("event_time") < F.lit(DEFAULT_AS_OF))
    plan = _plan(feed_edges(feed))
    assert "PushedFilters: [IsNotNull(event_time), LessThan(event_time," in plan
    assert "ReadSchema: struct<graph_name:string,src:string,dst:string,event_time:timestamp>" in plan


def test_edge_queries_list_triangles_without_labels(spark, data_root):
    import re

    from trianglekit.plans import corpus

    for query in (corpus.edge_triangle_support, corpus.edges_outside_triangles):
        joins = re.findall(r"Join \[([^\]]*)\]", _plan(query(spark, f"{data_root}/sf0.001")))
        assert joins and not any("path" in keys for keys in joins)


def test_patterns_are_searched_without_labels(spark):
    import re

    from trianglekit.operators.patterns import four_vertex_patterns

    # A complete four in one graph and a ring of the same labels in the other.
    ring = [("a", "b"), ("b", "c"), ("c", "d"), ("a", "d")]
    rows = [*[("full", *e) for e in [*ring, ("a", "c"), ("b", "d")]], *[("ring", *e) for e in ring]]
    counts = four_vertex_patterns(spark.createDataFrame(rows, "path string, u string, v string"), ["path"])
    assert {r.path: (int(r.n_cycles), int(r.n_cliques), int(r.n_paths)) for r in counts.collect()} == {
        "full": (0, 1, 0), "ring": (1, 0, 0)}
    joins = re.findall(r"Join \[([^\]]*)\]", _plan(counts))
    assert joins and not any("path" in keys for keys in joins)


def test_common_neighbors_are_counted_without_labels(spark, data_root):
    import re

    from trianglekit.plans import corpus

    joins = re.findall(r"Join \[([^\]]*)\]", _plan(corpus.common_neighbor_pairs(spark, f"{data_root}/sf0.001")))
    assert joins and not any("path" in keys for keys in joins)


def test_components_are_grown_without_labels(spark, data_root):
    import re

    from trianglekit.plans import corpus

    joins = re.findall(r"Join \[([^\]]*)\]", _plan(corpus.connected_components_all_files(spark, f"{data_root}/sf0.001")))
    assert joins and not any("path" in keys for keys in joins)


def test_feed_truss_numbers_are_peeled_without_labels(spark, data_root):
    import re

    from trianglekit.plans import feed

    joins = re.findall(r"Join \[([^\]]*)\]", _plan(feed.feed_truss_numbers(spark, f"{data_root}/sf0.001")))
    assert joins and not any("graph_name" in keys for keys in joins)
