"""Graph operators against brute force on small random graphs with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from trianglekit.operators import adjacency
from trianglekit.operators.components import triangle_components
from trianglekit.operators.edges import clean_edges
from trianglekit.operators.triangles import triangles, vertex_degrees

from helpers import brute_components, brute_triangles, clean


def random_raw(seed, n_vertices=14, n_edges=45, graphs=("g1", "g2")):
    """Random raw edges with loops, reversed and repeated rows and nulls."""
    rng = random.Random(seed)
    labels = [str(i) for i in range(n_vertices)] + ["10", "9", "a", "A", " a"]
    rows = []
    for g in graphs:
        for _ in range(n_edges):
            s, d = rng.choice(labels), rng.choice(labels)
            rows.append((g, s, d))
            if rng.random() < 0.2:
                rows.append((g, d, s))
        rows.append((g, "5", "5"))
        rows.append((g, None, "3"))
    return rows


@pytest.fixture(scope="module", params=[1, 2])
def graph(request, spark):
    rows = random_raw(request.param)
    raw = spark.createDataFrame(rows, "graph_id string, src string, dst string")
    expected = {g: clean((s, d) for gg, s, d in rows if gg == g) for g in ("g1", "g2")}
    return clean_edges(raw, ["graph_id"]), expected


def test_triangles_equal_brute_force(graph):
    edges, expected = graph
    got = {(r["graph_id"], r["a"], r["b"], r["c"]) for r in triangles(edges, ["graph_id"]).collect()}
    assert got == {(g, *t) for g, es in expected.items() for t in brute_triangles(es)}


def test_wedge_plan_agrees_with_core(graph):
    edges, _ = graph
    by = ["graph_id"]
    closed = adjacency.closed_wedges(adjacency.forward_wedges(edges, by), edges, by)
    core = triangles(edges, by)
    assert sorted(map(tuple, closed.collect())) == sorted(map(tuple, core.select(*by, "a", "b", "c").collect()))


def test_degrees(graph):
    edges, expected = graph
    got = {(r["graph_id"], r["vertex"]): r["degree"] for r in vertex_degrees(edges, ["graph_id"]).collect()}
    want = {}
    for g, es in expected.items():
        for u, v in es:
            want[(g, u)] = want.get((g, u), 0) + 1
            want[(g, v)] = want.get((g, v), 0) + 1
    assert got == want


def test_triangle_components_equal_union_find(graph):
    edges, expected = graph
    by = ["graph_id"]
    got = {(r["graph_id"], r["a"], r["b"], r["c"]): (r["comp_a"], r["comp_b"], r["comp_c"])
           for r in triangle_components(triangles(edges, by), by).collect()}
    want = {(g, *t): root for g, es in expected.items() for t, root in brute_components(brute_triangles(es)).items()}
    assert got == want


def test_complete_graph_count(spark):
    n = 12
    rows = [(str(i), str(j)) for i in range(n) for j in range(n) if i != j]
    edges = clean_edges(spark.createDataFrame(rows, "src string, dst string"))
    assert triangles(edges).count() == n * (n - 1) * (n - 2) // 6


def test_relabelling_keeps_the_count(spark):
    rows = random_raw(3, graphs=("g",))
    raw = spark.createDataFrame([(s, d) for _, s, d in rows], "src string, dst string")
    renamed = raw.select(F.concat(F.lit("x"), "src").alias("src"), F.concat(F.lit("x"), "dst").alias("dst"))
    assert triangles(clean_edges(raw)).count() == triangles(clean_edges(renamed)).count()


def test_fan_around_a_hub_is_linear(spark):
    n = 5000
    fan = spark.range(1, n + 1).select(F.lit("0").alias("src"), F.col("id").cast("string").alias("dst"))
    path = spark.range(1, n).select(F.col("id").cast("string").alias("src"), (F.col("id") + 1).cast("string").alias("dst"))
    edges = clean_edges(fan.unionByName(path))
    assert triangles(edges).count() == n - 1
    comps = triangle_components(triangles(edges))
    assert comps.select("comp_a", "comp_b", "comp_c").distinct().count() == 1
