"""How often each connected pattern of four vertices occurs in a graph.

Nothing but triangles, four-rings and complete fours is searched for.  The other patterns are counted
with their edges chosen freely, which degrees and triangles tell, and what lies inside a denser pattern
is taken off.  Vertices are first numbered in the order of their degrees; every ring is
then found at its largest vertex and every complete four at its smallest, which keeps hubs cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trianglekit.operators.neighbors import neighbor_rows
from trianglekit.operators.triangles import (
    materialize,
    number_graphs,
    numbered_triangles,
    triangle_edge_rows,
    triangle_vertices,
)

PATTERNS = ("n_paths", "n_stars", "n_cycles", "n_tailed_triangles", "n_diamonds", "n_cliques")
WHOLE = "decimal(38,0)"


def _total(value: Column) -> Column:
    return F.sum(value.cast(WHOLE)).cast(WHOLE)


def _times(x: Column, y: Column) -> Column:
    """The product of two whole numbers, which may exceed 64 bits."""
    return x.cast("decimal(19,0)") * y.cast("decimal(19,0)")


def _part(n: Column, size: int) -> Column:
    """``n`` divided by ``size`` without its remainder, exact for any long."""
    return F.call_function("div", n, F.lit(size))


def _pairs(n: Column) -> Column:
    """The number of ways to choose two of ``n``."""
    return F.when(n % 2 == 0, _times(_part(n, 2), n - 1)).otherwise(_times(n, _part(n - 1, 2)))


def _threes(n: Column) -> Column:
    """The number of ways to choose three of ``n``: of n(n-1)/2 and n-2, one is divisible by three."""
    pairs = _part(n * (n - 1), 2)
    return F.when(n % 3 == 2, _times(pairs, _part(n - 2, 3))).otherwise(_times(_part(pairs, 3), n - 2))


def four_vertex_patterns(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """``*by`` and the columns ``PATTERNS`` for every graph with an edge, as ``decimal(38,0)``.

    Each set of four vertices that its edges connect counts in exactly one column.  ``edges`` must be clean.
    """
    by = list(by)
    vertices, edges = number_graphs(edges, by, named=False)
    found = materialize(numbered_triangles(edges))
    edges = edges.select(F.col("x").alias("u"), F.col("y").alias("v"))
    number = lambda name: F.col(name).alias("number")

    # Each count is kept at one vertex of its pattern, which tells the graph.
    beyond = edges.join(vertices.select(F.col("number").alias("v"), "degree"), "v").groupBy(number("u")).agg(
        F.sum(F.col("degree") - 1).alias("beyond"))
    corners = triangle_vertices(found).groupBy(number("vertex")).agg(F.count(F.lit(1)).alias("corners"))
    support = triangle_edge_rows(found).groupBy("u", "v").agg(F.count(F.lit(1)).alias("n"))
    diamonds = support.groupBy(number("u")).agg(_total(_pairs(F.col("n"))).alias("diamonds"))

    up = edges.select(F.col("u").alias("w"), F.col("v").alias("x"))
    across = up.join(neighbor_rows(edges), "w").where(F.col("n") < F.col("x"))
    rings = across.groupBy("x", F.col("n").alias("y")).agg(F.count(F.lit(1)).alias("n")).groupBy(number("x")).agg(
        _total(_pairs(F.col("n"))).alias("rings"))
    fours = found.join(found.withColumnRenamed("c", "d"), ["a", "b"]).where(F.col("c") < F.col("d")).join(
        edges.select(F.col("u").alias("c"), F.col("v").alias("d")), ["c", "d"], "left_semi"
    ).groupBy(number("a")).agg(F.count(F.lit(1)).alias("fours"))

    at_vertex = vertices
    for part in (beyond, corners, diamonds, rings, fours):
        at_vertex = at_vertex.join(part, "number", "left")
    degree = F.col("degree")
    counts = at_vertex.na.fill(0, ["beyond", "corners", "diamonds", "rings", "fours"]).groupBy(*by).agg(
        _total(_threes(degree)).alias("stars"), _total(_times(degree - 1, F.col("beyond"))).alias("paths"),
        _total(F.col("corners")).alias("corners"), _total(_times(degree - 2, F.col("corners"))).alias("tails"),
        _total(F.col("diamonds")).alias("diamonds"), _total(F.col("rings")).alias("rings"),
        _total(F.col("fours")).alias("n_cliques"))
    whole = lambda value: value.cast(WHOLE)
    col = F.col
    return (
        counts
        .withColumn("n_diamonds", whole(col("diamonds") - 6 * col("n_cliques")))
        .withColumn("n_cycles", whole(col("rings") - col("n_diamonds") - 3 * col("n_cliques")))
        .withColumn("n_tailed_triangles", whole(col("tails") - 4 * col("n_diamonds") - 12 * col("n_cliques")))
        .withColumn("n_stars", whole(col("stars") - col("n_tailed_triangles") - 2 * col("n_diamonds") - 4 * col("n_cliques")))
        .withColumn("n_paths", whole(
            col("paths") - col("corners") - 2 * col("n_tailed_triangles") - 4 * col("n_cycles")
            - 6 * col("n_diamonds") - 12 * col("n_cliques")))
        .select(*by, *PATTERNS)
    )
