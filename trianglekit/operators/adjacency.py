"""Adjacency lists and label-ordered wedges.

These follow label order, because there the order defines the result: the
forward adjacency of a vertex is its higher-labelled neighbours, and a forward
wedge is a pair of them.  A low-labelled hub makes both large (a very long list,
quadratically many wedges); the triangle core never builds on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trianglekit.operators.neighbors import DEFAULT_CHUNK, salted_pairs
from trianglekit.operators.ranking import with_global_rank
from trianglekit.operators.triangles import materialize


def forward_adjacency(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, vertex, neighbors``: each vertex with its sorted higher-labelled neighbours.

    A vertex without a higher-labelled neighbour has no row.
    """
    return edges.groupBy(*by, F.col("u").alias("vertex")).agg(
        F.sort_array(F.collect_list("v")).alias("neighbors")
    )


def sorted_adjacency(adj: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adjacency rows ordered by vertex (code point order), then graph."""
    return adj.orderBy("vertex", *by)


def full_adjacency(symmetric: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, vertex, neighbors``: every vertex with all its neighbours, sorted.

    Built from symmetric edges, so a looped vertex is its own neighbour.
    """
    return symmetric.groupBy(*by, F.col("src").alias("vertex")).agg(
        F.sort_array(F.collect_set("dst")).alias("neighbors")
    )


def forward_wedges(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, b, c``: pairs ``b < c`` of higher-labelled neighbours of ``a``.

    The output has sum d(d-1)/2 rows, d the forward degree.  The neighbours of a hub are dealt
    into slots that are joined pairwise, so many tasks share its wedges.
    """
    rows = edges.select(*by, F.col("u").alias("w"), F.col("v").alias("n"))
    degrees = rows.groupBy(*by, F.col("w").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    pairs = salted_pairs(rows, degrees, by, DEFAULT_CHUNK)
    return pairs.select(*by, F.col("w").alias("a"), F.col("x").alias("b"), F.col("y").alias("c"))


def closed_wedges(wedges: DataFrame, edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The wedges whose ends ``b, c`` are joined by an edge (a left-semi join)."""
    closing = edges.select(*by, F.col("u").alias("b"), F.col("v").alias("c"))
    return wedges.join(closing, [*by, "b", "c"], "left_semi").select(*by, "a", "b", "c")


def closing_edges(tri: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, b, c, apexes``: each edge that is the largest side of some triangle,
    with the sorted smallest vertices of those triangles."""
    return tri.groupBy(*by, "b", "c").agg(F.sort_array(F.collect_list("a")).alias("apexes"))


def forward_wedge_counts(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, n_edges, n_forward_wedges, max_forward_degree`` per graph with edges."""
    h = edges.groupBy(*by, "u").agg(F.count(F.lit(1)).alias("h"))
    return h.groupBy(*by).agg(
        F.sum("h").cast("bigint").alias("n_edges"),
        F.sum(F.col("h") * (F.col("h") - 1) / 2).cast("bigint").alias("n_forward_wedges"),
        F.max("h").cast("bigint").alias("max_forward_degree"),
    )


def dominating_wedge_vertices(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    """``*by, vertex, n_wedges, share``: the fewest vertices that together make half of a graph's forward wedges.

    Vertices with more wedges come first, then smaller labels.  Half is first looked for among the distinct
    numbers of wedges, of which a graph has few.  Only vertices with the number on which it falls are
    ranked, in ranges over all graphs, so no task sorts the vertices of a large graph.
    """
    wedges = materialize(edges.groupBy(*by, F.col("u").alias("vertex")).agg(F.count(F.lit(1)).alias("h")).where("h > 1").select(
        *by, "vertex", F.expr("h * (h - 1) div 2").alias("n_wedges")))
    levels = wedges.groupBy(*by, "n_wedges").agg(F.count(F.lit(1)).alias("_many"))
    graph = Window.partitionBy(*by)
    made = F.col("n_wedges") * F.col("_many")
    levels = levels.withColumn("_total", F.sum(made).over(graph)).withColumn(
        "_above", F.coalesce(F.sum(made).over(graph.orderBy(F.desc("n_wedges")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    # How many vertices of a level fill up what those above it lack to half of the wedges.
    needed = F.expr("(_total - 2 * _above + 2 * n_wedges - 1) div (2 * n_wedges)")
    levels = levels.withColumn("_needed", needed).where("_needed > 0").withColumn("_all", F.expr("_needed >= _many"))
    reached = wedges.join(levels.select(*by, "n_wedges", "_total", "_needed", "_all"), [*by, "n_wedges"])
    cut = with_global_rank(reached.where("not _all"), [*map(F.col, by), F.col("vertex")], "_place")
    first = cut.groupBy(*by).agg(F.min("_place").alias("_first"))
    cut = cut.join(first, by)
    chosen = reached.where("_all").select(*by, "vertex", "n_wedges", "_total").unionByName(
        cut.where(F.col("_place") - F.col("_first") < F.col("_needed")).select(*by, "vertex", "n_wedges", "_total"))
    return chosen.select(*by, "vertex", "n_wedges", (F.col("n_wedges") / F.col("_total")).alias("share"))
