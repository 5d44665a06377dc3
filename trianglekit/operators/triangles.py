"""Listing and counting triangles.

The plan is the degree-ordered node iterator (Schank and Wagner, WEA 2005; Suri
and Vassilvitskii, WWW 2011), written as plain joins:

1. the degree of every vertex (a partial-then-final aggregate);
2. every clean edge pointed from its lower to its higher ``(degree, label)``
   endpoint, so no vertex has more than sqrt(2m) out-neighbours, however large
   its degree;
3. the out-neighbour pairs of every vertex (an equi self-join on the source);
4. a left-semi join of those pairs with the oriented edges, which keeps exactly
   the pairs that close a triangle.

Each triangle is found once, from its lowest-ranked vertex.  The work is
O(m^1.5) whatever the labels, so a hub of very high degree costs no more than
its share of edges.  Nothing is collected into arrays, so every step is a
spillable sort-merge or broadcast join chosen by Spark, and adaptive execution
can split skewed partitions.  The clean and the oriented edges are read several
times, so each is written once as a table in the shared work folder.
Results carry ``a < b < c`` by code point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trianglekit.operators import spread
from trianglekit.operators.spread import spread_join


def vertex_degrees(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, vertex, degree``: the number of clean edges at each vertex."""
    ends = edges.select(*by, F.col("u").alias("vertex")).unionByName(
        edges.select(*by, F.col("v").alias("vertex"))
    )
    return ends.groupBy(*by, "vertex").agg(F.count(F.lit(1)).alias("degree"))


def orient_by_degree(edges: DataFrame, by: Sequence[str] = (),
                     degrees: DataFrame | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """``*by, src, dst, dst_degree, *keep``: each clean edge pointed to its higher (degree, label) end."""
    deg = degrees if degrees is not None else vertex_degrees(edges, by)
    both = edges.select(*by, "u", "v", *keep)
    for end in "uv":
        of_end = deg.select(*by, F.col("vertex").alias(end), F.col("degree").alias(f"_d{end}"))
        both = spread_join(both, of_end, [*by, end], F.col(f"_d{end}") > spread.MANY)
    u_first = (F.col("_du") < F.col("_dv")) | ((F.col("_du") == F.col("_dv")) & (F.col("u") < F.col("v")))
    return both.select(
        *by,
        F.when(u_first, F.col("u")).otherwise(F.col("v")).alias("src"),
        F.when(u_first, F.col("v")).otherwise(F.col("u")).alias("dst"),
        F.when(u_first, F.col("_dv")).otherwise(F.col("_du")).alias("dst_degree"),
        *keep,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder named by ``spark.checkpoint.dir``.

    Used where a plan reads one intermediate several times.  The lineage is cut
    there, so a lost executor never recomputes the steps before it.  Spark deletes
    the files once nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    return df.checkpoint()


def sorted_triple(x: str, y: str, z: str) -> list:
    """Columns ``a < b < c`` from three distinct labels."""
    cx, cy, cz = F.col(x), F.col(y), F.col(z)
    lo = F.least(cx, cy, cz)
    hi = F.greatest(cx, cy, cz)
    mid = F.when((cx != lo) & (cx != hi), cx).when((cy != lo) & (cy != hi), cy).otherwise(cz)
    return [lo.alias("a"), mid.alias("b"), hi.alias("c")]


def oriented_edges(edges: DataFrame, by: Sequence[str] = (), materialized: bool = True) -> DataFrame:
    """Degree-oriented clean edges, computed once when ``materialized``."""
    if materialized:
        edges = materialize(edges.select(*by, "u", "v"))
    oriented = orient_by_degree(edges, by)
    return materialize(oriented) if materialized else oriented


def triangles_from_oriented(oriented: DataFrame, by: Sequence[str] = (), marked: str | None = None) -> DataFrame:
    """``*by, a, b, c`` from degree-oriented edges (see :func:`oriented_edges`).

    Out-neighbour pairs ``(y, z)`` of a vertex are ranked by ``(degree, label)``
    so the closing edge, if present, is the oriented edge ``y -> z``.
    The column ``marked`` tells which edges have one of some chosen vertices; then only the triangles of
    these vertices are found, and other pairs are dropped before they are looked up.
    """
    mark = F.col(marked) if marked else F.lit(True)
    first = oriented.select(*by, F.col("src").alias("_x"), F.col("dst").alias("_y"),
                            F.col("dst_degree").alias("_dy"), mark.alias("_my"))
    second = oriented.select(*by, F.col("src").alias("_x"), F.col("dst").alias("_z"),
                             F.col("dst_degree").alias("_dz"), mark.alias("_mz"))
    ranked = (F.col("_dy") < F.col("_dz")) | ((F.col("_dy") == F.col("_dz")) & (F.col("_y") < F.col("_z")))
    pairs = first.join(second, [*by, "_x"]).where(ranked & (F.col("_my") | F.col("_mz")))
    closing = oriented.select(*by, F.col("src").alias("_y"), F.col("dst").alias("_z"))
    closed = pairs.join(closing, [*by, "_y", "_z"], "left_semi")
    return closed.select(*by, *sorted_triple("_x", "_y", "_z"))


def triangles(edges: DataFrame, by: Sequence[str] = (), materialized: bool = True) -> DataFrame:
    """``*by, a, b, c``: every triangle of every graph once, ``a < b < c``.

    ``edges`` must be clean (see :func:`trianglekit.operators.edges.clean_edges`).
    With ``materialized`` the clean and the oriented edges are each computed
    once and kept in the checkpoint folder, because the plan reads them several
    times; the triangle rows themselves stay lazy.
    """
    return triangles_from_oriented(oriented_edges(edges, by, materialized), by)


def triangles_with_sides(edges: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, b, c, ab, ac, bc``: every triangle once, with the column ``value`` of each of its sides.

    ``edges`` has ``*by, u, v`` and that column, and is clean.  The values travel with the edges through
    the plan of :func:`triangles`, so they are not looked up again.
    """
    kept = materialize(edges.select(*by, "u", "v", F.col(value).alias("_value")))
    oriented = materialize(orient_by_degree(kept, by, keep=["_value"]))

    def side(x: str, y: str, degree: str) -> DataFrame:
        return oriented.select(*by, F.col("src").alias(x), F.col("dst").alias(y), F.col("dst_degree").alias(degree),
                               F.col("_value").alias(x + y))

    ranked = (F.col("_dy") < F.col("_dz")) | ((F.col("_dy") == F.col("_dz")) & (F.col("_y") < F.col("_z")))
    pairs = side("_x", "_y", "_dy").join(side("_x", "_z", "_dz"), [*by, "_x"]).where(ranked)
    closed = pairs.join(side("_y", "_z", "_dc").drop("_dc"), [*by, "_y", "_z"])
    # Sorted by their ends, the sides of a < b < c are ab, ac and bc.
    sides = F.sort_array(F.array(*[
        F.struct(F.least(x, y).alias("u"), F.greatest(x, y).alias("v"), F.col(x + y).alias("value"))
        for x, y in (("_x", "_y"), ("_x", "_z"), ("_y", "_z"))
    ]))
    return closed.select(*by, sides.alias("_s")).select(
        *by, F.col("_s")[0]["u"].alias("a"), F.col("_s")[0]["v"].alias("b"), F.col("_s")[1]["v"].alias("c"),
        *[F.col("_s")[i]["value"].alias(name) for i, name in enumerate(("ab", "ac", "bc"))])


def number_graphs(edges: DataFrame, by: Sequence[str] = (), named: bool = True, by_degree: bool = True,
                  keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """The vertices ``*by, vertex, degree, number`` and the edges ``x, y, *keep`` of clean ``edges``.

    A number belongs to one vertex of one graph, and numbers grow with degrees, or with labels unless
    ``by_degree``.  ``x < y`` are the numbers of an edge's ends; if ``named``, the edges have ``*by, u, v``
    too.  Statistics that name no triangle do without graph names and labels until their last step, which
    makes the rows of all two-paths and triangles short.  Sorted rows put equal names side by side, where they compress well.
    """
    order = [*by, "u", "v"]
    edges = materialize(edges.select(*order, *keep).sortWithinPartitions(order))
    ranks = [*(["degree"] if by_degree else []), *by, "vertex"]
    vertices = materialize(
        vertex_degrees(edges, by).orderBy(ranks).withColumn("number", F.monotonically_increasing_id()))
    numbered = edges
    for end in "uv":
        ends = vertices.select(*by, F.col("vertex").alias(end), F.col("number").alias(f"_{end}"), F.col("degree").alias(f"_d{end}"))
        numbered = spread_join(numbered, ends, [*by, end], F.col(f"_d{end}") > spread.MANY).drop(f"_d{end}")
    return vertices, materialize(numbered.select(
        *(order if named else []), F.least("_u", "_v").alias("x"), F.greatest("_u", "_v").alias("y"), *keep))


def numbered_triangles(edges: DataFrame) -> DataFrame:
    """``a, b, c``: the vertex numbers ``a < b < c`` of every triangle of all graphs (see :func:`number_graphs`)."""
    pairs = edges.select(F.col("x").alias("a"), F.col("y").alias("b")).join(
        edges.select(F.col("x").alias("a"), F.col("y").alias("c")), "a").where(F.col("b") < F.col("c"))
    closing = edges.select(F.col("x").alias("b"), F.col("y").alias("c"))
    return pairs.join(closing, ["b", "c"], "left_semi").select("a", "b", "c")


def triangle_count(edges: DataFrame) -> DataFrame:
    """``n_triangles``: one row, 0 when the graph has no triangle."""
    return triangles(edges).agg(F.count(F.lit(1)).alias("n_triangles"))


def count_per_graph(tri: DataFrame, graphs: DataFrame, by: Sequence[str]) -> DataFrame:
    """``*by, n_triangles`` for every row of ``graphs``, zeros included."""
    counts = tri.groupBy(*by).agg(F.count(F.lit(1)).alias("n_triangles"))
    return (
        graphs.select(*by).distinct()
        .join(counts, list(by), "left")
        .select(*by, F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"))
    )


def triangle_tuples(tri: DataFrame) -> DataFrame:
    """Triangles laid out as ``v1 = b, v2 = c, v3 = a``: closing edge first, apex last."""
    return tri.select(F.col("b").alias("v1"), F.col("c").alias("v2"), F.col("a").alias("v3"))


def triangle_vertices(tri: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, vertex``: one row per triangle and corner."""
    return tri.select(*by, F.explode(F.array("a", "b", "c")).alias("vertex"))


def triangle_edge_rows(tri: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, a, b, c, u, v``: one row per triangle and side."""
    sides = F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("a").alias("u"), F.col("c").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("c").alias("v")),
    )
    return tri.select(*by, "a", "b", "c", F.inline(sides))


def select_graph(df: DataFrame, graph_id: str, col: str = "graph_id") -> DataFrame:
    """Keep one graph's rows and drop the graph tag."""
    return df.where(F.col(col) == F.lit(graph_id)).drop(col)
