"""Jobs over the whole edge-list corpus, every file its own graph or all lines as one.

These are the per-graph and merged triangle jobs asked of the corpus at once:
``path`` is the scope column, so one Spark job serves every file, and equal
labels in different files stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trianglekit.operators import metrics
from trianglekit.operators.adjacency import dominating_wedge_vertices, forward_adjacency, forward_wedge_counts
from trianglekit.operators.components import connected_components
from trianglekit.operators.neighbors import common_neighbor_pairs as neighbor_pairs
from trianglekit.operators.patterns import PATTERNS, four_vertex_patterns
from trianglekit.operators.triangles import (
    count_per_graph,
    materialize,
    number_graphs,
    numbered_triangles,
    triangle_edge_rows,
    triangles,
    vertex_degrees,
)
from trianglekit.plans.common import (
    CLEAN_GRAPHS_SQL,
    file_graphs,
    graph_and_triangles,
    line_edges,
    merged_graph,
    output_location,
    write_table,
)
from trianglekit.sources import tables

BY_PATH = ["path"]


def _listed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.edge_files(spark, data_dir).select("path")


def triangles_all_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``path, a, b, c``: the triangles of every file's own graph, written partitioned by path."""
    tri = triangles(file_graphs(spark, data_dir), BY_PATH)
    target = output or output_location(spark, "triangles_all_files")
    return write_table(tri, target, partition_by=BY_PATH).select("path", "a", "b", "c")


def triangle_counts_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, n_triangles``: every listed file's triangle count, zero-byte files included."""
    tri = triangles(file_graphs(spark, data_dir), BY_PATH)
    return count_per_graph(tri, _listed_paths(spark, data_dir), BY_PATH)


def triangles_all_lines_merged(spark: SparkSession, data_dir: str,
                               output: str | None = None) -> DataFrame:
    """``a, b, c``: the triangles of the single graph formed by every line, written to a table."""
    tri = triangles(merged_graph(spark, data_dir))
    target = output or output_location(spark, "triangles_all_lines_merged")
    return write_table(tri, target)


def triangles_through_vertex(spark: SparkSession, data_dir: str, vertex: str = "0") -> DataFrame:
    """``path, a, b, c``: the triangles of every file graph that contain ``vertex``."""
    edges, v = materialize(file_graphs(spark, data_dir)), F.lit(vertex)
    touching = (F.col("u") == v) | (F.col("v") == v)
    near = edges.where(touching).select("path", F.when(F.col("u") == v, F.col("v")).otherwise(F.col("u")).alias("n"))
    opposite = edges.where(~touching)
    for end in ("u", "v"):
        opposite = opposite.join(near.withColumnRenamed("n", end), ["path", end], "left_semi")
    corners = opposite.select("path", F.array_sort(F.array(v, "u", "v")).alias("t"))
    return corners.select("path", *[F.col("t")[i].alias(c) for i, c in enumerate("abc")])


def vertex_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, vertex, degree``: distinct neighbours of every vertex of every file graph."""
    return vertex_degrees(file_graphs(spark, data_dir), BY_PATH)


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, degree, n_vertices``: the degree histogram of every file graph."""
    return metrics.degree_distribution(vertex_degree_table(spark, data_dir), BY_PATH)


def _vertex_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.vertex_counts_of_graphs(file_graphs(spark, data_dir), BY_PATH)


def vertex_triangle_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, vertex, n_triangles``: triangles on every vertex of every file graph."""
    return _vertex_counts(spark, data_dir).select("path", "vertex", "n_triangles")


def edge_triangle_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, u, v, support``: triangles on every clean edge of every file graph."""
    _, edges = number_graphs(file_graphs(spark, data_dir), BY_PATH)
    return metrics.edge_support(edges, numbered_triangles(edges), ends=("x", "y")).drop("x", "y")


def edges_outside_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, u, v``: the clean edges of every file graph that lie in no triangle."""
    _, edges = number_graphs(file_graphs(spark, data_dir), BY_PATH)
    sides = triangle_edge_rows(numbered_triangles(edges)).select(F.col("u").alias("x"), F.col("v").alias("y"))
    return edges.join(sides, ["x", "y"], "left_anti").select("path", "u", "v")


def local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, vertex, degree, n_triangles, coefficient`` for every vertex of every file graph."""
    return metrics.local_clustering(_vertex_counts(spark, data_dir), BY_PATH)


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, n_triangles, n_two_paths, transitivity, avg_clustering`` per listed file."""
    per_graph = metrics.graph_transitivity(_vertex_counts(spark, data_dir), BY_PATH)
    return _listed_paths(spark, data_dir).join(per_graph, "path", "left").select(
        "path",
        F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"),
        F.coalesce("n_two_paths", F.lit(0)).cast("bigint").alias("n_two_paths"),
        "transitivity",
        "avg_clustering",
    )


def triangle_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, n_vertices, n_in_triangles, ratio`` per file graph with edges."""
    return metrics.triangle_participation(_vertex_counts(spark, data_dir), BY_PATH)


def top_triangle_vertices(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``rank, path, vertex, n_triangles``: the ``k`` vertices on the most triangles overall."""
    counts = vertex_triangle_count_table(spark, data_dir)
    top = counts.orderBy(F.desc("n_triangles"), "path", "vertex").limit(k)
    # The window sees the k rows alone.
    place = F.row_number().over(Window.orderBy(F.desc("n_triangles"), "path", "vertex"))
    return top.select(place.cast("int").alias("rank"), "path", "vertex", "n_triangles")


def top_degree_vertices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``path, rank, vertex, degree``: the ``k`` highest-degree vertices of every file graph."""
    largest_first = Window.partitionBy("path").orderBy(F.desc("degree"), "vertex")
    degrees = vertex_degree_table(spark, data_dir)
    ranked = degrees.withColumn("rank", F.row_number().over(largest_first)).where(F.col("rank") <= k)
    return ranked.select("path", F.col("rank").cast("int"), "vertex", "degree")


def forward_wedge_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, n_edges, n_forward_wedges, max_forward_degree`` per listed file."""
    counts = forward_wedge_counts(file_graphs(spark, data_dir), BY_PATH)
    return _listed_paths(spark, data_dir).join(counts, "path", "left").select(
        "path",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("n_edges", "n_forward_wedges", "max_forward_degree")],
    )


def forward_adjacency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_id, vertex, neighbors``: the forward adjacency of every file graph."""
    adj = forward_adjacency(file_graphs(spark, data_dir), BY_PATH)
    return adj.select(F.col("path").alias("graph_id"), "vertex", "neighbors")


def common_neighbor_pairs(spark: SparkSession, data_dir: str, min_common: int = 2) -> DataFrame:
    """``path, x, y, n_common``: unconnected pairs of every file graph sharing ``min_common`` neighbours.

    These are the open wedges most likely to be closed by a missing edge.
    """
    # Two-paths are listed between vertex numbers; only the pairs found get their labels.
    vertices, edges = number_graphs(file_graphs(spark, data_dir), BY_PATH, named=False)
    pairs = neighbor_pairs(edges.select(F.col("x").alias("u"), F.col("y").alias("v")), min_common=min_common)
    named = pairs.join(vertices.select("path", F.col("number").alias("x"), F.col("vertex").alias("_x")), "x").join(
        vertices.select(F.col("number").alias("y"), F.col("vertex").alias("_y")), "y")
    return named.select("path", F.least("_x", "_y").alias("x"), F.greatest("_x", "_y").alias("y"), "n_common")


def shared_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b, c, n_files, paths``: triangles found in the own graphs of two or more files."""
    tri = triangles(file_graphs(spark, data_dir), BY_PATH)
    grouped = tri.groupBy("a", "b", "c").agg(
        F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths")
    )
    return grouped.where(F.col("n_files") >= 2)


def triangle_counts_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """``collection, n_files, n_edges, n_triangles``: each collection's files as one merged graph."""
    files = tables.edge_files(spark, data_dir).select("path", "collection")
    raw = line_edges(spark, data_dir).select("path", "src", "dst").join(files, "path")
    from trianglekit.operators.edges import clean_edges

    by = ["collection"]
    edges, tri = graph_and_triangles(clean_edges(raw, by), by)
    n_files = files.groupBy("collection").agg(F.count(F.lit(1)).alias("n_files"))
    n_edges = edges.groupBy("collection").agg(F.count(F.lit(1)).alias("n_edges"))
    n_tri = tri.groupBy("collection").agg(F.count(F.lit(1)).alias("n_triangles"))
    return n_files.join(n_edges, "collection", "left").join(n_tri, "collection", "left").select(
        "collection",
        "n_files",
        F.coalesce("n_edges", F.lit(0)).cast("bigint").alias("n_edges"),
        F.coalesce("n_triangles", F.lit(0)).cast("bigint").alias("n_triangles"),
    )


def export_clean_edge_lists(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``path, value``: every file's clean edges written back as ``u,v`` text, one folder per file.

    Each file graph gets its own folder of plain edge-list files, which the line-edge rule reads back
    into the same graph (labels with outer white space excepted).  Rows are gathered by folder first, and
    names such as ``01`` come back as they are.
    """
    lines = file_graphs(spark, data_dir).select("path", F.concat_ws(",", "u", "v").alias("value"))
    target = output or output_location(spark, "export_clean_edge_lists")
    lines.hint("rebalance", "path").write.mode("overwrite").partitionBy("path").text(target)
    return spark.read.schema("value string, path string").text(target).select("path", "value")


def hub_wedge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, vertex, n_wedges, share``: the fewest vertices that make half of a file's forward wedges."""
    return dominating_wedge_vertices(file_graphs(spark, data_dir), BY_PATH)


def four_vertex_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path`` and how often each connected pattern of four vertices occurs in its graph, 0 for an empty file."""
    counts = four_vertex_patterns(file_graphs(spark, data_dir), BY_PATH)
    listed = tables.edge_files(spark, data_dir).select("path").join(counts, "path", "left")
    return listed.select("path", *[F.coalesce(n, F.lit(0)).cast("decimal(38,0)").alias(n) for n in PATTERNS])


def connected_components_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, vertex, component``: every vertex with the smallest label that clean edges of its file reach."""
    vertices, edges = number_graphs(file_graphs(spark, data_dir), BY_PATH, named=False)
    found = materialize(connected_components(edges).withColumnRenamed("node", "number").join(
        vertices.select("path", "vertex", "number"), "number").drop("number"))
    smallest = found.groupBy(F.col("component").alias("_c")).agg(F.min("vertex").alias("component"))
    return found.withColumnRenamed("component", "_c").join(smallest, "_c").select("path", "vertex", "component")


def k_truss(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """``path, u, v``: the clean edges of every file graph's k-truss."""
    from trianglekit.operators.truss import k_truss as peel

    if k < 3:
        raise ValueError("k must be at least 3")
    _, edges = number_graphs(file_graphs(spark, data_dir), BY_PATH)
    kept = peel(edges.select(F.col("x").alias("u"), F.col("y").alias("v")), numbered_triangles(edges), k)
    return edges.join(kept.toDF("x", "y"), ["x", "y"], "left_semi").select("path", "u", "v")


def truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, u, v, trussness``: the truss number of every clean edge of every file graph."""
    from trianglekit.operators.truss import truss_numbers as decompose

    _, edges = number_graphs(file_graphs(spark, data_dir), BY_PATH)
    found = decompose(edges.select(F.col("x").alias("u"), F.col("y").alias("v")), numbered_triangles(edges))
    return edges.join(found.toDF("x", "y", "trussness"), ["x", "y"]).select(
        "path", "u", "v", F.col("trussness").cast("int"))


def triangle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, a, b, c, comp_a, comp_b, comp_c``: triangle communities of every file graph."""
    from trianglekit.operators.components import triangle_components as communities

    return communities(triangles(file_graphs(spark, data_dir), BY_PATH), BY_PATH)


def approx_distinct_vertices(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """``path, n_vertices_est``: HyperLogLog++ estimate of each file graph's vertex count.

    Works straight from the parsed lines (endpoints of non-loop line edges are
    exactly the vertices of the clean graph), so no edge deduplication shuffle is
    needed: only per-path sketches travel.  ``rsd`` is the relative standard error.
    """
    raw = line_edges(spark, data_dir).where(F.col("src") != F.col("dst"))
    ends = raw.select("path", F.explode(F.array("src", "dst")).alias("vertex"))
    return ends.groupBy("path").agg(
        F.approx_count_distinct("vertex", rsd).cast("double").alias("n_vertices_est")
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """``path, p50, p90, p99, max_degree``: approximate degree percentiles per file graph.

    ``percentile_approx`` keeps a mergeable summary per path whose rank error is
    at most n / ``accuracy``; the maximum is exact.
    """
    degrees = vertex_degree_table(spark, data_dir)
    q = degrees.groupBy("path").agg(
        F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("degree").alias("max_degree"),
    )
    return q.select(
        "path",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
        F.col("max_degree").cast("bigint"),
    )


def approx_triangle_counts_all_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, n_triangles_est``: triangle count of every listed file graph.

    The degree-ordered count is O(m^1.5) and never lists more than the triangles
    themselves, so it is returned exactly (zero error) rather than sampled.
    """
    counts = triangle_counts_all_files(spark, data_dir)
    return counts.select("path", F.col("n_triangles").cast("double").alias("n_triangles_est"))


# Reference SQL (DuckDB) for the jobs above whose result SQL can state exactly.
_SIDES_SQL = """,
sides AS (SELECT path, a AS u, b AS v FROM ftri UNION ALL SELECT path, a, c FROM ftri
          UNION ALL SELECT path, b, c FROM ftri)
"""
TRIANGLES_ALL_FILES_SQL = CLEAN_GRAPHS_SQL + "SELECT path, a, b, c FROM ftri"
TRIANGLE_COUNTS_ALL_FILES_SQL = CLEAN_GRAPHS_SQL + """
SELECT f.path, count(t.a) AS n_triangles FROM edge_files f LEFT JOIN ftri t USING (path) GROUP BY f.path"""
TRIANGLES_ALL_LINES_MERGED_SQL = CLEAN_GRAPHS_SQL + """,
me AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM line_edges WHERE src <> dst)
SELECT x.u AS a, x.v AS b, y.v AS c FROM me x JOIN me y ON x.u = y.u AND x.v < y.v
JOIN me z ON z.u = x.v AND z.v = y.v"""
TRIANGLES_THROUGH_VERTEX_SQL = CLEAN_GRAPHS_SQL + "SELECT path, a, b, c FROM ftri WHERE '0' IN (a, b, c)"
VERTEX_DEGREES_SQL = CLEAN_GRAPHS_SQL + "SELECT path, vertex, degree FROM fdeg"
DEGREE_DISTRIBUTION_SQL = CLEAN_GRAPHS_SQL + """
SELECT path, degree, count(*) AS n_vertices FROM fdeg GROUP BY path, degree"""
VERTEX_TRIANGLE_COUNTS_SQL = CLEAN_GRAPHS_SQL + "SELECT path, vertex, n_triangles FROM fvt"
EDGE_TRIANGLE_SUPPORT_SQL = CLEAN_GRAPHS_SQL + _SIDES_SQL + """
SELECT e.path, e.u, e.v, count(s.u) AS support FROM fe e LEFT JOIN sides s USING (path, u, v)
GROUP BY e.path, e.u, e.v"""
EDGES_OUTSIDE_TRIANGLES_SQL = CLEAN_GRAPHS_SQL + _SIDES_SQL + """
SELECT path, u, v FROM fe ANTI JOIN sides USING (path, u, v)"""
LOCAL_CLUSTERING_SQL = CLEAN_GRAPHS_SQL + """
SELECT path, vertex, degree, n_triangles,
       CASE WHEN degree >= 2 THEN 2.0 * n_triangles / (degree * (degree - 1)) END AS coefficient
FROM fvt"""
GRAPH_TRANSITIVITY_SQL = CLEAN_GRAPHS_SQL + """
SELECT f.path, coalesce(g.t, 0) AS n_triangles, coalesce(g.w, 0) AS n_two_paths,
       CASE WHEN g.w > 0 THEN 3.0 * g.t / g.w END AS transitivity, g.ac AS avg_clustering
FROM edge_files f LEFT JOIN (
  SELECT path, sum(n_triangles) // 3 AS t, sum(degree * (degree - 1) // 2) AS w,
         avg(CASE WHEN degree >= 2 THEN 2.0 * n_triangles / (degree * (degree - 1)) ELSE 0 END) AS ac
  FROM fvt GROUP BY path) g USING (path)"""
TRIANGLE_PARTICIPATION_SQL = CLEAN_GRAPHS_SQL + """
SELECT path, count(*) AS n_vertices, count(*) FILTER (WHERE n_triangles > 0) AS n_in_triangles,
       count(*) FILTER (WHERE n_triangles > 0) / count(*) AS ratio
FROM fvt GROUP BY path"""
TOP_TRIANGLE_VERTICES_SQL = CLEAN_GRAPHS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n_triangles DESC, path, vertex) AS INTEGER) AS rank,
       path, vertex, n_triangles
FROM fvt ORDER BY rank LIMIT 100"""
TOP_DEGREE_VERTICES_SQL = CLEAN_GRAPHS_SQL + """
SELECT path, rank, vertex, degree FROM (
  SELECT path, vertex, degree,
         CAST(row_number() OVER (PARTITION BY path ORDER BY degree DESC, vertex) AS INTEGER) AS rank
  FROM fdeg) WHERE rank <= 10"""
FORWARD_WEDGE_COUNTS_SQL = CLEAN_GRAPHS_SQL + """
SELECT f.path, coalesce(sum(h), 0) AS n_edges, coalesce(sum(h * (h - 1) // 2), 0) AS n_forward_wedges,
       coalesce(max(h), 0) AS max_forward_degree
FROM edge_files f LEFT JOIN (SELECT path, u, count(*) AS h FROM fe GROUP BY path, u) x USING (path)
GROUP BY f.path"""
FORWARD_ADJACENCY_PER_FILE_SQL = CLEAN_GRAPHS_SQL + """
SELECT path AS graph_id, u AS vertex, list_sort(list(v)) AS neighbors FROM fe GROUP BY path, u"""
SHARED_TRIANGLES_SQL = CLEAN_GRAPHS_SQL + """
SELECT a, b, c, count(*) AS n_files, list_sort(list(path)) AS paths FROM ftri
GROUP BY a, b, c HAVING count(*) >= 2"""
TRIANGLE_COUNTS_PER_COLLECTION_SQL = CLEAN_GRAPHS_SQL + """,
ce AS (SELECT DISTINCT f.collection, least(src, dst) AS u, greatest(src, dst) AS v
       FROM line_edges e JOIN edge_files f USING (path) WHERE src <> dst),
ct AS (SELECT x.collection FROM ce x JOIN ce y ON x.collection = y.collection AND x.u = y.u AND x.v < y.v
       JOIN ce z ON z.collection = x.collection AND z.u = x.v AND z.v = y.v)
SELECT c.collection, c.n_files, coalesce(e.n, 0) AS n_edges, coalesce(t.n, 0) AS n_triangles
FROM (SELECT collection, count(*) AS n_files FROM edge_files GROUP BY collection) c
LEFT JOIN (SELECT collection, count(*) AS n FROM ce GROUP BY collection) e USING (collection)
LEFT JOIN (SELECT collection, count(*) AS n FROM ct GROUP BY collection) t USING (collection)"""
HUB_WEDGE_REPORT_SQL = CLEAN_GRAPHS_SQL + """,
h AS (SELECT path, u AS vertex, count(*) * (count(*) - 1) // 2 AS n_wedges FROM fe GROUP BY path, u),
r AS (SELECT *, sum(n_wedges) OVER (PARTITION BY path) AS total,
             sum(n_wedges) OVER (PARTITION BY path ORDER BY n_wedges DESC, vertex ROWS UNBOUNDED PRECEDING) AS upto
      FROM h)
SELECT path, vertex, n_wedges, n_wedges / total AS share FROM r WHERE n_wedges > 0 AND 2 * (upto - n_wedges) < total"""
EXPORT_CLEAN_EDGE_LISTS_SQL = CLEAN_GRAPHS_SQL + "SELECT path, u || ',' || v AS value FROM fe"
APPROX_TRIANGLE_COUNTS_ALL_FILES_SQL = CLEAN_GRAPHS_SQL + """
SELECT f.path, CAST(count(t.a) AS DOUBLE) AS n_triangles_est
FROM edge_files f LEFT JOIN ftri t USING (path) GROUP BY f.path"""
COMMON_NEIGHBOR_PAIRS_SQL = CLEAN_GRAPHS_SQL + """,
nb AS (SELECT path, u AS w, v AS n FROM fe UNION ALL SELECT path, v, u FROM fe)
SELECT p.path, p.n AS x, q.n AS y, count(*) AS n_common
FROM nb p JOIN nb q ON p.path = q.path AND p.w = q.w AND p.n < q.n
WHERE NOT EXISTS (SELECT 1 FROM fe WHERE fe.path = p.path AND fe.u = p.n AND fe.v = q.n)
GROUP BY p.path, p.n, q.n HAVING count(*) >= 2"""
