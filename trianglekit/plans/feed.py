"""Jobs over the edge feed: timestamped edge records grouped into named graphs.

Feed endpoints are used exactly as stored (a trailing space, upper case or the
empty string names another vertex).  Records with a null endpoint are dropped.
A redelivered record repeats with all columns equal; it never changes an edge
set, so it only matters where records are counted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trianglekit.operators import metrics
from trianglekit.operators.components import triangle_components
from trianglekit.operators.neighbors import open_wedges
from trianglekit.operators.edges import clean_edges, drop_null_endpoints, drop_self_loops
from trianglekit.operators.triangles import (
    count_per_graph,
    materialize,
    number_graphs,
    numbered_triangles,
    triangles,
    triangles_with_sides,
    vertex_degrees,
)
from trianglekit.operators.truss import k_truss, truss_numbers
from trianglekit.plans.common import CLEAN_GRAPHS_SQL, graph_and_triangles, output_location, write_table
from trianglekit.sources import tables

BY_GRAPH = ["graph_name"]
# Point in time used when no as-of time is given.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / 86_400_000_000).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """The start of the UTC hour holding a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / 3_600_000_000) * 3_600_000_000)


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge feed as stored."""
    return tables.edge_records(spark, data_dir)


def dedup_redelivered(feed: DataFrame) -> DataFrame:
    """One row per ``record_id``; redelivered copies are equal in every column."""
    return feed.dropDuplicates(["record_id"])


def feed_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge feed without redelivered copies, all columns unchanged."""
    return dedup_redelivered(records(spark, data_dir))


def feed_edges(feed: DataFrame, by: list[str] | None = None) -> DataFrame:
    """``*by, u, v``: clean edges of every feed graph (``by`` defaults to graph_name)."""
    by = BY_GRAPH if by is None else by
    return clean_edges(feed.select(*by, "src", "dst"), by)


def edge_observations(feed: DataFrame) -> DataFrame:
    """``graph_name, u, v, first_seen, n_records`` for every clean feed edge."""
    kept = drop_self_loops(drop_null_endpoints(feed))
    return kept.groupBy(
        "graph_name", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    ).agg(
        F.min("event_time").alias("first_seen"),
        F.count_distinct("record_id").alias("n_records"),
    )


def feed_clean_edges(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``graph_name, u, v, first_seen, n_records``, written as the clean edge table."""
    table = edge_observations(records(spark, data_dir))
    return write_table(table, output or output_location(spark, "feed_clean_edges"))


def feed_triangles(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``graph_name, a, b, c``: every triangle of every feed graph, written per graph."""
    tri = triangles(feed_edges(records(spark, data_dir)), BY_GRAPH)
    target = output or output_location(spark, "feed_triangles")
    return write_table(tri, target, partition_by=BY_GRAPH).select("graph_name", "a", "b", "c")


def feed_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, n_triangles`` for every graph name in the feed, zeros included."""
    feed = records(spark, data_dir)
    tri = triangles(feed_edges(feed), BY_GRAPH)
    return count_per_graph(tri, feed.select("graph_name"), BY_GRAPH)


def feed_triangles_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """``a, b, c``: the triangles of all feed records taken together as one graph."""
    return triangles(feed_edges(records(spark, data_dir), []))


def feed_triangles_as_of(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``graph_name, a, b, c``: each feed graph's triangles from records before ``as_of``."""
    feed = records(spark, data_dir).where(F.col("event_time") < F.lit(as_of))
    return triangles(feed_edges(feed), BY_GRAPH)


def feed_vertex_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, vertex, degree, n_triangles`` for every vertex of every feed graph."""
    return metrics.vertex_counts_of_graphs(feed_edges(records(spark, data_dir)), BY_GRAPH)


def timed_triangles(feed: DataFrame) -> DataFrame:
    """``graph_name, a, b, c, opened_at, closed_at`` for every feed triangle."""
    found = triangles_with_sides(edge_observations(feed), "first_seen", BY_GRAPH)
    return found.select(
        *BY_GRAPH, "a", "b", "c", F.least("ab", "ac", "bc").alias("opened_at"), F.greatest("ab", "ac", "bc").alias("closed_at"))


def feed_triangle_closing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, a, b, c, opened_at, closed_at``: when each feed triangle opened and closed."""
    return timed_triangles(records(spark, data_dir))


def directed_cycles(feed: DataFrame, by: list[str]) -> DataFrame:
    """``*by, a, b, c``: every cycle a -> b -> c -> a of records ``*by, src, dst``, ``a`` the smallest label.

    Each undirected edge says in which directions it was recorded, and a triangle is a cycle if its sides
    agree.  One that is recorded both ways all around is two cycles.
    """
    kept = drop_self_loops(drop_null_endpoints(feed))
    up = F.col("src") < F.col("dst")
    edges = kept.groupBy(*by, F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).agg(
        F.struct(F.bool_or(up).alias("up"), F.bool_or(~up).alias("down")).alias("ways"))
    found = triangles_with_sides(edges, "ways", by)
    cycle = lambda b, c, agrees: F.when(agrees, F.struct(F.col("a"), F.col(b).alias("b"), F.col(c).alias("c")))
    both = F.array_compact(F.array(
        cycle("b", "c", F.col("ab.up") & F.col("bc.up") & F.col("ac.down")),
        cycle("c", "b", F.col("ac.up") & F.col("bc.down") & F.col("ab.down"))))
    return found.select(*by, F.inline(both))


def feed_directed_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, a, b, c``: the directed 3-cycles of every feed graph, such as rings of transfers."""
    return directed_cycles(records(spark, data_dir), BY_GRAPH)


def edge_truss_communities_per_feed(
    spark: SparkSession, data_dir: str, k: int = 4, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """``graph_name, u, v, comp_u, comp_v``: the k-truss of every feed graph as of a time, cut into communities.

    Edges of one triangle belong together; a community is named by its smallest edge.
    """
    if k < 3:
        raise ValueError("k must be at least 3")
    feed = records(spark, data_dir).where(F.col("event_time") < F.lit(as_of))
    edges, tri = graph_and_triangles(feed_edges(feed), BY_GRAPH)
    dense = materialize(k_truss(edges, tri, k, BY_GRAPH))
    found = triangle_components(triangles(dense, BY_GRAPH), BY_GRAPH)
    sides = F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ("ab", "ac", "bc")])
    # The smallest triangle of a community has its smallest edge as its first side.
    return found.select(*BY_GRAPH, F.inline(sides), F.col("comp_a").alias("comp_u"), F.col("comp_b").alias("comp_v")).distinct()


def feed_daily_triangle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, day, n_triangles``: triangles closed by the end of every day.

    Days run from the first to the last event day of each graph's kept records.
    Closings are counted per day, and a running sum over each graph's days (a
    few hundred rows per graph) turns them into totals.
    """
    feed = drop_null_endpoints(records(spark, data_dir))
    closed = timed_triangles(feed).groupBy(
        "graph_name", utc_day("closed_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("_closed"))
    span = feed.groupBy("graph_name").agg(
        utc_day(F.min("event_time")).alias("_first"), utc_day(F.max("event_time")).alias("_last")
    )
    days = span.select("graph_name", F.explode(F.sequence("_first", "_last")).alias("day"))
    running = Window.partitionBy("graph_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(closed, ["graph_name", "day"], "left").select(
        "graph_name", "day",
        F.sum(F.coalesce("_closed", F.lit(0))).over(running).cast("bigint").alias("n_triangles"),
    )


def feed_graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per graph: rows, records, redeliveries, null endpoints, loops, edges, vertices, triangles."""
    feed = records(spark, data_dir)
    rows = feed.groupBy("graph_name").agg(F.count(F.lit(1)).alias("n_rows"))
    distinct = dedup_redelivered(feed)
    null_end = F.col("src").isNull() | F.col("dst").isNull()
    rec = distinct.groupBy("graph_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(null_end, 1)).alias("n_null_endpoint"),
        F.count(F.when(~null_end & (F.col("src") == F.col("dst")), 1)).alias("n_self_loops"),
    )
    edges, tri = graph_and_triangles(feed_edges(feed), BY_GRAPH)
    n_edges = edges.groupBy("graph_name").agg(F.count(F.lit(1)).alias("n_clean_edges"))
    n_vertices = vertex_degrees(edges, BY_GRAPH).groupBy("graph_name").agg(
        F.count(F.lit(1)).alias("n_vertices")
    )
    n_tri = tri.groupBy("graph_name").agg(F.count(F.lit(1)).alias("n_triangles"))
    out = rows.join(rec, "graph_name", "left")
    for part in (n_edges, n_vertices, n_tri):
        out = out.join(part, "graph_name", "left")
    def zero(c: str):
        return F.coalesce(c, F.lit(0)).cast("bigint").alias(c)

    return out.select(
        "graph_name", zero("n_rows"), zero("n_records"),
        (F.col("n_rows") - F.col("n_records")).cast("bigint").alias("n_redelivered"),
        zero("n_null_endpoint"), zero("n_self_loops"), zero("n_clean_edges"),
        zero("n_vertices"), zero("n_triangles"),
    )


def approx_feed_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, transitivity_est`` for every feed graph with a two-path.

    Computed exactly from triangle and two-path counts: the triangle core is
    O(m^1.5), cheap enough that no sampling error needs to be paid.
    """
    counts = metrics.vertex_counts_of_graphs(feed_edges(records(spark, data_dir)), BY_GRAPH)
    stats = metrics.graph_transitivity(counts, BY_GRAPH)
    return stats.where(F.col("n_two_paths") > 0).select(
        "graph_name", F.col("transitivity").alias("transitivity_est")
    )


def feed_truss_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """``graph_name, u, v, trussness``: the truss number of every clean feed edge."""
    _, edges = number_graphs(feed_edges(records(spark, data_dir)), BY_GRAPH)
    found = truss_numbers(edges.select(F.col("x").alias("u"), F.col("y").alias("v")), numbered_triangles(edges))
    return edges.join(found.toDF("x", "y", "trussness"), ["x", "y"]).select(
        "graph_name", "u", "v", F.col("trussness").cast("int"))


# Reference SQL (DuckDB) for the feed jobs.
def link_suggestions(edges: DataFrame, by: list[str], k: int = 10) -> DataFrame:
    """``*by, x, rank, y, n_common``: for every vertex the ``k`` unconnected vertices
    sharing the most neighbours with it, ties broken by label."""
    vertices, numbered = number_graphs(edges, by, named=False, by_degree=False)
    best_first = Window.partitionBy("x").orderBy(F.desc("n_common"), "y")
    ranked = open_wedges(numbered, both_ways=True).select("x", "y", "n_common").withColumn(
        "rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    of_x = vertices.select(*by, F.col("vertex").alias("_x"), F.col("number").alias("x"))
    of_y = vertices.select(F.col("vertex").alias("_y"), F.col("number").alias("y"))
    return ranked.join(of_x, "x").join(of_y, "y").select(
        *by, F.col("_x").alias("x"), F.col("rank").cast("int"), F.col("_y").alias("y"), "n_common")


def feed_link_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``graph_name, x, rank, y, n_common``: up to ``k`` suggested links per feed vertex."""
    return link_suggestions(feed_edges(records(spark, data_dir)), BY_GRAPH, k)


_FEED_TIMES_SQL = """,
obs AS (SELECT graph_name, least(src, dst) AS u, greatest(src, dst) AS v, min(event_time) AS first_seen
        FROM edge_records WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2, 3),
timed AS (SELECT t.graph_name, t.a, t.b, t.c,
                 least(x.first_seen, y.first_seen, z.first_seen) AS opened_at,
                 greatest(x.first_seen, y.first_seen, z.first_seen) AS closed_at
          FROM feed_tri t
          JOIN obs x ON x.graph_name = t.graph_name AND x.u = t.a AND x.v = t.b
          JOIN obs y ON y.graph_name = t.graph_name AND y.u = t.a AND y.v = t.c
          JOIN obs z ON z.graph_name = t.graph_name AND z.u = t.b AND z.v = t.c),
fdeg2 AS (SELECT graph_name, vertex, count(*) AS degree FROM (
            SELECT graph_name, u AS vertex FROM feed_edges UNION ALL SELECT graph_name, v FROM feed_edges)
          GROUP BY 1, 2),
fcorn AS (SELECT graph_name, vertex, count(*) AS n FROM (
            SELECT graph_name, a AS vertex FROM feed_tri UNION ALL SELECT graph_name, b FROM feed_tri
            UNION ALL SELECT graph_name, c FROM feed_tri) GROUP BY 1, 2),
fvt2 AS (SELECT d.graph_name, d.vertex, d.degree, coalesce(c.n, 0) AS n_triangles
         FROM fdeg2 d LEFT JOIN fcorn c USING (graph_name, vertex))
"""
FEED_DEDUP_REDELIVERED_SQL = CLEAN_GRAPHS_SQL + "SELECT DISTINCT * FROM edge_records"
FEED_CLEAN_EDGES_SQL = CLEAN_GRAPHS_SQL + """
SELECT graph_name, least(src, dst) AS u, greatest(src, dst) AS v, min(event_time) AS first_seen,
       count(DISTINCT record_id) AS n_records
FROM edge_records WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY 1, 2, 3"""
FEED_TRIANGLES_SQL = CLEAN_GRAPHS_SQL + "SELECT graph_name, a, b, c FROM feed_tri"
FEED_TRIANGLE_COUNTS_SQL = CLEAN_GRAPHS_SQL + """
SELECT g.graph_name, count(t.a) AS n_triangles
FROM (SELECT DISTINCT graph_name FROM edge_records) g LEFT JOIN feed_tri t USING (graph_name)
GROUP BY g.graph_name"""
FEED_TRIANGLES_MERGED_SQL = CLEAN_GRAPHS_SQL + """,
fm AS (SELECT DISTINCT u, v FROM feed_edges)
SELECT x.u AS a, x.v AS b, y.v AS c FROM fm x JOIN fm y ON x.u = y.u AND x.v < y.v
JOIN fm z ON z.u = x.v AND z.v = y.v"""
FEED_TRIANGLES_AS_OF_SQL = CLEAN_GRAPHS_SQL + """,
fa AS (SELECT DISTINCT graph_name, least(src, dst) AS u, greatest(src, dst) AS v FROM edge_records
       WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
         AND event_time < TIMESTAMPTZ '2026-07-01 00:00:00+00')
SELECT x.graph_name, x.u AS a, x.v AS b, y.v AS c FROM fa x
JOIN fa y ON x.graph_name = y.graph_name AND x.u = y.u AND x.v < y.v
JOIN fa z ON z.graph_name = x.graph_name AND z.u = x.v AND z.v = y.v"""
FEED_VERTEX_TRIANGLE_COUNTS_SQL = CLEAN_GRAPHS_SQL + _FEED_TIMES_SQL + """
SELECT graph_name, vertex, degree, n_triangles FROM fvt2"""
FEED_TRIANGLE_CLOSING_TIMES_SQL = CLEAN_GRAPHS_SQL + _FEED_TIMES_SQL + """
SELECT graph_name, a, b, c, opened_at, closed_at FROM timed"""
FEED_DAILY_TRIANGLE_TOTALS_SQL = CLEAN_GRAPHS_SQL + _FEED_TIMES_SQL + """,
span AS (SELECT graph_name, CAST(timezone('UTC', min(event_time)) AS DATE) AS d0,
                CAST(timezone('UTC', max(event_time)) AS DATE) AS d1
         FROM edge_records WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY graph_name),
days AS (SELECT graph_name, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.graph_name, d.day,
       (SELECT count(*) FROM timed t WHERE t.graph_name = d.graph_name
          AND CAST(timezone('UTC', t.closed_at) AS DATE) <= d.day) AS n_triangles
FROM days d"""
FEED_DIRECTED_CYCLES_SQL = """
WITH d AS (SELECT DISTINCT graph_name, src, dst FROM edge_records WHERE src <> dst)
SELECT x.graph_name, x.src AS a, x.dst AS b, y.dst AS c
FROM d x JOIN d y ON y.graph_name = x.graph_name AND y.src = x.dst AND x.src < y.src AND x.src < y.dst
JOIN d z ON z.graph_name = x.graph_name AND z.src = y.dst AND z.dst = x.src"""
FEED_GRAPH_SUMMARY_SQL = CLEAN_GRAPHS_SQL + _FEED_TIMES_SQL + """,
dr AS (SELECT DISTINCT * FROM edge_records)
SELECT g.graph_name, g.n_rows, r.n_records, g.n_rows - r.n_records AS n_redelivered,
       r.n_null, r.n_loops, coalesce(e.n, 0) AS n_clean_edges, coalesce(v.n, 0) AS n_vertices,
       coalesce(t.n, 0) AS n_triangles
FROM (SELECT graph_name, count(*) AS n_rows FROM edge_records GROUP BY 1) g
JOIN (SELECT graph_name, count(*) AS n_records,
             count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS n_null,
             count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst) AS n_loops
      FROM dr GROUP BY 1) r USING (graph_name)
LEFT JOIN (SELECT graph_name, count(*) AS n FROM feed_edges GROUP BY 1) e USING (graph_name)
LEFT JOIN (SELECT graph_name, count(*) AS n FROM fdeg2 GROUP BY 1) v USING (graph_name)
LEFT JOIN (SELECT graph_name, count(*) AS n FROM feed_tri GROUP BY 1) t USING (graph_name)"""
APPROX_FEED_TRANSITIVITY_SQL = CLEAN_GRAPHS_SQL + _FEED_TIMES_SQL + """
SELECT graph_name, 3.0 * (sum(n_triangles) // 3) / sum(degree * (degree - 1) // 2) AS transitivity_est
FROM fvt2 GROUP BY graph_name HAVING sum(degree * (degree - 1) // 2) > 0"""
FEED_LINK_SUGGESTIONS_SQL = CLEAN_GRAPHS_SQL + """,
nb AS (SELECT graph_name AS g, u AS w, v AS n FROM feed_edges UNION ALL SELECT graph_name, v, u FROM feed_edges),
cn AS (
  SELECT p.g, p.n AS x, q.n AS y, count(*) AS n_common
  FROM nb p JOIN nb q ON p.g = q.g AND p.w = q.w AND p.n <> q.n
  WHERE NOT EXISTS (SELECT 1 FROM feed_edges e WHERE e.graph_name = p.g
                    AND e.u = least(p.n, q.n) AND e.v = greatest(p.n, q.n))
  GROUP BY p.g, p.n, q.n)
SELECT g AS graph_name, x, rank, y, n_common FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY g, x ORDER BY n_common DESC, y) AS INTEGER) AS rank FROM cn)
WHERE rank <= 10"""
