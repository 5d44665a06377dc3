"""Shared steps of the jobs: parsed lines, file graphs, output locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators.edges import clean_edges
from trianglekit.operators.parse import parse_edges
from trianglekit.sources import tables
from trianglekit.sources.lines import remove_first_line_bom
from trianglekit.sources.storage import scratch_location


def prepared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``edge_lines`` with the first-line byte-order mark of each file removed."""
    return remove_first_line_bom(tables.edge_lines(spark, data_dir))


def line_edges(spark: SparkSession, data_dir: str, on_malformed: str = "drop") -> DataFrame:
    """``line_id, path, line_no, src, dst``: the raw edge of every well-formed line."""
    return parse_edges(prepared_lines(spark, data_dir), on_malformed)


def file_graphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, u, v``: the clean edges of every file's own graph."""
    return clean_edges(line_edges(spark, data_dir).select("path", "src", "dst"), ["path"])


def merged_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """``u, v``: the clean edges of all lines taken together as one graph."""
    return clean_edges(line_edges(spark, data_dir).select("src", "dst"))


def output_location(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return scratch_location(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Folders of a partitioned table are named by copies of its partition columns, so
    the columns themselves keep their exact values and types, empty strings and
    numeric names included.  Rows are gathered by folder first, and a folder with
    many rows is written by as many tasks as its size asks for.
    """
    written = df
    if partition_by:
        folders = [f"folder_{c}" for c in partition_by]
        written = df.withColumns({f: F.col(c) for f, c in zip(folders, partition_by)}).hint("rebalance", *folders)
    writer = written.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*folders)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def graph_and_triangles(edges: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Materialize clean edges once and return them with their (lazy) triangles."""
    from trianglekit.operators.triangles import materialize, orient_by_degree, triangles_from_oriented

    kept = materialize(edges.select(*by, "u", "v"))
    oriented = materialize(orient_by_degree(kept, by))
    return kept, triangles_from_oriented(oriented, by)


# Reference SQL (DuckDB dialect) for the clean graphs of the corpus, used by the
# tests to check the jobs: the tables are views named edge_lines, edge_files,
# run_args and edge_records.  Each job's reference query appends one SELECT.
CLEAN_GRAPHS_SQL = r"""
WITH firsts AS (SELECT path, min(line_no) AS first_no FROM edge_lines GROUP BY path),
lines AS (
  SELECT l.line_id, l.path, l.line_no, l.value AS raw_value,
         CASE WHEN l.line_no = f.first_no AND starts_with(l.value, chr(65279))
              THEN substr(l.value, 2) ELSE l.value END AS value
  FROM edge_lines l JOIN firsts f USING (path)),
stripped AS (
  SELECT *, regexp_replace(value,
    '\A[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+\z',
    '', 'g') AS s
  FROM lines),
line_edges AS (
  SELECT line_id, path, line_no, string_split(s, ',')[1] AS src, string_split(s, ',')[2] AS dst
  FROM stripped WHERE contains(s, ',')),
fe AS (SELECT DISTINCT path, least(src, dst) AS u, greatest(src, dst) AS v FROM line_edges WHERE src <> dst),
ftri AS (
  SELECT x.path, x.u AS a, x.v AS b, y.v AS c
  FROM fe x JOIN fe y ON x.path = y.path AND x.u = y.u AND x.v < y.v
  JOIN fe z ON z.path = x.path AND z.u = x.v AND z.v = y.v),
fdeg AS (
  SELECT path, vertex, count(*) AS degree
  FROM (SELECT path, u AS vertex FROM fe UNION ALL SELECT path, v FROM fe) GROUP BY path, vertex),
fcorner AS (
  SELECT path, vertex, count(*) AS n
  FROM (SELECT path, a AS vertex FROM ftri UNION ALL SELECT path, b FROM ftri UNION ALL SELECT path, c FROM ftri)
  GROUP BY path, vertex),
fvt AS (
  SELECT d.path, d.vertex, d.degree, coalesce(c.n, 0) AS n_triangles
  FROM fdeg d LEFT JOIN fcorner c USING (path, vertex)),
arg_paths AS (
  SELECT r.run_id, r.mode, r.arg_id, r.arg_pos, r.arg, f.path
  FROM run_args r JOIN edge_files f
    ON f.path = r.arg OR (right(r.arg, 1) = '/' AND starts_with(f.path, r.arg))),
arg_edges AS (
  SELECT DISTINCT a.run_id, a.arg, least(e.src, e.dst) AS u, greatest(e.src, e.dst) AS v
  FROM arg_paths a JOIN line_edges e USING (path) WHERE e.src <> e.dst),
feed_edges AS (
  SELECT DISTINCT graph_name, least(src, dst) AS u, greatest(src, dst) AS v
  FROM edge_records WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
feed_tri AS (
  SELECT x.graph_name, x.u AS a, x.v AS b, y.v AS c
  FROM feed_edges x JOIN feed_edges y ON x.graph_name = y.graph_name AND x.u = y.u AND x.v < y.v
  JOIN feed_edges z ON z.graph_name = x.graph_name AND z.u = x.v AND z.v = y.v)
"""
