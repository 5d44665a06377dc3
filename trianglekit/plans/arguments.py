"""Jobs over the graph named by one argument: a file path, or a directory ending in ``/``.

These reproduce the single-file job (its triangles, count, adjacency and wedges)
on the lines the argument names.  A directory names every listed file below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators import adjacency
from trianglekit.operators.edges import clean_edges, symmetric_edges as symmetric
from trianglekit.operators.parse import parse_edges
from trianglekit.operators.triangles import triangle_tuples as layout, triangles
from trianglekit.plans.common import CLEAN_GRAPHS_SQL, output_location, prepared_lines, write_table
from trianglekit.sources.storage import scratch_location
from trianglekit.sources import arguments, tables

# The hot file of the corpus: a fan around the hub vertex "0".
HUB_FILE = "edges/shared/hub_fan.txt"
# A directory argument naming several files of one collection.
ROADS_DIR = "edges/p000/roads/"


def args_frame(spark: SparkSession, args: list[str]) -> DataFrame:
    """``arg, arg_pos``: a list of job arguments as a small table."""
    return spark.createDataFrame([(a, i + 1) for i, a in enumerate(args)], "arg string, arg_pos int")


def check_arguments(spark: SparkSession, data_dir: str, args: DataFrame) -> None:
    """Fail when an argument names no listed file or directory."""
    missing = arguments.missing(args.select("arg").distinct(), tables.edge_files(spark, data_dir))
    if not missing.isEmpty():
        table = scratch_location(spark, "missing_arguments")
        missing.write.parquet(table)
        raise ValueError(f"some arguments name no listed file or directory; they are listed in {table}")


def lines_of_arguments(spark: SparkSession, data_dir: str, args: DataFrame) -> DataFrame:
    """The lines named by each argument row (``args`` columns attached)."""
    return arguments.argument_lines(args, tables.edge_files(spark, data_dir), prepared_lines(spark, data_dir))


def raw_edges_of(spark: SparkSession, data_dir: str, args: list[str],
                 on_malformed: str = "drop") -> DataFrame:
    """``src, dst``: the raw edges of all lines named by ``args`` together."""
    frame = args_frame(spark, args)
    if on_malformed == "error":
        check_arguments(spark, data_dir, frame)
    # A directory and a file inside it may name one line twice; the edge
    # deduplication downstream absorbs that without an extra shuffle of lines.
    lines = lines_of_arguments(spark, data_dir, frame.select("arg").distinct())
    return parse_edges(lines.select("path", "line_no", "value"), on_malformed).select("src", "dst")


def graph_of(spark: SparkSession, data_dir: str, args: list[str], on_malformed: str = "drop") -> DataFrame:
    """``u, v``: the clean edges of the graph formed by the lines of ``args``."""
    return clean_edges(raw_edges_of(spark, data_dir, args, on_malformed))


def triangles_one_file(spark: SparkSession, data_dir: str, arg: str = HUB_FILE,
                       on_malformed: str = "drop", output: str | None = None) -> DataFrame:
    """``a, b, c``: every triangle of the graph named by ``arg``, written to a table.

    With ``on_malformed="error"`` a missing argument or a malformed line fails the
    job, naming the line's path and line number.
    """
    tri = triangles(graph_of(spark, data_dir, [arg], on_malformed))
    return write_table(tri, output or output_location(spark, "triangles_one_file"))


def triangle_count_one_file(spark: SparkSession, data_dir: str, arg: str = HUB_FILE,
                            on_malformed: str = "drop") -> DataFrame:
    """``n_triangles``: one row, the triangle count of the graph named by ``arg``."""
    tri = triangles(graph_of(spark, data_dir, [arg], on_malformed))
    return tri.agg(F.count(F.lit(1)).alias("n_triangles"))


def triangle_tuples(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``v1, v2, v3``: the triangles of ``arg`` in the classic layout (b, c, a): closing edge first, apex last."""
    return layout(triangles(graph_of(spark, data_dir, [arg])))


def forward_adjacency(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``vertex, neighbors``: sorted higher-labelled neighbours of every vertex of ``arg``."""
    return adjacency.forward_adjacency(graph_of(spark, data_dir, [arg]))


def sorted_forward_adjacency(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """The forward adjacency of ``arg`` ordered by vertex (code point order)."""
    return adjacency.sorted_adjacency(forward_adjacency(spark, data_dir, arg))


def forward_wedges(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``a, b, c``: every forward wedge of ``arg``, closed or not."""
    return adjacency.forward_wedges(graph_of(spark, data_dir, [arg]))


def closed_wedges(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``a, b, c``: the forward wedges of ``arg`` closed by an edge ``b-c``.

    These are the triangles, so the open wedges of a hub are never listed.
    """
    return triangles(graph_of(spark, data_dir, [arg]))


def closing_edges(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``b, c, apexes``: each edge closing triangles of ``arg`` as their largest side."""
    return adjacency.closing_edges(triangles(graph_of(spark, data_dir, [arg])))


def symmetric_edges(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``src, dst``: the line edges of ``arg`` in both directions, a loop once."""
    return symmetric(raw_edges_of(spark, data_dir, [arg]))


def full_adjacency(spark: SparkSession, data_dir: str, arg: str = ROADS_DIR) -> DataFrame:
    """``vertex, neighbors``: all neighbours of every vertex of ``arg``; a loop lists itself."""
    return adjacency.full_adjacency(symmetric_edges(spark, data_dir, arg))


def argument_graph_sql(arg: str) -> str:
    """Reference SQL (DuckDB): CTEs ``al`` (line edges of ``arg``), ``ae`` (its clean
    edges) and ``atri`` (its triangles), after the shared clean-graph CTEs."""
    quoted = arg.replace("'", "''")
    return CLEAN_GRAPHS_SQL + f""",
al AS (SELECT e.src, e.dst FROM line_edges e JOIN edge_files f USING (path)
       WHERE f.path = '{quoted}' OR (right('{quoted}', 1) = '/' AND starts_with(f.path, '{quoted}'))),
ae AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM al WHERE src <> dst),
atri AS (SELECT x.u AS a, x.v AS b, y.v AS c FROM ae x JOIN ae y ON x.u = y.u AND x.v < y.v
       JOIN ae z ON z.u = x.v AND z.v = y.v),
sym AS (SELECT src, dst FROM al UNION SELECT dst, src FROM al)
"""


TRIANGLES_ONE_FILE_SQL = argument_graph_sql(HUB_FILE) + "SELECT a, b, c FROM atri"
TRIANGLE_COUNT_ONE_FILE_SQL = argument_graph_sql(HUB_FILE) + "SELECT count(*) AS n_triangles FROM atri"
TRIANGLE_TUPLES_SQL = argument_graph_sql(ROADS_DIR) + "SELECT b AS v1, c AS v2, a AS v3 FROM atri"
FORWARD_ADJACENCY_SQL = argument_graph_sql(ROADS_DIR) + """
SELECT u AS vertex, list_sort(list(v)) AS neighbors FROM ae GROUP BY u"""
SORTED_FORWARD_ADJACENCY_SQL = FORWARD_ADJACENCY_SQL + " ORDER BY vertex"
FORWARD_WEDGES_SQL = argument_graph_sql(ROADS_DIR) + """
SELECT x.u AS a, x.v AS b, y.v AS c FROM ae x JOIN ae y ON x.u = y.u AND x.v < y.v"""
CLOSED_WEDGES_SQL = argument_graph_sql(ROADS_DIR) + "SELECT a, b, c FROM atri"
CLOSING_EDGES_SQL = argument_graph_sql(ROADS_DIR) + """
SELECT b, c, list_sort(list(a)) AS apexes FROM atri GROUP BY b, c"""
SYMMETRIC_EDGES_SQL = argument_graph_sql(ROADS_DIR) + "SELECT src, dst FROM sym"
FULL_ADJACENCY_SQL = argument_graph_sql(ROADS_DIR) + """
SELECT src AS vertex, list_sort(list(DISTINCT dst)) AS neighbors FROM sym GROUP BY src"""
