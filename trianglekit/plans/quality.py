"""Validation and profiling of the corpus: files, lines, labels and job arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trianglekit.functions.text import label_look, strip_line
from trianglekit.operators.parse import malformed_lines as quarantine
from trianglekit.operators.parse import parse_edges
from trianglekit.operators.edges import clean_edges
from trianglekit.operators.triangles import (
    materialize,
    number_graphs,
    orient_by_degree,
    triangles_from_oriented,
    vertex_degrees,
)
from trianglekit.plans.common import CLEAN_GRAPHS_SQL, file_graphs, output_location, prepared_lines, write_table
from trianglekit.sources import arguments, tables
from trianglekit.sources.lines import remove_first_line_bom


def malformed_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """``line_id, path, line_no, value, reason``: every line naming no edge, written aside.

    ``value`` is the line exactly as stored; ``reason`` is ``blank`` or ``no_comma``.
    """
    lines = remove_first_line_bom(tables.edge_lines(spark, data_dir).withColumn("_raw", F.col("value")))
    table = quarantine(lines).select("line_id", "path", "line_no", F.col("_raw").alias("value"), "reason")
    return write_table(table, output or output_location(spark, "malformed_lines"))


def parse_edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, path, src, dst``: the raw edge of every well-formed line, uncleaned."""
    return parse_edges(prepared_lines(spark, data_dir).select("line_id", "path", "line_no", "value"),
                       "drop").select("line_id", "path", "src", "dst")


def missing_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``arg_id, run_id, mode, arg_pos, arg``: submitted arguments naming no listed file or directory."""
    missing = arguments.missing(tables.run_args(spark, data_dir), tables.edge_files(spark, data_dir))
    return missing.select("arg_id", "run_id", "mode", "arg_pos", "arg")


def repeated_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``run_id, arg, n_times, first_pos``: arguments given more than once in a run."""
    grouped = tables.run_args(spark, data_dir).groupBy("run_id", "arg").agg(
        F.count(F.lit(1)).alias("n_times"), F.min("arg_pos").alias("first_pos")
    )
    return grouped.where(F.col("n_times") >= 2)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: lines, blank, malformed, padded, extra-field, loop and repeated lines,
    and the size of its clean graph.

    A repeat is a well-formed non-loop line whose unordered pair already occurs
    on an earlier line of the file: every occurrence after the first of each
    ``(path, pair)``, which is a count minus one per group, so no per-file sort.
    """
    # The raw value rides along through the byte-order-mark step, so no join
    # of the line table with itself is needed to compare before and after.
    lines = remove_first_line_bom(tables.edge_lines(spark, data_dir).withColumn("_raw", F.col("value")))
    stripped = strip_line(F.col("value"))
    well = F.col("value").contains(",")
    parts = F.split(stripped, ",", -1)
    per_line = lines.select(
        "path",
        (stripped == "").alias("blank"),
        (~well).alias("malformed"),
        (well & (stripped != F.col("_raw"))).alias("padded"),
        (well & (F.size(parts) > 2)).alias("extra"),
        F.when(well, F.get(parts, 0)).alias("src"),
        F.when(well, F.get(parts, 1)).alias("dst"),
    )
    loop = F.col("src") == F.col("dst")
    is_edge = F.col("src").isNotNull() & ~loop
    # One grouping by (path, edge) does all the work: non-edge lines fall in a
    # null-edge group per path, and partial aggregation folds repeats map-side.
    groups = per_line.groupBy(
        "path",
        F.when(is_edge, F.least("src", "dst")).alias("u"),
        F.when(is_edge, F.greatest("src", "dst")).alias("v"),
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("blank"), 1)).alias("_blank"),
        F.count(F.when(F.col("malformed"), 1)).alias("_malformed"),
        F.count(F.when(F.col("padded"), 1)).alias("_padded"),
        F.count(F.when(F.col("extra"), 1)).alias("_extra"),
        F.count(F.when(loop, 1)).alias("_loops"),
    )
    edge_group = F.col("u").isNotNull()
    counts = groups.groupBy("path").agg(
        F.sum("_n").alias("n_lines"),
        F.sum("_blank").alias("n_blank"),
        F.sum("_malformed").alias("n_malformed"),
        F.sum("_padded").alias("n_padded"),
        F.sum("_extra").alias("n_extra_fields"),
        F.sum("_loops").alias("n_self_loops"),
        F.sum(F.when(edge_group, F.col("_n") - 1)).alias("n_repeats"),
        F.count(F.when(edge_group, 1)).alias("n_clean_edges"),
    )
    n_vertices = vertex_degrees(groups.where(edge_group).select("path", "u", "v"), ["path"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_vertices")
    )
    listed = tables.edge_files(spark, data_dir).select("path")
    out = listed.join(counts, "path", "left").join(n_vertices, "path", "left")
    cols = ["n_lines", "n_blank", "n_malformed", "n_padded", "n_extra_fields", "n_self_loops",
            "n_repeats", "n_clean_edges", "n_vertices"]
    return out.select("path", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])


def triangles_hidden_by_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, a, b, c``: triangles that a file would have if labels of one look were one vertex, and has not.

    The corners are looks.  A triangle can only be missing if one of its looks is shared by several labels,
    so only the triangles of these are searched, by vertex numbers: the smallest number stands for a look.
    """
    by = ["path"]
    vertices, edges = number_graphs(file_graphs(spark, data_dir), by, named=False)
    alike = Window.partitionBy(*by, "look")
    shared = materialize(vertices.select(*by, "number", label_look("vertex").alias("look")).select(
        "number", F.min("number").over(alike).alias("same"), F.count(F.lit(1)).over(alike).alias("n")
    ).where(F.col("n") > 1).select("number", "same"))

    def with_looks(rows: DataFrame, ends: str) -> DataFrame:
        for end in ends:
            rows = rows.join(shared.select(F.col("number").alias(end), F.col("same").alias(f"same_{end}")), end, "left")
        return rows

    look = lambda end: F.coalesce(f"same_{end}", end)
    seen = materialize(with_looks(edges, "xy").select(
        "x", "y", look("x").alias("src"), look("y").alias("dst"),
        (F.col("same_x").isNotNull() | F.col("same_y").isNotNull()).alias("shared")))
    united = materialize(clean_edges(seen.select("src", "dst", "shared"), ["shared"]))
    merged = triangles_from_oriented(materialize(orient_by_degree(united, keep=["shared"])), marked="shared")
    # Numbers grow with degrees, so they rank the ends of the files' own edges.
    own = triangles_from_oriented(
        seen.select(F.col("x").alias("src"), F.col("y").alias("dst"), F.col("y").alias("dst_degree"), "shared"), marked="shared")
    known = with_looks(own, "abc").select(F.array_sort(F.array(*map(look, "abc"))).alias("_s")).select(
        *[F.col("_s")[i].alias(name) for i, name in enumerate("abc")])
    missing = merged.join(known, ["a", "b", "c"], "left_anti")
    for corner in "abc":
        named = vertices.select(*(by if corner == "a" else []), F.col("number").alias(corner), F.col("vertex").alias(f"label_{corner}"))
        missing = missing.join(named, corner)
    corners = F.array_sort(F.array(*[label_look(f"label_{corner}") for corner in "abc"]))
    return missing.select(*by, corners.alias("_s")).select(*by, *[F.col("_s")[i].alias(name) for i, name in enumerate("abc")])


def label_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, labels, n_labels``: distinct labels of a file that look the same.

    The look of a label is its NFC form, case-folded and stripped; the (small)
    Python helper runs once per distinct label of a file, not per line.
    """
    edges = parse_edge_lines(spark, data_dir)
    labels = edges.select("path", F.explode(F.array("src", "dst")).alias("label")).distinct()
    looks = labels.withColumn("look", label_look("label"))
    grouped = looks.groupBy("path", "look").agg(
        F.sort_array(F.collect_list("label")).alias("labels"), F.count(F.lit(1)).alias("n_labels")
    )
    return grouped.where(F.col("n_labels") >= 2).select("path", "labels", "n_labels")


# Reference SQL (DuckDB) for the validation jobs.
MALFORMED_LINES_SQL = CLEAN_GRAPHS_SQL + """
SELECT line_id, path, line_no, raw_value AS value, CASE WHEN s = '' THEN 'blank' ELSE 'no_comma' END AS reason
FROM stripped WHERE NOT contains(s, ',')"""
PARSE_EDGE_LINES_SQL = CLEAN_GRAPHS_SQL + "SELECT line_id, path, src, dst FROM line_edges"
MISSING_ARGUMENTS_SQL = CLEAN_GRAPHS_SQL + """
SELECT arg_id, run_id, mode, arg_pos, arg FROM run_args r WHERE NOT EXISTS (
  SELECT 1 FROM edge_files f WHERE f.path = r.arg OR (right(r.arg, 1) = '/' AND starts_with(f.path, r.arg)))"""
REPEATED_ARGUMENTS_SQL = CLEAN_GRAPHS_SQL + """
SELECT run_id, arg, count(*) AS n_times, min(arg_pos) AS first_pos FROM run_args
GROUP BY run_id, arg HAVING count(*) >= 2"""
FILE_QUALITY_REPORT_SQL = CLEAN_GRAPHS_SQL + """,
pl AS (SELECT path, line_no, raw_value, s, contains(s, ',') AS well,
              string_split(s, ',')[1] AS src, string_split(s, ',')[2] AS dst FROM stripped),
rep AS (SELECT path, count(*) AS n FROM (
          SELECT path, row_number() OVER (PARTITION BY path, least(src, dst), greatest(src, dst) ORDER BY line_no) AS k
          FROM pl WHERE well AND src <> dst) WHERE k > 1 GROUP BY path),
st AS (SELECT path, count(*) AS n_lines, count(*) FILTER (WHERE s = '') AS n_blank,
              count(*) FILTER (WHERE NOT well) AS n_malformed,
              count(*) FILTER (WHERE well AND s <> raw_value) AS n_padded,
              count(*) FILTER (WHERE well AND len(string_split(s, ',')) > 2) AS n_extra_fields,
              count(*) FILTER (WHERE well AND src = dst) AS n_self_loops
       FROM pl GROUP BY path)
SELECT f.path, coalesce(st.n_lines, 0) AS n_lines, coalesce(st.n_blank, 0) AS n_blank,
       coalesce(st.n_malformed, 0) AS n_malformed, coalesce(st.n_padded, 0) AS n_padded,
       coalesce(st.n_extra_fields, 0) AS n_extra_fields, coalesce(st.n_self_loops, 0) AS n_self_loops,
       coalesce(rep.n, 0) AS n_repeats,
       (SELECT count(*) FROM fe WHERE fe.path = f.path) AS n_clean_edges,
       (SELECT count(*) FROM fdeg WHERE fdeg.path = f.path) AS n_vertices
FROM edge_files f LEFT JOIN st USING (path) LEFT JOIN rep USING (path)"""
