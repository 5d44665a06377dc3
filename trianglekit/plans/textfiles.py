"""The three triangle jobs over edge-list text files, as given on a command line.

* single:    one argument (a file, a directory or a glob) is one graph;
* merged:    all arguments form one graph, so a triangle may span files;
* per graph: each distinct argument, as typed, is its own graph, all in one job.

Arguments are paths Spark can read (local, HDFS, object stores).  With
``on_malformed="error"`` a line without a comma fails the job, naming its
file; ``"drop"`` skips such lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators.edges import clean_edges
from trianglekit.operators.parse import parse_edges
from trianglekit.operators.triangles import count_per_graph, triangles
from trianglekit.sources.text import scan_edge_list, scan_edge_lists_merged, scan_edge_lists_tagged


def file_graph(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """``u, v``: the clean edges of the graph in ``path``."""
    return clean_edges(parse_edges(scan_edge_list(spark, path), on_malformed).select("src", "dst"))


def merged_file_graph(spark: SparkSession, paths: Sequence[str], on_malformed: str = "error") -> DataFrame:
    """``u, v``: the clean edges of all ``paths`` taken together as one graph."""
    lines = scan_edge_lists_merged(spark, paths)
    return clean_edges(parse_edges(lines, on_malformed).select("src", "dst"))


def per_file_graphs(spark: SparkSession, paths: Sequence[str], on_malformed: str = "error") -> DataFrame:
    """``graph_id, u, v``: the clean edges of each argument's own graph."""
    lines = scan_edge_lists_tagged(spark, paths)
    return clean_edges(parse_edges(lines, on_malformed).select("graph_id", "src", "dst"), ["graph_id"])


def triangles_in_file(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """``a, b, c``: every triangle of the graph in ``path`` once."""
    return triangles(file_graph(spark, path, on_malformed))


def triangle_count_in_file(spark: SparkSession, path: str, on_malformed: str = "error") -> DataFrame:
    """``n_triangles``: one row, 0 when the graph has none."""
    return triangles_in_file(spark, path, on_malformed).agg(F.count(F.lit(1)).alias("n_triangles"))


def triangles_in_merged_files(spark: SparkSession, paths: Sequence[str], on_malformed: str = "error") -> DataFrame:
    """``a, b, c``: the triangles of the union of ``paths``, including those spanning files."""
    return triangles(merged_file_graph(spark, paths, on_malformed))


def triangles_in_each_file(spark: SparkSession, paths: Sequence[str], on_malformed: str = "error") -> DataFrame:
    """``graph_id, a, b, c``: each argument's own triangles."""
    return triangles(per_file_graphs(spark, paths, on_malformed), ["graph_id"])


def triangle_counts_in_each_file(spark: SparkSession, paths: Sequence[str],
                                 on_malformed: str = "error") -> DataFrame:
    """``graph_id, n_triangles, n_all_graphs`` for every distinct argument, zeros included.

    ``n_all_graphs`` is the total over all the arguments' graphs.
    """
    tri = triangles_in_each_file(spark, paths, on_malformed)
    ids = spark.createDataFrame([(p,) for p in dict.fromkeys(paths)], "graph_id string")
    return with_total(count_per_graph(tri, ids, ["graph_id"]))


def with_total(counts: DataFrame) -> DataFrame:
    """Adds ``n_all_graphs``, the sum of ``n_triangles`` over all rows, to every row."""
    # A global aggregate has exactly one row, so broadcasting it is bounded.
    total = counts.agg(F.coalesce(F.sum("n_triangles"), F.lit(0)).cast("bigint").alias("n_all_graphs"))
    one = F.lit(1).alias("_one")
    return counts.select("*", one).join(F.broadcast(total.select("*", one)), "_one").drop("_one")
