"""Readers for the corpus tables.

The edge-list corpus is kept as tables: ``edge_lines`` (one row per line of an
edge-list file), ``edge_files`` (the file listing), ``run_args`` (arguments of
submitted triangle jobs) and ``edge_records`` (an edge feed with event times).
Each is one Parquet dataset named ``<name>.parquet`` in a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_LINES = "edge_lines"
EDGE_FILES = "edge_files"
RUN_ARGS = "run_args"
EDGE_RECORDS = "edge_records"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; columns are pruned and filters pushed by Spark."""
    return spark.read.parquet(table_path(data_dir, name))


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, path, line_no, value``: one row per line of an edge-list file."""
    return read_table(spark, data_dir, EDGE_LINES)


def edge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, collection, codec, modified_at``: the listed edge-list files."""
    return read_table(spark, data_dir, EDGE_FILES)


def run_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """``arg_id, run_id, mode, arg_pos, arg, submitted_at``: arguments of submitted jobs."""
    return read_table(spark, data_dir, RUN_ARGS)


def edge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """``record_id, graph_name, src, dst, event_time, ingest_time``: the edge feed."""
    return read_table(spark, data_dir, EDGE_RECORDS)
