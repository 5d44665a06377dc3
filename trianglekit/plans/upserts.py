"""Keeping a table of each file's clean edges current as files are (re)loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators import spread
from trianglekit.operators.edges import clean_edges
from trianglekit.operators.parse import parse_edges
from trianglekit.operators.spread import spread_join
from trianglekit.operators.triangles import materialize
from trianglekit.plans.common import CLEAN_GRAPHS_SQL, output_location, prepared_lines
from trianglekit.sources import tables
from trianglekit.sources.snapshots import SnapshotTable

EDGE_COLUMNS = ["path", "u", "v", "modified_at"]


def merge_file_edges(current: DataFrame | None, loaded: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge freshly loaded file edges into the table of file edges.

    Both inputs have ``path, u, v, modified_at``.  For every path the rows of its
    newest ``modified_at`` win, so a changed file replaces all its old edges and
    reloading an unchanged file changes nothing; paths missing from ``listing``
    are removed.  The result depends only on the newest load of each file, so
    loads in any order and any number of times give the same table.
    """
    rows = loaded.select(*EDGE_COLUMNS)
    if current is not None:
        rows = current.select(*EDGE_COLUMNS).unionByName(rows)
    newest = rows.groupBy("path").agg(F.max("modified_at").alias("_newest"), F.count(F.lit(1)).alias("_n"))
    listed = newest.join(listing.select("path"), "path", "left_semi")
    kept = spread_join(rows, listed, ["path"], F.col("_n") > spread.MANY).where(F.col("modified_at") == F.col("_newest"))
    return kept.select(*EDGE_COLUMNS).distinct()


def load_file_edges(spark: SparkSession, data_dir: str, paths: DataFrame) -> DataFrame:
    """``path, u, v, modified_at``: the clean edges of the listed files in ``paths``.

    A file without clean edges has one row with null ``u`` and ``v``, which replaces
    the edges of its earlier versions.
    """
    files = tables.edge_files(spark, data_dir).join(paths.select("path"), "path", "left_semi")
    lines = prepared_lines(spark, data_dir).join(files.select("path"), "path", "left_semi")
    edges = materialize(clean_edges(parse_edges(lines.select("path", "line_no", "value"), "drop"), ["path"]))
    sizes = edges.groupBy("path").agg(F.count(F.lit(1)).alias("_n"))
    files = files.select("path", "modified_at").join(sizes, "path", "left")
    found = spread_join(edges, files.where("_n is not null"), ["path"], F.col("_n") > spread.MANY)
    empty = files.where("_n is null").withColumns({end: F.lit(None).cast("string") for end in "uv"})
    return found.select(*EDGE_COLUMNS).unionByName(empty.select(*EDGE_COLUMNS))


def upsert_file_edges(spark: SparkSession, data_dir: str, table: SnapshotTable, paths: DataFrame,
                      version: int) -> DataFrame:
    """Load ``paths`` and commit the merged file-edge table as ``version``."""
    listing = tables.edge_files(spark, data_dir).select("path")
    merged = merge_file_edges(table.current(before=version), load_file_edges(spark, data_dir, paths), listing)
    return table.commit(merged, version)


def clean_edges_per_file_upsert(spark: SparkSession, data_dir: str, location: str | None = None,
                                n_loads: int = 3) -> DataFrame:
    """``path, u, v, modified_at``: the file-edge table after loading every listed file.

    Files are loaded in ``n_loads`` groups (by a hash of the path), newest group
    first, and the first group is loaded again at the end, the way files are
    re-read in practice; every load is one merge into the table.
    """
    table = SnapshotTable(spark, location or output_location(spark, "clean_edges_per_file_upsert"))
    listing = tables.edge_files(spark, data_dir).select(
        "path", F.pmod(F.xxhash64("path"), F.lit(n_loads)).alias("_load")
    )
    order = list(range(n_loads - 1, -1, -1)) + [n_loads - 1]
    snapshot = None
    for version, group in enumerate(order):
        snapshot = upsert_file_edges(spark, data_dir, table, listing.where(F.col("_load") == group), version)
    return snapshot.where(F.col("u").isNotNull()).select(*EDGE_COLUMNS)


# Reference SQL (DuckDB): every listed file's clean edges with its modification time.
CLEAN_EDGES_PER_FILE_UPSERT_SQL = CLEAN_GRAPHS_SQL + """
SELECT fe.path, fe.u, fe.v, f.modified_at FROM fe JOIN edge_files f USING (path)"""
