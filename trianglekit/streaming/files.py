"""Streaming triangles of edge-list files as they land in a folder.

A file's lines land as text under ``<landing>/file=<path>/version=<v>/``, in as
many parts as its writer likes; ``v`` grows with every change of the file.  When
all parts are there, a row ``path, version`` is added to the listing.  The
listing is what streams: it says that a version is complete, and it also names
files that have no line.  The stream's checkpoint remembers which listing files
are done, so a restart skips them.

Each micro-batch takes the newest version of every path it lists, unless the
table has that version or a newer one, and replaces the path's rows in a
snapshot table.  Versions of that table are batch ids, so a replayed batch
replaces its own result instead of adding rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators.edges import clean_edges
from trianglekit.operators.parse import parse_edges
from trianglekit.operators.triangles import triangles
from trianglekit.sources.snapshots import SnapshotTable

LISTING_SCHEMA = "path string, version long"
LANDING_SCHEMA = "value string, file string, version long"


def read_listing_stream(spark: SparkSession, listing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``path, version`` of landed files, in the order in which they were listed."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(listing)


class FileTrianglesJob:
    """Keeps the triangles of every listed file in a snapshot table.

    The table has ``path, version, a, b, c``; one row without a triangle stands for
    each path, so that files without triangles keep their version too.
    """

    def __init__(self, spark: SparkSession, location: str, landing: str):
        self.spark = spark
        self.landing = landing
        self.table = SnapshotTable(spark, f"{location.rstrip('/')}/triangles")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        listed = batch.groupBy("path").agg(F.max("version").alias("version"))
        old = self.table.current(before=batch_id)
        if old is not None:
            known = old.where(F.col("a").isNull()).select("path", F.col("version").alias("_known"))
            listed = listed.join(known, "path", "left").where(
                F.col("_known").isNull() | (F.col("version") > F.col("_known"))).drop("_known")
        landed = self.spark.read.schema(LANDING_SCHEMA).text(self.landing).withColumnRenamed("file", "path")
        lines = landed.join(listed, ["path", "version"], "left_semi")
        edges = clean_edges(parse_edges(lines.select("path", "value"), "drop"), ["path"])
        fresh = listed.join(triangles(edges, ["path"]), "path").unionByName(listed, allowMissingColumns=True)
        rows = fresh if old is None else old.join(listed, "path", "left_anti").unionByName(fresh)
        self.table.commit(rows, batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def result(self) -> DataFrame:
        """``path, a, b, c``: the triangles of the newest version of every file."""
        current = self.table.current()
        if current is None:
            raise RuntimeError("no file has been processed yet")
        return current.where(F.col("a").isNotNull()).select("path", "a", "b", "c")
