"""Versioned Parquet tables with an atomic commit log.

A snapshot table lives in one folder: every version is a full Parquet snapshot
in ``v=<version>/``, and ``_commits/`` is an append-only log of committed
version numbers.  A version is visible only after its commit row is written,
so a job stopped halfway leaves nothing visible, and writing a version again
(a replayed micro-batch) overwrites it instead of adding rows.  Readers take
the highest committed version; nothing is listed through the file system.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class SnapshotTable:
    """A table of full snapshots, committed one version at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.location}/_commits")
        except AnalysisException:
            return None

    def latest_version(self, before: int | None = None) -> int | None:
        """The highest committed version, optionally below ``before``."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("version") < before)
        return commits.agg(F.max("version")).first()[0]

    def read(self, version: int) -> DataFrame:
        """The snapshot of one committed version, as its latest attempt wrote it."""
        attempts = self._commits().where(F.col("version") == version)
        folder = attempts.agg(F.max(F.struct("committed_at", "folder"))["folder"]).first()[0]
        return self.spark.read.parquet(f"{self.location}/{folder}")

    def current(self, before: int | None = None) -> DataFrame | None:
        """The latest committed snapshot (below ``before`` if given), or None."""
        version = self.latest_version(before)
        return None if version is None else self.read(version)

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` to a folder of its own and then record it as ``version``; returns the snapshot.

        A version that is written again after a stop never touches files that readers may have open.
        """
        folder = f"attempt-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.location}/{folder}")
        marker = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"),
            F.current_timestamp().alias("committed_at"),
        )
        marker.write.mode("append").parquet(f"{self.location}/_commits")
        return self.read(version)
