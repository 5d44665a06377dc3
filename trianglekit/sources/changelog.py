"""Tables kept as appended changes, which a stream can write batch by batch.

Each version adds a folder of rows, and the table is all of them merged.  Every ``every``
versions the merged rows are written once more, and readers start from there.  A
version counts only once its row stands in the log ``_commits``, and its latest attempt
counts alone, so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class ChangeLog:
    """Rows appended under version numbers; ``merge`` makes the table of them."""

    def __init__(self, spark: SparkSession, location: str, merge: Callable[[DataFrame], DataFrame], every: int = 16):
        self.spark, self.location, self.merge, self.every = spark, location.rstrip("/"), merge, every

    def _folders(self, before: int | None) -> list[str]:
        try:
            commits = self.spark.read.parquet(f"{self.location}/_commits")
        except AnalysisException:
            return []
        if before is not None:
            commits = commits.where(F.col("version") < before)
        merged = commits.where("merged").agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0]
        used = commits.where((F.col("version") > merged) | ((F.col("version") == merged) & F.col("merged")))
        latest = used.groupBy("version").agg(F.max_by("folder", "committed_at").alias("folder"))
        return [f"{self.location}/{row.folder}" for row in latest.collect()]

    def rows(self, before: int | None = None) -> DataFrame | None:
        """The changes of all versions, or of those below ``before``, not merged; None if there are none."""
        folders = self._folders(before)
        return self.spark.read.parquet(*folders) if folders else None

    def current(self) -> DataFrame:
        """The merged table."""
        rows = self.rows()
        if rows is None:
            raise RuntimeError(f"no version has been committed at {self.location}")
        return self.merge(rows)

    def _commit(self, rows: DataFrame, version: int, merged: bool) -> None:
        folder = f"rows-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.location}/{folder}")
        entry = self.spark.range(1).select(
            F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder"), F.lit(merged).alias("merged"),
            F.current_timestamp().alias("committed_at"))
        entry.write.mode("append").parquet(f"{self.location}/_commits")

    def append(self, rows: DataFrame, version: int) -> None:
        """Commits ``rows`` as the changes of one version."""
        self._commit(rows, version, merged=False)
        if version % self.every == self.every - 1:
            self._commit(self.merge(self.rows(before=version + 1)), version, merged=True)
