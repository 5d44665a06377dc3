"""Streaming jobs over the edge feed, and over the removals of its edges.

Both are read with ``readStream``, files in arrival order, as one stream with one checkpoint.
Only event times decide what a graph looks like: late rows count in full, a removal may arrive
before the record that it cancels, and repeated rows change nothing.  No row is dropped for
being late, so there is no watermark.

The state is one row per edge: when it was first and last added, and when last removed.
These are smallest and largest event times, so a batch only appends its own.  Results follow
from what the batch changes: the edges whose state it moves, and through
:func:`~trianglekit.operators.changes.changed_triangles` the triangles on those edges.  They are
kept as sums of additions and removals (:class:`~trianglekit.sources.changelog.ChangeLog`).  So a batch
joins and writes as much as it changes, not as much as the graphs hold.  A restart takes up the stream
after its last finished batch and writes an unfinished one again in its old place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators.changes import changed_triangles
from trianglekit.operators.edges import drop_null_endpoints, drop_self_loops
from trianglekit.operators.triangles import materialize
from trianglekit.plans.feed import utc_day, utc_hour
from trianglekit.sources.changelog import ChangeLog

FEED_SCHEMA = (
    "record_id bigint, graph_name string, src string, dst string, "
    "event_time timestamp, ingest_time timestamp"
)
REMOVALS_SCHEMA = FEED_SCHEMA.replace("record_id", "removal_id")
EDGE_KEY = ["graph_name", "u", "v"]
TRIANGLE_KEY = ["graph_name", "a", "b", "c"]
#: The outputs that add up changes, with the columns that name their rows.
TALLIES = {
    "counts": ["graph_name"],
    "hourly": ["graph_name", "window_start"],
    "daily_new": ["graph_name", "day"],
    "present": TRIANGLE_KEY,
}
OUTPUTS = ("edges", *TALLIES)


def _read(spark: SparkSession, schema: str, source: str, max_files_per_trigger: int | None, removed: bool) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source).select("graph_name", "src", "dst", "event_time", F.lit(removed).alias("removed"))


def read_feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The edge feed at ``source`` (a folder or a file pattern) as a streaming DataFrame."""
    return _read(spark, FEED_SCHEMA, source, max_files_per_trigger, False)


def read_removals_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The removals at ``source`` as a stream that can be joined to the feed's with ``unionByName``."""
    return _read(spark, REMOVALS_SCHEMA, source, max_files_per_trigger, True)


def merge_states(rows: DataFrame) -> DataFrame:
    """``graph_name, u, v, first_seen, last_seen, removed_at``: one row per edge."""
    return rows.groupBy(*EDGE_KEY).agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("removed_at").alias("removed_at"))


def batch_states(batch: DataFrame) -> DataFrame:
    """The states of the edges that one batch names, in either direction."""
    kept = drop_self_loops(drop_null_endpoints(batch))
    added = F.when(~F.col("removed"), F.col("event_time"))
    return merge_states(kept.select(
        "graph_name", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"), added.alias("first_seen"),
        added.alias("last_seen"), F.when(F.col("removed"), F.col("event_time")).alias("removed_at")))


def _observed(first_seen: Column, last_seen: Column, removed_at: Column) -> Column:
    """The value of an edge for jobs that only watch additions: when it was first seen."""
    return first_seen


def _present(first_seen: Column, last_seen: Column, removed_at: Column) -> Column:
    """1 if an edge was added later than it was last removed, else null."""
    return F.when(last_seen.isNotNull() & (removed_at.isNull() | (last_seen > removed_at)), F.lit(1))


def edge_values(old: DataFrame | None, fresh: DataFrame, value: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """``graph_name, u, v, before, after``: what ``value`` makes of each edge without and with the fresh states."""
    rows = fresh.withColumn("old", F.lit(False))
    if old is not None:
        rows = rows.unionByName(old.withColumn("old", F.lit(True)))
    parts = {"first_seen": F.min, "last_seen": F.max, "removed_at": F.max}
    merged = rows.groupBy(*EDGE_KEY).agg(
        *[of(F.when(F.col("old"), F.col(c))).alias(f"old_{c}") for c, of in parts.items()], *[of(c).alias(c) for c, of in parts.items()])
    return merged.select(*EDGE_KEY, value(*[F.col(f"old_{c}") for c in parts]).alias("before"), value(*map(F.col, parts)).alias("after"))


def _moves(changes: DataFrame, *keys: Column) -> DataFrame:
    """Plus one for the new and minus one for the old value of each change; ``keys`` may use it as ``at``."""
    sides = F.array(F.struct(F.col("after").alias("at"), F.lit(1).alias("n")), F.struct(F.col("before").alias("at"), F.lit(-1).alias("n")))
    return changes.select("*", F.inline(sides)).where("at is not null").select(*keys, "n")


class FeedStreamJob:
    """Maintains the feed's edges and chosen results under ``location``."""

    def __init__(self, spark: SparkSession, location: str, outputs: Iterable[str] = OUTPUTS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.outputs = set(outputs) | {"edges"}
        unknown = self.outputs - set(OUTPUTS)
        if unknown:
            raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {OUTPUTS}")
        self.edges = ChangeLog(spark, f"{self.location}/edges", merge_states)
        self.tallies = {name: ChangeLog(spark, f"{self.location}/{name}", self._adding_up(keys))
                        for name, keys in TALLIES.items() if name in self.outputs}

    @staticmethod
    def _adding_up(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
        return lambda rows: rows.groupBy(*keys).agg(F.sum("n").alias("n"))

    def _changes(self, old: DataFrame | None, fresh: DataFrame, value: Callable[..., Column], triangles: bool
                 ) -> tuple[DataFrame, DataFrame | None]:
        """The edges whose value a batch changes, and the triangles that this changes."""
        same = None if old is None else old.join(fresh, EDGE_KEY, "left_semi")
        changed = materialize(edge_values(same, fresh, value).where(~F.col("before").eqNullSafe(F.col("after"))))
        if not triangles:
            return changed, None
        around = old
        if old is not None:
            ends = changed.select("graph_name", F.explode(F.array("u", "v")).alias("end")).distinct()
            around = old.join(ends.withColumnRenamed("end", "u"), ["graph_name", "u"], "left_semi").unionByName(
                old.join(ends.withColumnRenamed("end", "v"), ["graph_name", "v"], "left_semi"))
        return changed, materialize(changed_triangles(changed, edge_values(around, fresh, value), ["graph_name"]))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Appends what one micro-batch changes to the edges and to each result."""
        fresh, old = materialize(batch_states(batch)), self.edges.rows(before=batch_id)
        graph = F.col("graph_name")
        found = {}
        if self.outputs & {"counts", "hourly", "daily_new"}:
            edges, triangles = self._changes(old, fresh, _observed, bool(self.outputs & {"counts", "hourly"}))
            if triangles is not None:
                seen = batch.select("graph_name", F.lit(0).alias("n")).distinct()  # graphs without a triangle count too
                found["counts"] = _moves(triangles, graph).unionByName(seen)
                found["hourly"] = _moves(triangles, graph, utc_hour("at").alias("window_start"))
            found["daily_new"] = _moves(edges, graph, utc_day("at").alias("day"))
        if "present" in self.outputs:
            found["present"] = _moves(self._changes(old, fresh, _present, True)[1], *map(F.col, TRIANGLE_KEY))
        for name, log in self.tallies.items():
            log.append(log.merge(found[name]), batch_id)
        self.edges.append(fresh, batch_id)

    def run(self, stream: DataFrame, checkpoint: str, available_now: bool = True):
        """Start the stream; with ``available_now`` process what has arrived and stop."""
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        query = writer.start()
        if available_now:
            query.awaitTermination()
        return query

    def result(self, name: str) -> DataFrame:
        """One of the job's results as of its last batch.

        ``edges``: ``graph_name, u, v, first_seen``; ``counts``: ``graph_name, n_triangles``, zeros
        included; ``hourly``: ``graph_name, window_start, n_closed``; ``daily_new``:
        ``graph_name, day, n_new_edges``; ``present``: ``graph_name, a, b, c``.
        """
        if name == "edges":
            return self.edges.current().where("first_seen is not null").select(*EDGE_KEY, "first_seen")
        rows, keys = self.tallies[name].current(), TALLIES[name]
        if name == "counts":
            return rows.select("graph_name", F.col("n").alias("n_triangles"))
        rows = rows.where("n > 0")
        return rows.select(*keys) if name == "present" else rows.withColumnRenamed(
            "n", "n_closed" if name == "hourly" else "n_new_edges")
