"""Jobs that are stopped, run again, or meet changed input."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trianglekit.plans.common import write_table
from trianglekit.plans.upserts import upsert_file_edges
from trianglekit.sources.snapshots import SnapshotTable
from trianglekit.streaming.feed import (
    FEED_SCHEMA,
    REMOVALS_SCHEMA,
    FeedStreamJob,
    read_feed_stream,
    read_removals_stream,
)
from trianglekit.streaming.files import FileTrianglesJob, read_listing_stream

from helpers import brute_triangles

TRIANGLE = ["a,b", "b,c", "c,a"]


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def save_files(spark, folder, files):
    """``files``: for each path its lines and the second in which it changed."""
    save(spark, folder, "edge_lines", [(i * 100 + n, p, n, v) for i, (p, (lines, _)) in enumerate(files.items())
                                       for n, v in enumerate(lines)], "line_id long, path string, line_no long, value string")
    listing = [(p, "c", "none", second) for p, (_, second) in files.items()]
    rows = spark.createDataFrame(listing, "path string, collection string, codec string, s long")
    rows.withColumn("modified_at", F.timestamp_seconds("s")).drop("s").write.mode("overwrite").parquet(f"{folder}/edge_files.parquet")


def save_runs(spark, folder, runs):
    rows = [(r * 10 + i, r, "per_graph", i + 1, a) for r, args in runs.items() for i, a in enumerate(args)]
    save(spark, folder, "run_args", rows, "arg_id long, run_id long, mode string, arg_pos int, arg string")


def test_partitioned_tables_keep_names_as_they_are(spark, scratch):
    rows = [("1", "x"), ("01", "y"), ("", "z"), (None, "n")]
    back = write_table(spark.createDataFrame(rows, "graph string, v string"), f"{scratch}/t", ["graph"])
    assert {tuple(r) for r in back.collect()} == set(rows)
    none = write_table(spark.createDataFrame([], "graph string, v string"), f"{scratch}/none", ["graph"])
    assert none.count() == 0 and none.columns == ["graph", "v"]


def test_a_changed_file_replaces_its_edges_even_when_it_is_empty(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/edges")

    def load(files, version):
        save_files(spark, scratch, files)
        paths = spark.createDataFrame([(p,) for p in files], "path string")
        kept = upsert_file_edges(spark, scratch, table, paths, version).where("u is not null")
        return sorted((r.path, r.u, r.v) for r in kept.collect())

    assert len(load({"f": (TRIANGLE, 1), "g": (["a,b"], 1)}, 0)) == 4
    assert load({"f": (["x,y"], 2), "g": (["a,b"], 1)}, 1) == [("f", "x", "y"), ("g", "a", "b")]
    assert load({"f": ([], 3), "g": (["a,b"], 1)}, 2) == [("g", "a", "b")]
    assert load({"f": (["x,y"], 2), "g": (["a,b"], 1)}, 3) == [("g", "a", "b")]  # an older copy read late
    assert load({"f": (["p,q"], 4)}, 4) == [("f", "p", "q")]  # g is no longer listed


def test_file_stream_takes_parts_changes_and_emptied_files_over_restarts(spark, scratch):
    def land(version, files):
        for path, parts in files.items():
            for part in parts:
                lines = spark.createDataFrame([(path, version, v) for v in part], "file string, version long, value string")
                lines.write.mode("append").partitionBy("file", "version").text(f"{scratch}/landing")
        listed = spark.createDataFrame([(path, version) for path in files], "path string, version long")
        listed.write.mode("append").parquet(f"{scratch}/listing")

    def triangles_after_run():
        job = FileTrianglesJob(spark, f"{scratch}/tables", f"{scratch}/landing")
        job.run(read_listing_stream(spark, f"{scratch}/listing"), f"{scratch}/checkpoint")
        return sorted(tuple(r) for r in job.result().collect())

    land(1, {"01": [["a,b", "b,c"], ["c,a"]], "1": [TRIANGLE], "kept": [TRIANGLE], "none": []})
    first = [(path, "a", "b", "c") for path in ("01", "1", "kept")]
    assert triangles_after_run() == first
    assert triangles_after_run() == first
    land(3, {"01": [["a,b", "b,d"], ["a,d"]], "1": []})
    changed = [("01", "a", "b", "d"), ("kept", "a", "b", "c")]
    assert triangles_after_run() == changed
    land(2, {"1": [TRIANGLE]})
    assert triangles_after_run() == changed


def test_feed_stream_restarts_with_late_and_repeated_records(spark, scratch):
    def land(rows):
        seconds = spark.createDataFrame(rows, "record_id long, graph_name string, src string, dst string, e long, i long")
        seconds.select("record_id", "graph_name", "src", "dst", F.timestamp_seconds("e").alias("event_time"),
                       F.timestamp_seconds("i").alias("ingest_time")).to(spark.createDataFrame([], FEED_SCHEMA).schema
                                                                        ).write.mode("append").parquet(f"{scratch}/feed")

    def run():
        job = FeedStreamJob(spark, f"{scratch}/tables")
        job.run(read_feed_stream(spark, f"{scratch}/feed"), f"{scratch}/checkpoint")
        edges = {(r.u, r.v): r.s for r in job.result("edges").select("u", "v", F.unix_seconds("first_seen").alias("s")).collect()}
        return edges, {r.graph_name: r.n_triangles for r in job.result("counts").collect()}

    land([(1, "g", "a", "b", 50, 50), (2, "g", "c", "b", 60, 60), (3, "loop", "x", "x", 60, 60)])
    assert run() == ({("a", "b"): 50, ("b", "c"): 60}, {"g": 0, "loop": 0})
    land([(1, "g", "a", "b", 50, 50), (4, "g", "b", "a", 10, 70), (5, "g", "a", "c", 70, 70), (6, "g", None, "c", 1, 71)])
    for _ in range(2):
        assert run() == ({("a", "b"): 10, ("b", "c"): 60, ("a", "c"): 70}, {"g": 1, "loop": 0})


def test_streams_match_a_recount_after_every_batch_and_a_repeated_one(spark, scratch):
    """Random additions and removals, most of them late, against brute force over all rows so far."""
    rng = random.Random(5)
    rows, jobs = [], [FeedStreamJob(spark, f"{scratch}/tables") for _ in range(2)]
    jobs[0].edges.every = jobs[1].edges.every = 3
    for batch_id in range(5):
        fresh = [("gh"[rng.random() < 0.3], *(rng.choice("abcdefg") for _ in "uv"), rng.randrange(40) * 1800, rng.random() < 0.3)
                 for _ in range(25)] + [("only loops", "x", "x", 1, False), ("g", None, "a", 1, False)] + rows[:3]
        rows += fresh
        frame = spark.createDataFrame(fresh, "graph_name string, src string, dst string, s long, removed boolean").select(
            "graph_name", "src", "dst", F.timestamp_seconds("s").alias("event_time"), "removed")
        for job in jobs[:1 + (batch_id in (2, 4))]:  # a restarted job does some batches again
            job.process_batch(frame, batch_id)
        first, last, gone = {}, {}, {}
        for graph, u, v, s, removed in rows:
            if u is not None and u != v:
                key = graph, min(u, v), max(u, v)
                if removed:
                    gone[key] = max(s, gone.get(key, s))
                else:
                    first[key], last[key] = min(s, first.get(key, s)), max(s, last.get(key, s))
        now = {k for k, s in last.items() if s > gone.get(k, -1)}
        triangles = lambda edges: {(g, *t) for g in "gh" for t in brute_triangles({(u, v) for graph, u, v in edges if graph == g})}
        assert {tuple(r) for r in jobs[1].result("present").collect()} == triangles(now)
        closed = Counter((g, max(first[g, *e] for e in ((a, b), (a, c), (b, c))) // 3600) for g, a, b, c in triangles(first))
        hours = jobs[1].result("hourly").select("graph_name", (F.unix_seconds("window_start") / 3600).cast("int"), "n_closed")
        assert {(g, h): n for g, h, n in hours.collect()} == closed
        counts = Counter(g for g, *_ in triangles(first))
        assert {r.graph_name: r.n_triangles for r in jobs[1].result("counts").collect()} == {g: counts[g] for g, *_ in rows}
        days = jobs[1].result("daily_new").agg(F.sum("n_new_edges")).first()[0]
        assert days == len(first) == jobs[1].result("edges").count()


def test_two_streams_restart_with_late_removals(spark, scratch):
    def land(folder, schema, rows):
        frame = spark.createDataFrame([(i, "g", u, v, e) for i, (u, v, e) in enumerate(rows)], "id long, graph_name string, src string, dst string, e long")
        frame.select(F.col("id").alias(schema.split()[0]), "graph_name", "src", "dst", F.timestamp_seconds("e").alias("event_time"),
                     F.timestamp_seconds("e").alias("ingest_time")).write.mode("append").parquet(f"{scratch}/{folder}")

    def run():
        job = FeedStreamJob(spark, f"{scratch}/tables", ["present"])
        stream = read_feed_stream(spark, f"{scratch}/added").unionByName(read_removals_stream(spark, f"{scratch}/removed"))
        job.run(stream, f"{scratch}/checkpoint")
        return sorted(r.c for r in job.result("present").collect())

    land("added", FEED_SCHEMA, [("a", "b", 10), ("b", "c", 10), ("c", "a", 10), ("a", "d", 10), ("d", "b", 10)])
    land("removed", REMOVALS_SCHEMA, [("d", "a", 20)])
    assert run() == ["c"]
    land("added", FEED_SCHEMA, [("a", "d", 20)])  # at the same time the removal wins
    assert run() == ["c"]
    land("added", FEED_SCHEMA, [("a", "d", 21), ("a", "b", 5)])
    land("removed", REMOVALS_SCHEMA, [("c", "b", 11), ("x", "y", 1), (None, "y", 1)])
    assert run() == run() == ["d"]
