"""Keys with very many rows, such as hubs and large files, don't fill one task."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trianglekit.operators import spread
from trianglekit.operators.triangles import number_graphs, orient_by_degree
from trianglekit.plans.upserts import load_file_edges

from helpers import lines_frame


@pytest.fixture
def few_are_many(spark, monkeypatch):
    """Lowers the bound above which a key is spread, and keeps small shuffles in all their partitions."""
    monkeypatch.setattr(spread, "MANY", 50)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def _most_in_a_task(rows):
    return max(r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect())


def test_edges_of_a_hub_are_spread_over_tasks(spark, few_are_many):
    star = spark.createDataFrame([(f"{i}", "hub") for i in range(2000)] + [("a", "b")], "u string, v string")
    pointed = orient_by_degree(star).localCheckpoint()
    assert _most_in_a_task(pointed) < 1000
    assert {(r.dst, r.dst_degree) for r in pointed.collect()} == {("hub", 2000), ("b", 1)}
    vertices, numbered = number_graphs(star)
    assert vertices.count() == 2003 and numbered.count() == 2001


def test_edges_of_a_large_file_are_spread_over_tasks(spark, few_are_many, scratch):
    lines_frame(spark, {"large": [f"{i},x" for i in range(2000)], "small": ["a,b"], "none": [""]}).write.parquet(
        f"{scratch}/edge_lines.parquet")
    at = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame([(p, at) for p in ("large", "small", "none")], "path string, modified_at timestamp")
    files.write.parquet(f"{scratch}/edge_files.parquet")
    loaded = load_file_edges(spark, scratch, files).localCheckpoint()
    assert _most_in_a_task(loaded) < 1000
    assert {(r.path, r["count"]) for r in loaded.groupBy("path").count().collect()} == {("large", 2000), ("small", 1), ("none", 1)}
    assert loaded.where("u is null").select("path").collect() == [("none",)]
