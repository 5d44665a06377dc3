"""Places of rows in an order that spans many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_global_rank(rows: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Adds ``name``, the place of each row in ``order`` from 1, without bringing all rows into one task.

    Rows are cut into ranges, each range is numbered by itself, and starts where those before it end.
    """
    ranged = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    placed = ranged.withColumn("_within", within).join(F.broadcast(starts), "_range")
    return placed.select(*rows.columns, (F.col("_before") + F.col("_within")).alias(name))
