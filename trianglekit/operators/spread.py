"""Looking up a value for every row where some keys have very many rows.

A shuffle sends all rows of a key to one task: all edges of a hub, or all lines of a large file.
There can only be few such keys, so their values are sent to all tasks and their rows are spread
evenly; the other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key with more rows than this is looked up apart.
MANY = 100_000


def spread_join(rows: DataFrame, table: DataFrame, on: Sequence[str], many: Column) -> DataFrame:
    """The inner join of ``rows`` with ``table``, which has few rows for each key.

    ``many`` tells which rows of ``table`` belong to more than about ``MANY`` of ``rows``.
    """
    on = list(on)
    values = [c for c in table.columns if c not in on]
    packed = table.select(*on, F.struct(F.lit(True).alias("found"), *values).alias("_joined"), many.alias("_many"))
    few_keys = packed.where("_many").select(*on, F.col("_joined").alias("_apart"))
    # The slot follows from the key, because a constant would be optimized out of the join's keys.
    others = packed.where("not _many").select(*on, F.xxhash64(*on).alias("_slot"), "_joined")
    slot = F.when(F.col("_apart").isNull(), F.xxhash64(*on)).otherwise(F.xxhash64(*rows.columns))
    found = rows.join(F.broadcast(few_keys), on, "left").withColumn("_slot", slot).join(others, [*on, "_slot"], "left")
    return found.withColumn("_joined", F.coalesce("_apart", "_joined")).where("_joined is not null").select(
        *rows.columns, *[F.col("_joined")[c].alias(c) for c in values])
