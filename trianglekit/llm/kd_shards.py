"""Shards of near-equal bytes by a k-d tree over document metadata.

Every distinct text is a point with a weight, the bytes of all its copies.  A node
of the tree that should become ``n`` shards is cut along the metadata dimension in
which it is widest, at the weighted quantile that leaves whole shards on both sides
(the median for an even ``n``), until each leaf is one shard.  So a shard covers a
narrow range of language, source and length, which lets readers skip shards.

Quantiles are found from distributed histograms: each pass adds up the bytes in
``BINS`` equal ranges of the coordinate for every node at once, and the range that
holds the cut is divided again.  No node is gathered in one task, and what reaches
Spark's driver is a histogram per node, whatever the number of documents.

The low bits of every coordinate come from a hash of the text.  They cut through a
source or language that holds many documents, and they keep copies of one text
together.  A text whose copies outweigh the part ``TOGETHER`` of a shard would keep cuts
from their quantiles; its documents are divided by their ids first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trianglekit.sources.tables import read_table

BINS = 1024
HASH_BITS = 40
#: A cut may miss its quantile by this part of a shard's bytes.
TOLERANCE = 0.001
#: Copies of one text stay together up to this part of a shard's bytes.
TOGETHER = 0.02
ROWS_PER_SLOT_BUCKET = 100_000
DIMENSIONS = 3  # language, source, length


@dataclass
class Node:
    """A cell of the tree: its number and how many shards it becomes, from ``first`` on."""

    number: int
    first: int
    shards: int


def _coordinate(value: Column, text_hash: Column) -> Column:
    """A long with ``value`` (below 2^22) above the low bits of the text's hash."""
    return F.shiftleft(value.cast("long"), HASH_BITS) + text_hash.bitwiseAND((1 << HASH_BITS) - 1)


def _category(value: Column) -> Column:
    """A number below 2^22 for a category; null is a category of its own."""
    return F.pmod(F.crc32(F.coalesce(value.cast("string"), F.lit("")).cast("binary")), F.lit(1 << 22))


def _points(sized: DataFrame, n_shards: int) -> tuple[DataFrame, DataFrame, float]:
    """Documents with the key of their point, the points, and the bytes of a shard."""
    total = sized.agg(F.sum("size")).first()[0] or 0
    target = max(total / n_shards, 1.0)
    # At most n_shards / TOGETHER texts can be that heavy.
    heavy = sized.groupBy("text_hash").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > target * TOGETHER)
    heavy = heavy.select(F.col("text_hash").alias("heavy_hash"))
    keyed = sized.join(F.broadcast(heavy), F.col("text_hash") == F.col("heavy_hash"), "left").withColumn(
        "point", F.when(F.col("heavy_hash").isNull(), F.col("text_hash")).otherwise(F.xxhash64("text_hash", "doc_id"))
    ).drop("heavy_hash")
    points = keyed.groupBy("point").agg(
        F.sum("size").alias("bytes"), F.min("lang").alias("lang"), F.min("source").alias("source"),
        F.max("size").alias("size"),
    ).select(
        "point", "bytes", F.lit(0).alias("node"), F.array(
            _coordinate(_category(F.col("lang")), F.col("point")),
            _coordinate(_category(F.col("source")), F.col("point")),
            _coordinate(F.least(F.log2("size") * (1 << 16), F.lit((1 << 22) - 1)), F.col("point")),
        ).alias("at"),
    )
    return keyed, points.checkpoint(), target


def _widest(points: DataFrame, whole: list[int] | None) -> dict[int, dict]:
    """For each node its bytes, and its range in the dimension in which it is widest.

    Widths count against ``whole``, the widths of the root.
    """
    found = {}
    for r in points.groupBy("node").agg(
        F.sum("bytes").alias("bytes"),
        *[f(F.col("at")[d]).alias(f"{name}{d}") for d in range(DIMENSIONS) for name, f in (("lo", F.min), ("hi", F.max))],
    ).collect():
        width = [r[f"hi{d}"] - r[f"lo{d}"] for d in range(DIMENSIONS)]
        dim = max(range(DIMENSIONS), key=lambda d: width[d] / max((whole or width)[d], 1))
        found[r["node"]] = {
            "dim": dim, "lo": r[f"lo{dim}"], "hi": r[f"hi{dim}"] + 1, "bytes": int(r["bytes"]), "width": width,
        }
    return found


def _find_cuts(points: DataFrame, cuts: dict[int, dict], tolerance: float) -> None:
    """Narrows each node's range until ``lo`` is the coordinate below which ``want`` bytes lie."""
    for cut in cuts.values():
        cut |= {"below": 0, "found": cut["hi"] - cut["lo"] <= 1}
    while going := {n: c for n, c in cuts.items() if not c["found"]}:
        steps = {n: -(-(c["hi"] - c["lo"]) // BINS) for n, c in going.items()}
        ranges = points.sparkSession.createDataFrame(
            [(n, c["dim"], c["lo"], c["hi"], steps[n]) for n, c in going.items()],
            "node int, dim int, lo long, hi long, step long",
        )
        at = F.get("at", F.col("dim"))
        bins = points.join(F.broadcast(ranges), "node").where((at >= F.col("lo")) & (at < F.col("hi"))).groupBy(
            "node", F.expr("(at[dim] - lo) div step").alias("bin")
        ).agg(F.sum("bytes").alias("bytes"))
        by_node: dict[int, list] = {n: [] for n in going}
        for r in bins.collect():
            by_node[r["node"]].append((r["bin"], int(r["bytes"])))
        for n, c in going.items():
            below = c["below"]
            for place, weight in sorted(by_node[n]):
                if below + weight >= c["want"]:
                    break
                below += weight
            start = c["lo"] + place * steps[n]
            end = min(start + steps[n], c["hi"])
            c["found"] = weight <= tolerance or end - start == 1
            nearer_end = below + weight - c["want"] < c["want"] - below
            c |= {"lo": end if c["found"] and nearer_end else start, "hi": end, "below": below}


def assign_shards(docs: DataFrame, n_shards: int = 24) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot``: every document with its shard and its place there.

    ``docs`` has ``doc_id, text, lang, source``; other columns are not read.  A
    document's size is the UTF-8 bytes of its text, none for a null text, plus 8
    for its id.  Slots run from 0 without gaps in every shard.  Null metadata is a
    category of its own, repeated rows each get a slot, and an empty table gives
    no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = docs.select(
        "doc_id", "lang", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
    ).checkpoint()
    keyed, points, target = _points(sized, n_shards)

    # The table of open nodes has a row for each of at most n_shards nodes.
    nodes, leaves, count, whole = [Node(0, 0, n_shards)], [], 1, None
    while nodes:
        leaves += [(n.number, n.first) for n in nodes if n.shards == 1]
        wide = _widest(points.where(F.col("node").isin([n.number for n in nodes if n.shards > 1])), whole)
        nodes = [n for n in nodes if n.number in wide]
        if not nodes:
            break
        whole = whole or wide[0]["width"]
        cuts = {n.number: wide[n.number] | {"want": wide[n.number]["bytes"] * (n.shards // 2) / n.shards} for n in nodes}
        _find_cuts(points, cuts, target * TOLERANCE)
        moves, below = [], []
        for n in nodes:
            low = n.shards // 2
            below += [Node(count, n.first, low), Node(count + 1, n.first + low, n.shards - low)]
            moves.append((n.number, cuts[n.number]["dim"], cuts[n.number]["lo"], count))
            count += 2
        moved = docs.sparkSession.createDataFrame(moves, "node int, dim int, cut long, low int")
        side = F.col("low") + F.when(F.get("at", F.col("dim")) < F.col("cut"), 0).otherwise(1)
        points = points.join(F.broadcast(moved), "node", "left").select(
            "point", "bytes", "at", F.coalesce(side, F.col("node")).alias("node")
        )
        nodes = below

    named = docs.sparkSession.createDataFrame(leaves, "node int, shard int")
    sharded = points.join(F.broadcast(named), "node").select("point", "shard")
    return _with_slots(keyed.join(sharded, "point").select("doc_id", "size", "text_crc32", "text_hash", "shard"))


def _with_slots(placed: DataFrame) -> DataFrame:
    """Numbers the rows of each shard from 0, in buckets that are counted before they are sorted."""
    placed = placed.checkpoint()
    buckets = max(1, placed.count() // ROWS_PER_SLOT_BUCKET)
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(buckets)))
    before = placed.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("n")
    ).drop("n")
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_hash"))
    return placed.withColumn("within", within).join(before, ["shard", "bucket"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = assign_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
