"""Near-duplicate documents: SimHash fingerprints linked through covering hash tables.

Two documents are near copies when their 64-bit fingerprints differ in at most
``radius`` bits.  Candidate pairs come from covering locality-sensitive hashing
(R. Pagh, *Locality-sensitive hashing without false negatives*, SODA 2016).
Bit ``i`` gets a vector ``f(i)`` of ``radius + 1`` bits; table ``v``, for every
non-zero ``v``, keeps the bits whose ``f(i)`` has an odd overlap with ``v``.  A
pair that differs in ``radius`` bits or fewer always has a ``v`` orthogonal to
all of them, so it agrees in that table: no pair within the radius is missed.

Exact copies share one fingerprint and are joined before any table is built, so
a text repeated a million times costs one entry per table.  Inside a bucket a
breadth-first search over the fingerprints returns only the links of a spanning
forest, never all pairs; components then come from the links of all tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.llm.texts import words_of
from trianglekit.operators.components import connected_components
from trianglekit.sources.tables import read_table

FINGERPRINT_BITS = 64
CHUNK = 1 << 15


def simhash(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """The fingerprint of one text; zero when it has no word.

    A bit is set when it is set in over half of the XXH64 hashes of the text's
    shingles, repeats included; a text shorter than a shingle is one shingle.
    """
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    hashed = xxhash.xxh64_intdigest
    firsts, lasts = starts[: len(words) - span].tolist(), ends[span:].tolist()
    counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for at in range(0, len(firsts), CHUNK):
        hashes = np.array(
            [hashed(joined[a:b], seed) for a, b in zip(firsts[at:at + CHUNK], lasts[at:at + CHUNK])], "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(firsts), bitorder="little").view("<u8")[0])


def fingerprint(text, shingle_words: int = 4):
    """Column: the SimHash of a text column as a long that holds its 64 bits."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.array([simhash(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(prints.view(np.int64))

    return of(text)


def covering_masks(radius: int) -> list[int]:
    """The bit masks of the ``2 ** (radius + 1) - 1`` covering tables, as signed longs."""
    tables = (1 << (radius + 1)) - 1
    masks = []
    for v in range(1, tables + 1):
        mask = sum(1 << i for i in range(FINGERPRINT_BITS) if ((1 + i % tables) & v).bit_count() % 2)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return masks


def spanning_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what is reachable in steps of at most ``radius`` bits, one per print joined.

    Each print is compared once with those not yet reached, so a group of near
    copies is used up after a few comparisons.
    """
    left, links = np.unique(prints), []
    while left.size:
        reached, left = [left[0]], left[1:]
        while reached and left.size:
            at = reached.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= radius
            if near.any():
                found = left[near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                left = left[~near]
    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``x, y``: links between distinct fingerprints that join every pair within ``radius`` bits.

    ``prints`` has one column ``fingerprint`` of distinct longs.
    """
    entries = prints.select(
        "fingerprint",
        F.explode(F.array(*[
            F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("k"))
            for t, m in enumerate(covering_masks(radius))
        ])).alias("slot"),
    )
    buckets = entries.groupBy("slot").agg(F.collect_list("fingerprint").alias("members"))

    @F.arrow_udf("array<struct<x:long,y:long>>")
    def linked(members: pa.Array) -> pa.Array:
        found = [spanning_links(m.values.to_numpy(zero_copy_only=False), radius) for m in members]
        return pa.array(
            [[{"x": a, "y": b} for a, b in links] for links in found],
            pa.list_(pa.struct([("x", pa.int64()), ("y", pa.int64())])),
        )

    crowded = buckets.where(F.size("members") > 1)
    return crowded.select(F.explode(linked("members")).alias("link")).select("link.*").distinct()


def near_duplicate_components(
    docs: DataFrame, radius: int = 4, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, fingerprint, component_id``: every document with the smallest id it is linked to.

    A null text counts as a text without words; those have fingerprint zero and
    link like any other.  Repeated rows stay repeated.  A null id keeps its row
    and never names a component that has another id.  Other columns are not read.
    """
    marked = docs.select(
        F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")
    ).checkpoint()
    owners = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reached = connected_components(near_links(owners.select("fingerprint"), radius))
    placed = owners.join(reached, owners["fingerprint"] == reached["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, radius: int = 4, shingle_words: int = 4) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the document with the smallest id.

    ``docs`` has ``doc_id, text`` and any other columns.  One id may stand for
    several texts, which are then told apart; a document without an id comes first.
    Of repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    linked = near_duplicate_components(docs.select(key.alias("doc_id"), "text"), radius, shingle_words)
    kept = linked.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the component of its near copies."""
    found = near_duplicate_components(read_table(spark, data_dir, "documents"), radius=4, shingle_words=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
