"""Documents drawn so that they resemble a target collection of texts.

Each text becomes a bag of hashed n-grams: runs of one to three words, each counted in the
bucket that the CRC-32 of its bytes names.  A bucket gains as much as it is more frequent in
the target than in the documents, and a document weighs as much as its n-grams gain together
(importance resampling; Xie et al., *Data Selection for Language Models via Importance
Resampling*, NeurIPS 2023).  Adding Gumbel noise to the weights and taking the largest draws
documents without replacement, in proportion to their importance.

N-grams are never written out.  The words of a batch are dictionary-encoded, neighbouring
indices form pairs, and pairs with the next word form triples.  The CRC of a distinct pair
follows from those of its two parts, so each word is hashed once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.llm.texts import slices_by_size
from trianglekit.operators.ranking import with_global_rank
from trianglekit.sources.storage import scratch_location
from trianglekit.sources.tables import read_table

BUCKETS = 10_000
#: Runs of ASCII characters that are neither letters nor digits, after lower-casing.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The reflected CRC-32 polynomial, as zlib uses it.
POLYNOMIAL = 0xEDB88320


def _after(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """The registers ``crcs`` after the zero bytes that ``tables`` stand for."""
    return (tables[0][crcs & 255] ^ tables[1][crcs >> 8 & 255] ^ tables[2][crcs >> 16 & 255] ^ tables[3][crcs >> 24])


def _zero_byte_tables(powers: int = 32) -> list[np.ndarray]:
    """Tables that advance a CRC by 1, 2, 4, ... zero bytes, one row for each byte of the register."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, one >> 1 ^ np.uint32(POLYNOMIAL), one >> 1)
    places = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    tables = [one[places & 255] ^ places >> 8]
    while len(tables) < powers:
        tables.append(_after(tables[-1], tables[-1]))
    return tables


ZERO_BYTES = _zero_byte_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of strings from those of their two parts; ``sizes`` are the bytes of the second parts."""
    for k in range(int(sizes.max(initial=0)).bit_length()):
        at = np.flatnonzero(sizes >> k & 1)
        first[at] = _after(ZERO_BYTES[k], first[at])
    return first ^ second


def _joined_to_next(crcs: np.ndarray, left: np.ndarray, words: np.ndarray, spaced: np.ndarray, sizes: np.ndarray
                    ) -> tuple[np.ndarray, np.ndarray]:
    """N-grams one word longer: the index of each among the distinct ones, and the CRCs of these."""
    pairs = pc.dictionary_encode(pa.array(left.astype(np.int64) * len(spaced) + words))
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(spaced), 1))
    return pairs.indices.to_numpy(), joined_crc(crcs[first], spaced[second], sizes[second])


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
    """The number of words of each text, and the buckets of its runs of one, two and three words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), SEPARATORS)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    owner = owner[real.to_numpy(zero_copy_only=False)]
    coded = pc.dictionary_encode(words.filter(real))
    own = [word.encode() for word in coded.dictionary.to_pylist()]
    crcs = np.fromiter(map(zlib.crc32, own), np.uint32, len(own))
    spaced = np.fromiter((zlib.crc32(b" " + word) for word in own), np.uint32, len(own))
    sizes = np.fromiter(map(len, own), np.int64, len(own)) + 1

    n_words = np.bincount(owner, minlength=len(texts))
    per_text = n_words + np.maximum(n_words - 1, 0) + np.maximum(n_words - 2, 0)
    ends = np.cumsum(per_text)
    found = np.empty(int(per_text.sum()), np.int16)
    words = coded.indices.to_numpy()
    grams, starts = words, np.arange(len(words))
    free = ends - per_text
    for length in (1, 2, 3):
        if length > 1:
            last = starts + length - 1
            inside = (last < len(owner)) & (owner[np.minimum(last, len(owner) - 1)] == owner[starts])
            grams, starts = grams[inside], starts[inside]
            grams, crcs = _joined_to_next(crcs, grams, words[starts + length - 1], spaced, sizes)
        counts = np.maximum(n_words - length + 1, 0)
        place = np.arange(len(grams)) + np.repeat(free - np.cumsum(counts) + counts, counts)
        found[place] = (crcs % BUCKETS).astype(np.int16)[grams]
        free = free + counts
    return n_words, pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found))


def with_buckets(texts: DataFrame) -> DataFrame:
    """Replaces ``text``, the last of two columns, by ``n_words, buckets``; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, size in slices_by_size(batch.column(1)):
                part = batch.slice(at, size)
                n_words, buckets = ngram_buckets(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(n_words), buckets],
                                                 names=["doc_id", "n_words", "buckets"])

    kind = texts.schema[0].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, n_words long, buckets array<short>")


def bucket_counts(bags: DataFrame) -> np.ndarray:
    """How many n-grams of all texts lie in each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    for row in bags.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[row.bucket] = row["count"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more frequent each bucket is in the target, rounded down.

    One is added to every count, so that no bucket is impossible.
    """
    all_documents, all_target = int(documents.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([
        math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
        for s, t in zip(documents.tolist(), target.tolist())
    ])


def _with_weight(bags: DataFrame, gains: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags_of = batch.column(2)
            sizes = bags_of.value_lengths().to_numpy().astype(np.int64)
            sums = np.append(0, np.cumsum(gains[bags_of.flatten().to_numpy()]))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                names=["doc_id", "n_words", "n_features", "weight"])

    kind = bags.schema["doc_id"].dataType.simpleString()
    return bags.mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that seed and id determine, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank``: every document, drawn if it has a rank.

    ``docs`` has ``doc_id, text`` and ``target`` has ``text``; other columns are not read.  Of the
    documents with ``least_words`` words or more, ``percent`` in a hundred are drawn, the best first,
    ties to the smaller id.  A null text has no words and the weight 0.  Repeated rows are
    documents of their own with one score, and all count.  Without a target all weights follow
    from the documents' own frequencies; without documents the result is empty.
    """
    spark = docs.sparkSession
    kept = scratch_location(spark, "ngram-buckets")
    with_buckets(docs.select("doc_id", "text")).write.parquet(kept)
    bags = spark.read.parquet(kept)
    gains = bucket_gains(bucket_counts(bags), bucket_counts(with_buckets(target.select(F.lit(0).alias("id"), "text"))))
    scored = _with_weight(bags, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))
    eligible = F.col("n_words") >= least_words
    drawn = bags.where(eligible).count() * percent // 100
    ranked = with_global_rank(scored, [F.desc(eligible), F.desc("score"), F.asc("doc_id")])
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five in a hundred of the documents, drawn to resemble the benchmark's texts, and the scores of all."""
    found = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
