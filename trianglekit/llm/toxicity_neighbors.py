"""Toxicity of texts from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all terms of the labelled
examples.  Terms are words, and the first five letters of longer words, which also meet
forms that no example has.  A term's inverse document frequency is multiplied by the root
of ``1 + G``, where G is the log-likelihood ratio of the term and the label: what toxic and
other examples share alike counts little, but no term is left out.  Near copies of a text,
which agree on twelve min-hashes of their terms, count once in these weights.

The neighbours are exact.  What rare terms add to the similarities is read from an inverted
index.  For common terms, similar examples stand together in blocks, and an index of the largest
weight of each term in each block bounds what the terms can add there (block-max
index; Ding and Suel 2011).  The most promising part of the examples is compared first, and after that
only parts with a block that can still beat the neighbours found.

The nearest examples vote with their squared similarity.  A monotone curve, fitted to the votes that
other examples cast on labelled ones, turns the share of toxic votes into a probability.

The index is made of at most about ``MAX_EXAMPLES`` labelled texts, chosen by a hash
of their ids, and is sent to every executor.  Every text of the corpus is scored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.llm.texts import send_to_tasks
from trianglekit.sources.tables import read_table

MAX_EXAMPLES = 20_000
#: Examples on which the curve from votes to probabilities is fitted.
MAX_JUDGED = 2_000
NEIGHBORS = 15
#: Terms in more than this share of the examples are common.
COMMON = 0.08
BLOCK = 16
#: Examples are compared in this many parts, each a run of blocks.
PARTS = 16
DIRECTIONS = 32
TEXTS_AT_ONCE = 64
ORDERS = np.random.default_rng(12).integers(0, 1 << 64, 12, np.uint64)
WORD = re.compile(r"[^\W\d_]+")


def terms_of(text: str | None) -> dict[str, int]:
    """How often a text has each word, in lower case, and each ``abcde*`` for words of over five letters."""
    words = Counter(WORD.findall((text or "").lower()))
    starts: dict[str, int] = {}
    for word, n in words.items():
        if len(word) > 5:
            starts[word[:5] + "*"] = starts.get(word[:5] + "*", 0) + n
    return words | starts


def term_vector(terms: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the terms, and how often each is there, up to 255 times."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64, len(terms)).view(np.int64)
    return hashes, np.minimum(np.fromiter(terms.values(), np.int64, len(terms)), 255).astype(np.uint8)


def frequency_weight(often: np.ndarray) -> np.ndarray:
    """Term frequencies on a logarithmic scale."""
    return 1 + np.log(often, dtype=np.float32)


def near_copy_key(terms: np.ndarray) -> int:
    """A number that near copies mostly share: a hash of the smallest terms under ``ORDERS`` random orders."""
    with np.errstate(over="ignore"):
        mixed = (terms.view(np.uint64)[:, None] ^ ORDERS) * np.uint64(0x9E3779B97F4A7C15)
    least = (mixed ^ (mixed >> np.uint64(32))).min(0, initial=np.iinfo(np.uint64).max)
    return xxhash.xxh64_intdigest(least.tobytes()) >> 1


def _label_ratio(toxic: np.ndarray, other: np.ndarray, n_toxic: float, n_other: float) -> np.ndarray:
    """The log-likelihood ratio G of each term and the label, from the examples of each kind that have the term."""
    found, ratio = (toxic + other) / max(n_toxic + n_other, 1), np.zeros(len(toxic))
    for seen, n in ((toxic, n_toxic), (other, n_other)):
        for part, expected in ((seen, n * found), (n - seen, n * (1 - found))):
            ratio += 2 * part * np.log(np.where(part > 0, part, 1) / np.where(part > 0, expected, 1))
    return np.maximum(ratio, 0)


def _together(vectors: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Orders rows so that similar ones stand together: halves along the widest direction, down to ``size`` rows."""
    if len(rows) <= size:
        return rows
    own = vectors[rows] - vectors[rows].mean(0)
    direction = own[np.abs(own).sum(1).argmax()]
    for _ in range(4):
        direction = (own @ direction) @ own
        direction = direction / max(np.sqrt(direction @ direction), 1e-12)
    halves = np.array_split(rows[np.argsort(own @ direction, kind="stable")], 2)
    return np.concatenate([_together(vectors, half, size) for half in halves])


class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: Sequence[tuple[np.ndarray, np.ndarray]],
                 counted: np.ndarray):
        """``vectors`` has the term vector of each example; the weights count it if ``counted`` says so."""
        sizes = np.fromiter((len(terms) for terms, _ in vectors), np.int64, len(ids))
        self.terms = np.empty(0, np.int64)
        for start in range(0, len(ids), 1000):
            self.terms = np.union1d(self.terms, np.concatenate([terms for terms, _ in vectors[start:start + 1000]]))
        # Term, example and frequency share one number, so that a single array is sorted, in place.
        entries, end = np.empty(int(sizes.sum()), np.int64), 0
        for i, (terms, often) in enumerate(vectors):
            entries[end:end + len(terms)] = np.searchsorted(self.terms, terms) << 32 | i << 8 | often
            end += len(terms)
        entries.sort()
        has = np.bincount(entries >> 32, minlength=len(self.terms))
        rows, values = (entries >> 8 & 0xFFFFFF).astype(np.int32), frequency_weight((entries & 255).astype(np.uint8))
        del entries
        at = np.repeat(np.arange(len(has), dtype=np.int32), has)
        found = lambda chosen: np.bincount(at, chosen[rows], len(has))
        toxic, every = found(counted * labels.astype(float)), found(counted.astype(float))
        n, n_toxic = counted.sum(), (counted * labels).sum()
        ratio = _label_ratio(toxic, every - toxic, n_toxic, n - n_toxic)
        self.weights = ((np.log((1 + n) / (1 + every)) + 1e-6) * np.sqrt(1 + ratio)).astype(np.float32)
        values *= self.weights[at]
        values /= np.sqrt(np.bincount(rows, values**2, len(ids))).astype(np.float32)[rows]

        common = np.flatnonzero(has > COMMON * len(ids))
        self.column = np.full(len(has), -1, np.int32)
        self.column[common] = np.arange(len(common))
        column = self.column[at]
        del at
        dense = column >= 0
        column, row, value = column[dense], rows[dense], values[dense]
        rows, values = rows[~dense], values[~dense]
        part = BLOCK * max(1, -(-len(ids) // (BLOCK * PARTS)))
        self.matrix = np.zeros((part * PARTS, len(common)), np.float32)
        self.matrix[row, column] = value
        # A few random directions tell well enough which examples are similar.
        directions = np.random.default_rng(5).standard_normal((len(common), DIRECTIONS)).astype(np.float32)
        order = _together(self.matrix[:len(ids)] @ directions, np.arange(len(ids)), BLOCK)
        place = np.empty(len(ids), np.uint16 if len(ids) < 1 << 16 else np.uint32)
        place[order] = np.arange(len(ids))
        self.matrix[:] = 0
        self.matrix[place[row], column] = value
        self.largest = self.matrix.reshape(len(self.matrix) // BLOCK, BLOCK, len(common)).max(1).T.copy()
        self.ids, self.labels = ids[order], labels[order].astype(float)
        self.base = float(self.labels.mean()) if len(ids) else 0.0
        has[common] = 0
        self.rows, self.values = place[rows], values
        self.starts = np.concatenate([[0], np.cumsum(has)])
        self.shares, self.chances = np.array([0.0, 1.0]), np.array([0.0, 1.0])

    def _ask(self, terms: np.ndarray, often: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The weights of a text's common terms, and what its other terms add to the cosine with each example."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        known = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        at = at[known]
        weights = frequency_weight(often[known]) * self.weights[at]
        weights = weights / max(np.sqrt(weights @ weights), 1e-12)
        column, common = self.column[at], np.zeros(self.matrix.shape[1], np.float32)
        common[column[column >= 0]] = weights[column >= 0]
        at, weights = at[column < 0], weights[column < 0]
        first, last = self.starts[at], self.starts[at + 1]
        runs = [slice(a, b) for a, b in zip(first.tolist(), last.tolist())]
        if not runs:
            return common, np.zeros(len(self.matrix), np.float32)
        rows = np.concatenate([self.rows[run] for run in runs])
        values = np.concatenate([self.values[run] for run in runs]) * np.repeat(weights, last - first)
        return common, np.bincount(rows, values, len(self.matrix)).astype(np.float32)

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """The cosine of each term vector, a row, and each example, a column.

        Examples that can't be among the ``NEIGHBORS`` nearest may have -1 instead, as have the columns that
        fill the last block.
        """
        asked = [self._ask(*vector) for vector in vectors]
        common, scores = np.array([a for a, _ in asked]), np.array([b for _, b in asked])
        blocks = scores.reshape(len(scores), -1, BLOCK).max(2) + common @ self.largest
        bounds = blocks.reshape(len(scores), PARTS, -1).max(2)
        parts = scores.reshape(len(scores), PARTS, -1)
        size = parts.shape[2]

        def compare(wanted: np.ndarray) -> None:
            for part in range(PARTS):
                own = np.flatnonzero(wanted[:, part])
                if own.size:
                    parts[own, part] += common[own] @ self.matrix[part * size:(part + 1) * size].T

        promising = np.arange(PARTS) == bounds.argmax(1)[:, None]
        compare(promising)
        least = np.partition(parts[promising], -NEIGHBORS, axis=1)[:, -NEIGHBORS] if size > NEIGHBORS else np.zeros(len(scores))
        others = ~promising & (bounds >= least[:, None] - 1e-5)
        compare(others)
        parts[~(promising | others)] = -1
        scores[:, len(self.ids):] = -1
        return scores

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], leave_out: np.ndarray | None = None
              ) -> list[tuple[float, list[tuple[int, float]]]]:
        """The share of toxic votes for each vector, and the ids and similarities of up to three nearest examples.

        Examples as near as the last neighbour vote too.  ``leave_out`` names an example for each vector that may not vote.
        """
        scores, found = self.similarities(vectors), []
        if leave_out is not None:
            scores[leave_out[:, None] == np.append(self.ids, np.full(scores.shape[1] - len(self.ids), -1))] = -1
        # The last of as many best blocks as there are neighbours has no example above the last neighbour.
        best = scores.reshape(len(scores), -1, BLOCK).max(2)
        enough = np.partition(best, -NEIGHBORS, axis=1)[:, -NEIGHBORS] if best.shape[1] > NEIGHBORS else np.zeros(len(scores))
        for own, least in zip(scores, enough):
            rows = np.flatnonzero((own >= least - 1e-6) & (own > 0))
            near = own[rows].astype(float)
            if len(near) > NEIGHBORS:
                kept = near >= np.partition(near, -NEIGHBORS)[-NEIGHBORS] - 1e-6
                rows, near = rows[kept], near[kept]
            near = near.round(6)
            weights = near**2
            first = np.lexsort((self.ids[rows], -near))[:3]
            found.append((float(weights @ self.labels[rows] / weights.sum()) if weights.any() else self.base,
                          [(int(self.ids[rows[i]]), float(near[i])) for i in first]))
        return found

    def calibrate(self, ids: np.ndarray, labels: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Fits the curve from shares of votes to probabilities on examples, for which others vote.

        Neighbouring shares are pooled until the part of toxic examples only rises (isotonic regression).
        """
        shares = np.array([share for at in range(0, len(ids), TEXTS_AT_ONCE) for share, _ in self.votes(
            vectors[at:at + TEXTS_AT_ONCE], ids[at:at + TEXTS_AT_ONCE])])
        pools: list[tuple[float, float, int]] = []
        for i in np.argsort(shares, kind="stable"):
            share, toxic, n = float(shares[i]), float(labels[i]), 1
            while pools and pools[-1][1] * n >= toxic * pools[-1][2]:
                before = pools.pop()
                share, toxic, n = share + before[0], toxic + before[1], n + before[2]
            pools.append((share, toxic, n))
        if pools:
            self.shares, self.chances = np.array([(share / n, toxic / n) for share, toxic, n in pools]).T

    def judge(self, texts: list[str | None]) -> list[tuple[float, list[tuple[int, float]]]]:
        """The probability that each text is toxic, and its nearest examples with their similarity."""
        found = self.votes([term_vector(terms_of(text)) for text in texts])
        shares = np.array([share for share, _ in found])
        # A thousandth of the share itself keeps texts in order where the curve is flat.
        chances = 0.999 * np.interp(shares, self.shares, self.chances) + 0.001 * shares
        return [(float(chance), near) for chance, (_, near) in zip(chances, found)]


def fit_examples(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Builds the index from ``doc_id, text`` and ``doc_id, toxic``; rows without a label are not used.

    A document with several labels is toxic if one of them says so.
    """
    labels = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    part = min(1.0, max_examples / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))

    @F.arrow_udf("struct<sketch:long,terms:array<long>,often:binary>")
    def described(texts: pa.Array) -> pa.Array:
        found = [term_vector(terms_of(text.as_py())) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([near_copy_key(terms) for terms, _ in found], pa.int64()), pa.array([terms for terms, _ in found], pa.list_(pa.int64())),
             pa.array([often.tobytes() for _, often in found], pa.binary())], ["sketch", "terms", "often"])

    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "toxic", described("text").alias("d")
    ).select("doc_id", "toxic", "d.*").toArrow()
    ids, labels_of, sketches = (examples[c].to_numpy() for c in ("doc_id", "toxic", "sketch"))
    counted = np.zeros(len(ids), bool)
    order = np.lexsort((ids, labels_of, sketches))  # of near copies, the one with the smallest id counts
    same = (np.diff(sketches[order]) == 0) & (np.diff(labels_of[order]) == 0)
    counted[order[np.concatenate([[True], ~same])[:len(order)]]] = True
    vectors = [(terms.values.to_numpy(), np.frombuffer(often.as_buffer(), np.uint8))
               for batch in examples.to_batches() for terms, often in zip(batch["terms"], batch["often"])]
    index = ExampleIndex(ids, labels_of, vectors, counted)
    judged = np.argsort(np.array([xxhash.xxh64_intdigest(str(i)) for i in ids], np.uint64))[:MAX_JUDGED]
    index.calibrate(ids[judged], labels_of[judged], [vectors[i] for i in judged])
    return index


def toxicity(text: Column, index: ExampleIndex, spark: SparkSession) -> Column:
    """Column: ``score``, the probability that each text is toxic, and ``evidence``, the nearest examples with their similarity.

    A text without any term of the examples, a null one too, gets the share of toxic examples.
    """
    own_copy = send_to_tasks(spark, index)
    evidence = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64())]))

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:long,similarity:double>>>")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        examples = own_copy()
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                found = examples.judge(batch.slice(at, TEXTS_AT_ONCE).to_pylist())
                yield pa.array(
                    [{"score": score, "evidence": [{"doc_id": i, "similarity": s} for i, s in near]}
                     for score, near in found], pa.struct([("score", pa.float64()), ("evidence", evidence)]),
                )

    return judged(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of a third of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    index = fit_examples(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity(F.col("text"), index, spark).alias("t"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "t.score",
        F.when(F.col("t.score") >= 0.7, 1).otherwise(0).alias("predicted"), "t.evidence",
    )
