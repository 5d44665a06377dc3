"""How the tokens of two tokenizers cover the same text.

Both tokenizers cut a text into tokens that lie one after the other, so each token ends at
a byte.  Where tokens of both end, the text falls apart into groups that correspond to each
other.  The shorter of the two lists of ends drives the search: from where its string begins,
steps of doubling length and then a binary search find the place of each of its ends in the
longer list (galloping intersection).  The differences of these places say which
tokens overlap.

Neither vocabulary merges anything across the start of a string of spaces and what follows,
so texts are cut there, and each distinct string of a chunk of texts is encoded and aligned once.

A pair of token ids counts as many documents as hold it linked.  A chunk, which is a few
megabytes of text, lists its pairs once; their totals come back to the chunk by a join, so
no task ever needs all pairs.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trianglekit.llm.rank_bpe import byte_letters, read_vocabulary
from trianglekit.llm.texts import slices_by_size
from trianglekit.sources.storage import scratch_location
from trianglekit.sources.tables import read_table

#: A space that another white space precedes, or that ends the text, doesn't start a string.
ODD_SPACE = re.compile(r"\s | \Z")
STRING_START = re.compile(r"(?<=\S)(?= .)", re.DOTALL)
SEPARATORS = ",|;"
#: How the byte-level tokenizer cuts strings before it merges bytes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The quick encoder fails on very long runs of white space, so longer strings go to the other one.
QUICK_CHARACTERS = 10_000
CHUNK_BYTES = 2 << 20
TEXTS_AT_ONCE = 256


@dataclass
class Vocabularies:
    """The files of a byte-level tokenizer and of a sentence-piece model."""

    byte_level: str
    pieces: bytes


class Encoders:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, files: Vocabularies):
        self.byte_level = files.byte_level
        self.second = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        byte_of = {letter: i for i, letter in enumerate(byte_letters())}
        spelled = {i: bytes(map(byte_of.__getitem__, token))
                   for token, i in json.loads(files.byte_level)["model"]["vocab"].items()}
        # Merges have the order of their ids in such vocabularies, so the ids serve as ranks; specials stay out.
        vocabulary = json.loads(files.byte_level)
        special = {token["content"] for token in vocabulary["added_tokens"]}
        ranks = {spelled[i]: i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        self.quick = tiktoken.Encoding("byte level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        pieces = [self.second.id_to_piece(i) for i in range(len(self.second))]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("the sentence-piece model has pieces that go on behind a space")
        self.first_bytes = pa.array([spelled.get(i, b"") for i in range(max(spelled) + 1)], pa.large_binary())
        self.second_bytes = pa.array(
            [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(pieces)], pa.large_binary())
        most = max(len(self.first_bytes), len(pieces))
        self.written = pa.array([f"{i}{mark}".encode() for i in range(most) for mark in SEPARATORS], pa.large_binary())

    @cached_property
    def first(self) -> Tokenizer:
        """The byte-level tokenizer as its own library reads it."""
        tokenizer = Tokenizer.from_str(self.byte_level)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, strings: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """The ids of each string, before which both tokenizers see a space."""
        quick = self.quick.encode_ordinary
        first = [quick(" " + s) if len(s) < QUICK_CHARACTERS else self.first.encode(" " + s, add_special_tokens=False).ids
                 for s in strings]
        return first, self.second.encode(strings, num_threads=1)


def cut_strings(text: str) -> list[str]:
    """The strings of a text that no token crosses, each without the space before it."""
    if ODD_SPACE.search(" " + text):
        return [part[1:] for part in STRING_START.split(" " + text)]
    return text.split(" ")


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values; a run may be empty."""
    total, ends = np.append(0, np.cumsum(values)), np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each run, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The place of the first of ``ends`` that reaches each wanted number, searched from ``start`` on."""
    high, low, step = start.copy(), start - 1, 1
    going = np.flatnonzero(ends[high] < wanted)
    while going.size:
        low[going] = high[going]
        high[going] = np.minimum(high[going] + step, len(ends) - 1)
        going, step = going[ends[high[going]] < wanted[going]], step * 2
    going = np.flatnonzero(high - low > 1)
    while going.size:
        middle = (low[going] + high[going]) >> 1
        reaches = ends[middle] >= wanted[going]
        high[going[reaches]], low[going[~reaches]] = middle[reaches], middle[~reaches]
        going = going[high[going] - low[going] > 1]
    return high


class Alignment:
    """Groups and links of strings whose tokens of both kinds spell the same bytes.

    ``sizes`` say how many tokens each string has of each kind, ``ends`` where each token ends,
    counted from the start of the first string.
    """

    def __init__(self, ends: tuple[np.ndarray, np.ndarray], sizes: tuple[np.ndarray, np.ndarray]):
        short = int(len(ends[1]) < len(ends[0]))
        driving, other = ends[short], ends[1 - short]
        string = np.repeat(np.arange(len(sizes[0])), sizes[short])
        rank = gallop(driving, other, (np.cumsum(sizes[1 - short]) - sizes[1 - short])[string])
        shared = other[rank] == driving if len(rank) else np.zeros(0, bool)
        # A token overlaps from behind the last end before it, or from the token that lies across that end.
        from_ = np.append(0, rank[:-1] + shared[:-1])[:len(rank)]
        overlaps = rank - from_ + 1
        links = [np.repeat(np.arange(len(rank)), overlaps), _runs(from_, overlaps)]
        places = [np.flatnonzero(shared), rank[shared]]
        self.first, self.second = links[short], links[1 - short]
        self.shared = places[short], places[1 - short]
        self.n_groups, self.n_links = np.bincount(string[shared], minlength=len(sizes[0])), _sums(overlaps, sizes[short])

    def written(self, ids: tuple[np.ndarray, np.ndarray], encoders: Encoders, sizes: np.ndarray) -> pa.Array:
        """``a1,a2|b1;`` for all groups of each string; ``sizes`` are its tokens of both kinds together."""
        first, second = self.shared
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for own, other, codes, mark, behind in ((first, second, ids[0], 1, 0), (second, first, ids[1], 2, 1)):
            last = np.zeros(len(codes), np.int64)
            last[own] = 1
            group = np.cumsum(last) - last
            before = np.append(0, other + 1)[group + behind]
            order[np.arange(len(codes)) + before] = codes * len(SEPARATORS) + mark * last
        return _by_string(encoders.written.take(pa.array(order)), sizes)


def _by_string(tokens: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Joins the bytes of tokens that lie one after the other, ``sizes`` of them for each string."""
    _, offsets, data = tokens.buffers()
    at = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(sizes))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(at), data])


CHUNK_TYPE = "struct<sizes:array<int>,links:array<int>,pairs:array<long>,holders:array<int>>"
ALIGNED = "chunk long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, strings array<int>, own " + CHUNK_TYPE


def align_chunk(texts: list[str | None], encoders: Encoders) -> dict[str, pa.Array]:
    """The columns ``n_a`` to ``own`` of a chunk of texts, see :func:`align_texts`.

    ``strings`` numbers the distinct strings of each text within the chunk.  The first text's ``own`` has
    the links of each string, as places in the chunk's list of pairs, and how many texts hold each pair.
    """
    cut = [cut_strings(text) if text else [] for text in texts]
    lengths = np.fromiter(map(len, cut), np.int64, len(cut))
    coded = pc.dictionary_encode(pa.array(list(chain.from_iterable(cut)), pa.large_string()))
    strings, used = coded.dictionary.to_pylist(), coded.indices.to_numpy()

    ids, sizes, token_bytes = [], [], []
    nothing, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    given = pc.binary_join_element_wise(nothing, coded.dictionary, space).cast(pa.large_binary())
    same = np.ones(len(strings), bool)
    for found, spelled in zip(encoders.encode(strings), (encoders.first_bytes, encoders.second_bytes)):
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter(chain.from_iterable(found), np.int64, int(sizes[-1].sum())))
        tokens = spelled.take(pa.array(ids[-1]))
        token_bytes.append(pc.binary_length(tokens).to_numpy())
        same &= pc.equal(_by_string(tokens, sizes[-1]), given).to_numpy(zero_copy_only=False)
    ids, token_bytes = ([x[np.repeat(same, n)] for x, n in zip(of, sizes)] for of in (ids, token_bytes))
    ends, sizes = [np.cumsum(n) for n in token_bytes], [n * same for n in sizes]
    aligned = Alignment((ends[0], ends[1]), (sizes[0], sizes[1]))

    # A text with a string that the tokenizers don't give back has no tokens.
    whole = _sums(~same[used], lengths) == 0
    used, lengths = used[np.repeat(whole, lengths)], lengths * whole
    pieces = aligned.written((ids[0], ids[1]), encoders, sizes[0] + sizes[1]).take(pa.array(used))
    _, offsets, data = pieces.buffers()
    cuts = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(lengths))].tolist()
    digests = [hashlib.sha256(memoryview(data)[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(cuts, cuts[1:])]

    base = len(encoders.second_bytes)
    pairs = pc.dictionary_encode(pa.array(ids[0][aligned.first] * base + ids[1][aligned.second]))
    links, starts = pairs.indices.to_numpy(), np.cumsum(aligned.n_links) - aligned.n_links
    holders, ends = np.zeros(len(pairs.dictionary), np.int64), np.append(0, np.cumsum(lengths))
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        own_lengths = lengths[at:at + TEXTS_AT_ONCE]
        own_strings = used[ends[at]:ends[at + len(own_lengths)]]
        sizes_of = aligned.n_links[own_strings]
        holds = np.zeros((len(own_lengths), len(holders)), bool)
        holds[np.repeat(np.repeat(np.arange(len(own_lengths)), own_lengths), sizes_of), links[_runs(starts[own_strings], sizes_of)]] = True
        holders += holds.sum(0)
    own = {"sizes": aligned.n_links, "links": links, "pairs": pairs.dictionary, "holders": holders}
    kinds = {"sizes": pa.int32(), "links": pa.int32(), "pairs": pa.int64(), "holders": pa.int32()}
    first = pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays([0, len(own[c])], pa.array(own[c]).cast(kind)) for c, kind in kinds.items()], list(kinds))
    return {
        **{name: pa.array(_sums(values[used], lengths)) for name, values in (
            ("n_a", sizes[0]), ("n_b", sizes[1]), ("n_groups", aligned.n_groups), ("n_links", aligned.n_links))},
        "groups_sha256": pa.array(digests, pa.string()),
        "strings": pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), pa.array(used, pa.int32())),
        "own": pa.concat_arrays([first, pa.nulls(len(texts) - 1, first.type)]),
    }


def _align(docs: DataFrame, files: Vocabularies) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(files)
    kind = docs.schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders, chunk = Encoders(sent.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, size in slices_by_size(batch.column(1), CHUNK_BYTES):
                part, chunk = batch.slice(at, size), chunk + 1
                columns = align_chunk(part.column(1).to_pylist(), encoders)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([chunk] * size), *columns.values()],
                                                 names=["doc_id", "chunk", *columns])

    return docs.mapInArrow(run, f"doc_id {kind}, {ALIGNED}")


def _weigh(texts: pa.Table, totals: pa.Table) -> pa.Table:
    """Adds up what the links of each text count; ``totals`` has the documents of each pair of the chunk."""
    count, best = np.zeros(len(totals), np.int64), np.zeros(len(totals), bool)
    at = totals["place"].to_numpy()
    count[at], best[at] = totals["n"].to_numpy(), totals["best"].to_numpy()
    own = texts["own"].combine_chunks().drop_null()
    sizes, links = (own.field(c).flatten().to_numpy() for c in ("sizes", "links"))
    strings = texts["strings"].combine_chunks()
    used, lengths = strings.flatten().to_numpy(), strings.value_lengths().to_numpy()
    sums = {name: pa.array(_sums(_sums(values[links].astype(np.int64), sizes)[used], lengths))
            for name, values in (("n_best", best), ("count_sum", count))}
    return pa.table({c: texts[c] for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")} | sums | {
        "groups_sha256": texts["groups_sha256"]})


def align_texts(docs: DataFrame, files: Vocabularies) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: both tokenizations of each text.

    Tokens link where their bytes overlap.  ``count_sum`` adds up, over a text's links, how many
    documents hold the pair of ids linked; ``n_best`` are the links whose pair no other pair of its first id
    surpasses.  The digest is of all groups, written ``a1,a2|b1;a3|b2,b3``.

    ``docs`` has ``doc_id, text``; other columns are not read.  Null and empty texts, and those that one
    tokenizer doesn't give back byte by byte, have no tokens: zeros and an empty digest.  Repeated rows are
    documents of their own.
    """
    spark = docs.sparkSession
    kept = scratch_location(spark, "aligned-texts")
    _align(docs.select("doc_id", "text"), files).write.parquet(kept)
    listed = spark.read.parquet(kept).where(F.col("own").isNotNull()).select(
        "chunk", F.posexplode(F.arrays_zip("own.pairs", "own.holders")).alias("place", "p")
    ).select("chunk", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("holders"))
    base = sentencepiece.SentencePieceProcessor(model_proto=files.pieces).get_piece_size()
    totals = listed.groupBy("pair").agg(F.sum("holders").alias("n")).withColumn(
        "first_id", F.floor(F.col("pair") / base)).checkpoint()
    most = totals.groupBy("first_id").agg(F.max("n").alias("most"))  # no more rows than the vocabulary has ids
    ranked = totals.join(F.broadcast(most), "first_id").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    back = listed.select("chunk", "place", "pair").join(ranked, "pair").select("chunk", "place", "n", "best")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return spark.read.parquet(kept).groupBy("chunk").cogroup(back.groupBy("chunk")).applyInArrow(
        _weigh, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def read_files(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model"
               ) -> Vocabularies:
    """Both vocabularies from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], pieces), "rb") as file:
        return Vocabularies(read_vocabulary(folder, byte_level), file.read())


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary correspond in every document."""
    return align_texts(read_table(spark, data_dir, "documents"), read_files())
