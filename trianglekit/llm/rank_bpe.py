"""Byte-pair encoding of texts with a public vocabulary, and decoding of its ids.

The parts of words lie in one contiguous array, beside an array of the merge ranks
of neighbouring parts.  Each round scans every word for its smallest rank, deletes
the boundary between those two parts and refreshes the ranks beside the new part,
for all words of a batch at once; a word ends when no neighbours can merge.  Words
are short, so the scans are cheap.  In words of over ``LONG_WORD`` bytes they would
grow with the square of the length, so those take the same merges from a heap.

Text never merges across white space, so each task remembers the ids of the
strings between white space that it has met, up to ``REMEMBERED`` of them.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.llm.texts import map_text_slices
from trianglekit.sources.tables import read_table

NEVER = 1 << 40
LONG_WORD = 200
REMEMBERED = 300_000

# White space as the vocabulary's own pattern has it; str.split() would also cut at U+001C to U+001F.
SPACE = regex.compile("[\t-\r \x85\xa0  -     　]+")
ODD_SPACE = regex.compile("[\x1c-\x1f]")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary's strings.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from U+0100 on, in their order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a ``tokenizers`` file whose BPE vocabulary marks the ends of words."""

    def __init__(self, vocabulary_json: str, max_merges: int | None = None):
        """Of the merges only the first ``max_merges`` are used, if given."""
        spec = json.loads(vocabulary_json)
        ids, merges = spec["model"]["vocab"], spec["model"]["merges"][:max_merges]
        end = spec["model"]["end_of_word_suffix"] or ""
        self.inner = np.array([ids[letter] for letter in byte_letters()])
        self.last = np.array([ids[letter + end] for letter in byte_letters()])
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges])
        self.rank_order = np.argsort(pairs)
        self.pairs = pairs[self.rank_order]
        self.made = np.array([ids[a + b] for a, b in merges])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        by_id = {i: t for t, i in [*ids.items(), *self.special.items()]}
        self.tokens = pa.array([by_id.get(i, "") for i in range(max(by_id) + 1)])
        self.known: dict[str, bytes] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of the merge of each pair of parts, or NEVER."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.rank_order[at], NEVER)

    def merge(self, parts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The parts that are left after all merges of words, and how many each word has.

        ``parts`` has the words' parts one after the other, ``sizes`` how many each has.
        """
        done_parts, done_words, words = [], [], np.arange(len(sizes))
        ends = np.cumsum(sizes)
        ranks = self.ranks(parts, np.append(parts[1:], 0))
        ranks[ends - 1] = NEVER
        while words.size:
            least = np.minimum.reduceat(ranks, ends - sizes)
            going = least < NEVER
            if not going.all():
                part_goes = np.repeat(going, sizes)
                done_parts.append(parts[~part_goes])
                done_words.append(np.repeat(words[~going], sizes[~going]))
                parts, ranks = parts[part_goes], ranks[part_goes]
                words, sizes, least = words[going], sizes[going], least[going]
                ends = np.cumsum(sizes)
                if not words.size:
                    break
            hits = np.flatnonzero(ranks == np.repeat(least, sizes))
            at = hits[np.searchsorted(hits, ends - sizes)]
            parts[at] = self.made[least]
            stays = np.ones(len(parts), bool)
            stays[at + 1] = False
            parts, ranks = parts[stays], ranks[np.roll(stays, -1)]
            order = np.arange(len(words))
            at, sizes, ends = at - order, sizes - 1, ends - order - 1
            first, last = at == ends - sizes, at == ends - 1
            ranks[at] = np.where(last, NEVER, self.ranks(parts[at], parts[np.minimum(at + 1, len(parts) - 1)]))
            inside = at[~first]
            ranks[inside - 1] = self.ranks(parts[inside - 1], parts[inside])
        owner, parts = np.concatenate(done_words), np.concatenate(done_parts)
        order = np.argsort(owner, kind="stable")
        return parts[order], np.bincount(owner)

    def _merge_long(self, word: bytes) -> np.ndarray:
        """The same merges of one word in the same order, with the ranks in a heap."""
        letters = np.frombuffer(word, np.uint8)
        parts = [*self.inner[letters[:-1]].tolist(), int(self.last[letters[-1]])]
        ranks = {int(p): int(r) for p, r in zip(self.pairs, self.rank_order)}
        count, gone = len(parts), -1
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        heap = [(r, i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := ranks.get(a << 32 | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] == gone or j >= count or ranks.get(parts[i] << 32 | parts[j]) != rank:
                continue
            parts[i], parts[j], after[i] = int(self.made[rank]), gone, after[j]
            if after[i] < count:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < count and (r := ranks.get(parts[a] << 32 | parts[b])) is not None:
                    heapq.heappush(heap, (r, a))
        return np.array([p for p in parts if p != gone])

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of UTF-8 words one after the other, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        long = np.flatnonzero(lengths > LONG_WORD)
        short = [word if len(word) <= LONG_WORD else b" " for word in words]
        sizes = np.where(lengths > LONG_WORD, 1, lengths)
        letters = np.frombuffer(b"".join(short), np.uint8)
        parts, ends = self.inner[letters], np.cumsum(sizes)
        parts[ends - 1] = self.last[letters[ends - 1]]
        parts, sizes = self.merge(parts, sizes)
        if long.size:
            cut = np.split(parts, np.cumsum(sizes)[:-1])
            for i in long:
                cut[i] = self._merge_long(words[i])
            parts, sizes = np.concatenate(cut), np.array([len(c) for c in cut])
        return parts, sizes

    def _learn(self, chunks: list[str]) -> None:
        """Adds the ids of lower-case strings without white space to those known."""
        split = [[chunk] if chunk.isalpha() else self.pieces.findall(chunk) for chunk in chunks]
        parts, sizes = self.merge_words([piece.encode("utf-8") for pieces in split for piece in pieces])
        ends = np.cumsum(sizes)[np.cumsum([len(pieces) for pieces in split]) - 1]
        raw, at = parts.astype(np.int32).tobytes(), 0
        for chunk, end in zip(chunks, (4 * ends).tolist()):
            self.known[chunk] = raw[at:end]
            at = end

    def encode_batch(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text; no special token is added, those written in a text get their ids."""
        marks = {text: np.int32(i).tobytes() for text, i in self.special.items()}
        coded: list[list[str | bytes]] = []
        for text in texts:
            chunks: list[str | bytes] = []
            for i, plain in enumerate(self.special_pattern.split(text)):
                # A capital sigma is lower-cased by itself, whatever stands beside it.
                lowered = unicodedata.normalize("NFC", plain).replace("Σ", "σ").lower()
                if i % 2:
                    chunks.append(marks[plain])
                elif ODD_SPACE.search(lowered):
                    chunks += filter(None, SPACE.split(lowered))
                else:
                    chunks += lowered.split()
            coded.append(chunks)
        if len(self.known) > REMEMBERED:
            self.known = {}
        if unknown := {chunk for chunks in coded for chunk in chunks}.difference(self.known, marks.values()):
            self._learn(list(unknown))
        ids = [b"".join([c if type(c) is bytes else self.known[c] for c in chunks])
               if bytes in set(map(type, chunks)) else b"".join(map(self.known.__getitem__, chunks))
               for chunks in coded]
        ends = np.cumsum([0, *(len(own) // 4 for own in ids)], dtype=np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
        return pa.ListArray.from_arrays(pa.array(ends), values)

    def decode_batch(self, ids: pa.ListArray) -> pa.StringArray:
        """The vocabulary's strings of each list of ids with spaces between them, specials included."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")


def encode_texts(docs: DataFrame, vocabulary_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, token_ids, decoded``: every whole text encoded, and its ids decoded again.

    A null text counts as an empty one, which has no ids and decodes to an empty
    string.  Repeated rows stay; other columns are not read.  ``vocabulary_json``
    is the content of the tokenizer's file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary_json)

    def start():
        bpe = WordBpe(shared.value)

        def work(texts: list[str | None]) -> list[pa.Array]:
            ids = bpe.encode_batch([text or "" for text in texts])
            return [ids, bpe.decode_batch(ids)]

        return work

    kind = docs.schema[id_col].dataType.simpleString()
    return map_text_slices(
        docs.select(id_col, text_col), f"doc_id {kind}, token_ids array<int>, decoded string", start
    )


def read_vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file ``name`` of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_digests(coded: DataFrame) -> DataFrame:
    """Adds to encoded texts their number of tokens and SHA-256 digests of ids and decoded text."""
    return coded.select(
        "*", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ).drop("decoded")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, data_dir, "documents"), read_vocabulary())
    return with_digests(coded).drop("token_ids")
