"""Target resampling, token alignment and near vectors, against brute force on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trianglekit.llm import near_vectors, target_resampling, token_alignment

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def bucket(ngram):
    return zlib.crc32(ngram.encode()) % 10_000


def test_buckets_are_those_of_the_whole_ngrams():
    texts = ["Hello, World foo BAR 12", "", None, "a", "a b", "é ß Ü漢字 x", "x" * 5000 + " y " + "z" * 70_000, "---", "a\x00b c", "the cat " * 4]
    n_words, buckets = target_resampling.ngram_buckets(pa.array(texts))
    for text, n, found in zip(texts, n_words, buckets.to_pylist()):
        words, expected = ngrams(text)
        assert n == words and Counter(found) == Counter(map(bucket, expected))
    assert len(target_resampling.ngram_buckets(pa.array([], pa.string()))[1]) == 0


def test_drawn_documents_match_brute_force(spark, odd_docs, no_docs):
    rng = np.random.default_rng(3)
    words = [f"w{chr(97 + i % 26)}{i}" for i in range(80)]
    docs = {100 + i: " ".join(rng.choice(words[i % 40:], int(rng.integers(5, 60)))) for i in range(300)}
    frame = odd_docs.where("doc_id is not null and doc_id <> 1").select("doc_id", "text", "score", "key").union(
        spark.createDataFrame([(i, t, 0.0, 0) for i, t in docs.items()], "doc_id long, text string, score double, key long"))
    target = ["wa0 wb1 wc2 wd3", "wa0 wb1", None]
    rows = {r.doc_id: r.text for r in frame.collect()}
    s, t = Counter(), Counter()
    for text in rows.values():
        s.update(map(bucket, ngrams(text)[1]))
    for text in target:
        t.update(map(bucket, ngrams(text)[1]))
    ratio = (sum(s.values()) + 10_000) / (sum(t.values()) + 10_000)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * ratio / (s[b] + 1)))
    expected, eligible = {}, []
    for i, text in rows.items():
        n, own = ngrams(text)
        weight = sum(gain(bucket(g)) for g in own)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        eligible += [i] * (n >= 20)
    drawn = sorted(eligible, key=lambda i: (-expected[i][2], i))[:len(eligible) * 5 // 100]
    for rank, i in enumerate(drawn, 1):
        expected[i][3] = rank
    found = target_resampling.resample(frame, spark.createDataFrame([(x,) for x in target], "text string")).collect()
    assert len(drawn) > 5 and {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in found} == expected
    assert target_resampling.resample(odd_docs, odd_docs).count() == odd_docs.count()
    assert target_resampling.resample(no_docs, odd_docs).count() == 0


def aligned_by_hand(texts, encoders):
    found, held = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        sides = [(encoders.first.encode(" " + text, add_special_tokens=False).ids, encoders.first_bytes),
                 (encoders.second.encode(text), encoders.second_bytes)] if text else []
        spans = []
        for ids, spelled in sides:
            tokens = [spelled[i].as_py() for i in ids]
            ends = np.cumsum([0, *map(len, tokens)]).tolist()
            if b"".join(tokens) == whole:
                spans.append(list(zip(ids, ends, ends[1:])))
        if len(spans) < 2:
            found.append(((0, 0, 0), [], ""))
            continue
        links = [(a, b) for a, s, e in spans[0] for b, from_, to in spans[1] if max(s, from_) < min(e, to)]
        shared = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if before < e <= end) for side in spans)
                  for before, end in zip([0, *shared], shared)]
        found.append(((len(spans[0]), len(spans[1]), len(groups)), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
        held.update(set(links))
    most = {a: max(n for (x, _), n in held.items() if x == a) for a, _ in held}
    return [(*sizes, len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links), digest)
            for sizes, links, digest in found]


def test_alignments_match_all_pairs_of_tokens(spark, no_docs):
    texts = ["Hello world, it's", "", None, " lead", "trail ", "two  spaces\n\n new  line \t x", "a▁b", "</s> <|endoftext|> ok",
             "é漢字 ½ ﬁ \x1c \x00", "x" * 3000, "Hello world, it's", "\n", "   ", "a\xa0 b　c", " \n a", "don't  'll", "unbelievable tokenizers"]
    files = token_alignment.read_files()
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, chunk int")
    rows = sorted(token_alignment.align_texts(frame, files).collect(), key=lambda r: r.doc_id)
    assert [tuple(r)[1:] for r in rows] == aligned_by_hand(texts, token_alignment.Encoders(files))
    assert token_alignment.align_texts(no_docs, files).count() == 0


def test_search_reaches_the_first_end():
    ends = np.array([2, 3, 7, 20, 21, 40, 90])
    wanted = np.array([1, 2, 4, 20, 22, 41, 90])
    assert token_alignment.gallop(wanted, ends, np.zeros(7, int)).tolist() == np.searchsorted(ends, wanted).tolist()


@pytest.mark.parametrize("rows_per_cell", [5000, 150, 20])
def test_near_vectors_match_all_pairs(spark, rows_per_cell):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(250, 12))
    vectors = np.concatenate([base, *(base[:100] + rng.normal(size=(100, 12)) * 0.1 * k for k in (1, 2)),
                              base[3] + rng.normal(size=(300, 12)) * 0.12, base[:20]])
    odd = [(900, None), (901, [0.0] * 12), (902, [float("nan")] * 12), (903, [1.0]), (904, [None] * 12), (905, [float("inf")] * 12)]
    huge = [(906, (1e200 * base[5]).tolist())]
    frame = spark.createDataFrame([(i, v.tolist(), 5) for i, v in enumerate(vectors)] + [(i, v, 5) for i, v in odd + huge],
                                  "vec_id long, embedding array<double>, row int")
    unit = np.concatenate([vectors, base[5:6]])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    ids = np.append(np.arange(len(vectors)), 906)
    hits = unit @ unit.T >= 0.95
    component = ids
    while (least := np.where(hits, component, 10_000).min(1)).tolist() != component.tolist():
        component = least
    expected = {i: (n - 1, c, i == c) for i, n, c in zip(ids.tolist(), hits.sum(1).tolist(), component.tolist())}
    expected |= {i: (0, i, True) for i, _ in odd}
    found = near_vectors.near_duplicate_vectors(frame, 0.95, rows_per_cell).collect()
    assert len(found) == len(expected) and {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == expected


def test_near_vectors_of_repeated_rows_and_without_ids(spark):
    frame = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [2.0, 0.0]), (None, [0.0, 1.0])], "vec_id long, embedding array<float>")
    found = sorted(map(tuple, near_vectors.near_duplicate_vectors(frame).collect()), key=str)
    assert found == [(1, 2, 1, True), (1, 2, 1, True), (None, 0, None, False), (None, 2, 1, False)]
    assert near_vectors.near_duplicate_vectors(frame.limit(0)).count() == 0
