"""Patterns of four vertices against a look at every set of four, and against known graphs."""

import itertools
import random

from trianglekit.operators.patterns import PATTERNS, _pairs, _threes
from trianglekit.plans import corpus

from helpers import clean
from test_expected_rows import save_corpus

# By the number of edges at each of the four vertices.
KINDS = dict(zip([(1, 1, 2, 2), (1, 1, 1, 3), (2, 2, 2, 2), (1, 2, 2, 3), (2, 2, 3, 3), (3, 3, 3, 3)], PATTERNS))


def brute_patterns(edges):
    counts = dict.fromkeys(PATTERNS, 0)
    for four in itertools.combinations({v for e in edges for v in e}, 4):
        inside = [e for e in edges if set(e) <= set(four)]
        kind = tuple(sorted(sum(v in e for e in inside) for v in four))
        if kind in KINDS:
            counts[KINDS[kind]] += 1
    return counts


def test_patterns_match_a_look_at_every_four(spark, scratch):
    rng = random.Random(8)
    files = {f"f{n}": [",".join(rng.choices("abcdefghijk", k=2)) for _ in range(n)] for n in (6, 15, 25, 40, 90)}
    hub, fan = 30_000, [f"hub,{i}" for i in range(30_000)]
    files |= {"none": [], "loop": ["a,a", "words"], "fan": fan}
    save_corpus(spark, scratch, files)
    found = {r.path: {p: int(r[p]) for p in PATTERNS} for r in corpus.four_vertex_pattern_counts(spark, scratch).collect()}
    expected = {path: brute_patterns(clean(tuple(x.split(",")) for x in lines if "," in x)) for path, lines in files.items() if path != "fan"}
    expected["fan"] = dict.fromkeys(PATTERNS, 0) | {"n_stars": hub * (hub - 1) * (hub - 2) // 6}
    assert found == expected


def test_choices_stay_exact_beyond_64_bits(spark):
    sizes = [0, 1, 2, 3, 4, 5, 6, 7, 1_234_567_891, 2_000_000_001, 2_345_678_902, 2_345_678_904, 2_999_999_999, 3_000_000_000]
    rows = spark.createDataFrame([(n,) for n in sizes], "n long")
    for r in rows.select("n", _pairs(rows.n).alias("p"), _threes(rows.n).alias("t")).collect():
        assert (int(r.p), int(r.t)) == (r.n * (r.n - 1) // 2, r.n * (r.n - 1) * (r.n - 2) // 6)
