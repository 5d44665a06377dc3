"""Triangles that come and go, rings in order of time, and triangles that new edges or one spelling would bring.

All graphs are made up for the tests.
"""

import itertools
import random
import unicodedata
from trianglekit.plans import quality

from helpers import brute_triangles, clean
from test_expected_rows import save_corpus
from test_restarts import save


def timed(spark, rows, name="record_id"):
    """``rows``: graph, source, destination and a second."""
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  f"{name} long, graph_name string, src string, dst string, second long")
    return frame.selectExpr(name, "graph_name", "src", "dst", "timestamp_seconds(second) as event_time")


def test_one_spelling_brings_triangles(spark, scratch):
    rng = random.Random(7)
    labels = ["a", "A", "b", " B", "c", "é", "é", "É", "ß", "SS", "d"]
    files = {f"f{i}": [",".join(rng.sample(labels, 2)) for _ in range(14)] for i in range(6)}
    files |= {"plain": ["a,b", "b,c", "x,a"], "has it": ["a,b", "b,c", "c,a", "A,c"]}
    save_corpus(spark, scratch, files)
    look, expected = lambda label: unicodedata.normalize("NFC", label).casefold().strip(), set()
    for path, lines in files.items():
        edges = clean(tuple(line.strip().split(",")) for line in lines)
        own = {tuple(sorted(map(look, t))) for t in brute_triangles(edges)}
        expected |= {(path, *t) for t in brute_triangles(clean((look(u), look(v)) for u, v in edges)) - own}
    found = [tuple(r) for r in quality.triangles_hidden_by_spelling(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 3


def test_hidden_triangles_meet_by_numbers(spark, scratch):
    save_corpus(spark, scratch, {"f": ["a,b", "b,c", "x,A", "A,c"]})
    found = quality.triangles_hidden_by_spelling(spark, scratch)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(a#" in plan and "hashpartitioning(path#" not in plan
    assert [tuple(r) for r in found.collect()] == [("f", "a", "b", "c")]
