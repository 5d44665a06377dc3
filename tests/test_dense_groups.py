"""Directed cycles, wedge hubs, components and truss communities on small made-up graphs."""

import itertools
import random

from pyspark.sql import functions as F

from trianglekit.plans import corpus, feed

from helpers import brute_components, brute_triangles, brute_truss, clean
from test_expected_rows import save_corpus


def save_feed(spark, folder, rows):
    """``rows``: graph, source, destination and the day of 2026 from 0."""
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "record_id long, graph_name string, src string, dst string, day int")
    at = F.expr("timestamp'2026-01-01T00:00:00Z' + make_dt_interval(day)")
    frame.select("record_id", "graph_name", "src", "dst", at.alias("event_time"), at.alias("ingest_time")).write.parquet(
        f"{folder}/edge_records.parquet")


def test_directed_cycles_match_brute_force(spark, scratch):
    rng = random.Random(2)
    rows = [(g, rng.choice("ABCabc 10"), rng.choice("ABCabc 10"), 1) for g in ("g", "h") for _ in range(45)]
    rows += [("both ways", *pair, 1) for pair in itertools.permutations("xyz", 2)] + rows[:5] + [("g", None, "A", 1), ("g", "A", None, 1)]
    save_feed(spark, scratch, rows)
    links = {row[:3] for row in rows}
    labels = {v for row in rows for v in row[1:3] if v}
    expected = {(g, a, b, c) for g in {r[0] for r in rows} for a, b, c in itertools.permutations(labels, 3)
                if a < min(b, c) and {(g, a, b), (g, b, c), (g, c, a)} <= links}
    found = [tuple(r) for r in feed.feed_directed_cycles(spark, scratch).collect()]
    assert len(found) == len(set(found)) and set(found) == expected
    assert sorted(r for r in found if r[0] == "both ways") == [("both ways", "x", "y", "z"), ("both ways", "x", "z", "y")]


def test_hubs_that_make_half_of_the_wedges(spark, scratch):
    fan = lambda hub, n: [f"{hub},{hub}{i}" for i in range(n)]
    save_corpus(spark, scratch, {
        "half": fan("b", 3) + fan("c", 3) + fan("a", 4),  # 6 of 12 wedges: exactly half
        "ties": [line for hub in "edcba" for line in fan(hub, 3)],  # 15 wedges, so three of five hubs
        "one over": fan("a", 4) + fan("b", 3) + fan("c", 3) + fan("d", 2), "flat": ["a,b", "c,d", "x,x"], "bad": ["nothing"]})
    found = {(r.path, r.vertex, r.n_wedges, round(r.share, 6)) for r in corpus.hub_wedge_report(spark, scratch).collect()}
    assert found == {("half", "a", 6, 0.5), *(("ties", v, 3, 0.2) for v in "abc"), ("one over", "a", 6, round(6 / 13, 6)),
                     ("one over", "b", 3, round(3 / 13, 6))}


def test_components_follow_long_chains_within_their_file(spark, scratch):
    chain = [f"{i + 1:03},{i:03}" for i in range(200)]
    save_corpus(spark, scratch, {"chain": random.Random(1).sample(chain, 200), "f": ["b,a", "B,b", ",z", "x,x", "q,p"], "g": ["b,c", "a,d"]})
    found = {tuple(r) for r in corpus.connected_components_all_files(spark, scratch).collect()}
    assert found == {*(("chain", f"{i:03}", "000") for i in range(201)), *(("f", v, "B") for v in "abB"), ("f", "", ""), ("f", "z", ""),
                     ("f", "p", "p"), ("f", "q", "p"), ("g", "b", "b"), ("g", "c", "b"), ("g", "a", "a"), ("g", "d", "a")}


def test_truss_communities_as_of_a_time(spark, scratch):
    cliques = [pair for group in ("abcd", "defg", "wxyz") for pair in itertools.combinations(group, 2)]
    rows = [("g", *pair, 10) for pair in cliques] + [("g", "z", "a", 10), ("late", "a", "b", 300)]
    rows += [("late", *pair, 180 + (pair == ("a", "b"))) for pair in itertools.combinations("abcd", 2)]  # 1 July is day 181
    save_feed(spark, scratch, rows)
    edges = clean([row[1:3] for row in rows if row[0] == "g"])
    dense = {e for e, k in brute_truss(edges).items() if k >= 4}
    expected = {("g", *side, *smallest[:2]) for (a, b, c), smallest in brute_components(brute_triangles(dense)).items()
                for side in ((a, b), (a, c), (b, c))}
    found = feed.edge_truss_communities_per_feed(spark, scratch)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) == 18
    assert feed.edge_truss_communities_per_feed(spark, scratch, k=6).count() == 0
