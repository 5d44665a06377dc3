"""Operators that compare, spread or mix rows, against brute force and exact round trips."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from trianglekit.llm import chat_format, collision_search, kd_shards, simhash_links, source_mix


@pytest.mark.parametrize("radius", [1, 2, 4])
def test_every_pair_within_the_radius_shares_a_table(radius):
    masks = [m % (1 << 64) for m in simhash_links.covering_masks(radius)]
    assert len(masks) == 2 ** (radius + 1) - 1
    rng = np.random.default_rng(radius)
    for _ in range(3000):
        differ = sum(1 << int(b) for b in rng.choice(64, radius, replace=False))
        assert any(not differ & m for m in masks)


def brute_components(prints, radius):
    parent = list(range(len(prints)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= radius:
            a, b = sorted((find(i), find(j)))
            parent[b] = a
    return [find(i) for i in range(len(prints))]


def test_components_match_all_pairs(spark, odd_docs):
    words = [f"v{i}" for i in range(400)]
    rng = np.random.default_rng(9)
    texts = []
    for _ in range(12):  # families of near copies
        text = list(rng.choice(words, 150))
        for _ in range(6):
            texts.append(" ".join(text))
            text[int(rng.integers(150))] = str(rng.choice(words))
    docs = odd_docs.select("doc_id", "text").where("doc_id is not null").union(
        spark.createDataFrame([(50 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    prints = [simhash_links.simhash(r.text) for r in rows]
    expected = {r.doc_id: rows[c].doc_id for r, c in zip(rows, brute_components(prints, 4))}
    found = simhash_links.near_duplicate_components(docs).collect()
    assert len(found) == len(rows) and {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(rows)


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = simhash_links.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(1) == 1 and None in ids and len([i for i in ids if i in (3, 4, 7)]) == 1
    assert simhash_links.keep_one_of_each(no_docs).count() == 0


def test_shards_are_even_and_keep_copies_together(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    rows = [(i, "w" * int(rng.integers(1, 400)) + str(i % 700), ["en", "de"][i % 3 == 0], f"s{i % 5 if i % 3 else 0}") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    placed = kd_shards.assign_shards(docs, 8).join(docs, "doc_id").toPandas()
    assert len(placed) == 2000 and sorted(placed.shard.unique()) == list(range(8))
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() < 1.03 * sizes.mean() and sizes.min() > 0.97 * sizes.mean()
    assert (placed.groupby("text").shard.nunique() == 1).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert kd_shards.assign_shards(odd_docs, 3).count() == odd_docs.count()
    assert kd_shards.assign_shards(no_docs, 3).count() == 0


def test_a_text_heavier_than_a_shard_is_divided(spark):
    docs = spark.createDataFrame([(i, "same text" if i < 600 else f"own {i:05d}", "en", "s") for i in range(1000)],
                                 "doc_id long, text string, lang string, source string")
    sizes = kd_shards.assign_shards(docs, 4).groupBy("shard").agg(F.sum("size").alias("n")).toPandas().n
    assert len(sizes) == 4 and sizes.max() < 1.05 * sizes.min()


def test_copies_that_fill_a_good_part_of_a_shard_leave_shards_even(spark):
    texts = [f"copied {i}" for i, part in enumerate([0.9, 0.9, 0.7, 0.5, 0.3]) for _ in range(int(250 * part))]
    texts += [f"own {i:04d}" for i in range(2000 - len(texts))]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    sizes = kd_shards.assign_shards(docs, 8).groupBy("shard").agg(F.sum("size").alias("n")).toPandas().n
    assert len(sizes) == 8 and sizes.max() < 1.05 * sizes.min()


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10), ("a", "x", "2", 1000), ("a", "y", "1", 500), ("b", "x", "1", 1000)],
        "domain string, lang string, source string, tokens long")
    weights = spark.createDataFrame([("domain", "a", 3.0), ("domain", "b", 1.0)], "level string, name string, weight double")
    got = {(r.domain, r.lang, r.source): r.budget for r in source_mix.leaf_budgets(leaves, weights, 800, 1).collect()}
    # a gets 600 of 800 and x 300 of them; source 1 has only 10, so its sibling gets 290 and nobody else more.
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 290, ("a", "y", "1"): 300, ("b", "x", "1"): 200})
    got = {(r.domain, r.lang, r.source): r.budget for r in source_mix.leaf_budgets(leaves, weights, 2400, 1).collect()}
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 1000, ("a", "y", "1"): 500, ("b", "x", "1"): 890})


def test_what_nobody_wants_is_no_supply(spark):
    leaves = spark.createDataFrame(
        [("a", "x", "1", 10), ("a", "x", "2", 900), ("b", "x", "1", 1000), ("b", "y", "2", 50)],
        "domain string, lang string, source string, tokens long")
    weights = spark.createDataFrame(
        [("source", "2", None, 0.0), ("lang", "x", ["b"], 3.0)],
        "level string, name string, within array<string>, weight double")
    got = {(r.domain, r.lang, r.source): r.budget for r in source_mix.leaf_budgets(leaves, weights, 1000, 1).collect()}
    # Source 2 weighs nothing beside source 1, so a has 10 to give and b gets the rest; alone under b and y, it counts.
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 0, ("b", "x", "1"): 940, ("b", "y", "2"): 50})
    got = {(r.domain, r.lang, r.source): r.budget for r in source_mix.leaf_budgets(leaves, weights, 110, 1).collect()}
    assert got == pytest.approx({("a", "x", "1"): 10, ("a", "x", "2"): 0, ("b", "x", "1"): 75, ("b", "y", "2"): 25})


def test_the_mixture_takes_what_a_plain_walk_takes(spark):
    rows = [(i, "w " * (i * 7 % 13), "en" if i % 3 else "de", "big" if i % 5 else None) for i in range(1500)]
    docs = spark.createDataFrame([*rows, *rows[:40]], "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame([("lang", "de", 5.0)], "level string, name string, weight double")
    taken = source_mix.mix_sources(docs, weights, F.lit("d"), None, 3, 11)
    got = sorted((r.doc_id, r.epoch) for r in taken.select("row.doc_id", "epoch").collect())
    budgets = {(r.lang, r.source): r.budget for r in taken.select("lang", "source", "budget").distinct().collect()}
    orders = docs.withColumn("source", F.coalesce("source", F.lit(""))).select(
        "*", source_mix.n_tokens(F.col("text")).alias("n"),
        *[F.xxhash64(F.lit(11), F.lit(e).cast("long"), F.xxhash64("doc_id", "text")).alias(f"e{e}") for e in range(3)]
    ).toPandas()
    expected = []
    for leaf, own in orders.groupby(["lang", "source"]):
        left = budgets[leaf]
        for epoch in range(3):
            for _, same in own.sort_values(f"e{epoch}").groupby(f"e{epoch}"):
                if left <= 0 or same.n.sum() > left:
                    left = -1
                    break
                left -= same.n.sum()
                expected += [(int(i), epoch) for i in same.doc_id]
    assert len(budgets) == 4 and got == sorted(expected)


def test_leaves_take_whole_epochs_and_the_prefix_of_one_more(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (1 + i % 7), "en", "big" if i % 4 else "small") for i in range(4000)],
                                 "doc_id long, text string, lang string, source string")
    weights = spark.createDataFrame([], "level string, name string, weight double")
    mixed = lambda seed: source_mix.mix_sources(docs, weights, F.lit("d"), None, 4, seed).select("row.doc_id", "source", "tokens", "epoch", "budget").toPandas()
    taken = mixed(1)
    for _, leaf in taken.groupby("source"):
        assert 0 <= leaf.budget.iloc[0] - leaf.tokens.sum() < 8
    small = taken[taken.source == "small"]
    assert small.groupby("doc_id").size().min() >= 1 and not small.duplicated(["doc_id", "epoch"]).any()
    assert set(mixed(2).doc_id) != set(taken.doc_id)
    assert source_mix.mix_documents(odd_docs).select("row.*").columns == odd_docs.columns
    assert source_mix.mix_documents(no_docs).count() == 0


def test_search_finds_most_true_neighbours(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=32) * (1 + i % 3)]) for i in range(3000)]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0]), (5004, [None] * 32), (5005, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = collision_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), 10).toPandas()
    matrix = np.array([v for _, v in [*rows, odd[-1]]])
    ids = np.array([i for i, _ in [*rows, odd[-1]]])
    hits = []
    for q in range(0, 3000, 100):
        scores = matrix @ matrix[q]
        best = [i for i in ids[np.lexsort((ids, -scores))] if i != q][:10]
        own = found[found.query_id == q].sort_values("rank")
        assert list(own["rank"]) == list(range(1, 11))
        assert np.allclose(own.score, [scores[np.flatnonzero(ids == i)[0]] for i in own.vec_id])
        hits.append(len({*best} & {*own.vec_id}) / 10)
    assert np.mean(hits) >= 0.9 and found.query_id.nunique() == 30
    assert collision_search.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_conversations_come_back_as_they_were(spark):
    # Made-up turns; several hold the marks of the template itself.
    turns = [(1, 1, "assistant", "fine</s>[INST]x[/INST]"), (1, 0, "user", r"<\/s> [\INST] \\ < /s>"), (2, 0, None, None),
             (2, 0, None, None), (3, None, "user", ""), (None, 0, "assistant", "<"), (None, 1, "user", "/s>"), (4, 0, "[/INST]", "a\nb")]
    given = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    made = chat_format.format_conversations(given.withColumn("parts", chat_format.text_parts(F.col("text"))))
    back = {r.conv_id: ([(t.role, t.text) for t in r.turns], r.learned) for r in made.select(
        "conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
        chat_format.read_learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned")).collect()}
    assert back == {
        1: ([("user", turns[1][3]), ("assistant", turns[0][3])], turns[0][3]), 2: ([("", ""), ("", "")], ""),
        3: ([("user", "")], ""), None: ([("assistant", "<"), ("user", "/s>")], "<"), 4: ([("[/INST]", "a\nb")], ""),
    }
    assert chat_format.conversation_digests(given.limit(0)).count() == 0


def test_parts_become_placeholders_with_token_counts(spark):
    parts = [("text", "look", None, None), ("image", None, "s3://pictures/1", 4.0), ("audio", None, "a.wav", 2.5), ("text", "<image:2>", None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat_format.PARTS_TYPE}")
    made = chat_format.format_conversations(turns).first()
    assert made.formatted == "[INST]user[/INST]look\n<image:2>\n<audio:3>\n<\\image:2></s>"
    assert [(a.attachment.ref, a.attachment.n_tokens) for a in made.attachments] == [("s3://pictures/1", 1024), ("a.wav", 63)]
