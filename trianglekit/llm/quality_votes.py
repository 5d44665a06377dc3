"""Quality of documents by weak supervision: rules vote or abstain, and their accuracies are learned.

Each rule looks at one property of a text and votes that the document is good, that
it is bad, or not at all.  No rule has to be right: expectation-maximisation finds,
without labels, how often each rule votes right on good and on bad documents, and
every document gets the probability that it is good given all of its votes.  A
document with one odd property but many good ones is kept, which a list of filters
that all must pass would drop.

The votes of all documents are counted by their pattern.  There are at most
``3 ** len(RULES)`` patterns, so every step of the estimate is a small aggregation,
whatever the number of documents.  Everything is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

BAD, GOOD, ABSTAIN = 0, 1, 2
#: How often a rule votes bad, votes good and abstains before anything is learned.
FIRST_ON_GOOD, FIRST_ON_BAD = [0.02, 0.8, 0.18], [0.25, 0.6, 0.15]

#: Each rule's property, where it votes bad, and where it votes good; in between it abstains.
RULES: dict[str, tuple[Callable[[], Column], Callable[[Column], Column], Callable[[Column], Column]]] = {
    "symbols": (lambda: F.col("n_symbols") / F.col("n_words"), lambda x: x > 0.1, lambda x: x < 0.02),
    "marked": (lambda: F.col("n_marked") / F.col("n_words"), lambda x: x > 0.1, lambda x: x < 0.02),
    "repeats": (lambda: F.col("n_repeat_words") / F.col("n_words"), lambda x: x > 0.2, lambda x: x < 0.02),
    "lines": (lambda: F.col("n_dup_lines") / F.col("n_lines"), lambda x: x > 0.3, lambda x: x < 0.05),
    "capitals": (lambda: F.col("n_capitals") / F.col("word_chars"), lambda x: x > 0.3, lambda x: x < 0.1),
    "emphasis": (lambda: F.col("n_emphasis") / F.col("n_words"), lambda x: x > 0.2, lambda x: x < 0.05),
    "variety": (lambda: F.col("n_distinct") / F.sqrt("n_words"), lambda x: x < 2.0, lambda x: x > 4.0),
    "word_length": (
        lambda: F.col("word_chars") / F.col("n_words"), lambda x: (x < 2.5) | (x > 15), lambda x: x.between(3, 10)
    ),
    "length": (lambda: F.col("n_words").cast("double"), lambda x: x < 20, lambda x: x >= 50),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _covered_words(hashes: Column) -> Column:
    """Words in the windows whose hash occurs twice or more; ``hashes`` has one for each first word."""
    def repeated(s: Column) -> Column:
        like = lambda e, k: F.coalesce(e["h"] == F.get(s, k)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda e, k: like(e, k - 1) | like(e, k + 1)), lambda e: e["i"]))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(let(ordered, repeated), lambda p: F.aggregate(
        F.transform(p, lambda at, k: F.coalesce(F.least(F.lit(WINDOW), F.get(p, k + 1) - at), F.lit(WINDOW))),
        F.lit(0), lambda total, n: total + n,
    ))


def _repeat_words(words: Column) -> Column:
    hashes = F.transform(
        F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(words, i, F.lit(WINDOW)))
    )
    counted = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(_covered_words(h)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted)


def text_properties(text: Column) -> Column:
    """A struct of what the rules look at; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")
    ))
    by_word = let(F.array_remove(F.split(text, SPACE), ""), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"), _repeat_words(w).alias("repeat"),
        F.size(F.filter(w, lambda x: x.rlike(r"[#*$%&|<>]"))).alias("marked"),
    ))
    return F.struct(by_word.alias("words"), by_line.alias("lines"), count(SPACE).alias("word_chars"),
                    count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"\P{Lu}+").alias("n_capitals"),
                    count(r"[^!?]+").alias("n_emphasis"))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the properties of every text of ``docs``; other columns are not read."""
    measured = docs.select("doc_id", text_properties(F.col("text")).alias("p"))
    columns = {"n_words": "p.words.n", "word_chars": "p.word_chars", "n_symbols": "p.n_symbols",
               "n_dup_lines": "p.lines.dup", "n_repeat_words": "p.words.repeat", "n_distinct": "p.words.distinct",
               "n_lines": "p.lines.n", "n_marked": "p.words.marked", "n_capitals": "p.n_capitals", "n_emphasis": "p.n_emphasis"}
    return measured.select("doc_id", *[F.col(c).cast("long").alias(name) for name, c in columns.items()])


def vote(measured: DataFrame) -> DataFrame:
    """Adds a column for each rule: GOOD, BAD, or ABSTAIN.

    Of a text without words only the rule on length votes.
    """
    votes = {}
    for name, (of, bad, good) in RULES.items():
        value = of() if name == "length" else F.when(F.col("n_words") > 0, of())
        votes[f"vote_{name}"] = F.when(bad(value), BAD).when(good(value), GOOD).otherwise(ABSTAIN)
    return measured.withColumns(votes)


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and how often each rule gives each vote on good and on bad ones."""

    good_share: float
    on_good: list[list[float]]
    on_bad: list[list[float]]

    def posterior(self) -> Column:
        """The probability that a document is good, given its votes."""
        # One list that votes index: the query stays the same while the estimates change.
        told = F.lit([math.log(g / b) for of_good, of_bad in zip(self.on_good, self.on_bad) for g, b in zip(of_good, of_bad)]
                     + [math.log(self.good_share / (1 - self.good_share))])
        last = 3 * len(RULES) + 0 * F.col(f"vote_{next(iter(RULES))}")
        odds = F.get(told, last)
        for i, name in enumerate(RULES):
            odds = odds + F.get(told, F.col(f"vote_{name}") + 3 * i)
        return 1 / (1 + F.exp(-odds))


def fit_votes(votes: DataFrame, steps: int = 20) -> VoteModel:
    """Estimates the model from the votes of all documents by expectation-maximisation.

    It starts from rules that are mostly right, and every estimate counts as if ten
    more documents had voted as at the start; an empty table leaves the start as it is.
    """
    columns = [f"vote_{name}" for name in RULES]
    patterns = votes.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).coalesce(1).checkpoint()

    def count(weight: Column) -> tuple[float, list[list[float]]]:
        sums = patterns.select("*", weight.alias("w")).agg(F.sum("w"), *[
            F.sum(F.when(F.col(c) == v, F.col("w"))) for c in columns for v in range(3)
        ]).first()
        sums = [float(x or 0) for x in sums]
        return sums[0], [sums[1 + 3 * i:4 + 3 * i] for i in range(len(columns))]

    total, totals = count(F.col("n"))
    start = model = VoteModel(0.85, [FIRST_ON_GOOD] * len(RULES), [FIRST_ON_BAD] * len(RULES))
    share = lambda seen, first, size: [(x + 10 * f) / (size + 10) for x, f in zip(seen, first)]
    for _ in range(steps):
        good, goods = count(F.col("n") * model.posterior())
        model = VoteModel(
            (good + 10 * start.good_share) / (total + 10),
            [share(seen, FIRST_ON_GOOD, good) for seen in goods],
            [share([t - g for t, g in zip(every, seen)], FIRST_ON_BAD, total - good) for every, seen in zip(totals, goods)],
        )
    return model


def score_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The properties and votes of every document, ``quality`` and ``kept``.

    ``docs`` has ``doc_id, text``.  Documents of under 20 words, and those whose
    repeated windows of eight words hold over 30 percent of their words, fail
    outright (``base_failed``).  The votes are learned from the others, and of these those are kept whose probability of
    being good is ``keep_from`` or more.  Every row, repeated ones too, is judged
    by itself; a null text is one without words.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    votes = vote(measure(docs).withColumn("base_failed", failed)).checkpoint()
    model = fit_votes(votes.where(~F.col("base_failed")))
    return votes.withColumn("quality", model.posterior()).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= keep_from)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's properties, its probability of being good, and whether it is kept."""
    return score_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
