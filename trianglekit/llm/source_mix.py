"""Mixing of sources: token budgets by a tree of weights, and each leaf's share of documents.

Leaves are the sources within a language within a domain.  The budget of a node is
shared among its children by weight, but a child gets no more than it can supply:
its tokens times the epochs allowed.  What a child can't take goes to its siblings
by weight, and only what all of them together can't take reaches the ancestors'
other children, because a node's own supply is what its children can supply.
A child of weight 0 gets nothing, so it supplies nothing either.

A leaf's documents stand in a seeded random order that is another one in each
epoch.  The leaf takes whole epochs as long as its budget lasts, and of the next
epoch the documents whose tokens end within the rest of the budget.

Prefixes need running sums, but no leaf is gathered in a task: documents are
counted in ranges of their random order first, ranges before the cut are taken
whole, and only the range with the cut is ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trianglekit.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
RANGES = 4096
#: Leaves whose budgets are sent to every executor; beyond them the tables are joined by a shuffle.
BROADCAST_LEAVES = 10_000


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``budget``: what each child gets of ``parent_budget``, with shortages shared among siblings.

    ``children`` has ``weight``, ``supply`` and ``parent_budget``.  Children that
    can't take their part are those with the least supply for their weight, so the
    level at which the rest is shared follows from running sums.  Without any
    positive weight among siblings they count alike.
    """
    siblings = Window.partitionBy(*parent)
    ordered = siblings.orderBy("fill", "supply", "child")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    rest = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    weighted = children.withColumn(
        "w", F.when(F.sum("weight").over(siblings) > 0, F.col("weight")).otherwise(F.lit(1.0))
    ).withColumn("fill", F.when(F.col("w") > 0, F.col("supply") / F.col("w")).otherwise(F.lit(float("inf"))))
    levels = weighted.withColumn("level", (
        F.col("parent_budget") - F.coalesce(F.sum("supply").over(earlier), F.lit(0.0))
    ) / F.nullif(F.sum("w").over(rest), F.lit(0.0)))
    reached = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(siblings)
    budget = F.when(F.col("w") == 0, 0.0).otherwise(
        F.least("supply", F.coalesce(reached, F.lit(float("inf"))) * F.col("w"))
    )
    return levels.withColumn("budget", budget).drop("w", "fill", "level")


def _weigh(nodes: DataFrame, weights: DataFrame, depth: int) -> DataFrame:
    """Adds ``child``, the name of each node, and its ``weight``: the one given for its place, else for its name, else 1."""
    above, level = LEVELS[:depth], LEVELS[depth]
    own = weights.where(F.col("level") == level)
    anywhere = own.where(F.col("within").isNull()).select(F.col("name").alias("child"), F.col("weight").alias("named"))
    placed = own.where(F.col("within").isNotNull()).select(
        F.col("name").alias("child"), F.col("within").alias("place"), F.col("weight").alias("given")
    )
    nodes = nodes.withColumn("child", F.col(level)).withColumn("place", F.array(*above).cast("array<string>"))
    weighed = nodes.join(F.broadcast(placed), ["child", "place"], "left").join(F.broadcast(anywhere), "child", "left")
    return weighed.withColumn("weight", F.coalesce("given", "named", F.lit(1.0)).cast("double")).drop(
        "place", "given", "named")


def leaf_budgets(leaves: DataFrame, weights: DataFrame, total: float | None, max_epochs: float) -> DataFrame:
    """``domain, lang, source, tokens, budget`` of every leaf.

    ``leaves`` has the tokens of each leaf.  ``weights`` has ``level, name,
    weight``: the weight of each named node among its siblings; nodes that it does
    not name weigh 1.  It may have ``within``, a list of the names above a node from
    the domain on, and then holds at that place only and before a weight without one.
    ``total`` is the budget of the root, by default all tokens.
    """
    if "within" not in weights.columns:
        weights = weights.withColumn("within", F.lit(None).cast("array<string>"))
    levels: list[DataFrame] = []
    nodes = leaves.withColumn("supply", F.col("tokens") * F.lit(float(max_epochs)))
    for depth in reversed(range(len(LEVELS))):
        above = LEVELS[:depth]
        siblings = Window.partitionBy(*above or [F.lit(0)])
        nodes = _weigh(nodes, weights, depth).withColumn(
            "wanted", (F.col("weight") > 0) | (F.sum("weight").over(siblings) <= 0))
        levels.insert(0, nodes)
        nodes = nodes.groupBy(*above).agg(
            F.coalesce(F.sum(F.when(F.col("wanted"), F.col("supply"))), F.lit(0.0)).alias("supply"),
            F.sum("tokens").alias("tokens"))
    budgets = None
    for depth, nodes in enumerate(levels):
        above, path = list(LEVELS[:depth]), list(LEVELS[: depth + 1])
        if budgets is None:
            root = F.sum("tokens").over(Window.partitionBy(F.lit(0))) if total is None else F.lit(float(total))
            nodes = nodes.withColumn("parent_budget", root.cast("double"))
        else:
            nodes = nodes.join(budgets, above)
        shared = share_budget(nodes, above or [F.lit(0)])
        budgets = shared.select(*path, F.col("budget").alias("parent_budget"))
    return shared.select(*LEVELS, "tokens", "budget")


def n_tokens(text: Column) -> Column:
    """The number of words of a text, which budgets are counted in."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(trimmed, r"[\x20\x09-\x0D]+", "")).cast("long")


def mix_sources(
    docs: DataFrame, weights: DataFrame, domain: Column, total: float | None = None,
    max_epochs: int = 4, seed: int = 17,
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, once for every epoch in which they are taken.

    Returns ``row`` (all columns of ``docs`` as one struct, so any names may be
    used), ``domain, lang, source, tokens, epoch, budget``.  ``docs`` needs
    ``doc_id, text, lang, source``.  Null names of the tree are the name "".
    Documents without a word take no tokens and come with every epoch that their
    leaf begins.  Equal rows stand together in the order, so they are taken or left
    together.  An empty table gives no rows.
    """
    named = docs.select(
        F.struct("*").alias("row"), n_tokens(F.col("text")).alias("tokens"),
        *[F.coalesce(c.cast("string"), F.lit("")).alias(n)
          for n, c in (("domain", domain), ("lang", F.col("lang")), ("source", F.col("source")))],
        F.xxhash64("doc_id", "text").alias("key"),
    )
    sizes = named.select(*LEVELS, "key", "tokens").checkpoint()
    leaves = sizes.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(leaves, weights, total, max_epochs).select(
        *LEVELS, "budget",
        F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).alias("whole"),
        F.when(F.col("tokens") > 0, F.pmod(F.col("budget"), F.col("tokens").cast("double"))).otherwise(0.0).alias("rest"),
    ).checkpoint()

    near = F.broadcast if budgets.count() <= BROADCAST_LEAVES else lambda frame: frame

    def order(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch, F.col("key"))

    # The epoch that is cut short: its tokens by ranges of the order, then the order within one range.
    cut = sizes.join(near(budgets), [*LEVELS]).withColumn("order", order(F.col("whole")))
    cut = cut.withColumn("range", F.shiftright("order", 64 - (RANGES - 1).bit_length()))
    ranges = cut.groupBy(*LEVELS, "range").agg(F.sum("tokens").alias("n"), F.first("rest").alias("rest"))
    running = F.sum("n").over(Window.partitionBy(*LEVELS).orderBy("range"))
    border = ranges.withColumn("through", running).where(F.col("through") > F.col("rest")).groupBy(*LEVELS).agg(
        F.min(F.struct("range", (F.col("through") - F.col("n")).alias("before"))).alias("b")
    ).select(*LEVELS, "b.*")
    at_border = cut.join(near(border), [*LEVELS, "range"]).withColumn(
        "through", F.col("before") + F.sum("tokens").over(Window.partitionBy(*LEVELS, "range").orderBy("order"))
    )
    last = at_border.where(F.col("through") <= F.col("rest")).groupBy(*LEVELS).agg(F.max("order").alias("last"))
    start = F.shiftleft(F.col("range").cast("long"), 64 - (RANGES - 1).bit_length())
    limits = budgets.join(border, [*LEVELS], "left").join(last, [*LEVELS], "left").select(
        *LEVELS, "budget", "whole", "rest", start.alias("start"), "last"
    )
    taken = named.join(near(limits), [*LEVELS]).withColumn("order", order(F.col("whole")))
    in_rest = (F.col("rest") > 0) & (
        F.coalesce(F.col("order") < F.col("start"), F.lit(True)) | F.coalesce(F.col("order") <= F.col("last"), F.lit(False))
    )
    partly = F.when(in_rest, F.array("whole")).otherwise(F.array().cast("array<bigint>"))
    wholly = F.when(F.col("whole") > 0, F.sequence(F.lit(0).cast("long"), F.col("whole") - 1)).otherwise(
        F.array().cast("array<bigint>")
    )
    return taken.select(
        "row", *LEVELS, "tokens", F.explode(F.concat(wholly, partly)).alias("epoch"), "budget"
    )


def default_weights(spark: SparkSession) -> DataFrame:
    """Target weights of a general mixture: two domains, and English before the other languages."""
    return spark.createDataFrame(
        [("domain", "short", 1.0), ("domain", "long", 1.0), ("lang", "en", 6.0), ("lang", "de", 2.0),
         ("lang", "fr", 2.0), ("lang", "es", 2.0)],
        "level string, name string, weight double",
    )


def length_domain(text: Column) -> Column:
    """The domain of a text in a corpus that names none: short or long reading."""
    return F.when(F.length(text) > 4000, "long").otherwise("short")


def mix_documents(docs: DataFrame) -> DataFrame:
    """:func:`mix_sources` with the default weights and as many tokens as ``docs`` has."""
    return mix_sources(docs, default_weights(docs.sparkSession), length_domain(F.col("text")))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that the mixture takes: their place in the tree, tokens and epoch."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return mix_documents(docs).select("row.doc_id", "domain", "lang", "source", "tokens", "epoch", "budget")
