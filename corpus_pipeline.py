"""From raw documents to token ids: the stages that prepare a training corpus.

Toxic documents go, one document of each group of near copies stays, secrets are
blanked out, sources are mixed to their target weights, and what is left is encoded.
Each stage gets all rows that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.llm import rank_bpe, secret_novelty, simhash_links, source_mix, toxicity_neighbors
from trianglekit.sources.storage import scratch_location
from trianglekit.sources.tables import read_table

TOXIC_FROM = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below ``TOXIC_FROM`` against the labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    index = toxicity_neighbors.fit_examples(docs, labels.where(~toxicity_neighbors.held_out(F.col("doc_id"))))
    return docs.where(toxicity_neighbors.toxicity(F.col("text"), index, spark)["score"] < TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four bits or fewer."""
    return simhash_links.keep_one_of_each(docs, radius=4, shingle_words=4)


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with ``[REDACTED]`` in place of their secrets."""
    blanked = F.transform(
        F.array(secret_novelty.secret_spans(F.col("text"))), lambda spans: secret_novelty.redact(F.col("text"), spans)
    )[0]
    clean = docs.withColumn("text", blanked)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mixture takes, repeated for every epoch that takes them."""
    return source_mix.mix_documents(docs).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with digests of the ids and of the text decoded from them."""
    return rank_bpe.with_digests(rank_bpe.encode_texts(docs, rank_bpe.read_vocabulary()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", blank_secrets),
    ("source mixture", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; each stage's rows are written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        written = scratch_location(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
