"""Which open wedges of the edge feed will close into triangles.

An open wedge is an unconnected pair ``x, y`` with a common neighbour; when
the edge ``x - y`` arrives, every common neighbour closes a triangle with it.
The job learns from the feed's own history:

1. the feed's clean edges with the time each was first observed;
2. the graph as it stood at ``as_of - horizon`` and its open wedges, each
   labelled by whether its edge was observed before ``as_of``;
3. a logistic regression (Spark ML, trained across the cluster) on link
   features of each wedge: common neighbours, Adamic-Adar, Jaccard and the
   endpoint degrees;
4. the open wedges of the graph at ``as_of``, scored by that model.

The scored rows also say whether the edge was observed in the following
``horizon`` (``closes_later``), so the score can be checked on data the model
never saw.  Vertices are numbered once, and graph names and labels join the
wedges at the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trianglekit.operators.neighbors import open_wedges
from trianglekit.operators.triangles import materialize, number_graphs, vertex_degrees
from trianglekit.plans.feed import BY_GRAPH, DEFAULT_AS_OF, edge_observations, records

DEFAULT_HORIZON = dt.timedelta(days=91)
FEATURES = ["log_common", "adamic_adar", "jaccard", "log_degree_product"]


def _numbered_features(edges: DataFrame, vertices: DataFrame, by: list[str], later: DataFrame | None = None) -> DataFrame:
    """``*by, x, y, n_common, adamic_adar, jaccard, degree_x, degree_y, arrives`` per open wedge of numbered edges."""
    degrees = vertex_degrees(edges.select(F.col("x").alias("u"), F.col("y").alias("v"))).withColumnRenamed("vertex", "number")
    ends = materialize(vertices.select(*by, "vertex", "number").join(degrees, "number"))
    of_end = lambda end: [F.col("number").alias(end), F.col("vertex").alias(f"label_{end}"), F.col("degree").alias(f"degree_{end}")]
    wedges = open_wedges(edges, later).join(ends.select(*by, *of_end("x")), "x").join(ends.select(*of_end("y")), "y")
    union_size = F.col("degree_x") + F.col("degree_y") - F.col("n_common")
    return wedges.select(*by, F.col("label_x").alias("x"), F.col("label_y").alias("y"), "n_common", "adamic_adar",
                         (F.col("n_common") / union_size).alias("jaccard"), "degree_x", "degree_y", "arrives")


def wedge_features(edges: DataFrame, by: list[str]) -> DataFrame:
    """``*by, x, y, n_common, adamic_adar, jaccard, degree_x, degree_y`` per open wedge ``x < y``."""
    vertices, numbered = number_graphs(edges, by, named=False, by_degree=False)
    return _numbered_features(numbered, vertices, by).drop("arrives")


def _model_inputs(features: DataFrame) -> DataFrame:
    return features.withColumns({
        "log_common": F.log1p(F.col("n_common").cast("double")),
        "log_degree_product": F.log1p(F.col("degree_x").cast("double") * F.col("degree_y")),
    })


def _deviations(examples: DataFrame) -> dict[str, float]:
    """The standard deviation of each feature over all wedges, of which an example stands for ``n``.

    The model's own scaling takes weights for something else than repeated rows.  A constant feature gets 1.
    """
    total = F.sum("n")
    means = examples.agg(*[(F.sum(F.col("n") * F.col(f)) / total).alias(f) for f in FEATURES]).first()
    if means[0] is None:
        return dict.fromkeys(FEATURES, 1.0)
    squares = examples.agg(*[
        F.sqrt(F.sum(F.col("n") * (F.col(f) - means[f]) ** 2) / F.greatest(total - 1, F.lit(1.0))).alias(f) for f in FEATURES]).first()
    return {f: squares[f] or 1.0 for f in FEATURES}


def closure_scores(observations: DataFrame, as_of: dt.datetime, horizon: dt.timedelta,
                   by: list[str] | None = None) -> DataFrame:
    """Train on the graph at ``as_of - horizon`` and score the open wedges at ``as_of``.

    ``observations`` has ``*by, u, v, first_seen`` for every clean edge.
    """
    by = BY_GRAPH if by is None else by
    seen = F.col("first_seen")
    train_cut = F.lit(as_of - horizon)
    cut, later = F.lit(as_of), F.lit(as_of + horizon)
    vertices, edges = number_graphs(observations, by, named=False, by_degree=False, keep=["first_seen"])

    train = _numbered_features(edges.where(seen < train_cut), vertices, by, edges.where((seen >= train_cut) & (seen < cut)))
    # Very many wedges have equal features; they are one example with their number as its weight.
    examples = materialize(_model_inputs(train).groupBy(*FEATURES, F.col("arrives").cast("double").alias("label")).agg(
        F.count(F.lit(1)).cast("double").alias("n")))
    deviations = _deviations(examples)
    assembler = VectorAssembler(inputCols=[f"_{f}" for f in FEATURES], outputCol="features")
    assembled = lambda rows: assembler.transform(rows.withColumns({f"_{f}": F.col(f) / deviations[f] for f in FEATURES}))
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="n", maxIter=50, regParam=0.01,
                               standardization=False).fit(assembled(examples))

    current = _numbered_features(edges.where(seen < cut), vertices, by, edges.where((seen >= cut) & (seen < later)))
    scored = model.transform(assembled(_model_inputs(current))).withColumnRenamed("arrives", "closes_later")
    return scored.select(
        *by, "x", "y", "n_common", "adamic_adar", "jaccard", "degree_x", "degree_y",
        vector_to_array("probability")[1].alias("score"), "closes_later",
    )


def wedge_closure_model(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF,
                        horizon: dt.timedelta = DEFAULT_HORIZON) -> DataFrame:
    """``graph_name, x, y, n_common, adamic_adar, jaccard, degree_x, degree_y, score, closes_later``.

    Every open wedge of every feed graph at ``as_of`` with the modelled chance
    that its closing edge arrives within ``horizon``.
    """
    return closure_scores(edge_observations(records(spark, data_dir)), as_of, horizon)
