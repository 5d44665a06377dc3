"""The wedge closure model on a made-up feed that grows by closing wedges."""

import datetime as dt
import random
import statistics

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from trianglekit.plans.closure import FEATURES, _deviations, closure_scores, wedge_features
from trianglekit.plans.feed import edge_observations
from trianglekit.operators.edges import clean_edges


def closing_feed(spark, seed=7):
    """Edge records (made up for the test) that grow by closing wedges, plus noise and odd rows.

    After a random start, most new edges join the two ends of a random two-path,
    so pairs with many common neighbours close more often.
    """
    rng = random.Random(seed)
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for g in ("g1", "g2"):
        labels = [f"v{i}" for i in range(300)]
        adj = {v: set() for v in labels}
        for step in range(1500):
            if step < 400 or rng.random() < 0.2:
                x, y = rng.sample(labels, 2)
            else:
                w = rng.choice([v for v in labels if len(adj[v]) >= 2])
                x, y = rng.sample(sorted(adj[w]), 2)
            adj[x].add(y)
            adj[y].add(x)
            when = start + dt.timedelta(seconds=int(step / 1500 * 365 * 86400))
            rows.append((f"r{len(rows)}", g, x, y, when))
        rows.append((f"r{len(rows)}", g, "v1", "v1", start))
        rows.append((f"r{len(rows)}", g, None, "v2", start))
        rows.append(rows[-3])
    return spark.createDataFrame(
        rows, "record_id string, graph_name string, src string, dst string, event_time timestamp")


def test_scores_rank_held_out_closures(spark):
    obs = edge_observations(closing_feed(spark))
    as_of = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    scored = closure_scores(obs, as_of, dt.timedelta(days=91)).cache()
    labelled = scored.withColumn("label", F.col("closes_later").cast("double"))
    assert labelled.where("closes_later").count() > 20
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)
    assert auc > 0.65


def test_wedge_features_are_exact(spark):
    raw = spark.createDataFrame(
        [("A", "B"), ("A", "C"), ("B", "D"), ("C", "D"), ("A", "E"), ("D", "A")],
        "src string, dst string")
    edges = clean_edges(raw.withColumn("g", F.lit("g")), ["g"])
    rows = {(r.x, r.y): r for r in wedge_features(edges, ["g"]).collect()}
    # Open wedges: B-C (via A and D), B-E, C-E and D-E (via A).
    assert set(rows) == {("B", "C"), ("B", "E"), ("C", "E"), ("D", "E")}
    bc = rows[("B", "C")]
    assert bc.n_common == 2 and bc.degree_x == 2 and bc.degree_y == 2
    assert abs(bc.jaccard - 1.0) < 1e-12
    import math
    # Common neighbours A (degree 4) and D (degree 3).
    assert abs(bc.adamic_adar - (1 / math.log(4) + 1 / math.log(3))) < 1e-12


def test_examples_spread_like_the_wedges_they_stand_for(spark):
    rows = [(1.0, 2.0, 0.5, 3.0, 5.0), (2.0, 2.0, 0.1, 4.0, 1.0), (4.0, 2.0, 0.2, 9.0, 2.0)]
    found = _deviations(spark.createDataFrame(rows, [*FEATURES, "n"]))
    for i, name in enumerate(FEATURES):
        values = [row[i] for row in rows for _ in range(int(row[-1]))]
        assert abs(found[name] - (statistics.stdev(values) or 1)) < 1e-9
