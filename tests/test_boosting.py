"""Losses against brute force, and leaves worked out by hand."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from handsetiq.operators import boosting


def rows(spark, values):
    table = spark.createDataFrame([(float(x), float(y)) for x, y in values], "x double, label double")
    return table.select(array_to_vector(F.array("x")).alias("features"), "label")


def test_pairwise_derivatives_match_all_pairs(spark):
    rnd = np.random.default_rng(4)
    scores, labels = np.round(rnd.normal(size=200) * 3, 1), (rnd.random(200) < 0.2).astype(float)
    low, high = scores.min() - 1, scores.max() + 2
    state = spark.createDataFrame([(i, float(s), float(y)) for i, (s, y) in enumerate(zip(scores, labels))], "id int, score double, label double")
    got = state.select("id", *boosting.pairwise_logistic_loss(state, low, high)).orderBy("id").collect()
    positive, negative = scores[labels == 1], scores[labels == 0]
    error = ((high - low) / boosting.BINS) ** 2 / 32
    for (_, gradient, curvature), score, label in zip(got, scores, labels):
        wrong = 1 / (1 + np.exp(score - negative if label else positive - score))
        share = len(wrong) / len(negative)
        assert abs(gradient - (-1 if label else 1) * wrong.mean() * share) <= error * share + 1e-12
        assert abs(curvature - (wrong * (1 - wrong)).mean() * share) <= error * share + 1e-12


def test_leaves_shrink_by_the_penalty(spark):
    # Left leaf: gradients 3 * 0.5 - 0.5, right leaf: 4 * -0.5; each has 4 * 0.25 of curvature.
    table = rows(spark, [(0, 0), (0, 0), (0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (1, 1)])
    model, size = boosting.fit_boosted_trees(table, boosting.logistic_loss, rounds=1, depth=1, step=0.5, penalty=2.5)
    assert size == 8 and model.leaves[0].tolist() == pytest.approx([-1 / 3.5, 2 / 3.5])
    assert sorted({r["score"] for r in model.score(table).collect()}) == pytest.approx([-0.5 / 3.5, 1 / 3.5])


@pytest.mark.parametrize("values", [[], [(0, 1), (1, 1)]])
def test_nothing_to_rank(spark, values):
    model, size = boosting.fit_boosted_trees(rows(spark, values), boosting.pairwise_logistic_loss, rounds=2, depth=2, step=0.3)
    assert size == len(values) and not model.trees


def test_pairs_are_ranked(spark):
    table = rows(spark, [(x, x % 7 > 4) for x in range(28)])
    model, _ = boosting.fit_boosted_trees(table, boosting.pairwise_logistic_loss, rounds=7, depth=5, step=0.5)
    scored = model.score(table).groupBy("label").agg(F.min("score"), F.max("score")).orderBy("label").collect()
    assert len(model.trees) == 7 and scored[0]["max(score)"] < scored[1]["min(score)"]
