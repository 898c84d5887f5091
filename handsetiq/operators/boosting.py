"""Boosted trees for what Spark's own booster lacks: a logistic loss over pairs, and leaves with a penalty.

Each round fits a regression tree to the Newton steps of all rows. One aggregation
by leaf then sets the leaves' values anew, with the penalty on their squares.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handsetiq.session import ensure_checkpoint_dir

BINS = 512
CHECKPOINT_EVERY = 5
#: Rows of less curvature count as having this much when a tree chooses its splits; leaf values use the true sums.
LEAST_CURVATURE = 1e-6

#: First and second derivative of a loss by each row's score, given the rows and bounds of their scores; None if nothing can be learnt.
Loss = Callable[[DataFrame, float, float], tuple[Column, Column] | None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


def logistic_loss(rows: DataFrame, low: float, high: float) -> tuple[Column, Column]:
    """Derivatives of the log-likelihood of 0/1 labels."""
    chance = 1 / (1 + F.exp(-F.col("score")))
    return chance - F.col("label"), chance * (1 - chance)


def pairwise_logistic_loss(rows: DataFrame, low: float, high: float) -> tuple[Column, Column] | None:
    """Derivatives of ``log(1 + exp(-(s_i - s_j)))`` over all positive rows i, averaged over all negative rows j.

    No pair is formed. The scores of each class are counted in ``BINS`` bins, which
    give the derivatives at the bins' edges; rows take theirs from the two edges
    around them. With bins of width w, the mean over the other class is off by at
    most w * w / 32.
    """
    width = max((high - low) / BINS, 1e-9)
    place = (F.col("score") - low) / width
    edge = F.least(F.greatest(F.floor(place), F.lit(0)), F.lit(BINS - 1)).cast("int")
    counted = rows.groupBy((F.col("label") == 1).alias("positive"), edge.alias("bin")).agg(F.count(F.lit(1)).alias("rows"), F.avg("score").alias("mean")).collect()
    positive, negative = (np.array([(r["rows"], r["mean"]) for r in counted if r["positive"] == own]).reshape(-1, 2).T for own in (True, False))
    if not positive.size or not negative.size:
        return None
    edges = low + width * np.arange(BINS + 1)

    def at_edges(other: np.ndarray, sign: int) -> tuple[np.ndarray, np.ndarray]:
        wrong = _sigmoid(sign * (edges[:, None] - other[1]))
        return sign * wrong @ other[0] / negative[0].sum(), (wrong * (1 - wrong)) @ other[0] / negative[0].sum()

    def between(values: np.ndarray) -> Column:
        table = F.lit(values)
        before = F.get(table, edge)
        return before + (place - edge) * (F.get(table, edge + 1) - before)

    pairs = zip(at_edges(negative, -1), at_edges(positive, 1))
    gradient, curvature = (F.when(F.col("label") == 1, between(own)).otherwise(between(other)) for own, other in pairs)
    return gradient, curvature


@dataclass
class BoostedTrees:
    """Trees, the values of their leaves, and the share of each value that counts."""

    step: float
    trees: list[DecisionTreeRegressionModel] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def add_tree(self, rows: DataFrame, number: int) -> DataFrame:
        """``rows`` with one tree's share added to ``score``."""
        placed = self.trees[number].transform(rows)
        value = F.get(F.lit(self.leaves[number]), F.col("leaf").cast("int"))
        return placed.withColumn("score", F.col("score") + self.step * value).drop("leaf")

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows``, which hold ``features``, with the sum of all trees as ``score``."""
        scored = rows.withColumn("score", F.lit(0.0))
        for number in range(len(self.trees)):
            scored = self.add_tree(scored, number)
        return scored


def fit_boosted_trees(train: DataFrame, loss: Loss, rounds: int, depth: int, step: float, penalty: float = 1.0, seed: int = 10000) -> tuple[BoostedTrees, int]:
    """Trees fitted on rows with ``features`` and a 0/1 ``label``, and the number of these rows.

    A leaf's value is minus the sum of its rows' first derivatives, over the sum of
    the second ones plus ``penalty``. An empty table, or a loss that has nothing to
    learn from, gives no trees.
    """
    ensure_checkpoint_dir(train.sparkSession)
    model, low, high = BoostedTrees(step), 0.0, 0.0
    state = train.select("features", "label", F.lit(0.0).alias("score")).hint("rebalance").checkpoint()
    size = state.count()
    for number in range(rounds if size else 0):
        derivatives = loss(state, low, high)
        if derivatives is None:
            break
        gradient, curvature = derivatives
        weight = F.greatest(curvature, F.lit(LEAST_CURVATURE))
        steps = state.select("features", gradient.alias("gradient"), curvature.alias("curvature"), weight.alias("weight"), (-gradient / weight).alias("wanted"))
        tree = DecisionTreeRegressor(labelCol="wanted", weightCol="weight", maxDepth=depth, seed=seed + number, leafCol="leaf").fit(steps).setPredictionCol("")
        sums = tree.transform(steps).groupBy("leaf").agg(F.sum("gradient").alias("gradient"), F.sum("curvature").alias("curvature")).collect()
        values = np.zeros((tree.numNodes + 1) // 2)
        for leaf in sums:
            values[int(leaf["leaf"])] = -leaf["gradient"] / (leaf["curvature"] + penalty)
        model.trees.append(tree)
        model.leaves.append(values)
        low, high = low + step * values.min(), high + step * values.max()
        before, state = state, model.add_tree(state, number)
        state = state.checkpoint() if (number + 1) % CHECKPOINT_EVERY == 0 else state.persist()
        state.count()
        before.unpersist()
    state.unpersist()
    return model, size
