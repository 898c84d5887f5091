"""Training matrices, the handset-change model and its scores, and LIBSVM text.

Models are Spark ML pipelines: the same fitted feature transform scores the
training and the test rows. Scores are the continuous class-1 probability, never
the 0/1 prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.functions.codes import strip_space
from handsetiq.operators.features import MODEL_INPUT_COLUMNS

MISSING = -1.0

# Defaults of the handset-change model: 210 rounds of depth-10 trees, step 0.23, seed 10000.
HANDSET_MODEL_PARAMS = {"maxIter": 210, "maxDepth": 10, "stepSize": 0.23, "seed": 10000}
# Defaults of the LIBSVM classifier, for the booster with penalised leaves.
LIBSVM_MODEL_PARAMS = {"rounds": 15, "depth": 5, "step": 1.0, "penalty": 2.5}


def with_model_inputs(features: DataFrame, label_col: str = "is_change", inputs: Sequence[str] = MODEL_INPUT_COLUMNS) -> DataFrame:
    """Feature rows with doubles for the model inputs (null -> -1) and a double ``label``."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c) for c in inputs]
    keep = [c for c in features.columns if c not in inputs]
    return features.select(*keep, *filled, F.col(label_col).cast("double").alias("label"))


def assembler(inputs: Sequence[str] = MODEL_INPUT_COLUMNS) -> VectorAssembler:
    """The model inputs as one vector column."""
    return VectorAssembler(inputCols=list(inputs), outputCol="features", handleInvalid="error")


def training_matrix(features: DataFrame) -> DataFrame:
    """(month, IMSI, label, features array<double>) with -1 for missing values."""
    vec = assembler().transform(with_model_inputs(features))
    return vec.select("month", "IMSI", "label", vector_to_array("features").alias("features"))


def handset_pipeline(inputs: Sequence[str] = MODEL_INPUT_COLUMNS, **params) -> Pipeline:
    """Feature vector plus boosted trees, with the handset-change defaults unless overridden."""
    p = dict(HANDSET_MODEL_PARAMS)
    p.update(params)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", **p)
    return Pipeline(stages=[assembler(inputs), gbt])


def fit_handset_model(train_features: DataFrame, with_count: bool = False, label_col: str = "is_change", inputs: Sequence[str] = MODEL_INPUT_COLUMNS, **params):
    """Fit the handset-change pipeline (feature transform + boosted trees) on feature rows.

    The training rows are cached for the boosting passes; with ``with_count``
    their number is returned too, counted from the cache.
    """
    train = with_model_inputs(train_features, label_col, inputs).hint("rebalance").cache()
    try:
        n = train.count()
        model = handset_pipeline(inputs, **params).fit(train)
        return (model, n) if with_count else model
    finally:
        train.unpersist()


def class1_score(predictions: DataFrame, prob_col: str = "probability") -> DataFrame:
    """The continuous class-1 probability as ``score``."""
    return predictions.withColumn("score", vector_to_array(F.col(prob_col))[1])


def score_features(model: PipelineModel, features: DataFrame, label_col: str = "is_change", inputs: Sequence[str] = MODEL_INPUT_COLUMNS) -> DataFrame:
    """Apply a fitted pipeline to feature rows; adds ``label`` and ``score``."""
    return class1_score(model.transform(with_model_inputs(features, label_col, inputs)))


# ---------- LIBSVM text ----------

def parse_libsvm(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``label``, ``indices`` and ``values`` of LIBSVM text lines (surrounding space ignored)."""
    tokens = F.split(strip_space(F.col(line_col)), " ")
    pairs = F.filter(F.slice(tokens, 2, 1 << 30), lambda t: t != "")
    return lines.select(
        "*",
        tokens[0].cast("double").alias("label"),
        F.transform(pairs, lambda t: F.split(t, ":")[0].cast("int")).alias("indices"),
        F.transform(pairs, lambda t: F.split(t, ":")[1].cast("double")).alias("values"),
    )


def libsvm_vectors(parsed: DataFrame, num_features: int) -> DataFrame:
    """Dense ``features`` vectors of a pinned width (index 1 first, absent indices 0)."""
    dense = F.transform(
        F.sequence(F.lit(1), F.lit(num_features)),
        lambda i: F.when(F.array_contains("indices", i), F.element_at("values", F.array_position("indices", i).cast("int"))).otherwise(F.lit(0.0)),
    )
    return parsed.withColumn("features", array_to_vector(dense))
