"""Model jobs: training matrices, out-of-time splits, boosted trees, scoring and AUC.

The registered jobs train fewer rounds than the production defaults in
:mod:`handsetiq.operators.model` (the boosting loop is sequential and its cost
grows with rounds); pass ``rounds=`` to use the full 210.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.operators import boosting, features, forecast, metrics
from handsetiq.operators import model as model_ops
from handsetiq.operators import usage as usage_ops
from handsetiq.plans import subscribers
from handsetiq.session import Scratch, ensure_checkpoint_dir, new_work_dir
from handsetiq.sources import tables
from handsetiq.sources.sinks import is_written

QUICK_ROUNDS = 20
DEPTH = model_ops.HANDSET_MODEL_PARAMS["maxDepth"]
LIBSVM_WIDTH = 126


def _feature_rows(spark: SparkSession, base_dir: str, months: list[str]) -> DataFrame:
    return subscribers.features_for_months(spark, base_dir, months)


def assemble_training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled 34-wide vectors (-1 = missing) for the training and test months."""
    feats = _feature_rows(spark, base_dir, [subscribers.TRAIN_MONTH, subscribers.TEST_MONTH])
    return model_ops.training_matrix(feats)


def split_train_test_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sizes and positives of the out-of-time training and test splits."""
    feats = _feature_rows(spark, base_dir, [subscribers.TRAIN_MONTH, subscribers.TEST_MONTH])
    split = F.when(F.col("month") == subscribers.TRAIN_MONTH, F.lit("train")).otherwise(F.lit("test"))
    return feats.groupBy(split.alias("split"), "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("is_change") == 1, 1)).alias("positives")
    )


def _holdout_report(train_rows: int, scored: DataFrame, label_col: str = "label") -> DataFrame:
    auc = metrics.auc(scored, "score", label_col)
    return auc.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.col("rows").cast("bigint").alias("test_rows"),
        F.col("positives").cast("bigint").alias("test_positives"),
        "auc",
    )


def train_test_features(spark: SparkSession, base_dir: str, train_month: str, test_month: str) -> tuple[DataFrame, DataFrame]:
    """Feature rows of the training and test months, built in one pass and cached.

    Both months share one scan, one deduplication and one look-back window; the
    cache (two months of feature rows) serves fitting and scoring.
    """
    feats = subscribers.features_for_months(spark, base_dir, [train_month, test_month]).cache()
    return feats.where(F.col("month") == train_month), feats.where(F.col("month") == test_month)


def model_folder(spark: SparkSession, base_dir: str, rounds: int, depth: int) -> str:
    """Where the model fitted on these tables with these settings is kept, in the shared folder."""
    name = sha256(f"{base_dir.rstrip('/')} {subscribers.TRAIN_MONTH} {rounds} {depth}".encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark)}/handset-models/{name}"


def predict_handset_change(
    spark: SparkSession, base_dir: str, rounds: int = QUICK_ROUNDS, depth: int = DEPTH, model_dir: str | None = None
) -> DataFrame:
    """Train on the training month, keep the model, score the test month, report holdout AUC."""
    train, test = train_test_features(spark, base_dir, subscribers.TRAIN_MONTH, subscribers.TEST_MONTH)
    model, train_rows = model_ops.fit_handset_model(train, maxIter=rounds, maxDepth=depth, with_count=True)
    model.write().overwrite().save(model_dir or model_folder(spark, base_dir, rounds, depth))
    scored = model_ops.score_features(model, test).select("label", "score")
    return _holdout_report(train_rows, scored)


def save_handset_model(spark: SparkSession, base_dir: str, model_dir: str, rounds: int = QUICK_ROUNDS, depth: int = DEPTH) -> str:
    """Fit the handset-change pipeline on the training month and save it to ``model_dir``."""
    train = subscribers.build_feature_table(spark, base_dir, subscribers.TRAIN_MONTH)
    model_ops.fit_handset_model(train, maxIter=rounds, maxDepth=depth).write().overwrite().save(model_dir)
    return model_dir


def score_month(spark: SparkSession, base_dir: str, model_dir: str, month: str) -> DataFrame:
    """Score every subscriber of ``month`` with a saved model (no refitting)."""
    model = PipelineModel.load(model_dir)
    feats = subscribers.build_feature_table(spark, base_dir, month)
    return model_ops.score_features(model, feats).select("IMSI", "is_change", "score")


def score_next_month(spark: SparkSession, base_dir: str, month: str = "201505", model_dir: str | None = None) -> DataFrame:
    """Score a later month with the kept model; a model is fitted only if there is none yet.

    In that case the usage history and the profiles are derived once for both months.
    """
    model_dir = model_dir or model_folder(spark, base_dir, QUICK_ROUNDS, DEPTH)
    if is_written(spark, f"{model_dir}/metadata"):
        return score_month(spark, base_dir, model_dir, month)
    steps, result = Scratch(spark, "score-features"), Scratch(spark, "scores")
    months = features.months_needed([subscribers.TRAIN_MONTH, month])
    usage = steps.write(subscribers.usage_table(spark, base_dir).where(F.col("month").isin(months)))
    profiles = steps.write(subscribers.profile_table(spark, base_dir))
    table = lambda m: features.feature_table(usage, profiles, subscribers.catalog_table(spark, base_dir), m)
    model_ops.fit_handset_model(table(subscribers.TRAIN_MONTH), maxIter=QUICK_ROUNDS, maxDepth=DEPTH).write().overwrite().save(model_dir)
    found = result.write(model_ops.score_features(PipelineModel.load(model_dir), table(month)).select("IMSI", "is_change", "score"))
    steps.drop()
    return found


def fit_forecast(
    spark: SparkSession, base_dir: str, model_dir: str, month: str = subscribers.TRAIN_MONTH, rounds: int = QUICK_ROUNDS, depth: int = DEPTH,
    history: DataFrame | None = None,
) -> None:
    """Fit a forecast of the handset changes that follow ``month``, and keep it in ``model_dir``.

    ``history`` is the usage history with the profile codes, if it is at hand.
    """
    if history is None:
        history = usage_ops.usage_history_with_codes(tables.subscriber_months(spark, base_dir))
    known = forecast.known_by(history, subscribers.catalog_table(spark, base_dir), month)
    train = known.join(forecast.next_change(history, month), "IMSI")
    model = model_ops.fit_handset_model(train, label_col="changed_next", inputs=forecast.FORECAST_COLUMNS, maxIter=rounds, maxDepth=depth)
    model.write().overwrite().save(model_dir)


def forecast_handset_change(spark: SparkSession, base_dir: str, month: str = subscribers.TEST_MONTH, model_dir: str | None = None) -> DataFrame:
    """The chance that each subscriber of ``month`` changes handset in the next, and whether they did (null if unseen).

    Scores rest on that and earlier months alone. They come from the model in
    ``model_dir``; one is fitted on the training month only if none is kept there yet.
    The usage history is derived once and written, as fitting and scoring read it several times.
    """
    model_dir = model_dir or f"{new_work_dir(spark, 'forecast')}/model"
    steps, result = Scratch(spark, "forecast-history"), Scratch(spark, "forecast-scores")
    history = steps.write(usage_ops.usage_history_with_codes(tables.subscriber_months(spark, base_dir)))
    if not is_written(spark, f"{model_dir}/metadata"):
        fit_forecast(spark, base_dir, model_dir, history=history)
    known = forecast.known_by(history, subscribers.catalog_table(spark, base_dir), month).withColumn("unknown", F.lit(0))
    scored = model_ops.score_features(PipelineModel.load(model_dir), known, "unknown", forecast.FORECAST_COLUMNS).select("IMSI", "score")
    found = result.write(scored.join(forecast.next_change(history, month), "IMSI", "left"))
    steps.drop()
    return found


def train_pairwise_ranker(spark: SparkSession, base_dir: str, rounds: int = QUICK_ROUNDS, depth: int = DEPTH) -> DataFrame:
    """Trees boosted with a logistic loss over pairs on the training month; holdout AUC on the test month."""
    asm = model_ops.assembler()
    train_rows, test_rows = train_test_features(spark, base_dir, subscribers.TRAIN_MONTH, subscribers.TEST_MONTH)
    train = asm.transform(model_ops.with_model_inputs(train_rows))
    test = asm.transform(model_ops.with_model_inputs(test_rows))
    step, seed = model_ops.HANDSET_MODEL_PARAMS["stepSize"], model_ops.HANDSET_MODEL_PARAMS["seed"]
    ranker, train_rows = boosting.fit_boosted_trees(train, boosting.pairwise_logistic_loss, rounds, depth, step, seed=seed)
    scored = ranker.score(test.select("features", "label")).select("label", "score")
    return _holdout_report(train_rows, scored)


def parse_libsvm_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIBSVM lines parsed into label, feature indices and values."""
    lines = tables.svm_examples(spark, base_dir)
    return model_ops.parse_libsvm(lines).select("file_name", "label", "indices", "values")


def classify_libsvm(spark: SparkSession, base_dir: str, train_file: str = "handset.train", test_file: str = "handset.test") -> DataFrame:
    """Boosted-tree classifier on the LIBSVM training lines, AUC on the test lines."""
    parsed = model_ops.parse_libsvm(tables.svm_examples(spark, base_dir))
    vecs = model_ops.libsvm_vectors(parsed, LIBSVM_WIDTH)
    train = vecs.where(F.col("file_name") == train_file).select("label", "features")
    test = vecs.where(F.col("file_name") == test_file).select("label", "features")
    model, train_rows = boosting.fit_boosted_trees(train, boosting.logistic_loss, **model_ops.LIBSVM_MODEL_PARAMS)
    scored = model.score(test).select("label", "score")
    return _holdout_report(train_rows, scored)
