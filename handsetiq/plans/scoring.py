"""Evaluation of a deployed handset-change model's scores against observed changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handsetiq.operators import metrics
from handsetiq.sources import tables

GROUP = ["model_version", "month"]


def clean_scores(scored: DataFrame) -> DataFrame:
    """Scores with rerun copies counted once and failed (null) scores left out."""
    return scored.dropDuplicates(["imsi", "model_version", "month"]).where(F.col("score").isNotNull())


def holdout_auc_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of deployed scores against observed changes, per model version and month."""
    s = clean_scores(tables.scored_holdout(spark, base_dir))
    return metrics.auc_by_group(s, GROUP, "score", "label").select(*GROUP, "rows", "positives", "auc")


def top_risk_subscribers(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k highest scores per version and month; the rank filter becomes a per-task limit."""
    s = clean_scores(tables.scored_holdout(spark, base_dir))
    w = Window.partitionBy(*GROUP).orderBy(F.desc("score"), F.asc("imsi"))
    r = s.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(*GROUP, F.col("rank").cast("int"), F.col("imsi").alias("IMSI"), "score", "label")


def change_capture_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed changes per score decile (ordered by score, then IMSI), per model version and month."""
    s = clean_scores(tables.scored_holdout(spark, base_dir))
    return metrics.score_deciles(s, GROUP, "score", "imsi", "label", 10)
