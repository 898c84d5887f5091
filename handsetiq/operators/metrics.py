"""Evaluation of scores against observed labels: ROC AUC and score deciles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.operators.ranking import positions_in_order


def auc_by_group(df: DataFrame, group_cols: list[str], score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Exact area under the ROC curve per group; a tied (positive, negative) pair counts one half.

    Returns the group columns, ``rows``, ``positives`` and ``auc``.

    Scores are first collapsed to (score, positives, negatives), then each
    score's count of lower-scored negatives comes from an ordered running sum:
    AUC = sum(p * (negatives below + n / 2)) / (P * N). Null when a class is absent.
    """
    stats = df.groupBy(*group_cols, F.col(score_col).alias("_s")).agg(
        F.count(F.when(F.col(label_col) == 1, 1)).alias("_p"),
        F.count(F.when(F.col(label_col) == 0, 1)).alias("_n"),
        F.count(F.lit(1)).alias("_rows"),
    )
    ranked = positions_in_order(stats, group_cols, [F.col("_s").asc()], sum_cols=["_n"])
    per = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_p") * (F.col("before__n") + F.col("_n") / 2.0)).alias("_num"),
        F.sum("_p").alias("_P"),
        F.sum("_n").alias("_N"),
        F.sum("_rows").alias("rows"),
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / (F.col("_P").cast("double") * F.col("_N")))
    return per.select(*group_cols, F.col("rows"), F.col("_P").alias("positives"), auc.alias("auc"))


def auc(df: DataFrame, score_col: str = "score", label_col: str = "label") -> DataFrame:
    """One-row (rows, positives, auc) over a whole table."""
    return auc_by_group(df, [], score_col, label_col)


def score_deciles(df: DataFrame, group_cols: list[str], score_col: str, tiebreak_col: str, label_col: str, buckets: int = 10) -> DataFrame:
    """Cut each group, ordered by score descending then ``tiebreak_col``, into equal-size buckets.

    Bucket sizes differ by at most one with the larger ones first (the ntile
    rule); a group smaller than ``buckets`` fills only its first n buckets.
    """
    ranked = positions_in_order(df, group_cols, [F.col(score_col).desc(), F.col(tiebreak_col).asc()])
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_size"))
    j = ranked.join(sizes, group_cols)
    q = F.floor(F.col("_size") / buckets)
    r = F.col("_size") - q * buckets
    big = r * (q + 1)
    decile = F.when(F.col("pos") < big, F.floor(F.col("pos") / (q + 1)) + 1).otherwise(
        r + F.floor((F.col("pos") - big) / q) + 1
    )
    j = j.withColumn("decile", decile.cast("int"))
    return j.groupBy(*group_cols, "decile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label_col) == 1, 1)).alias("positives"),
        F.min(score_col).alias("min_score"),
    )
