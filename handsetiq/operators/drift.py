"""How far the distribution of each feature has moved from that of a training month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_drift(features: DataFrame, columns: Sequence[str], training_month: str, months: Sequence[str], missing: float = -1.0) -> DataFrame:
    """``drift`` and ``missing_share`` of every column, for each of ``months`` that has rows.

    ``drift`` is the Kolmogorov-Smirnov distance: the largest difference between the
    shares of both months' rows that have at most some value. Nulls count as
    ``missing``. It is null if the training month has no rows.

    All columns are taken in one pass. Rows are counted by value before they are
    shuffled, so the distances come from tables as long as the columns have values.
    """
    taken = list(dict.fromkeys([training_month, *months]))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = (
        features.where(F.col("month").isin(taken)).select("month", cells.alias("cell"))
        .groupBy("month", "cell.feature", F.coalesce("cell.value", F.lit(missing)).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("cell.value").isNull(), 1)).alias("missing"))
    )
    of = lambda column, m: F.sum(F.when(F.col("month") == m, F.col(column)).otherwise(0))
    by_value = counts.groupBy("feature", "value").agg(*[of("rows", m).alias(f"rows_{m}") for m in taken], *[of("missing", m).alias(f"missing_{m}") for m in taken])
    upward = Window.partitionBy("feature").orderBy("value")
    below = by_value.select("feature", *[F.col(f"missing_{m}") for m in taken], *[F.sum(f"rows_{m}").over(upward).alias(f"below_{m}") for m in taken], *[F.sum(f"rows_{m}").over(Window.partitionBy("feature")).alias(f"all_{m}") for m in taken])
    share = lambda m: F.try_divide(F.col(f"below_{m}"), F.col(f"all_{m}"))
    results = below.groupBy("feature").agg(*[
        F.struct(
            F.lit(m).alias("month"), F.max(F.abs(share(m) - share(training_month))).alias("drift"),
            F.try_divide(F.sum(f"missing_{m}"), F.max(f"all_{m}")).alias("missing_share"), F.max(f"all_{m}").alias("rows"),
        ).alias(f"of_{m}")
        for m in dict.fromkeys(months)
    ])
    return results.select("feature", F.explode(F.array(*[f"of_{m}" for m in dict.fromkeys(months)])).alias("at")).where("at.rows > 0").select("at.month", "feature", "at.drift", "at.missing_share")
