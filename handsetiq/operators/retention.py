"""How long subscribers keep a new handset, allowing for those who drop out of view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handsetiq.functions import months as mf
from handsetiq.operators.features import attach_previous_months, change_label


def handset_spells(usage: DataFrame) -> DataFrame:
    """Unbroken runs of months with a newly changed, known handset.

    One row per run: IMSI, ``brand``, ``months`` (its length), and ``changed``, true if the
    subscriber shows another handset in the month after its end and false if that
    month is missing.
    """
    label = change_label(F.col("brand"), F.col("model"), F.col("last_brand"), F.col("last_model"))
    by_month = Window.partitionBy("IMSI").orderBy("at")
    rows = attach_previous_months(usage.select("IMSI", "month", "brand", "model", *[F.lit(0).alias(c) for c in ("data", "call_duration", "msg_num", "ARPU")]))
    dated = rows.select("IMSI", mf.month_index(F.col("month")).alias("at"), "brand", "model", "last_brand", "last_model", label.alias("is_change")).where("at is not null")
    # Without a row for the month before, last_brand is null and a new run begins.
    same = F.coalesce((F.col("brand") == F.col("last_brand")) & (F.col("model") == F.col("last_model")), F.lit(False))
    runs = dated.withColumn("run", F.sum((~same).cast("int")).over(by_month)).withColumn("next", F.lead("at").over(by_month))
    held = runs.groupBy("IMSI", "run").agg(
        F.min_by("brand", "at").alias("brand"), F.min_by("model", "at").alias("model"), F.min_by("is_change", "at").alias("starts"),
        F.count(F.lit(1)).alias("months"), F.coalesce(F.max_by("next", "at") == F.max("at") + 1, F.lit(False)).alias("changed"),
    )
    return held.where("starts = 1 and brand != '' and model != ''").select("IMSI", "brand", "months", "changed")


def retention_curve(usage: DataFrame) -> DataFrame:
    """Per brand and number of months held: spells ``at_risk``, those that ``changed``, and the share ``retained``.

    The share is the Kaplan-Meier estimate: the product, over all months so far,
    of the share that stayed. A missing month ends a spell without a change.
    """
    # Spells are counted by length first, so few rows are spread over the months that they cover.
    counts = handset_spells(usage).groupBy("brand", "months", "changed").agg(F.count(F.lit(1)).alias("spells"))
    seen = F.col("months").cast("int") - F.when(F.col("changed"), 0).otherwise(1)
    months = counts.where(seen > 0).withColumn("held", F.explode(F.sequence(F.lit(1), seen)))
    ended = F.col("changed") & (F.col("held") == F.col("months"))
    table = months.groupBy("brand", "held").agg(F.sum("spells").alias("at_risk"), F.sum(F.when(ended, F.col("spells")).otherwise(0)).alias("changed"))
    so_far = Window.partitionBy("brand").orderBy("held")
    return table.withColumn("retained", F.product(1 - F.col("changed") / F.col("at_risk")).over(so_far))
