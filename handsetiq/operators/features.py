"""The monthly handset-change feature table.

For month M, one row per usage row of M: demographics from the current
profile, M's usage, the usage of calendar months M-1 ("last_") and M-2
("pre_"), 18 brand flags, the handset's age in 30-day periods and the label
(handset changed since M-1).

Previous months are attached with a range-framed window over a month index
partitioned by IMSI, so a missing month gives nulls instead of borrowing an
older row, and one shuffle and one sort serve both look-backs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from handsetiq.functions import months as mf

# Brand flag slots brand0 .. brand17, matched exactly (case-sensitive).
BRAND_SLOTS = [
    "Apple", "Samsung", "Nokia", "Xiaomi", "Lenovo", "HUAWEI", "HTC", "Coolpad", "OPPO",
    "BBK", "ZTE", "Gionee", "Motorola", "K-Touch", "Sony", "LG", "SonyEricsson", "Meizu",
]

USAGE_MEASURES = ["data", "call_duration", "msg_num", "ARPU"]

FEATURE_COLUMNS = (
    ["month", "IMSI", "net", "sex", "age"]
    + USAGE_MEASURES
    + [f"last_{c}" for c in USAGE_MEASURES]
    + [f"pre_{c}" for c in USAGE_MEASURES]
    + [f"brand{i}" for i in range(len(BRAND_SLOTS))]
    + ["use_time", "is_change"]
)

# The model's inputs: every feature column from net through use_time.
MODEL_INPUT_COLUMNS = FEATURE_COLUMNS[2:-1]


def attach_previous_months(usage: DataFrame) -> DataFrame:
    """Add last_* (M-1: four measures, brand, model) and pre_* (M-2: four measures).

    ``usage`` must be unique on (IMSI, month), as the usage history is.
    """
    w = Window.partitionBy("IMSI").orderBy(F.col("_mi"))
    prev = F.struct(*USAGE_MEASURES, "brand", "model")
    prev2 = F.struct(*USAGE_MEASURES)
    # A malformed month has no place in the calendar, so it has no earlier months either.
    dated = F.col("_mi").isNotNull()
    out = (
        usage.withColumn("_mi", mf.month_index(F.col("month")))
        .withColumn("_m1", F.when(dated, F.first(prev).over(w.rangeBetween(-1, -1))))
        .withColumn("_m2", F.when(dated, F.first(prev2).over(w.rangeBetween(-2, -2))))
    )
    cols = [c for c in usage.columns]
    cols += [F.col(f"_m1.{c}").alias(f"last_{c}") for c in USAGE_MEASURES + ["brand", "model"]]
    cols += [F.col(f"_m2.{c}").alias(f"pre_{c}") for c in USAGE_MEASURES]
    return out.select(*cols)


def change_label(brand, model, last_brand, last_model):
    """1 when M-1's brand and model are both non-empty and M's brand or model differs."""
    known = (F.coalesce(last_brand, F.lit("")) != "") & (F.coalesce(last_model, F.lit("")) != "")
    differs = (brand != last_brand) | (model != last_model)
    return F.when(known & differs, 1).otherwise(0).cast("int")


def brand_flags(brand):
    """The 18 brand flags: 1 when the brand equals the slot's brand exactly, else 0."""
    return [F.coalesce((brand == F.lit(b)).cast("int"), F.lit(0)).alias(f"brand{i}") for i, b in enumerate(BRAND_SLOTS)]


def months_needed(months: Sequence[str]) -> list[str]:
    """The listed months and the two calendar months before each."""
    need = set()
    for m in months:
        need.update({m, mf.shift_month_literal(m, -1), mf.shift_month_literal(m, -2)})
    return sorted(need)


def features_for_months(
    usage: DataFrame, profiles: DataFrame, catalog: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Feature rows of every listed month, stacked (a month listed twice appears twice).

    The usage history is cut to the listed months and their two predecessors
    before the window (the filter reaches the scan), and the month list joins
    as a literal-sized broadcast table.
    """
    spark: SparkSession = usage.sparkSession
    months = list(months)
    if not months:
        return spark.createDataFrame([], feature_schema())
    cut = usage.where(F.col("month").isin(months_needed(months)))
    lagged = attach_previous_months(cut)
    wanted = spark.createDataFrame([(m,) for m in months], "month string")
    rows = lagged.join(F.broadcast(wanted), "month")
    prof = profiles.select("IMSI", "net", "sex", "age")
    rows = rows.join(prof, "IMSI", "left")
    cat = catalog.select("brand", "model", "create_time")
    rows = rows.join(cat, ["brand", "model"], "left")
    return rows.select(
        "month", "IMSI", "net", "sex", "age",
        *USAGE_MEASURES,
        *[f"last_{c}" for c in USAGE_MEASURES],
        *[f"pre_{c}" for c in USAGE_MEASURES],
        *brand_flags(F.col("brand")),
        mf.handset_age(F.col("create_time"), F.col("month")).alias("use_time"),
        change_label(F.col("brand"), F.col("model"), F.col("last_brand"), F.col("last_model")).alias("is_change"),
    )


def feature_table(usage: DataFrame, profiles: DataFrame, catalog: DataFrame, month: str) -> DataFrame:
    """The 37-column feature table of one month."""
    return features_for_months(usage, profiles, catalog, [month])


def feature_schema() -> str:
    """DDL schema of the feature table."""
    types = ["month string", "IMSI string"] + [f"{c} int" for c in FEATURE_COLUMNS[2:]]
    return ", ".join(types)
