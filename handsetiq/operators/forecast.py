"""Features known in a month, and the handset change that the following month shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handsetiq.functions import months as mf
from handsetiq.operators.features import FEATURE_COLUMNS, MODEL_INPUT_COLUMNS, attach_previous_months, change_label, features_for_months

HISTORY_COLUMNS = ["changed_now", "changes", "months_held", "months_seen"]
FORECAST_COLUMNS = [*MODEL_INPUT_COLUMNS, *HISTORY_COLUMNS]


def known_by(history: DataFrame, catalog: DataFrame, month: str) -> DataFrame:
    """One row per subscriber of ``month``: IMSI and ``FORECAST_COLUMNS``, from rows of that and earlier months only.

    ``history`` is the usage history with the profile codes. Beside the monthly
    features these are: whether the handset changed this month, how often it did so
    far, for how many months the current one has been seen, and the months seen in all.
    """
    past = history.where(mf.month_index(F.col("month")) <= mf.month_index(F.lit(month)))
    profiles = past.where(F.col("month") == month)
    monthly = features_for_months(past.drop("net", "sex", "age"), profiles, catalog, [month])

    label = change_label(F.col("brand"), F.col("model"), F.col("last_brand"), F.col("last_model"))
    so_far = Window.partitionBy("IMSI").orderBy("month")
    # The last change, or the first month if there was none, begins the current handset.
    steps = attach_previous_months(past).select("IMSI", "month", label.alias("changed_now"), F.row_number().over(so_far).alias("nth"))
    summary = steps.groupBy("IMSI").agg(
        F.max(F.when(F.col("month") == month, F.col("changed_now"))).alias("changed_now"), F.sum("changed_now").cast("int").alias("changes"),
        (F.max("nth") - F.coalesce(F.max(F.when(F.col("changed_now") == 1, F.col("nth"))), F.lit(1)) + 1).alias("months_held"),
        F.max("nth").alias("months_seen"),
    )
    return monthly.select(*[c for c in FEATURE_COLUMNS if c != "is_change"]).join(summary, "IMSI")


def next_change(history: DataFrame, month: str) -> DataFrame:
    """IMSI and ``changed_next``, for subscribers with a row in the month after ``month``."""
    following = mf.shift_month_literal(month, 1)
    label = change_label(F.col("brand"), F.col("model"), F.col("last_brand"), F.col("last_model"))
    both = attach_previous_months(history.where(F.col("month").isin(month, following)))
    return both.where(F.col("month") == following).select("IMSI", label.alias("changed_next"))
