"""Current-profile maintenance: change detection and keyed upsert on IMSI."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.operators import usage as usage_ops

PROFILE_COLUMNS = ["IMSI", "net", "sex", "age", "brand", "model"]


def stored_profile_table(stored: DataFrame) -> DataFrame:
    """The stored profile table with its key named IMSI."""
    return stored.select(F.col("imsi").alias("IMSI"), "net", "sex", "age", "brand", "model")


def normalize_profile(raw: DataFrame) -> DataFrame:
    """Every raw row coded as a profile row (net, sex, age codes; unknown handset as '')."""
    return usage_ops.coded_rows(raw).select(*PROFILE_COLUMNS)


def attach_stored_profile(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join of incoming rows to the stored profile as it stood before them.

    Stored columns are prefixed ``stored_`` so they can sit beside the batch's own.
    """
    s = stored_profile_table(stored) if "imsi" in stored.columns else stored
    s = s.select(*[F.col(c).alias(f"stored_{c}") for c in PROFILE_COLUMNS])
    return batch.join(s, batch["IMSI"] == s["stored_IMSI"], "left").drop("stored_IMSI")


def month_profiles(raw: DataFrame) -> DataFrame:
    """Profiles of one batch of raw rows: per IMSI the row ingest keeps for its latest month.

    Carries ``month`` (the month the profile came from) beside the profile columns.
    """
    latest = usage_ops.latest_month_rows(raw)
    return latest.select(*PROFILE_COLUMNS, "month")


def current_profiles(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Profile table after ingesting every month: newest month wins, others keep the stored row."""
    incoming = month_profiles(raw).select(*PROFILE_COLUMNS)
    kept = stored_profile_table(stored).join(incoming.select("IMSI"), "IMSI", "left_anti")
    return kept.unionByName(incoming)


def _empty(c):
    return F.coalesce(c, F.lit("")) == F.lit("")


def changed_profiles(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch profiles that are new, whose stored handset is unknown, or that differ.

    ``batch`` has PROFILE_COLUMNS (one row per IMSI); ``stored`` is the profile
    table. A null stored code differs from any batch code.
    """
    s = stored_profile_table(stored) if "imsi" in stored.columns else stored
    s = s.select(*[F.col(c).alias(f"s_{c}") for c in PROFILE_COLUMNS])
    j = batch.join(s, batch["IMSI"] == s["s_IMSI"], "left")
    differs = F.lit(False)
    for c in ["brand", "model", "net", "sex", "age"]:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"s_{c}"))
    keep = F.col("s_IMSI").isNull() | (_empty(F.col("s_brand")) & _empty(F.col("s_model"))) | differs
    return j.where(keep).select(*PROFILE_COLUMNS)


def handset_differs_from_profile(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """1 when a stored handset is known (brand or model non-empty) and the pair differs."""
    s = stored_profile_table(stored) if "imsi" in stored.columns else stored
    s = s.select(
        F.col("IMSI").alias("s_IMSI"),
        F.coalesce("brand", F.lit("")).alias("s_brand"),
        F.coalesce("model", F.lit("")).alias("s_model"),
    )
    j = batch.select("IMSI", "brand", "model").join(s, F.col("IMSI") == F.col("s_IMSI"), "left")
    known = F.col("s_IMSI").isNotNull() & ((F.col("s_brand") != "") | (F.col("s_model") != ""))
    differs = (F.col("brand") != F.col("s_brand")) | (F.col("model") != F.col("s_model"))
    return j.select("IMSI", F.when(known & differs, 1).otherwise(0).cast("int").alias("handset_differs"))


def known_subscribers(raw_month: DataFrame, stored: DataFrame) -> DataFrame:
    """Raw rows of subscribers already stored, beside the stored handset (inner join)."""
    s = stored.select(F.col("imsi").alias("s_imsi"), F.col("brand").alias("stored_brand"), F.col("model").alias("stored_model"))
    j = raw_month.select("imsi", "brand", "model").join(s, F.col("imsi") == F.col("s_imsi"), "inner")
    return j.select(F.col("imsi").alias("IMSI"), "brand", "model", "stored_brand", "stored_model")


def stale_profiles(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored profiles of subscribers absent from every monthly file."""
    seen = raw.select("imsi").distinct()
    return stored_profile_table(stored.join(seen, "imsi", "left_anti"))
