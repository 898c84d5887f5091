"""Reports over the usage history: labels, look-backs, churn, transitions and rankings.

All of them start from the deduplicated usage history (one row per IMSI and
month). Look-backs use one IMSI-partitioned, month-indexed window, so a
missing calendar month is never bridged by an older row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handsetiq.functions import codes
from handsetiq.functions import months as mf
from handsetiq.operators.features import attach_previous_months, change_label


def row_counts(df: DataFrame, by: list[str]) -> DataFrame:
    """Row counts per group (log lines per file, ingested rows or feature rows per month)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def previous_month_usage(usage: DataFrame) -> DataFrame:
    """Each usage row with M-1's usage and handset and M-2's usage attached."""
    lagged = attach_previous_months(usage)
    return lagged.select(
        "IMSI", "month",
        "last_data", "last_call_duration", "last_msg_num", "last_ARPU", "last_brand", "last_model",
        "pre_data", "pre_call_duration", "pre_msg_num", "pre_ARPU",
    )


def labelled_history(usage: DataFrame) -> DataFrame:
    """Usage rows with M-1's brand/model/ARPU and the handset-change label."""
    lagged = attach_previous_months(usage)
    return lagged.withColumn(
        "is_change", change_label(F.col("brand"), F.col("model"), F.col("last_brand"), F.col("last_model"))
    )


def handset_change_labels(usage: DataFrame) -> DataFrame:
    """(IMSI, month, is_change) for every usage row."""
    return labelled_history(usage).select("IMSI", "month", "is_change")


def handset_age_by_month(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Release month from the catalogue and handset age (30-day periods) per usage row."""
    cat = catalog.select("brand", "model", "create_time")
    j = usage.select("IMSI", "month", "brand", "model").join(cat, ["brand", "model"], "left")
    return j.select("IMSI", "month", "create_time", mf.handset_age(F.col("create_time"), F.col("month")).alias("use_time"))


def catalog_match_rate(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per month: rows, rows whose exact (brand, model) is catalogued, and those with a release month."""
    cat = catalog.select("brand", "model", "create_time").withColumn("_hit", F.lit(1))
    j = usage.select("month", "brand", "model").join(cat, ["brand", "model"], "left")
    return j.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_hit").alias("matched"),
        F.count(F.when(F.col("_hit").isNotNull(), F.col("create_time"))).alias("with_release"),
    )


def change_rate_by_brand(usage: DataFrame) -> DataFrame:
    """Monthly change rate by the brand held in M-1 (only rows with a known M-1 handset)."""
    h = labelled_history(usage).where(
        (F.coalesce("last_brand", F.lit("")) != "") & (F.coalesce("last_model", F.lit("")) != "")
    )
    g = h.groupBy("month", F.col("last_brand").alias("prev_brand")).agg(
        F.count(F.lit(1)).alias("subscribers"), F.sum("is_change").cast("bigint").alias("changes")
    )
    return g.withColumn("change_rate", F.col("changes") / F.col("subscribers"))


def brand_switch_matrix(usage: DataFrame) -> DataFrame:
    """Per month, handset changes counted from M-1's brand to M's brand."""
    h = labelled_history(usage).where(F.col("is_change") == 1)
    return h.groupBy("month", F.col("last_brand").alias("from_brand"), F.col("brand").alias("to_brand")).agg(
        F.count(F.lit(1)).alias("subscribers")
    )


def subscriber_tenure(usage: DataFrame) -> DataFrame:
    """First and last month, months present and calendar months missing in between."""
    g = usage.groupBy("IMSI").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("int").alias("months_present"),
    )
    span = mf.month_index(F.col("last_month")) - mf.month_index(F.col("first_month")) + 1
    return g.withColumn("missing_months", (span - F.col("months_present")).cast("int")).select(
        "IMSI", "first_month", "last_month", "months_present", "missing_months"
    )


def churned_subscribers(usage: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """(M, IMSI) where the IMSI has a row for M-1 and none for M, M in [first_month, last_month]."""
    w = Window.partitionBy("IMSI").orderBy("_mi").rangeBetween(1, 1)
    marked = usage.select("IMSI", "month", mf.month_index(F.col("month")).alias("_mi")).withColumn(
        "_next", F.count(F.lit(1)).over(w)
    )
    out = marked.where(F.col("_next") == 0).select(
        mf.month_from_index(F.col("_mi") + 1).alias("month"), "IMSI"
    )
    return out.where((F.col("month") >= first_month) & (F.col("month") <= last_month))


def arpu_band_transitions(usage: DataFrame) -> DataFrame:
    """Counts of (M-1 ARPU code -> M ARPU code) per month for rows with an M-1 row."""
    lagged = attach_previous_months(usage)
    return (
        lagged.where(F.col("last_ARPU").isNotNull())
        .groupBy("month", F.col("last_ARPU").alias("from_arpu"), F.col("ARPU").alias("to_arpu"))
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )


def top_handsets_by_month(usage: DataFrame, k: int = 10) -> DataFrame:
    """The k most used (brand, model) pairs per month, ties by brand then model.

    The rank filter lets Spark apply a per-task group limit before the shuffle.
    """
    counts = (
        usage.where((F.col("brand") != "") & (F.col("model") != ""))
        .groupBy("month", "brand", "model")
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )
    w = Window.partitionBy("month").orderBy(F.desc("subscribers"), F.asc("brand"), F.asc("model"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("month", F.col("rank").cast("int"), "brand", "model", "subscribers")


def handset_changes_per_subscriber(usage: DataFrame) -> DataFrame:
    """Per IMSI: months with a handset change, and distinct known handsets seen."""
    h = labelled_history(usage)
    known = (F.col("brand") != "") & (F.col("model") != "")
    return h.groupBy("IMSI").agg(
        F.sum("is_change").cast("int").alias("changes"),
        F.count_distinct(F.when(known, F.struct("brand", "model"))).cast("int").alias("distinct_handsets"),
    )


def usage_by_brand_month(usage: DataFrame) -> DataFrame:
    """Monthly usage totals and means per stored brand."""
    return usage.groupBy("month", "brand").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.coalesce(F.sum("call_duration"), F.lit(0)).cast("bigint").alias("total_call"),
        F.avg("call_duration").alias("avg_call"),
        F.avg("msg_num").alias("avg_msg"),
    )


def net_upgrades(history_with_codes: DataFrame) -> DataFrame:
    """(IMSI, M) whose network code went from 1 (2G) in M-1 to 2 (3G) in M."""
    w = Window.partitionBy("IMSI").orderBy("_mi").rangeBetween(-1, -1)
    h = history_with_codes.select("IMSI", "month", "net", mf.month_index(F.col("month")).alias("_mi"))
    h = h.withColumn("from_net", F.first("net").over(w))
    return h.where((F.col("from_net") == 1) & (F.col("net") == 2)).select(
        "IMSI", "month", F.col("from_net").cast("int"), F.col("net").cast("int").alias("to_net")
    )


def encode_band_values(raw: DataFrame) -> DataFrame:
    """Every distinct raw value of the five coded fields with its code and row count.

    One scan: the five fields are unpivoted into (field, raw_value) pairs and
    counted in a single partial aggregation.
    """
    fields = list(codes.FIELD_ENCODERS)
    pairs = raw.select(
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw_value")) for f in fields])).alias("p")
    ).select("p.field", "p.raw_value")
    counted = pairs.groupBy("field", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
    code = None
    for f, enc in codes.FIELD_ENCODERS.items():
        branch = enc(F.col("raw_value"))
        code = F.when(F.col("field") == f, branch) if code is None else code.when(F.col("field") == f, branch)
    return counted.select("field", "raw_value", code.cast("int").alias("code"), "rows")


def subscriber_file_counts(raw: DataFrame) -> DataFrame:
    """Per (file_name, month): rows, distinct IMSIs and rows with malformed counts."""
    bad = ~codes.is_count_text(F.col("call")) | ~codes.is_count_text(F.col("msg"))
    return raw.groupBy("file_name", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("imsi").alias("distinct_imsi"),
        F.count(F.when(bad, F.lit(1))).alias("malformed"),
    )


def validate_subscriber_rows(raw: DataFrame) -> DataFrame:
    """Quarantine report: one row per raw row and problem found.

    Problems: bad_month, bad_imsi, bad_call, bad_msg, late (month differs from the
    file's month) and duplicate (another row shares IMSI and month). Duplicates
    are found with a partial-aggregated count joined back, not a window, so a hot
    key never lands whole in one task.
    """
    dup_keys = (
        raw.groupBy("imsi", "month").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("imsi", "month", F.lit(True).alias("_dup"))
    )
    j = raw.join(dup_keys, ["imsi", "month"], "left")
    problems = F.array(
        F.when(~mf.is_valid_month(F.col("month")), F.lit("bad_month")),
        F.when(~F.coalesce(F.col("imsi").rlike(r"^[0-9]{15}\z"), F.lit(False)), F.lit("bad_imsi")),
        F.when(~codes.is_count_text(F.col("call")), F.lit("bad_call")),
        F.when(~codes.is_count_text(F.col("msg")), F.lit("bad_msg")),
        F.when(~F.coalesce(F.col("month") == F.substring("file_name", 1, 6), F.lit(False)), F.lit("late")),
        F.when(F.col("_dup"), F.lit("duplicate")),
    )
    return j.select(
        "file_name", "month", F.col("imsi").alias("IMSI"), F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")
    )


def monthly_subscriber_summary(usage: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per month: subscribers, handset changes, joiners, leavers and catalogued handsets.

    ``joined`` counts subscribers whose first month is this one; ``left`` those
    present the calendar month before and absent now; ``catalogued`` the rows
    whose exact (brand, model) is in the catalogue. All measures come from one
    IMSI-partitioned window pass plus one aggregation.
    """
    w = Window.partitionBy("IMSI").orderBy("_mi")
    lagged = attach_previous_months(usage).withColumn("_mi", mf.month_index(F.col("month")))
    lagged = lagged.withColumn("_first", F.min("_mi").over(Window.partitionBy("IMSI")))
    lagged = lagged.withColumn("_has_next", F.count(F.lit(1)).over(w.rangeBetween(1, 1)))
    lagged = lagged.withColumn(
        "is_change", change_label(F.col("brand"), F.col("model"), F.col("last_brand"), F.col("last_model"))
    )
    cat = catalog.select("brand", "model").withColumn("_hit", F.lit(1))
    rows = lagged.join(cat, ["brand", "model"], "left")
    per_month = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.sum("is_change").cast("bigint").alias("changes"),
        F.count(F.when(F.col("_mi") == F.col("_first"), 1)).alias("joined"),
        F.count(F.col("_hit")).alias("catalogued"),
    )
    leavers = (
        lagged.where(F.col("_has_next") == 0)
        .groupBy(mf.month_from_index(F.col("_mi") + 1).alias("month"))
        .agg(F.count(F.lit(1)).alias("left"))
    )
    out = per_month.join(leavers, "month", "left")
    return out.select(
        "month", "subscribers", "changes", "joined", F.coalesce("left", F.lit(0)).cast("bigint").alias("left"), "catalogued"
    )


def profile_upserts_by_month(history_with_codes: DataFrame, stored: DataFrame) -> DataFrame:
    """Per month: incoming subscribers, profiles a month-by-month ingest writes, and new profiles.

    A subscriber's profile before month M is its row of the latest earlier
    ingested month, or its stored profile when it has none. The month writes
    the profile when there is no earlier profile, when the earlier handset is
    unknown (brand and model both empty), or when brand, model, net, sex or age
    differs (a null earlier code differs from any code).
    """
    w = Window.partitionBy("IMSI").orderBy("month")
    h = history_with_codes.select("IMSI", "month", "brand", "model", "net", "sex", "age")
    prev = F.lag(F.struct("brand", "model", "net", "sex", "age")).over(w)
    h = h.withColumn("_prev", prev)
    s = stored.select(
        F.col("imsi").alias("IMSI"),
        F.struct(F.col("brand"), F.col("model"), F.col("net"), F.col("sex"), F.col("age")).alias("_stored"),
    )
    j = h.join(s, "IMSI", "left")
    before = F.coalesce(F.col("_prev"), F.col("_stored"))
    empty = (F.coalesce(before["brand"], F.lit("")) == "") & (F.coalesce(before["model"], F.lit("")) == "")
    differs = F.lit(False)
    for c in ["brand", "model", "net", "sex", "age"]:
        differs = differs | ~F.col(c).eqNullSafe(before[c])
    upsert = before.isNull() | empty | differs
    return j.groupBy("month").agg(
        F.count(F.lit(1)).alias("incoming"),
        F.count(F.when(upsert, 1)).alias("upserts"),
        F.count(F.when(before.isNull(), 1)).alias("new_profiles"),
    )
