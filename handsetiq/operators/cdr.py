"""Call-detail-record log: split lines into call and SMS records, and log reports.

A line is well formed when it has at least 13 '|'-separated fields (empty
fields kept). Well-formed lines whose type field is exactly ``A1CALL`` or
``A1SMS`` become records; both kinds carry terminal_type 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from handsetiq.functions import cdr as cf

RECORD_COLUMNS = ["record_kind", "day", "terminal_type", "send", "receive", "start_time", "end_time"]


def with_fields(lines: DataFrame) -> DataFrame:
    """Adds ``_f`` (the split fields) and ``_wellformed``."""
    return lines.withColumn("_f", cf.split_fields(F.col("line"))).withColumn("_wellformed", cf.is_well_formed(F.col("line")))


def split_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Call and SMS records of a log, one per qualifying line occurrence."""
    x = with_fields(lines).where(F.col("_wellformed"))
    x = x.withColumn("record_kind", cf.record_kind(F.col("line"))).where(F.col("record_kind").isNotNull())
    return x.select(
        "record_kind",
        cf.field(F.col("_f"), 1).alias("day"),
        F.lit(1).cast("int").alias("terminal_type"),
        cf.field(F.col("_f"), 5).alias("send"),
        cf.field(F.col("_f"), 6).alias("receive"),
        cf.field(F.col("_f"), 11).alias("start_time"),
        cf.field(F.col("_f"), 12).alias("end_time"),
        *[F.col(c) for c in (keep or [])],
    )


def call_records(lines: DataFrame) -> DataFrame:
    """The call table: records of type exactly ``A1CALL``."""
    return split_records(lines).where(F.col("record_kind") == "call").drop("record_kind")


def sms_records(lines: DataFrame) -> DataFrame:
    """The SMS table: records of type exactly ``A1SMS`` (terminal_type is 1 here too)."""
    return split_records(lines).where(F.col("record_kind") == "sms").drop("record_kind")


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than 13 fields (blank and truncated lines, rotation markers)."""
    return with_fields(lines).where(~F.col("_wellformed")).select("line", "file_name")


def lines_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, malformed lines, calls and SMS, in one aggregation."""
    x = with_fields(lines).withColumn("_k", F.when(F.col("_wellformed"), cf.record_kind(F.col("line"))))
    return x.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~F.col("_wellformed"), 1)).alias("malformed"),
        F.count(F.when(F.col("_k") == "call", 1)).alias("calls"),
        F.count(F.when(F.col("_k") == "sms", 1)).alias("sms"),
    )


def daily_volume(records: DataFrame) -> DataFrame:
    """Records and distinct senders per (day, kind)."""
    return records.groupBy("day", "record_kind").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("send").alias("distinct_senders")
    )


def call_durations(records: DataFrame) -> DataFrame:
    """Call records with their duration in seconds (null when a time is invalid)."""
    calls = records.where(F.col("record_kind") == "call")
    return calls.select(
        "day", "send", "receive", "start_time",
        cf.call_duration_seconds(F.col("start_time"), F.col("end_time")).alias("duration_s"),
    )


def top_senders(records: DataFrame, kind: str = "call", k: int = 20) -> DataFrame:
    """The k senders with most records of a kind (ties by number); a top-k sort, no global window."""
    counts = records.where(F.col("record_kind") == kind).groupBy("send").agg(F.count(F.lit(1)).alias("calls"))
    top = counts.orderBy(F.desc("calls"), F.asc("send")).limit(k)
    w = Window.orderBy(F.desc("calls"), F.asc("send"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "send", "calls")


def hourly_profile(records: DataFrame) -> DataFrame:
    """Records per hour of day, for rows with a valid start time."""
    x = records.where(cf.is_valid_time(F.col("start_time"))).withColumn("hour", F.substring("start_time", 1, 2).cast("int"))
    return x.groupBy("hour").agg(
        F.count(F.when(F.col("record_kind") == "call", 1)).alias("calls"),
        F.count(F.when(F.col("record_kind") == "sms", 1)).alias("sms"),
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines whose file is dated later than the day they record, with the delay in days."""
    f = cf.split_fields(F.col("line"))
    x = lines.select("file_name", "line", f.alias("_f")).where(F.size("_f") >= 2)
    x = x.withColumn("day", cf.field(F.col("_f"), 1))
    x = x.withColumn("_d", cf.parse_day(F.col("day"))).withColumn("_fd", cf.log_file_day(F.col("file_name")))
    x = x.where(F.col("_d").isNotNull() & F.col("_fd").isNotNull() & (F.col("_fd") > F.col("_d")))
    return x.select("file_name", "line", "day", F.datediff("_fd", "_d").cast("int").alias("days_late"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines seen more than once, with copies and files; a partial aggregate per line."""
    g = lines.where(F.col("line") != "").groupBy("line").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files")
    )
    return g.where(F.col("copies") > 1)


def heavy_senders(records: DataFrame, kind: str = "sms", share: float = 0.01) -> DataFrame:
    """Senders with at least ``share`` of all records of a kind (exact counts).

    The total is a scalar subquery, so no join or driver round trip is needed.
    """
    recs = records.where(F.col("record_kind") == kind)
    total = recs.select(F.count(F.lit(1))).scalar()
    counts = recs.groupBy("send").agg(F.count(F.lit(1)).alias("sms"))
    return counts.where(F.col("sms") >= F.lit(share) * total).select("send", "sms", (F.col("sms") / total).alias("share"))


def monthly_usage(lines: DataFrame) -> DataFrame:
    """Each number's calls, talk time in seconds and SMS per month, by the day that a line records.

    A line counts once, however often and in however many files it was delivered.
    Lines without a valid date are left out; calls without valid times add no talk time.
    """
    wanted = split_records(lines, keep=["line"]).where(cf.parse_day(F.col("day")).isNotNull())
    once = wanted.groupBy("line").agg(*[F.first(c).alias(c) for c in ("record_kind", "day", "send", "start_time", "end_time")])
    is_call = F.col("record_kind") == "call"
    seconds = F.when(is_call, cf.call_duration_seconds(F.col("start_time"), F.col("end_time")))
    return once.groupBy(F.col("send").alias("number"), F.substring("day", 1, 6).alias("month")).agg(
        F.count(F.when(is_call, 1)).alias("calls"), F.coalesce(F.sum(seconds), F.lit(0)).alias("call_duration_s"), F.count(F.when(~is_call, 1)).alias("msg_num")
    )
