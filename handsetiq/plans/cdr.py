"""Jobs over the call-detail-record log: splitting, volumes, the call graph and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.operators import cdr as cdr_ops
from handsetiq.operators import graph as graph_ops
from handsetiq.operators import sketches
from handsetiq.sources import tables


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.cdr_log(spark, base_dir)


def _records(spark: SparkSession, base_dir: str) -> DataFrame:
    return cdr_ops.split_records(_lines(spark, base_dir))


def split_cdr_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call and SMS records of the whole log (the union of the call and SMS tables)."""
    return _records(spark, base_dir)


def write_cdr_split(lines: DataFrame, out_dir: str) -> dict[str, int]:
    """Write the call table, the SMS table and the quarantine of malformed lines, each row with its file's name.

    Returns the line count and the row count of each output; the line count is
    gathered with ``observe`` while the quarantine is written, so the log is
    read once per output and never counted in a separate pass.
    """
    from pyspark.sql import Observation

    obs = Observation("cdr_lines")
    observed = lines.observe(obs, F.count(F.lit(1)).alias("lines"))
    fields = cdr_ops.with_fields(observed)
    fields.where(~F.col("_wellformed")).select("line", "file_name").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    records = cdr_ops.split_records(lines, keep=["file_name"])
    records.where("record_kind = 'call'").drop("record_kind").write.mode("overwrite").parquet(f"{out_dir}/calls")
    records.where("record_kind = 'sms'").drop("record_kind").write.mode("overwrite").parquet(f"{out_dir}/sms")
    spark = lines.sparkSession
    return {
        "lines": int(obs.get["lines"]),
        "calls": spark.read.parquet(f"{out_dir}/calls").count(),
        "sms": spark.read.parquet(f"{out_dir}/sms").count(),
        "malformed": spark.read.parquet(f"{out_dir}/quarantine").count(),
    }


def cdr_lines_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per log file: lines, malformed lines, call records and SMS records."""
    return cdr_ops.lines_per_file(_lines(spark, base_dir))


def cdr_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily call and SMS record counts with distinct senders, by each line's own day."""
    return cdr_ops.daily_volume(_records(spark, base_dir))


def call_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duration in seconds of every call record; a call whose end is earlier passed midnight."""
    return cdr_ops.call_durations(_records(spark, base_dir))


def top_call_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty numbers that placed the most call records."""
    return cdr_ops.top_senders(_records(spark, base_dir), "call", 20)


def monthly_usage_from_cdr(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each number's monthly calls, talk time and SMS count; log files delivered again change nothing."""
    return cdr_ops.monthly_usage(_lines(spark, base_dir))


def hourly_traffic_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Call and SMS record counts by hour of day over the whole log."""
    return cdr_ops.hourly_profile(_records(spark, base_dir))


def late_cdr_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that arrived in a later day's file than the day they record."""
    return cdr_ops.late_lines(_lines(spark, base_dir))


def duplicate_cdr_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log lines that occur more than once across the log files."""
    return cdr_ops.duplicate_lines(_lines(spark, base_dir))


def heavy_sms_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers sending at least one percent of all SMS records, such as bulk gateways."""
    return cdr_ops.heavy_senders(_records(spark, base_dir), "sms", 0.01)


def call_graph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct calling number with its stable 64-bit id."""
    return graph_ops.vertices(_records(spark, base_dir).where(F.col("record_kind") == "call"))


def call_graph_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed call-graph edges with call counts and total talk time."""
    return graph_ops.edges(call_durations(spark, base_dir))


def call_graph_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct numbers called and calling for every number in the call graph."""
    return graph_ops.degrees(call_graph_edges(spark, base_dir))


def mutual_call_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of numbers that called each other in both directions."""
    return graph_ops.mutual_pairs(call_graph_edges(spark, base_dir))


def call_graph_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the undirected call graph, labelled by their smallest number."""
    return graph_ops.connected_components(call_graph_edges(spark, base_dir).select("send", "receive"))


def call_graph_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every number in the directed call graph."""
    return graph_ops.pagerank(call_graph_edges(spark, base_dir).select("send", "receive"))


def approx_distinct_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct numbers each sender reached by call or SMS.

    One group per sender: an exact two-phase distinct count (distinct pairs,
    then counted per sender) is cheaper than a dense sketch per sender, and
    it meets any error allowance.
    """
    recs = _records(spark, base_dir)
    return recs.groupBy("send").agg(F.count_distinct("receive").alias("contacts"))


def approx_call_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile call duration per day."""
    d = call_durations(spark, base_dir).where(F.col("duration_s").isNotNull())
    return sketches.approx_quantiles_by(d, ["day"], "duration_s", [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def approx_heavy_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numbers holding at least one percent of all call and SMS records, with their counts."""
    return sketches.heavy_hitters(_records(spark, base_dir), "send", 0.01, alias="records")


def approx_subscribers_by_brand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct subscribers per reported brand and month in the raw files."""
    raw = tables.subscriber_months(spark, base_dir)
    return sketches.approx_distinct_by(raw, ["month", "brand"], "imsi", 0.01, "subscribers")
