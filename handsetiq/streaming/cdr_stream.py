"""Streaming split of call-record log files and streaming daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from handsetiq.functions import cdr as cf
from handsetiq.operators import cdr as cdr_ops

RECORD_SCHEMA = "day string, terminal_type int, send string, receive string, start_time string, end_time string"
COUNT_SCHEMA = "day string, record_kind string, records bigint"


def log_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 16) -> DataFrame:
    """The landing folder as a stream of (line, file_name); files are taken oldest first."""
    s = (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "3650d")
        .load(landing_dir)
    )
    return s.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))


def _split_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        records = cdr_ops.split_records(batch)
        for kind, name in (("call", "calls"), ("sms", "sms")):
            (
                records.where(F.col("record_kind") == kind).drop("record_kind")
                .write.mode("overwrite").parquet(f"{out_dir}/{name}/batch={batch_id}")
            )
        cdr_ops.malformed_lines(batch).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        batch.unpersist()

    return write


def start_cdr_split(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 16) -> StreamingQuery:
    """Start the split; calls, SMS and malformed lines go to three sinks under ``out_dir``.

    Runs until the files present are processed (``availableNow``); rerun it as
    files land, or switch to a processing-time trigger for a long-running job.
    """
    stream = log_stream(spark, landing_dir, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(_split_batch(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_split(spark: SparkSession, out_dir: str) -> DataFrame:
    """The call and SMS sinks as one table of records."""
    calls = spark.read.schema(RECORD_SCHEMA + ", batch long").parquet(f"{out_dir}/calls")
    sms = spark.read.schema(RECORD_SCHEMA + ", batch long").parquet(f"{out_dir}/sms")
    cols = ["day", "terminal_type", "send", "receive", "start_time", "end_time"]
    return calls.select(F.lit("call").alias("record_kind"), *cols).unionByName(sms.select(F.lit("sms").alias("record_kind"), *cols))


def start_daily_counts(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, lateness_days: int = 7, max_files_per_trigger: int = 16,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Daily record counts by kind, keyed by each line's own day, each day emitted once final.

    Event time is the line's day; a row counts only if its file is dated at
    most ``lateness_days`` after that day. The watermark of the same size
    closes a day once no later line can reach it: the day's count is then
    appended, exactly once, to a Parquet sink (whose own commit log makes the
    output exactly-once across restarts) and its state is dropped. Days still
    open at any moment live in the query's state; :func:`read_daily_counts`
    reads both.

    ``state_partitions`` (default: one per core) fixes how many partitions hold
    the aggregation state; Spark records it in the checkpoint at the first
    start and keeps it on restarts, so size it for the expected number of
    open (day, kind) keys.
    """
    lines = log_stream(spark, landing_dir, max_files_per_trigger)
    recs = cdr_ops.split_records(lines, keep=["file_name"])
    recs = recs.withColumn("_day", cf.parse_day(F.col("day"))).withColumn("_file_day", cf.log_file_day(F.col("file_name")))
    recs = recs.where(F.col("_day").isNotNull() & (F.datediff(F.col("_file_day"), F.col("_day")) <= lateness_days))
    # A line dated after its file must not close the days before it.
    recs = recs.withColumn("event_time", F.least("_day", "_file_day").cast("timestamp")).withWatermark("event_time", f"{lateness_days} days")
    counts = recs.groupBy(F.window("event_time", "1 day"), "day", "record_kind").agg(F.count(F.lit(1)).alias("records"))
    writer = (
        counts.select("day", "record_kind", "records")
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{out_dir}/final")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
    )
    return _start_with_state_partitions(spark, writer, state_partitions)


def _start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None) -> StreamingQuery:
    """Start a stateful query with a chosen state partition count, restoring the session setting."""
    n = state_partitions or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def read_daily_counts(spark: SparkSession, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Counts of closed days from the sink plus those of days still open, read from the query's state."""
    final = spark.read.schema(COUNT_SCHEMA).parquet(f"{out_dir}/final")
    state = spark.read.format("statestore").load(checkpoint_dir)
    value_field = state.schema["value"].dataType.fieldNames()[0]
    still_open = state.select(
        F.col("key.day").alias("day"), F.col("key.record_kind").alias("record_kind"), F.col(f"value.{value_field}").cast("bigint").alias("records")
    )
    # Lines of one day can lie in two windows if some were dated ahead of their file.
    return final.unionByName(still_open).groupBy("day", "record_kind").agg(F.sum("records").alias("records"))
