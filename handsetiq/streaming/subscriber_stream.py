"""Streaming ingest of monthly subscriber files into the usage table and profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from handsetiq.operators import usage as usage_ops
from handsetiq.operators.profile_table import ProfileTable, profile_rows
from handsetiq.sources.files import SUBSCRIBER_CSV_SCHEMA


def subscriber_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 4) -> DataFrame:
    """Headed subscriber CSV files as a stream of text rows with ``file_name``."""
    s = (
        spark.readStream.schema(SUBSCRIBER_CSV_SCHEMA)
        .option("header", "true")
        .option("encoding", "UTF-8").option("escape", '"')
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "3650d")
        .csv(landing_dir)
    )
    return s.select("*", F.col("_metadata.file_name").alias("file_name"))


def _ingest_batch(profiles: ProfileTable, usage_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # A replayed batch overwrites its own folder instead of appending twice.
        usage_ops.normalize_usage(batch, keep=["file_name"]).write.mode("overwrite").parquet(f"{usage_dir}/batch={batch_id}")
        profiles.merge(profile_rows(usage_ops.latest_month_rows(batch)))
        batch.unpersist()

    return write


def start_subscriber_ingest(
    spark: SparkSession, landing_dir: str, store_dir: str, checkpoint_dir: str, stored: DataFrame, max_files_per_trigger: int = 4,
    profile_buckets: int = 16,
) -> StreamingQuery:
    """Append each batch's usage rows and merge its profiles; files may arrive in any order."""
    profiles = ProfileTable(spark, f"{store_dir}/profiles", profile_buckets).initialize(stored)
    stream = subscriber_file_stream(spark, landing_dir, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(_ingest_batch(profiles, f"{store_dir}/usage"))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def read_profiles(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current-profile table of a streaming ingest store."""
    return ProfileTable(spark, f"{store_dir}/profiles").current()
