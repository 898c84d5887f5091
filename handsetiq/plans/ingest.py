"""Durable ingest jobs over a store folder: usage table, quarantine and profile table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from handsetiq.operators.ingest import SubscriberIngest
from handsetiq.session import new_work_dir
from handsetiq.sources import tables


def ingest_subscriber_months(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Ingest every month into a store (one pass per output) and return the stored usage table."""
    job = SubscriberIngest(spark, store_dir or new_work_dir(spark, "ingest"))
    job.run(tables.subscriber_months(spark, base_dir), tables.stored_profiles(spark, base_dir))
    return job.usage()


def current_profiles_incremental_restart(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, stop_after: str = "201504", reload_month: str = "201503"
) -> DataFrame:
    """Recovery drill: ingest month by month, stop after ``stop_after``, resume, reload a
    completed month and resume once more; returns the final profile table."""
    raw = tables.subscriber_months(spark, base_dir)
    stored = tables.stored_profiles(spark, base_dir)
    root = store_dir or new_work_dir(spark, "restart")
    SubscriberIngest(spark, root).run(raw, stored, stop_after=stop_after, one_pass=False)
    resumed = SubscriberIngest(spark, root)
    resumed.run(raw, stored, one_pass=False)
    resumed.reingest(raw, reload_month)
    resumed.run(raw, stored, one_pass=False)
    return resumed.profiles.current()


def save_table_modes(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Exercise every save mode on a fresh target built from the stored profile table.

    One row per step: the mode used, what happened, and the target's row count after it.
    """
    from handsetiq.sources.sinks import save_table, table_exists

    profiles = tables.stored_profiles(spark, base_dir)
    target = (target_dir or new_work_dir(spark, "save-modes")) + "/profiles"
    steps = []
    for i, mode in enumerate(["ignore", "error", "append", "ignore", "overwrite", "error"], start=1):
        try:
            before = spark.read.parquet(target).inputFiles() if table_exists(spark, target) else []
            save_table(profiles, target, mode)
            outcome = "skipped" if sorted(spark.read.parquet(target).inputFiles()) == sorted(before) else "written"
        except Exception as exc:
            outcome = "failed: target exists" if "exist" in str(exc).lower() else f"failed: {type(exc).__name__}"
        rows = spark.read.parquet(target).count()
        steps.append((i, mode, outcome, rows))
    return spark.createDataFrame(steps, "step int, mode string, outcome string, rows bigint")


def features_from_store(spark: SparkSession, store_dir: str, catalog: DataFrame, months: list[str]) -> DataFrame:
    """Feature rows built from an ingested store instead of the raw files.

    The usage table is partitioned by month, so the filter to the listed months
    and their two predecessors prunes partitions; profiles come from the store.
    """
    from handsetiq.operators import features as feature_ops

    job = SubscriberIngest(spark, store_dir)
    return feature_ops.features_for_months(job.usage(), job.profiles.current(), catalog, months)
