"""Jobs that start from folders of files as they land and keep stored tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from handsetiq.operators.catalog import load_catalog, load_catalog_with_source
from handsetiq.operators.ingest import SubscriberIngest
from handsetiq.plans.cdr import write_cdr_split
from handsetiq.sources import files
from handsetiq.sources.sinks import replace_partitions

STORED_PROFILES = "imsi string, net int, sex int, age int, brand string, model string"
CATALOG_FILES = "brand string, model string, create_time string, file_name string"


def store_catalog(rows: DataFrame, store_dir: str) -> DataFrame:
    """Upsert crawled catalogue rows into the table below ``store_dir`` and return the catalogue.

    The table keeps each crawled file as a partition, so a file loaded again
    replaces itself, and files may arrive in any order. A (brand, model) key has
    the values of the last file that names it.
    """
    kept = rows.select("brand", "model", "create_time", "file_name").distinct()
    replace_partitions(kept.repartition("file_name"), _catalog_path(store_dir), "file_name")
    return load_catalog(stored_catalog_rows(rows.sparkSession, store_dir))


def _catalog_path(store_dir: str) -> str:
    return f"{store_dir.rstrip('/')}/catalog_files"


def stored_catalog_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows of every catalogue file taken in so far."""
    return spark.read.schema(CATALOG_FILES).parquet(_catalog_path(store_dir))


def load_catalog_folder(spark: SparkSession, csv_dir: str, store_dir: str) -> DataFrame:
    """Upsert every catalogue file below ``csv_dir``; returns the stored catalogue."""
    return store_catalog(files.read_catalog_csv(spark, csv_dir), store_dir)


def ingest_subscriber_folder(spark: SparkSession, csv_dir: str, store_dir: str, stored: DataFrame | None = None) -> list[str]:
    """Ingest the months that new files in ``csv_dir`` bring; returns these months.

    ``stored`` is the profile table to begin with, used when the store is new.
    Usage, quarantine and profiles are then read through ``SubscriberIngest``.
    """
    stored = spark.createDataFrame([], STORED_PROFILES) if stored is None else stored
    return SubscriberIngest(spark, store_dir).run(files.read_subscriber_csv(spark, csv_dir), stored)


def split_log_folder(spark: SparkSession, log_dir: str, out_dir: str) -> dict[str, int]:
    """Write the call, SMS and malformed-line tables of all logs in ``log_dir``; returns their row counts."""
    return write_cdr_split(files.read_text_lines(spark, log_dir), out_dir.rstrip("/"))


def load_landing_folders(spark: SparkSession, landing_dir: str, store_dir: str, stored: DataFrame | None = None) -> DataFrame:
    """Load the folders ``catalog``, ``subscribers`` and ``cdr`` below ``landing_dir`` into stored tables.

    Returns what each file contributed: ``folder``, ``file_name``, ``rows_read`` (its
    records or lines, repeated and blank ones included) and ``rows_stored``, the rows
    of the stored catalogue, usage history, or call and SMS tables that came from it.
    Loading the same folders again changes neither the tables nor this report.
    ``stored`` is the profile table to begin with, used when the store is new.
    """
    landing_dir, store_dir = landing_dir.rstrip("/"), store_dir.rstrip("/")
    catalog, subscribers, logs = (f"{landing_dir}/{name}" for name in ("catalog", "subscribers", "cdr"))
    load_catalog_folder(spark, catalog, store_dir)
    ingest_subscriber_folder(spark, subscribers, f"{store_dir}/subscribers", stored)
    split_log_folder(spark, logs, f"{store_dir}/cdr")

    per_file = lambda rows: rows.groupBy("file_name").count()
    records = spark.read.parquet(f"{store_dir}/cdr/calls").select("file_name").union(spark.read.parquet(f"{store_dir}/cdr/sms").select("file_name"))
    report = None
    for folder, read, kept in (
        ("catalog", per_file(files.read_catalog_csv(spark, catalog)), per_file(load_catalog_with_source(stored_catalog_rows(spark, store_dir)))),
        ("subscribers", per_file(files.read_subscriber_csv(spark, subscribers)), SubscriberIngest(spark, f"{store_dir}/subscribers").rows_by_file()),
        ("cdr", per_file(files.read_text_lines(spark, logs)), per_file(records)),
    ):
        kept = kept.withColumnRenamed("count", "rows_stored")
        part = read.join(kept, "file_name", "left").select(F.lit(folder).alias("folder"), "file_name", F.col("count").alias("rows_read"), F.coalesce("rows_stored", F.lit(0)).alias("rows_stored"))
        report = part if report is None else report.unionByName(part)
    return report
