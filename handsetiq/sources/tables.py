"""The operator's tables as Parquet, one folder or file per table under a base path.

``subscriber_months``, ``handset_catalog``, ``cdr_log`` and ``svm_examples`` hold
the raw inputs exactly as received (CSV fields as text, log lines as text);
``stored_profiles`` is the profile table left by an earlier load and
``scored_holdout`` the scores written by a deployed model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SUBSCRIBER_COLUMNS = ["month", "imsi", "net", "sex", "age", "arpu", "brand", "model", "data", "call", "msg", "file_name"]


def table_path(base_dir: str, name: str) -> str:
    """Path of a table's Parquet folder or file under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table."""
    return spark.read.parquet(table_path(base_dir, name))


def subscriber_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw monthly subscriber rows (all text)."""
    return read_table(spark, base_dir, "subscriber_months")


def stored_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile table left by an earlier load."""
    return read_table(spark, base_dir, "stored_profiles")


def handset_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw crawled catalogue rows."""
    return read_table(spark, base_dir, "handset_catalog")


def cdr_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw call-record log lines with their file names."""
    return read_table(spark, base_dir, "cdr_log")


def svm_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """LIBSVM lines with their file names."""
    return read_table(spark, base_dir, "svm_examples")


def scored_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores written by a deployed handset-change model."""
    return read_table(spark, base_dir, "scored_holdout")
