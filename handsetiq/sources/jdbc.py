"""Relational-database access through Spark's JDBC source.

Reads are split into parallel range scans on a numeric column; the bounds come
from one pushed-down MIN/MAX query. Writes use Spark's batched JDBC writer with
explicit column types for the created table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict[str, str]) -> tuple[int, int] | None:
    """MIN and MAX of a numeric column, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_partitioned(
    spark: SparkSession, url: str, table: str, partition_column: str, num_partitions: int, properties: dict[str, str]
) -> DataFrame:
    """Scan ``table`` in ``num_partitions`` parallel range queries on ``partition_column``."""
    bounds = column_bounds(spark, url, table, partition_column, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=properties)
    lo, hi = bounds
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1, numPartitions=num_partitions, properties=properties
    )


def read_jdbc_predicates(spark: SparkSession, url: str, table: str, predicates: list[str], properties: dict[str, str]) -> DataFrame:
    """Scan ``table`` with one task per WHERE predicate (for text keys such as IMSI ranges)."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str, properties: dict[str, str], column_types: str | None = None, batch_size: int = 10000) -> None:
    """Batched JDBC write; ``column_types`` (e.g. ``"IMSI VARCHAR(20)"``) shapes a created table."""
    w = df.write.mode(mode).option("batchsize", batch_size)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=properties)
