"""Intermediate tables and binary files in the folder that the driver and all executors share."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame

from handsetiq.session import new_work_dir


def materialized(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Later steps then neither repeat the work nor depend on an executor's disk.
    """
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system behind a path or URI, and the path inside it."""
    return fs.FileSystem.from_uri(path)
