"""File readers for the raw inputs as they land: CSV folders, text logs and LIBSVM.

Every reader uses a fixed schema (no inference) and records the file each row
came from, so the jobs downstream can order and audit by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Monthly subscriber files: a header line, then 11 text fields in this order.
SUBSCRIBER_CSV_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ["month", "imsi", "net", "sex", "age", "arpu", "brand", "model", "data", "call", "msg"]]
)

# Header names of the monthly files (month, IMSI, network, sex, age band, ARPU band,
# handset brand, handset model, mobile-data band, voice minutes, SMS count) -> column names.
SUBSCRIBER_HEADERS = {
    "月份": "month",
    "IMSI": "imsi",
    "网别": "net",
    "性别": "sex",
    "年龄值段": "age",
    "ARPU值段": "arpu",
    "终端品牌": "brand",
    "终端型号": "model",
    "流量使用量": "data",
    "语音通话时长": "call",
    "短信条数": "msg",
}

# Catalogue files: no header; brand, model, popularity hits, release month yyyyMM.
CATALOG_CSV_SCHEMA = "brand string, model string, hits int, create_time string"


def _relative_name(root: str) -> F.Column:
    """The file's path relative to ``root`` (just the name for files directly in it)."""
    prefix = root.rstrip("/").split("://", 1)[-1] + "/"
    path = F.regexp_replace(F.col("_metadata.file_path"), r"^[a-zA-Z]+:(//)?", "")
    return F.when(F.instr(path, prefix) == 1, F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(F.col("_metadata.file_name"))


def read_subscriber_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headed monthly subscriber CSV files, all fields as text, plus ``file_name``."""
    df = (
        spark.read.option("header", "true").option("encoding", "UTF-8").option("escape", '"').option("mode", "PERMISSIVE")
        .schema(SUBSCRIBER_CSV_SCHEMA).csv(paths)
    )
    return df.select("*", F.col("_metadata.file_name").alias("file_name"))


def rename_subscriber_columns(df: DataFrame) -> DataFrame:
    """Rename the monthly files' header columns (when read by header name) to the column names used here."""
    return df.withColumnsRenamed({k: v for k, v in SUBSCRIBER_HEADERS.items() if k in df.columns})


def read_catalog_csv(spark: SparkSession, root: str) -> DataFrame:
    """Every headerless four-field catalogue file below ``root``.

    ``file_name`` is the path relative to ``root`` (``crawl_201709/Apple_data.csv``),
    so crawls in sub-folders order correctly. An empty field becomes null.
    """
    df = spark.read.option("header", "false").option("recursiveFileLookup", "true").schema(CATALOG_CSV_SCHEMA).csv(root)
    return df.select("brand", "model", "hits", "create_time", _relative_name(root).alias("file_name"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line with the file's name: ``line, file_name``."""
    df = spark.read.text(path)
    return df.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM files as (label, features) with a pinned width so train and test agree."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)
