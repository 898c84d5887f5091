"""Table writers: plain append, save with a mode, and keyed upsert of file tables.

``save_table`` creates a missing target from the frame's schema and honours
append / overwrite / ignore / error-if-exists. ``upsert_table`` keeps a table with
one row per key up to date by rewriting the hash buckets that change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MODES = ("append", "overwrite", "ignore", "error")


def save_table(df: DataFrame, path: str, mode: str = "append", partition_by: list[str] | None = None, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``; a missing target is created from the frame's schema."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    w = df.write.mode("errorifexists" if mode == "error" else mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Plain append, with no duplicate check (appending a batch twice doubles it)."""
    save_table(df, path, "append", partition_by)


def table_exists(spark, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table."""
    try:
        spark.read.format(fmt).load(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to this folder has come to its end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` partitioned by ``column``, in place of the stored partitions with the same values."""
    # The first write leaves the mark that is_written looks for; later ones keep it.
    mode = "dynamic" if is_written(df.sparkSession, path) else "static"
    df.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(column).parquet(path)


def upsert_table(updates: DataFrame, path: str, key: str, buckets: int = 16) -> None:
    """Insert new keys into the table at ``path``, replace the whole row of existing ones, and keep the rest.

    The table is partitioned into ``buckets`` by a hash of the key, always the same
    number. Only buckets that hold an updated key are rewritten; Spark puts the new
    ones in place once all are written. An update stopped in between can simply be
    repeated. ``updates`` must hold each key once and must not read the table itself.
    A missing table is created.
    """
    spark = updates.sparkSession
    placed = updates.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    if is_written(spark, path):
        touched = [r["bucket"] for r in placed.select("bucket").distinct().collect()]
        if not touched:
            return
        kept = spark.read.schema(placed.schema).parquet(path).where(F.col("bucket").isin(touched))
        # Null keys are equal here, as they are when grouping.
        placed = kept.join(updates.select(F.col(key).alias("_key")), F.col(key).eqNullSafe(F.col("_key")), "left_anti").unionByName(placed)
    # One task a bucket; dealt by a hash, several buckets could meet in one.
    replace_partitions(placed.repartitionById(buckets, "bucket"), path, "bucket")
