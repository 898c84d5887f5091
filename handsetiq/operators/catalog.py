"""Handset catalogue: upsert of crawled files keyed by (brand, model), and its checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLUMNS = ["brand", "model", "create_time"]


def load_catalog(rows: DataFrame) -> DataFrame:
    """One row per exact (brand, model) key after applying files in file_name order.

    A later file replaces the whole row (its create_time wins even when null);
    within one file a repeated key keeps its greatest create_time, null lowest.
    Equivalent to upserting the files one at a time in ascending order, and
    idempotent: loading the same files again gives the same table.
    """
    return load_catalog_with_source(rows).select(*CATALOG_COLUMNS)


def load_catalog_with_source(rows: DataFrame) -> DataFrame:
    """``load_catalog`` with the file that each row came from."""
    w = F.max(F.struct(F.col("file_name"), F.col("create_time"))).alias("_w")
    return rows.groupBy("brand", "model").agg(w).select("brand", "model", "_w.create_time", "_w.file_name")


def upsert_catalog(current: DataFrame, rows: DataFrame) -> DataFrame:
    """Apply newly crawled files on top of an existing catalogue table."""
    fresh = load_catalog(rows)
    kept = current.join(fresh.select("brand", "model"), ["brand", "model"], "left_anti")
    return kept.select(*CATALOG_COLUMNS).unionByName(fresh)


def catalog_key_conflicts(rows: DataFrame) -> DataFrame:
    """Keys whose crawled rows disagree on create_time (null counts as its own value)."""
    marked = rows.select("brand", "model", "file_name", F.coalesce(F.concat(F.lit("v"), "create_time"), F.lit("null")).alias("_v"))
    g = marked.groupBy("brand", "model").agg(
        F.countDistinct("_v").alias("versions"),
        F.countDistinct("file_name").alias("files"),
    )
    return g.where(F.col("versions") > 1)


def catalog_case_twins(rows: DataFrame) -> DataFrame:
    """Pairs of distinct keys equal once brand and model are lower-cased."""
    keys = rows.select("brand", "model").distinct().withColumn("_fb", F.lower("brand")).withColumn("_fm", F.lower("model"))
    a = keys.select(F.col("brand").alias("brand_a"), F.col("model").alias("model_a"), "_fb", "_fm")
    b = keys.select(F.col("brand").alias("brand_b"), F.col("model").alias("model_b"), "_fb", "_fm")
    j = a.join(b, ["_fb", "_fm"])
    a_first = (F.col("brand_a") < F.col("brand_b")) | ((F.col("brand_a") == F.col("brand_b")) & (F.col("model_a") < F.col("model_b")))
    return j.where(a_first).select("brand_a", "model_a", "brand_b", "model_b")
