"""Keyed upsert of one table into another (replace the whole row on an existing key)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column | str]) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by`` (nulls lowest).

    Implemented as a partial aggregate of ``max(struct(...))`` so repeated keys
    collapse map-side instead of funnelling into one task.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    rest = [c for c in df.columns if c not in keys]
    w = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], *[F.col(c) for c in rest])).alias("_w")
    return df.groupBy(*keys).agg(w).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def upsert(target: DataFrame, updates: DataFrame, keys: list[str], order_by: list[Column | str] | None = None) -> DataFrame:
    """Insert new keys, replace whole rows of existing keys (nulls overwrite), keep the rest.

    With ``order_by``, several updates of one key resolve to the greatest; without
    it ``updates`` must already be unique on ``keys``.
    """
    if order_by is not None:
        updates = latest_per_key(updates, keys, order_by)
    updates = updates.select(*target.columns)
    kept = target.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates)
