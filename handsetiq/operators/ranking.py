"""Order statistics inside groups without sending a whole group to one task.

``positions_in_order`` numbers the rows of each group in a given order and
keeps running (exclusive) sums, the building block for AUC and score deciles.
A window partitioned by the group would sort each group in a single task;
instead rows are range-partitioned on (group, order), so one large group
spreads over many tasks. Each task numbers its slice locally (vectorised
pandas over Arrow batches), and the per-slice totals, a table of at most
(partitions + groups) rows, supply each slice's offset.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from handsetiq.session import ensure_checkpoint_dir

_NULL = "\u0000null"


def _local_numbering(group_cols: list[str], sum_cols: list[str]):
    """Per task: number rows within each group of a sorted slice, carrying state across batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pid = TaskContext.get().partitionId()
        last_key = None
        carried_pos = 0
        carried_sums = np.zeros(len(sum_cols))
        for b in batches:
            if len(b) == 0:
                continue
            b = b.reset_index(drop=True)
            if group_cols:
                keys = b[group_cols].astype(object).where(b[group_cols].notna(), _NULL)
                new = (keys != keys.shift(1)).any(axis=1).to_numpy()
                first_key, end_key = tuple(keys.iloc[0]), tuple(keys.iloc[-1])
            else:
                new = np.zeros(len(b), dtype=bool)
                first_key = end_key = ()
            continues = last_key is not None and first_key == last_key
            new[0] = not continues
            gid = np.cumsum(new)
            head = gid == gid[0]
            pos = b.groupby(gid).cumcount().to_numpy().astype(np.int64)
            if continues:
                pos = pos + np.where(head, carried_pos, 0)
            out = b.copy()
            out["_pid"] = pid
            out["_lpos"] = pos
            tail = gid == gid[-1]
            for j, c in enumerate(sum_cols):
                v = b[c].fillna(0).astype(float).to_numpy()
                excl = pd.Series(v).groupby(gid).cumsum().to_numpy() - v
                if continues:
                    excl = excl + np.where(head, carried_sums[j], 0.0)
                out[f"_lsum_{c}"] = excl
                carried_sums[j] = excl[tail][-1] + v[tail][-1]
            carried_pos = int(pos[tail][-1]) + 1
            last_key = end_key
            yield out

    return run


def positions_in_order(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    sum_cols: list[str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``pos`` (0-based rank of the row within its group in ``order_cols``
    order) and, for each column c in ``sum_cols``, ``before_c``: the sum of c
    over the group's earlier rows.

    ``order_cols`` should make the order total within a group (add a unique
    tie-breaker), otherwise ties are numbered in an arbitrary order.
    """
    sum_cols = list(sum_cols or [])
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_cols)
    # Without an explicit count, adaptive execution may merge neighbouring ranges;
    # merged ranges stay in order, so the per-slice numbering still holds.
    ranged = (df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)).sortWithinPartitions(*keys)
    schema = StructType(
        list(df.schema.fields)
        + [StructField("_pid", LongType()), StructField("_lpos", LongType())]
        + [StructField(f"_lsum_{c}", DoubleType()) for c in sum_cols]
    )
    local = ranged.mapInPandas(_local_numbering(group_cols, sum_cols), schema).checkpoint()
    aggs = [F.count(F.lit(1)).alias("_cnt")] + [F.sum(F.col(c).cast("double")).alias(f"_tot_{c}") for c in sum_cols]
    totals = local.groupBy("_pid", *group_cols).agg(*aggs)
    w = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if group_cols else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_pid").alias("_opid"),
        *[F.col(c).alias(f"_og_{c}") for c in group_cols],
        F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{c}").over(w), F.lit(0.0)).alias(f"_offs_{c}") for c in sum_cols],
    )
    cond = local["_pid"] == offsets["_opid"]
    for c in group_cols:
        cond = cond & local[c].eqNullSafe(offsets[f"_og_{c}"])
    j = local.join(offsets, cond, "left")
    return j.select(
        *df.columns,
        (F.col("_lpos") + F.col("_off")).cast("long").alias("pos"),
        *[(F.col(f"_lsum_{c}") + F.col(f"_offs_{c}")).alias(f"before_{c}") for c in sum_cols],
    )
