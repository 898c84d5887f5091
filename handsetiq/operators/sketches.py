"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ and quantiles its Greenwald-Khanna
summaries; both merge map-side, so hot groups never gather in one task.
Heavy hitters use the JVM frequent-items sketch to find a bounded candidate
set, then count only those exactly.

HyperLogLog++ keeps a dense register array per group (about 13 KB at 1%
error), so it pays off when groups are few and large (distinct subscribers
per brand and month). For one group per sender, with most senders reaching a
handful of numbers, an exact two-phase distinct count moves less data; the
per-sender contact count uses that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_cols: list[str], value_col: str, rsd: float = 0.01, alias: str = "distinct") -> DataFrame:
    """Estimated distinct values of ``value_col`` per group (relative std. error ``rsd``)."""
    return df.groupBy(*group_cols).agg(F.approx_count_distinct(value_col, rsd).alias(alias))


def approx_quantiles_by(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    probs: list[float],
    names: list[str],
    rank_tolerance: float = 0.01,
    accuracy: int = 100000,
) -> DataFrame:
    """Count and approximate quantiles per group; each result is a value that occurs.

    A returned value d for target q has between (q - rank_tolerance) * n and
    (q + rank_tolerance) * n + 1 rows at or below it whenever such a value
    exists. Spark returns the smallest value whose cumulative count reaches
    the requested fraction, so asking for the bottom of that window (plus the
    summary's own rank error of n / accuracy) gives the smallest qualifying
    value, the one least pushed past the window by ties.
    """
    margin = 2.0 / accuracy
    targets = [max(0.0, min(1.0, p - rank_tolerance + margin)) for p in probs]
    q = F.percentile_approx(value_col, targets, accuracy).alias("_q")
    g = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("calls"), q)
    return g.select(*group_cols, "calls", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, slack: float = 0.9, alias: str = "records") -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their exact counts.

    Pass 1: Spark's frequent-items sketch (Misra-Gries summaries merged across
    tasks in the JVM) proposes every key above ``slack * share`` of the rows;
    it may add false candidates but never misses one, and it returns at most
    ``1 / (slack * share)`` keys, a proven bound that makes the candidate set
    safe to broadcast.
    Pass 2: one aggregation counts each candidate exactly and, in the same
    pass, all other rows together, which gives the total.
    """
    support = share * slack
    cands = df.stat.freqItems([key], support).select(F.explode(f"{key}_freqItems").alias(key)).distinct()
    cands = cands.withColumn("_cand", F.lit(True))
    flagged = df.select(key).join(F.broadcast(cands), key, "left")
    is_cand = F.coalesce(F.col("_cand"), F.lit(False))
    g = flagged.groupBy(is_cand.alias("_cand"), F.when(is_cand, F.col(key)).alias(key)).agg(F.count(F.lit(1)).alias(alias))
    # At most 1 / support + 1 groups, so a window over all of them is bounded.
    g = g.withColumn("_total", F.sum(alias).over(Window.partitionBy()))
    return g.where(F.col("_cand") & (F.col(alias) >= F.lit(share) * F.col("_total"))).select(key, alias)
