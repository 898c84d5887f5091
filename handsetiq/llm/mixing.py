"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target repetition rate. The count inverts the Poisson distribution
at a number hashed from the document, so a rerun, a retried task or a different
partitioning gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from handsetiq.llm.columns import column, whole_row

MAX_SOURCES = 100_000


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, within 1e-9 from n = 10 on."""
    return n * F.log(n) - n + 0.5 * F.log(2 * F.pi() * n) + 1 / (12 * n) - 1 / (360 * n * n * n)


def poisson_thresholds(rate: Column) -> Column:
    """``(base, cdf)``: the distribution function at base, base + 1, ... for a Poisson mean.

    Covers ten standard deviations and 30 counts to each side of the mean; the
    probability outside is below 1e-20, less than the hashed numbers resolve.
    """
    reach = 10 * F.sqrt(rate) + 30
    base = F.greatest(F.floor(rate - reach), F.lit(0)).cast("long")
    first = F.when(base == 0, -rate).otherwise(base * F.log(rate) - rate - _log_factorial(base.cast("double")))
    start = F.struct(first.alias("log_p"), F.exp(first).alias("total"), F.array(F.exp(first)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = state["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(state["cdf"], F.array(total)).alias("cdf"))

    steps = F.sequence(base + 1, F.ceil(rate + reach).cast("long"))
    return F.struct(base.alias("base"), F.aggregate(steps, start, add)["cdf"].alias("cdf"))


def source_rates(
    docs: DataFrame, source: str = "source", weights: dict[str | None, float] | None = None, temperature: float = 2.0, epochs: float = 1.0
) -> dict[str | None, float]:
    """How often each source's documents are to appear, on average, to reach the target weights."""
    counts = docs.groupBy(column(source).cast("string").alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    rows = {r["source"]: r["rows"] for r in counts.limit(MAX_SOURCES + 1).collect()}
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    if weights is None:
        weights = {s: n ** (1 / temperature) for s, n in rows.items()}
    used = {s: w for s, w in weights.items() if w > 0 and s in rows}
    scale = epochs * sum(rows.values()) / (sum(used.values()) or 1)
    return {s: scale * w / rows[s] for s, w in used.items()}


def mix_sources(
    docs: DataFrame, source: str = "source", key: str = "doc_id", weights: dict[str, float] | None = None,
    temperature: float = 2.0, epochs: float = 1.0, seed: int = 17, copy_column: str = "copy",
) -> DataFrame:
    """The documents repeated so that sources reach their target shares, in global random order.

    ``weights`` maps a source to its share (any positive scale; a source left
    out is not used; the key None stands for documents without a source). By
    default the weights are the source sizes to the power 1/``temperature``,
    which lifts small sources and holds back large ones. The expected size is
    ``epochs`` times the input.

    Returns the input columns and ``copy_column``, 0 for a document's first
    copy (an input column of that name is replaced). Equal rows share one
    count; rows that share only a key are drawn apart when their sizes differ.
    Null keys and texts are ordinary values. An empty table gives an empty one.

    The rates, one row per source, are broadcast; more than ``MAX_SOURCES``
    sources raise an error, as a mixture needs grouped sources then.
    """
    rates = source_rates(docs, source, weights, temperature, epochs)
    table = docs.sparkSession.createDataFrame(list(rates.items()), "rate_source string, rate double").select(
        "rate_source", poisson_thresholds(F.col("rate")).alias("poisson")
    )
    sizes = [F.length(column(f.name)) for f in docs.schema if isinstance(f.dataType, (T.StringType, T.BinaryType)) and f.name not in (source, key)]
    rows = docs.select(whole_row(docs, (copy_column,)).alias("row"), column(source).cast("string").alias("source"), F.xxhash64(F.lit(seed), column(key), *sizes).alias("draw"))
    # The upper 53 bits of the hash make an evenly spread number in (0, 1).
    uniform = (F.shiftrightunsigned("draw", 11) + 0.5) / F.lit(float(2**53))
    count = F.col("poisson.base") + F.size(F.filter("poisson.cdf", lambda p: p < F.col("uniform")))
    copies = (
        rows.withColumn("uniform", uniform)
        .join(F.broadcast(table), F.col("source").eqNullSafe(F.col("rate_source")))
        .withColumn("copies", count)
        .where(F.col("copies") > 0)
        .select("row", "draw", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("nth"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "draw", "nth"))
    )
    # Hashed places deal the copies out evenly; sorting by them finishes the permutation.
    return copies.repartition("place").sortWithinPartitions("place").select("row.*", (F.col("nth") - 1).cast("int").alias(copy_column))
