"""Exact deduplication of texts that differ only in white space, safe for groups of any size.

Copies are merged three times: within each input task, within each salted part
of a digest's group, and across those parts. Every merge groups by the digest
and by the whole normalised text, so texts meet only when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handsetiq.llm.columns import column, text_or_empty, whole_row

WHITE_SPACE = " \t\n\v\f\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space."""
    for c in WHITE_SPACE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def _keeper_first(points: Column, key: Column) -> Column:
    """Sorts first for the longest text, then the smallest key; null keys come last."""
    return F.struct((-points).alias("shorter"), key.isNull().alias("unnamed"), key.alias("key"))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """One row per input row: key, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they match after removing ASCII white space. Of equal
    texts the one with the most code points stays, then the smallest key.
    A null text counts as empty; empty texts form one group. Where rows repeat
    the keeper's key and length, exactly those rows are all marked ``kept``.
    A null key is kept only if its group holds no longer text and no other key.
    Other columns are ignored. An empty table gives an empty result.

    ``salts`` is the number of parts into which each digest's group is split,
    both while merging and while its rows learn the outcome.
    """
    rows = docs.select(
        column(key).alias("key"),
        F.char_length(text_or_empty(text)).alias("points"),
        without_white_space(text_or_empty(text)).alias("content"),
    ).select(
        "key", "points", "content", F.sha2("content", 256).alias("digest"),
        F.pmod(F.xxhash64("key", "points"), F.lit(salts)).alias("salt"),
    )
    parts = rows.groupBy("digest", "salt", "content").agg(
        F.min(_keeper_first(F.col("points"), F.col("key"))).alias("first"), F.count(F.lit(1)).alias("size")
    )
    groups = parts.groupBy("digest", "content").agg(F.min("first").alias("first"), F.sum("size").alias("size"))
    # A group of one needs no message back. SHA-256 has no known collisions;
    # should two texts ever share a digest, the job fails instead of guessing.
    outcomes = (
        groups.groupBy("digest")
        .agg(F.min("first").alias("first"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("texts"))
        .where(F.col("size") > 1)
        .select(
            "digest", "size",
            F.when(F.col("texts") == 1, F.col("first")).otherwise(F.raise_error(F.lit("two texts share a SHA-256 digest"))).alias("first"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("salt"),
        )
    )
    met = rows.select("key", "points", "digest", "salt").join(outcomes, ["digest", "salt"], "left")
    alone = F.col("size").isNull()
    return met.select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("key").eqNullSafe(F.col("first.key")) & (F.col("points") == -F.col("first.shorter")))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 16) -> DataFrame:
    """The input rows with one row left of each text, chosen as ``exact_duplicates`` does; all columns stay."""
    # A key inside a struct may be null and still equal another, and one pair of columns serves both the join and the grouping.
    kept = exact_duplicates(docs, key, text, salts).where("kept").select(F.struct(F.col(key).alias("key")).alias("place"), F.col("text_sha256").alias("digest")).distinct()
    rows = docs.select(
        whole_row(docs).alias("row"), F.struct(column(key).alias("key")).alias("place"),
        F.sha2(without_white_space(text_or_empty(text)), 256).alias("digest"), F.char_length(text_or_empty(text)).alias("points"),
    )
    # One key may hold the same text twice, spaced differently: the longest stays.
    return rows.join(kept, ["place", "digest"], "left_semi").groupBy("place", "digest").agg(F.max_by("row", "points").alias("row")).select("row.*")
