"""Monthly subscriber rows -> coded usage rows and the deduplicated usage history.

Raw rows arrive as text (one row per CSV line) with columns
``month, imsi, net, sex, age, arpu, brand, model, data, call, msg, file_name``.
A row's own ``month`` column decides its month, whatever file carries it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handsetiq.functions import codes

USAGE_COLUMNS = ["IMSI", "month", "brand", "model", "data", "call_duration", "msg_num", "ARPU"]
PROFILE_CODE_COLUMNS = ["net", "sex", "age"]

# Among rows sharing (IMSI, month) the winner has the greatest file_name, then the
# greatest coded values in this order (nulls lowest); the demographic codes only
# break any tie that is left, so the choice never depends on row order.
_WINNER_ORDER = ["file_name", "data", "call_duration", "msg_num", "ARPU", "brand", "model", "net", "sex", "age"]


def normalize_usage(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Encode every raw row into a usage row (what a plain append stores).

    Duplicates are kept. ``keep`` names extra raw columns to carry along.
    """
    extra = [F.col(c) for c in (keep or [])]
    return raw.select(
        F.col("imsi").alias("IMSI"),
        F.col("month"),
        codes.blank_if_null(F.col("brand")).alias("brand"),
        codes.blank_if_null(F.col("model")).alias("model"),
        codes.encode_data_band(F.col("data")).alias("data"),
        codes.parse_count(F.col("call")).alias("call_duration"),
        codes.parse_count(F.col("msg")).alias("msg_num"),
        codes.encode_arpu_band(F.col("arpu")).alias("ARPU"),
        *extra,
    )


def coded_rows(raw: DataFrame) -> DataFrame:
    """Usage columns plus the profile codes (net, sex, age) and the source file."""
    return raw.select(
        F.col("imsi").alias("IMSI"),
        F.col("month"),
        F.col("file_name"),
        codes.blank_if_null(F.col("brand")).alias("brand"),
        codes.blank_if_null(F.col("model")).alias("model"),
        codes.encode_data_band(F.col("data")).alias("data"),
        codes.parse_count(F.col("call")).alias("call_duration"),
        codes.parse_count(F.col("msg")).alias("msg_num"),
        codes.encode_arpu_band(F.col("arpu")).alias("ARPU"),
        codes.encode_network(F.col("net")).alias("net"),
        codes.encode_sex(F.col("sex")).alias("sex"),
        codes.encode_age_band(F.col("age")).alias("age"),
    )


def _pick_winner(coded: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the greatest ``struct(order...)``.

    ``max`` over a struct is a partial (map-side) aggregate, so repeated rows
    and hot keys collapse before the shuffle.
    """
    payload = [c for c in coded.columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    return coded.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + payload])


def usage_rows_with_source(raw: DataFrame) -> DataFrame:
    """One row per (IMSI, month) with usage columns, profile codes and the file it came from.

    A hash of the key comes first in the grouping: IMSIs begin alike, so sorting
    by them alone compares whole texts. Few rows repeat a key, so they are brought
    together before any is dropped; else they would be sorted on both sides of the shuffle.
    """
    coded = coded_rows(raw).withColumn("_key", F.xxhash64("IMSI", "month")).repartition("_key")
    return _pick_winner(coded, ["_key", "IMSI", "month"], _WINNER_ORDER).drop("_key")


def usage_history_with_codes(raw: DataFrame) -> DataFrame:
    """One row per (IMSI, month) with usage columns and profile codes."""
    return usage_rows_with_source(raw).select(*USAGE_COLUMNS, *PROFILE_CODE_COLUMNS)


def usage_history(raw: DataFrame) -> DataFrame:
    """The usage table: one row per (IMSI, month); re-ingesting a month changes nothing.

    Rows that tie on the whole winner order up to ``model`` carry identical usage
    columns, so the demographic tie-breakers (and their source columns) are not
    needed here and are pruned from the scan.
    """
    usage = normalize_usage(raw, keep=["file_name"])
    order = [c for c in _WINNER_ORDER if c not in PROFILE_CODE_COLUMNS]
    return _pick_winner(usage, ["IMSI", "month"], order).select(*USAGE_COLUMNS)


def latest_month_rows(raw: DataFrame) -> DataFrame:
    """Per IMSI, the row ingest would keep for its latest month, in one aggregation.

    Ordering by (month, then the ingest winner order) picks the latest month and
    that month's winning row at once, so no (IMSI, month) pass is needed first.
    """
    coded = coded_rows(raw)
    return _pick_winner(coded, ["IMSI"], ["month"] + _WINNER_ORDER)
