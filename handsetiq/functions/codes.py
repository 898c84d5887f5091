"""Code tables that turn the subscriber files' text bands into small integers.

Matching is exact text (case-sensitive); anything else, including null, gets
the table's default code. Only the age band is compared after trimming
surrounding white space, because the files carry it both with and without a
leading space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Network generation -> code; anything else 0.
NET_CODES = {"2G": 1, "3G": 2}
NET_DEFAULT = 0

# Sex (male, female) -> code; anything else, including "unknown", 2.
SEX_CODES = {"男": 0, "女": 1}
SEX_DEFAULT = 2

# Age bands, compared after trimming -> code 1..8; anything else 0.
AGE_CODES = {
    "17岁以下": 1,
    "18-22": 2,
    "23-25": 3,
    "26-29": 4,
    "30-39": 5,
    "40-49": 6,
    "50-59": 7,
    "60以上": 8,
}
AGE_DEFAULT = 0

# Revenue (ARPU) bands -> code 1..7; anything else 0.
ARPU_CODES = {
    "0-49": 1,
    "50-99": 2,
    "100-149": 3,
    "150-199": 4,
    "200-249": 5,
    "250-299": 6,
    "300及以上": 7,
}
ARPU_DEFAULT = 0

# Mobile-data bands: 500-wide steps '0-499' .. '4500-4999' -> 1..10, then '5000以上' -> 11.
DATA_CODES = {f"{lo}-{lo + 499}": lo // 500 + 1 for lo in range(0, 5000, 500)}
DATA_CODES["5000以上"] = 11
DATA_DEFAULT = 0

_COUNT_PATTERN = r"^-?[0-9]+\z"
_SPACE = " \t\n\x0b\f\r"


def _code(c: Column, table: dict[str, int], default: int) -> Column:
    expr = None
    for text, code in table.items():
        expr = F.when(c == F.lit(text), F.lit(code)) if expr is None else expr.when(c == F.lit(text), F.lit(code))
    return expr.otherwise(F.lit(default)).cast("int")


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(_SPACE))


def encode_network(c: Column) -> Column:
    """Network generation code: 2G 1, 3G 2, anything else 0."""
    return _code(c, NET_CODES, NET_DEFAULT)


def encode_sex(c: Column) -> Column:
    """Sex code: male 0, female 1, anything else 2."""
    return _code(c, SEX_CODES, SEX_DEFAULT)


def encode_age_band(c: Column) -> Column:
    """Age band code 1..8 after trimming; anything else 0."""
    return _code(strip_space(c), AGE_CODES, AGE_DEFAULT)


def encode_arpu_band(c: Column) -> Column:
    """Revenue band code 1..7; anything else 0."""
    return _code(c, ARPU_CODES, ARPU_DEFAULT)


def encode_data_band(c: Column) -> Column:
    """Mobile-data band code 1..11; anything else 0."""
    return _code(c, DATA_CODES, DATA_DEFAULT)


def blank_if_null(c: Column) -> Column:
    """Unknown brand or model is stored as the empty string."""
    return F.coalesce(c, F.lit(""))


def is_count_text(c: Column) -> Column:
    """True when the text, trimmed, is an optional minus sign and digits; false for null."""
    return F.coalesce(strip_space(c).rlike(_COUNT_PATTERN), F.lit(False))


def parse_count(c: Column) -> Column:
    """Integer value of a count field, or null when it is malformed or out of range."""
    return F.when(is_count_text(c), strip_space(c).try_cast("int"))


FIELD_ENCODERS = {
    "net": encode_network,
    "sex": encode_sex,
    "age": encode_age_band,
    "arpu": encode_arpu_band,
    "data": encode_data_band,
}
