"""Calendar arithmetic on ``yyyyMM`` month strings.

Months are compared as calendar months, so the month before 201501 is 201412,
and a missing month is never bridged by an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_PATTERN = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def is_valid_month(c: Column) -> Column:
    """True for six digits forming yyyyMM with MM 01..12; false for anything else or null."""
    return F.coalesce(c.rlike(MONTH_PATTERN), F.lit(False))


def month_index(c: Column) -> Column:
    """Months since year 0 (year * 12 + month - 1); null for an invalid month."""
    return F.when(
        is_valid_month(c),
        F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int") - 1,
    )


def month_from_index(c: Column) -> Column:
    """Inverse of :func:`month_index`."""
    year = F.floor(c / 12).cast("int")
    month = (c - year * 12 + 1).cast("int")
    return F.format_string("%04d%02d", year, month)


def first_day(c: Column) -> Column:
    """The first day of a yyyyMM month as a date; null when the month is invalid."""
    return F.when(
        is_valid_month(c),
        F.make_date(F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"), F.lit(1)),
    )


def previous_month(c: Column, months_back: int = 1) -> Column:
    """The calendar month ``months_back`` before a yyyyMM month, as yyyyMM."""
    return month_from_index(month_index(c) - months_back)


def shift_month_literal(month: str, delta: int) -> str:
    """Driver-side helper for literal month parameters: '201501', -1 -> '201412'."""
    y, m = int(month[:4]), int(month[4:6])
    idx = y * 12 + m - 1 + delta
    return f"{idx // 12:04d}{idx % 12 + 1:02d}"


def handset_age(release_month: Column, month: Column) -> Column:
    """Handset age in whole 30-day periods.

    Days from the first day of the release month to the first day of ``month``,
    divided by 30 and truncated toward zero. -1 when the release month is null
    or invalid, or when the quotient is negative.
    """
    days = F.datediff(first_day(month), first_day(release_month))
    # Spark's % keeps the dividend's sign, so this truncates toward zero.
    periods = (days - days % 30) / 30
    return F.coalesce(F.greatest(periods.cast("int"), F.lit(-1)), F.lit(-1)).cast("int")
