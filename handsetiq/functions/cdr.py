"""Field access for pipe-delimited call-detail-record (CDR) lines.

A record normally has 13 fields, zero-based:
0 record id, 1 day yyyyMMdd, 2 record type, 3 cell, 4 area code, 5 sender,
6 receiver, 7-8 empty, 9 roaming flag, 10 charge units, 11 start HHmmss,
12 end HHmmss. Empty fields are kept, trailing ones included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_FIELDS = 13
CALL_TYPE = "A1CALL"
SMS_TYPE = "A1SMS"
TIME_PATTERN = r"^([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
DAY_PATTERN = r"^[0-9]{8}\z"
LOG_FILE_PATTERN = r"^cdr_([0-9]{8})\.log\z"


def split_fields(line: Column) -> Column:
    """Split on the literal '|' keeping every empty field.

    The escaped single-character pattern takes the JVM's non-regex split path.
    """
    return F.split(line, r"\|", -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``; null when the line is shorter."""
    return F.get(fields, i)


def is_well_formed(line: Column) -> Column:
    """Whether a line has at least ``MIN_FIELDS`` fields.

    A line with so many gets shorter when cut at its last required separator.
    Filters on this need not split the line.
    """
    return F.substring_index(line, "|", MIN_FIELDS - 1) != line


def record_kind(line: Column) -> Column:
    """'call', 'sms' or null for a well-formed line's type field (exact match), read without splitting the line."""
    t = F.substring_index(F.substring_index(line, "|", 3), "|", -1)
    return F.when(t == F.lit(CALL_TYPE), F.lit("call")).when(t == F.lit(SMS_TYPE), F.lit("sms"))


def is_valid_time(c: Column) -> Column:
    """True for a six-digit HHmmss time of day."""
    return F.coalesce(c.rlike(TIME_PATTERN), F.lit(False))


def seconds_of_day(c: Column) -> Column:
    """Seconds since midnight of an HHmmss text; null unless it is a valid time of day."""
    return F.when(
        is_valid_time(c),
        F.substring(c, 1, 2).cast("int") * 3600 + F.substring(c, 3, 2).cast("int") * 60 + F.substring(c, 5, 2).cast("int"),
    )


def call_duration_seconds(start: Column, end: Column) -> Column:
    """Seconds from start to end; a call whose end is earlier passed midnight (+86400)."""
    s, e = seconds_of_day(start), seconds_of_day(end)
    d = e - s
    return F.when(d < 0, d + 86400).otherwise(d).cast("int")


def parse_day(c: Column) -> Column:
    """A yyyyMMdd text as a date; null when it is not eight digits forming a real date."""
    return F.when(F.coalesce(c.rlike(DAY_PATTERN), F.lit(False)), F.try_to_date(c, "yyyyMMdd"))


def log_file_day(file_name: Column) -> Column:
    """The date in a ``cdr_yyyyMMdd.log`` file name; null for other names or invalid dates."""
    return parse_day(F.regexp_extract(file_name, LOG_FILE_PATTERN, 1))


def hash_id(c: Column) -> Column:
    """Stable non-negative 64-bit id: the first 15 hex digits of the UTF-8 MD5 digest."""
    return F.conv(F.substring(F.md5(F.encode(c, "UTF-8")), 1, 15), 16, 10).cast("bigint")
