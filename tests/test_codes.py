"""Code tables, month arithmetic and CDR field helpers on hand-made values."""

from pyspark.sql import functions as F

from handsetiq.functions import cdr as cf
from handsetiq.functions import codes, months


def _eval(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_network_sex_age(spark):
    assert _eval(spark, codes.encode_network, ["2G", "3G", "4G", None, "2g"]) == [1, 2, 0, 0, 0]
    assert _eval(spark, codes.encode_sex, ["男", "女", "不详", None]) == [0, 1, 2, 2]
    ages = ["17岁以下", "18-22", "23-25", "26-29", "30-39", "40-49", "50-59", "60以上", " 60以上", "未知", None]
    assert _eval(spark, codes.encode_age_band, ages) == [1, 2, 3, 4, 5, 6, 7, 8, 8, 0, 0]


def test_arpu_and_data_bands(spark):
    assert _eval(spark, codes.encode_arpu_band, ["0-49", "250-299", "300及以上", "", None]) == [1, 6, 7, 0, 0]
    data = ["0-499", "500-999", "4500-4999", "5000以上", "5000-5499", None]
    assert _eval(spark, codes.encode_data_band, data) == [1, 2, 10, 11, 0, 0]


def test_parse_count(spark):
    vals = ["12", " 12", "-3", "", "N/A", "3.0", None, "99999999999"]
    assert _eval(spark, codes.parse_count, vals) == [12, 12, -3, None, None, None, None, None]


def test_previous_month_and_age(spark):
    assert _eval(spark, lambda c: months.previous_month(c), ["201501", "201503"]) == ["201412", "201502"]
    assert months.shift_month_literal("201501", -2) == "201411"
    pairs = [("201502", "201503", 0), ("201501", "201503", 1), ("201409", "201503", 6), ("200006", "201503", 179),
             ("201503", "201502", 0), ("201504", "201503", -1), ("", "201503", -1), (None, "201503", -1), ("201513", "201503", -1)]
    df = spark.createDataFrame([(a, b) for a, b, _ in pairs], "r string, m string")
    got = [r[0] for r in df.select(months.handset_age(F.col("r"), F.col("m"))).collect()]
    assert got == [e for _, _, e in pairs]


def test_cdr_helpers(spark):
    assert _eval(spark, cf.hash_id, ["a"]) == [57446577476672362]
    df = spark.createDataFrame([("235900", "000100"), ("120000", "120030"), ("", "120000"), ("246000", "000000")], "s string, e string")
    got = [r[0] for r in df.select(cf.call_duration_seconds(F.col("s"), F.col("e"))).collect()]
    assert got == [120, 30, None, None]
    f = _eval(spark, lambda c: F.size(cf.split_fields(c)), ["a|b||", "", "|"])
    assert f == [4, 1, 2]

def test_log_filters_agree_with_the_split_line(spark):
    """Made-up lines with 12 to 14 fields, short ones, and types that only begin alike."""
    lines = ["|".join(["1", "20150101", kind, *[""] * (n - 3)]) for n in (12, 13, 14) for kind in ("A1CALL", "A1SMS", "A1CALLX", "")]
    lines += ["", "|", "a|b", "A1CALL", "|" * 12, None]
    fields = [line.split("|") if line is not None else None for line in lines]
    assert _eval(spark, cf.is_well_formed, lines) == [f and len(f) >= 13 for f in fields]
    kinds = {"A1CALL": "call", "A1SMS": "sms"}
    assert _eval(spark, lambda c: F.when(cf.is_well_formed(c), cf.record_kind(c)), lines) == [kinds.get(f[2]) if f and len(f) >= 13 else None for f in fields]
