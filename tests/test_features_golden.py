"""Hand-worked feature rows for one month, covering the look-back and label rules."""

from handsetiq.operators import catalog as catalog_ops
from handsetiq.operators import features as feature_ops
from handsetiq.operators import profiles as profile_ops
from handsetiq.operators import usage as usage_ops

COLS = "month string, imsi string, net string, sex string, age string, arpu string, brand string, model string, data string, call string, msg string, file_name string"


def _raw(spark):
    rows = [
        ("201501", "A", "2G", "男", "23-25", "0-49", "Apple", "P1", "0-499", "10", "1"),
        ("201502", "A", "2G", "男", "23-25", "50-99", "Apple", "P1", "500-999", "20", "2"),
        ("201503", "A", "3G", "男", "23-25", "300及以上", "Apple", "P2", "5000以上", "30", "3"),
        ("201501", "B", "2G", "女", " 60以上", "0-49", "Apple", "P1", "0-499", "5", "0"),
        ("201503", "B", "2G", "女", " 60以上", "0-49", "Nokia", "N1", "0-499", "7", "0"),
        ("201502", "C", "4G", None, "60以上", None, None, None, None, "0", "0"),
        ("201503", "C", "4G", None, "60以上", None, "Meizu", "Z1", None, "1", "1"),
        ("201502", "D", "3G", "女", "30-39", "100-149", "Apple", "P1", "1000-1499", "40", "4"),
        ("201503", "D", "3G", "女", "30-39", "100-149", None, None, "1000-1499", "50", "5"),
        ("201502", "E", "3G", "男", "17岁以下", "0-49", "Apple", "P1", "0-499", "8", "8"),
        ("201503", "E", "3G", "男", "17岁以下", "0-49", "Apple", "P1", "0-499", "9", "9"),
    ]
    return spark.createDataFrame([r + (f"{r[0]}_1.csv",) for r in rows], COLS)


def test_golden_feature_rows(spark):
    raw = _raw(spark)
    cat = spark.createDataFrame(
        [("Apple", "P1", "201201", "c/a.csv"), ("Apple", "P2", "201502", "c/a.csv"), ("Nokia", "N1", None, "c/n.csv"), ("Meizu", "Z1", "201506", "c/m.csv")],
        "brand string, model string, create_time string, file_name string",
    )
    stored = spark.createDataFrame([], "imsi string, net int, sex int, age int, brand string, model string")
    feats = feature_ops.feature_table(
        usage_ops.usage_history(raw), profile_ops.current_profiles(raw, stored), catalog_ops.load_catalog(cat), "201503"
    )
    got = {r["IMSI"]: r.asDict() for r in feats.collect()}
    assert set(got) == {"A", "B", "C", "D", "E"}

    def usage(r, prefix=""):
        return tuple(r[f"{prefix}{c}"] for c in ["data", "call_duration", "msg_num", "ARPU"])

    def flags(r):
        return [i for i in range(18) if r[f"brand{i}"] == 1]

    a, b, c, d, e = (got[k] for k in "ABCDE")
    assert (a["net"], a["sex"], a["age"]) == (2, 0, 3)
    assert usage(a) == (11, 30, 3, 7) and usage(a, "last_") == (2, 20, 2, 2) and usage(a, "pre_") == (1, 10, 1, 1)
    assert flags(a) == [0] and a["use_time"] == 0 and a["is_change"] == 1
    # B has no February row: last_* must be null even though January exists.
    assert (b["net"], b["sex"], b["age"]) == (1, 1, 8)
    assert usage(b, "last_") == (None, None, None, None) and usage(b, "pre_") == (1, 5, 0, 1)
    assert flags(b) == [2] and b["use_time"] == -1 and b["is_change"] == 0
    assert (c["net"], c["sex"], c["age"]) == (0, 2, 8)
    assert usage(c) == (0, 1, 1, 0) and usage(c, "last_") == (0, 0, 0, 0) and usage(c, "pre_") == (None,) * 4
    assert flags(c) == [17] and c["use_time"] == -1 and c["is_change"] == 0
    assert usage(d) == (3, 50, 5, 3) and flags(d) == [] and d["use_time"] == -1 and d["is_change"] == 1
    assert (e["net"], e["sex"], e["age"]) == (2, 0, 1) and flags(e) == [0] and e["use_time"] == 38 and e["is_change"] == 0


def test_stacked_months_equal_single_months(spark):
    raw = _raw(spark)
    stored = spark.createDataFrame([], "imsi string, net int, sex int, age int, brand string, model string")
    cat = spark.createDataFrame([], "brand string, model string, create_time string, file_name string")
    u, p, c = usage_ops.usage_history(raw), profile_ops.current_profiles(raw, stored), catalog_ops.load_catalog(cat)
    stacked = feature_ops.features_for_months(u, p, c, ["201503", "201502", "201503"])
    assert stacked.where("month = '201503'").count() == 2 * feature_ops.feature_table(u, p, c, "201503").count()
    single = sorted(map(tuple, feature_ops.feature_table(u, p, c, "201502").collect()))
    assert sorted(map(tuple, stacked.where("month = '201502'").collect())) == single
    assert feature_ops.features_for_months(u, p, c, []).count() == 0


def test_malformed_month_has_no_earlier_months(spark):
    from handsetiq.operators.features import attach_previous_months

    columns = "IMSI string, month string, data int, call_duration int, msg_num int, ARPU int, brand string, model string"
    rows = [("1", "2015-3", 1, 1, 1, 1, "a", "m"), ("1", "201502", 2, 2, 2, 2, "b", "m"), ("1", "201503", 3, 3, 3, 3, "c", "m")]
    got = {r["month"]: (r["last_data"], r["last_brand"], r["pre_data"]) for r in attach_previous_months(spark.createDataFrame(rows, columns)).collect()}
    assert got == {"2015-3": (None, None, None), "201502": (None, None, None), "201503": (2, "b", None)}
