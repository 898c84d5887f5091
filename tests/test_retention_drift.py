"""Handset retention on hand-worked spells, and feature drift against a numpy version. All rows are made up."""

import numpy as np

from handsetiq.operators.cdr import monthly_usage
from handsetiq.operators.drift import feature_drift
from handsetiq.operators.retention import retention_curve

USAGE = "IMSI string, month string, brand string, model string"


def usage(spark, **subscribers):
    """Each subscriber's handsets month by month from 201411, '-' for a missing month."""
    months = ["201411", "201412", "201501", "201502", "201503", "201504"]
    return spark.createDataFrame([(i, m, *(h.split("/") if h else ("", ""))) for i, hs in subscribers.items() for m, h in zip(months, hs) if h != "-"], USAGE)


def test_hand_worked_spells(spark):
    rows = usage(
        spark,
        kept=["A/1", "B/1", "B/1", "B/1", "B/1", "B/1"],  # held for 4 months, then out of view
        changed=["A/1", "B/1", "B/1", "A/1", "A/1"],  # B/1 changed in month 2; A/1 held for 1 month
        gap=["A/1", "B/1", "-", "B/1", "A/9", "-"],  # no spell goes on over a missing month; A/9 has no later row
        unknown=["", "B/1", "", "B/2", "B/3", ""],  # only B/3 follows a known handset; an empty one ends it
        model=["A/1", "B/1", "B/2"],  # another model of the brand is a change too
    )
    got = {(r["brand"], r["held"]): (r["at_risk"], r["changed"], round(r["retained"], 9)) for r in retention_curve(rows).collect()}
    assert got == {
        ("A", 1): (1, 0, 1.0),
        ("B", 1): (4, 2, 0.5), ("B", 2): (2, 1, 0.25), ("B", 3): (1, 0, 0.25), ("B", 4): (1, 0, 0.25),
    }


def test_drift_matches_numpy(spark):
    rnd = np.random.default_rng(3)
    values = {m: [(None if rnd.random() < 0.2 else int(rnd.normal(5, 3)), int(rnd.integers(2))) for _ in range(n)] for m, n in (("t", 70), ("u", 40), ("v", 1), ("w", 9))}
    values["x"] = values["t"] * 2
    rows = spark.createDataFrame([(m, a, b) for m, held in values.items() for a, b in held], "month string, a int, b int")
    got = {(r["month"], r["feature"]): (r["drift"], r["missing_share"]) for r in feature_drift(rows, ["a", "b"], "t", ["u", "v", "x", "none"]).collect()}
    assert set(got) == {(m, f) for m in "uvx" for f in "ab"}
    for (m, f), (drift, missing) in got.items():
        old, new = (np.array([-1 if r["ab".index(f)] is None else r["ab".index(f)] for r in values[k]]) for k in ("t", m))
        at = np.union1d(old, new)[:, None]
        assert abs(drift - np.abs((old <= at).mean(axis=1) - (new <= at).mean(axis=1)).max()) < 1e-12
        assert abs(missing - np.mean([r["ab".index(f)] is None for r in values[m]])) < 1e-12
    assert got["x", "a"][0] == 0
    assert [r["drift"] for r in feature_drift(rows, ["a"], "none", ["u"]).collect()] == [None]


def test_redelivered_log_files_change_no_usage(spark):
    line = lambda i, day, kind, start, end: f"{i}|{day}|{kind}|c|1|100|200|||0|1|{start}|{end}"
    lines = [line(1, "20150131", "A1CALL", "235950", "000010"), line(2, "20150131", "A1CALL", "101010", ""), line(3, "20150201", "A1SMS", "101010", ""), line(4, "20150231", "A1SMS", "1", ""), "#rotate"]
    frame = lambda *files: spark.createDataFrame([(x, f) for f in files for x in lines], "line string, file_name string")
    want = [("100", "201501", 2, 20, 0), ("100", "201502", 0, 0, 1)]
    for files in (["a"], ["a", "b"], ["b", "a", "a"]):
        assert sorted(map(tuple, monthly_usage(frame(*files)).collect())) == want
