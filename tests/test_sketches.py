"""Approximate aggregates stay inside their stated error bounds (checked against exact counts)."""

from pyspark.sql import functions as F

import compare
from handsetiq.plans import cdr


def test_distinct_contacts_within_bounds(spark):
    base = compare.data_dir("sf0.01")
    approx = {r["send"]: r["contacts"] for r in cdr.approx_distinct_contacts(spark, base).collect()}
    recs = cdr.split_cdr_log(spark, base)
    exact = {r["send"]: r["n"] for r in recs.groupBy("send").agg(F.count_distinct("receive").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else round(0.05 * n))


def test_subscribers_by_brand_within_bounds(spark):
    base = compare.data_dir("odd")
    approx = {(r["month"], r["brand"]): r["subscribers"] for r in cdr.approx_subscribers_by_brand(spark, base).collect()}
    raw = spark.read.parquet(f"{base}/subscriber_months.parquet")
    exact = {(r["month"], r["brand"]): r["n"] for r in raw.groupBy("month", "brand").agg(F.count_distinct("imsi").alias("n")).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else round(0.05 * n))


def test_duration_quantiles_rank_bounds(spark):
    base = compare.data_dir("sf0.01")
    got = cdr.approx_call_duration_quantiles(spark, base).collect()
    durs = cdr.call_durations(spark, base).where("duration_s is not null").toPandas()
    by_day = {d: sorted(g["duration_s"]) for d, g in durs.groupby("day")}
    assert {r["day"] for r in got} == set(by_day)
    for r in got:
        vals = by_day[r["day"]]
        n = len(vals)
        assert r["calls"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            d = r[name]
            assert d in vals
            lo, hi = (q - 0.01) * n, (q + 0.01) * n + 1
            counts = {v: sum(1 for x in vals if x <= v) for v in set(vals)}
            if any(lo <= c <= hi for c in counts.values()):
                assert lo <= counts[d] <= hi
            else:
                # Ties make the window unreachable: expect the smallest value at or past it.
                assert d == min(v for v, c in counts.items() if c >= lo)


def test_heavy_senders_exact_membership(spark):
    base = compare.data_dir("sf0.01")
    got = {r["send"]: r["records"] for r in cdr.approx_heavy_senders(spark, base).collect()}
    recs = cdr.split_cdr_log(spark, base)
    total = recs.count()
    exact = {r["send"]: r["n"] for r in recs.groupBy("send").agg(F.count(F.lit(1)).alias("n")).collect()}
    for k, n in exact.items():
        if n >= 0.01 * total:
            assert k in got
        if n < 0.009 * total:
            assert k not in got
    for k, c in got.items():
        assert abs(c - exact[k]) <= 0.001 * total
