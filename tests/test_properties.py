"""Properties: month arithmetic against a plain-Python model, partition independence, idempotence."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import compare
from handsetiq.functions import months
from handsetiq.operators.upsert import upsert
from handsetiq.plans import subscribers

month_text = st.builds(lambda y, m: f"{y:04d}{m:02d}", st.integers(1990, 2030), st.integers(1, 12))


def _age_model(release, month):
    if release is None or len(release) != 6 or not release.isdigit() or not 1 <= int(release[4:]) <= 12:
        return -1
    a = dt.date(int(release[:4]), int(release[4:]), 1)
    b = dt.date(int(month[:4]), int(month[4:]), 1)
    q = int((b - a).days / 30)
    return max(q, -1)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.one_of(month_text, st.sampled_from(["", "201513", "20150", "abcdef"]), st.none()), month_text), min_size=1, max_size=40))
def test_handset_age_and_previous_month(spark, pairs):
    df = spark.createDataFrame(pairs, "r string, m string")
    got = df.select(months.handset_age(F.col("r"), F.col("m")).alias("a"), months.previous_month(F.col("m")).alias("p")).collect()
    for (r, m), row in zip(pairs, got):
        assert row["a"] == _age_model(r, m)
        assert row["p"] == months.shift_month_literal(m, -1)


def test_results_ignore_partitioning(spark):
    base = compare.data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, subscribers.build_feature_table(spark, base).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, subscribers.build_feature_table(spark, base).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_upsert_is_idempotent(spark):
    base = compare.data_dir("sf0.001")
    stored = spark.read.parquet(f"{base}/stored_profiles.parquet")
    batch = subscribers.changed_profiles(spark, base).withColumnRenamed("IMSI", "imsi")
    once = upsert(stored, batch, ["imsi"])
    twice = upsert(once, batch, ["imsi"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    again = subscribers.profile_ops.changed_profiles(subscribers._batch_profiles(spark, base, "201501"), once)
    # A stored profile whose brand and model are both empty is always selected, so only
    # subscribers whose incoming handset is unknown come back; every other one is settled.
    assert again.where("brand <> '' or model <> ''").count() == 0
