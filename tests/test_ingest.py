"""Ingest laws: order independence, reloads, restarts, and the write modes."""

import re

import compare
from pyspark.sql import functions as F

from handsetiq.operators.ingest import SubscriberIngest
from handsetiq.plans import ingest
from handsetiq.session import new_work_dir


def _raw(spark, base):
    return spark.read.parquet(f"{base}/subscriber_months.parquet"), spark.read.parquet(f"{base}/stored_profiles.parquet")


def test_resume_skips_completed_months(spark):
    base = compare.data_dir("sf0.001")
    raw, stored = _raw(spark, base)
    root = new_work_dir(spark, "test-resume")
    first = SubscriberIngest(spark, root).run(raw, stored, stop_after="201502")
    assert first == ["201501", "201502"]
    second = SubscriberIngest(spark, root).run(raw, stored)
    assert second == ["201503", "201504", "201505", "201506", "201507", "201508"]
    assert SubscriberIngest(spark, root).run(raw, stored) == []


def test_save_modes(spark):
    got = [(r["mode"], r["outcome"], r["rows"]) for r in ingest.save_table_modes(spark, compare.data_dir("sf0.001")).orderBy("step").collect()]
    n = spark.read.parquet(f"{compare.data_dir('sf0.001')}/stored_profiles.parquet").count()
    assert got == [
        ("ignore", "written", n), ("error", "failed: target exists", n), ("append", "written", 2 * n),
        ("ignore", "skipped", 2 * n), ("overwrite", "written", n), ("error", "failed: target exists", n),
    ]


def test_quarantine_report_beside_usage(spark):
    base = compare.data_dir("odd")
    raw, stored = _raw(spark, base)
    job = SubscriberIngest(spark, new_work_dir(spark, "test-quarantine"))
    job.run(raw, stored)
    from handsetiq.plans import subscribers

    want = subscribers.validate_subscriber_rows(spark, base).select("file_name", "IMSI", "problem", "month")
    got = job.quarantine().select("file_name", "IMSI", "problem", "month")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_features_from_store_equal_raw_path(spark):
    base = compare.data_dir("sf0.001")
    raw, stored = _raw(spark, base)
    root = new_work_dir(spark, "test-store-features")
    SubscriberIngest(spark, root).run(raw, stored)
    from handsetiq.plans import subscribers

    cat = subscribers.catalog_table(spark, base)
    got = ingest.features_from_store(spark, root, cat, ["201503", "201504"])
    want = subscribers.features_for_months(spark, base, ["201503", "201504"])
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[month#\d+ IN \(201501,201502,201503,201504\)\]", plan)


def test_upsert_table_replaces_rows_and_only_touched_buckets(spark):
    from handsetiq.sources.sinks import upsert_table

    path = f"{new_work_dir(spark, 'test-upsert-table')}/t"
    frame = lambda *rows: spark.createDataFrame(list(rows), "k string, v int")
    upsert_table(frame(("a", 1), ("b", 2), (None, 0)), path, "k", 64)
    files = lambda: {r[0]: r[1] for r in spark.read.parquet(path).select("k", "_metadata.file_path").collect()}
    before = files()
    for _ in range(2):
        upsert_table(frame(("b", 9), ("c", 4), (None, None)), path, "k", 64)
        assert {tuple(r) for r in spark.read.parquet(path).select("k", "v").collect()} == {("a", 1), ("b", 9), ("c", 4), (None, None)}
    assert files()["a"] == before["a"] and files()["b"] != before["b"]
    upsert_table(frame(), path, "k", 64)
    assert spark.read.parquet(path).count() == 4


SUBSCRIBERS = "month string, imsi string, net string, sex string, age string, arpu string, brand string, model string, data string, call string, msg string, file_name string"


def _row(month, imsi, model, file_name="f_1.csv", call="1"):
    """A made-up subscriber row."""
    return (month, imsi, "2G", "男", "18-22", "0-49", "Acme", model, "0-499", call, "1", file_name)


def test_late_malformed_and_corrected_rows(spark):
    frame = lambda *rows: spark.createDataFrame(list(rows), SUBSCRIBERS)
    stored = spark.createDataFrame([("3", 0, 1, 2, "Old", "base"), ("9", 0, 1, 2, "Old", "idle")], "imsi string, net int, sex int, age int, brand string, model string")
    job = SubscriberIngest(spark, new_work_dir(spark, "test-corrections"))
    first = [_row("201501", "1", "a"), _row("201502", "1", "z", call="bad"), _row("201502", "2", "b"), _row("201502", "3", "c"), _row("2015-3", "4", "d"), _row(None, "5", "e")]
    models = lambda: {r["IMSI"]: r["model"] for r in job.profiles.current().collect()}
    job.run(frame(*first), stored)
    assert models() == {"1": "z", "2": "b", "3": "c", "4": "d", "5": "e", "9": "idle"}
    assert {(r["IMSI"], r["month"]) for r in job.usage().collect()} == {(r[1], r[0]) for r in first}
    assert "bad_call" in {r["problem"] for r in job.quarantine().where("month = '201502'").collect()}
    # A late file adds a row to a month that is complete already.
    late = [*first, _row("201501", "6", "f", "f_2.csv")]
    assert job.run(frame(*late), stored) == ["201501"]
    assert models()["6"] == "f" and job.run(frame(*late), stored) == []
    # The corrected February has a smaller value for 1, and neither 2 nor 3.
    job.reingest(frame(_row("201502", "1", "m")), "201502")
    assert models() == {"1": "m", "3": "base", "4": "d", "5": "e", "6": "f", "9": "idle"}
    assert job.quarantine().where("month = '201502' and problem = 'bad_call'").count() == 0
    job.reingest(frame(_row("201502", "7", "g")), "201502")
    assert models() == {"1": "a", "3": "base", "4": "d", "5": "e", "6": "f", "7": "g", "9": "idle"}
    assert "2" not in models()


def test_file_sent_again_with_other_values_replaces_its_rows(spark):
    frame = lambda *rows: spark.createDataFrame(list(rows), SUBSCRIBERS)
    job, none = SubscriberIngest(spark, new_work_dir(spark, "test-sent-again")), spark.createDataFrame([], "imsi string, net int, sex int, age int, brand string, model string")
    other = _row("201502", "2", "b", "f_2.csv")
    first, second = [_row("201501", "1", "a", call="7"), other], [_row("201501", "1", "a", call="8"), other]
    assert job.run(frame(*first), none) == ["201501", "201502"]
    for rows, calls in ((second, 8), (first, 7)):
        assert job.run(frame(*rows), none) == ["201501"] and job.run(frame(*rows[::-1]), none) == []
        assert [r["call_duration"] for r in job.usage().where("IMSI = '1'").collect()] == [calls]
    # A null that moves from one field to another is a change too.
    moved = [(*other[:6], None, *other[7:]), (*other[:7], None, *other[8:])]
    assert job.run(frame(first[0], moved[0]), none) == ["201502"] == job.run(frame(first[0], moved[1]), none)


def test_files_are_summed_up_once_however_many_months_they_bring(spark, monkeypatch):
    sum_up, calls = SubscriberIngest._sources, []
    monkeypatch.setattr(SubscriberIngest, "_sources", staticmethod(lambda raw: calls.append(raw) or sum_up(raw)))
    months = ["201501", "201502", "", None]
    raw = spark.createDataFrame([_row(m, str(i), "a") for i, m in enumerate(months)], SUBSCRIBERS)
    none = spark.createDataFrame([], "imsi string, net int, sex int, age int, brand string, model string")
    job = SubscriberIngest(spark, new_work_dir(spark, "test-summed-up"))
    assert job.run(raw, none, one_pass=False) == ["", "201501", "201502"] and len(calls) == 1
    assert job.usage().count() == 4 and job.run(raw, none) == []


def test_each_bucket_is_written_by_a_task_of_its_own(spark):
    from handsetiq.sources.sinks import upsert_table

    path = f"{new_work_dir(spark, 'test-bucket-tasks')}/t"
    upsert_table(spark.range(1000), path, "id", 16)
    tasks = {r[0] for r in spark.read.parquet(path).selectExpr("regexp_extract(_metadata.file_name, 'part-([0-9]+)', 1)").collect()}
    assert len(tasks) == 16


def test_profiles_of_a_single_month_are_not_grouped_again(spark, monkeypatch):
    from handsetiq.operators import profile_table

    choose, calls = profile_table.newest, []
    monkeypatch.setattr(profile_table, "newest", lambda rows: calls.append(rows) or choose(rows))
    none = spark.createDataFrame([], "imsi string, net int, sex int, age int, brand string, model string")
    job = SubscriberIngest(spark, new_work_dir(spark, "test-one-month"))
    rows = [_row("201501", "1", "a"), _row("201501", "1", "b", "f_2.csv"), _row("201502", "2", "c"), _row("201502", "1", "d")]
    job.run(spark.createDataFrame(rows, SUBSCRIBERS), none, one_pass=False)
    assert {r["IMSI"]: r["model"] for r in job.profiles.current().collect()} == {"1": "d", "2": "c"} and not calls
    # Null and empty months are taken together, so one subscriber may have two rows.
    job.run(spark.createDataFrame([_row(None, "3", "e"), _row("", "3", "f", "f_2.csv")], SUBSCRIBERS), none)
    assert [r["model"] for r in job.profiles.current().where("IMSI = '3'").collect()] == ["f"] and len(calls) == 1


def test_a_new_store_reads_its_files_once(spark):
    none = spark.createDataFrame([], "imsi string, net int, sex int, age int, brand string, model string")
    seen = spark.sparkContext.accumulator(0)

    def count(imsi):
        seen.add(1)
        return imsi

    rows = [_row("201501", "1", "a"), _row("201502", "1", "b"), _row("201502", "2", "c"), _row(None, "3", "d")]
    raw = spark.createDataFrame(rows, SUBSCRIBERS).withColumn("imsi", F.udf(count, "string").asNondeterministic()("imsi"))
    job = SubscriberIngest(spark, new_work_dir(spark, "test-one-read"))
    assert job.run(raw, none) == ["", "201501", "201502"] and seen.value == len(rows)
    assert {r["IMSI"]: r["model"] for r in job.profiles.current().collect()} == {"1": "b", "2": "c", "3": "d"}
    assert job.run(raw, none) == []


def test_rows_are_sorted_once_to_choose_among_them(spark):
    from handsetiq.operators import profile_table, usage

    raw = spark.createDataFrame([_row("201501", "1", "a"), _row("201501", "1", "b", "f_2.csv")], SUBSCRIBERS)
    chosen = usage.usage_rows_with_source(raw)
    for df in (chosen, profile_table.newest(profile_table.profile_rows(usage.coded_rows(raw)))):
        assert df._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
        assert [r["model"] for r in df.collect()] == ["b"]
