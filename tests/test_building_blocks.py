"""Named building blocks: header renaming, record tables, profile joins, counts and the CDR split job."""

from pyspark.sql import functions as F

import compare
from handsetiq.operators import cdr as cdr_ops
from handsetiq.operators import profiles
from handsetiq.operators.usage_reports import row_counts
from handsetiq.plans import cdr
from handsetiq.session import new_work_dir
from handsetiq.sources import files


def test_rename_headers(spark):
    cols = list(files.SUBSCRIBER_HEADERS)
    df = spark.createDataFrame([tuple(str(i) for i in range(len(cols)))], cols)
    assert files.rename_subscriber_columns(df).columns == list(files.SUBSCRIBER_HEADERS.values())


def test_call_and_sms_tables(spark):
    # Made-up log lines for the test: a call, an SMS with an empty end time, a short line, a lower-case type.
    lines = spark.createDataFrame(
        [
            ("1|20150101|A1CALL|c|a|100|200|||0|1|235959|000010", "cdr_20150101.log"),
            ("2|20150101|A1SMS|c|a|100|300|||0|0|120000|", "cdr_20150101.log"),
            ("3|20150101|A1CALL", "cdr_20150101.log"),
            ("4|20150101|a1call|c|a|100|200|||0|1|120000|120001", "cdr_20150101.log"),
            ("5|20150101|A1SMS |c|a|100|200|||0|1|120000|120001|extra", "cdr_20150101.log"),
        ],
        "line string, file_name string",
    )
    calls = [tuple(r) for r in cdr_ops.call_records(lines).collect()]
    sms = [tuple(r) for r in cdr_ops.sms_records(lines).collect()]
    assert calls == [("20150101", 1, "100", "200", "235959", "000010")]
    assert sms == [("20150101", 1, "100", "300", "120000", "")]
    assert [r.line for r in cdr_ops.malformed_lines(lines).collect()] == ["3|20150101|A1CALL"]
    dur = cdr_ops.call_durations(cdr_ops.split_records(lines)).first()
    assert dur["duration_s"] == 11


def test_write_cdr_split_counts(spark):
    base = compare.data_dir("sf0.001")
    lines = spark.read.parquet(f"{base}/cdr_log.parquet")
    out = new_work_dir(spark, "test-cdr-split")
    counts = cdr.write_cdr_split(lines, out)
    recs = cdr.split_cdr_log(spark, base)
    assert counts["lines"] == lines.count()
    assert counts["calls"] == recs.where("record_kind = 'call'").count()
    assert counts["sms"] == recs.where("record_kind = 'sms'").count()
    assert counts["malformed"] == lines.where(F.size(F.split("line", r"\|", -1)) < 13).count()


def test_attach_stored_profile_and_counts(spark):
    batch = spark.createDataFrame([("A", 1), ("B", 2)], "IMSI string, x int")
    stored = spark.createDataFrame([("A", 1, 0, 3, "Apple", "P1")], "imsi string, net int, sex int, age int, brand string, model string")
    got = {r.IMSI: (r.stored_brand, r.stored_net) for r in profiles.attach_stored_profile(batch, stored).collect()}
    assert got == {"A": ("Apple", 1), "B": (None, None)}
    assert {tuple(r) for r in row_counts(batch, ["x"]).collect()} == {(1, 1), (2, 1)}
