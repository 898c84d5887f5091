"""Upsert semantics and the catalogue load laws."""

from handsetiq.operators import catalog as catalog_ops
from handsetiq.operators.upsert import upsert


def test_upsert_replaces_and_inserts(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    updates = spark.createDataFrame([("b", 9), ("c", 3)], "k string, v int")
    assert sorted(map(tuple, upsert(target, updates, ["k"]).collect())) == [("a", 1), ("b", 9), ("c", 3)]


def test_upsert_nulls_overwrite_and_order_by(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v int")
    updates = spark.createDataFrame([("a", None, 1), ("a", 5, 0)], "k string, v int, seq int")
    got = upsert(target, updates, ["k"], order_by=["seq"]).collect()
    assert [tuple(r) for r in got] == [("a", None)]


CAT = "brand string, model string, hits int, create_time string, file_name string"


def _rows(spark):
    return spark.createDataFrame(
        [
            ("Apple", "X1", 5, None, "crawl_201709/Apple_data.csv"),
            ("Apple", "X1", 5, "201401", "crawl_201711/Apple_data.csv"),
            ("Apple", "X2", 3, "201402", "crawl_201709/Apple_data.csv"),
            ("Apple", "X2", 3, None, "crawl_201711/Apple_data.csv"),   # later file wins even with null
            ("Apple", "X3", 1, "201405", "crawl_201709/Apple_data.csv"),
            ("Apple", "X3", 1, "201407", "crawl_201709/Apple_data.csv"),  # same file: greatest wins
            ("Apple", "X3", 1, None, "crawl_201709/Apple_data.csv"),
            ("apple", "x3", 1, "201001", "crawl_201709/Apple_data.csv"),  # differs only in case: own key
            ("Apple", "X4", 1, "201001", "Apple_data.csv"),
        ],
        CAT,
    )


def test_catalog_load_rules(spark):
    got = {(r.brand, r.model): r.create_time for r in catalog_ops.load_catalog(_rows(spark)).collect()}
    assert got == {("Apple", "X1"): "201401", ("Apple", "X2"): None, ("Apple", "X3"): "201407", ("apple", "x3"): "201001", ("Apple", "X4"): "201001"}


def test_catalog_file_by_file_equals_together_and_is_idempotent(spark):
    rows = _rows(spark)
    together = sorted(map(tuple, catalog_ops.load_catalog(rows).collect()))
    files = sorted(r.file_name for r in rows.select("file_name").distinct().collect())
    current = spark.createDataFrame([], "brand string, model string, create_time string")
    for f in files:
        current = catalog_ops.upsert_catalog(current, rows.where(rows.file_name == f))
    assert sorted(map(tuple, current.collect())) == together
    again = catalog_ops.upsert_catalog(current, rows)
    assert sorted(map(tuple, again.collect())) == together


def test_case_twins_and_conflicts(spark):
    twins = [tuple(r) for r in catalog_ops.catalog_case_twins(_rows(spark)).collect()]
    assert twins == [("Apple", "X3", "apple", "x3")]
    conflicts = {(r.brand, r.model): (r.versions, r.files) for r in catalog_ops.catalog_key_conflicts(_rows(spark)).collect()}
    assert conflicts == {("Apple", "X1"): (2, 2), ("Apple", "X2"): (2, 2), ("Apple", "X3"): (3, 1)}
