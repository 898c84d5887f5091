"""AUC, deciles and group positions against brute-force versions."""

import random

import pandas as pd

from handsetiq.operators import metrics
from handsetiq.operators.ranking import positions_in_order
from pyspark.sql import functions as F


def _brute_auc(rows):
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_auc_small_example(spark):
    df = spark.createDataFrame([(0.9, 1), (0.8, 0), (0.8, 1), (0.3, 0), (0.1, 0)], "score double, label int")
    assert abs(metrics.auc(df).first()["auc"] - 11 / 12) < 1e-12


def test_auc_by_group_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(g, round(rnd.random(), 2), int(rnd.random() < 0.3)) for g in ["a", "b", "c"] for _ in range(300)]
    rows += [("single", 0.5, 1)]  # one class only -> null
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r["auc"] for r in metrics.auc_by_group(df, ["g"]).collect()}
    for g in ["a", "b", "c", "single"]:
        want = _brute_auc([(s, l) for gg, s, l in rows if gg == g])
        assert (got[g] is None and want is None) or abs(got[g] - want) < 1e-12


def test_positions_span_partitions_and_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        rnd = random.Random(3)
        rows = [(rnd.choice(["x", "y", None]), rnd.randint(0, 50), i, rnd.randint(0, 3)) for i in range(500)]
        df = spark.createDataFrame(rows, "g string, s int, id int, w int")
        got = positions_in_order(df, ["g"], [F.col("s").desc(), F.col("id").asc()], sum_cols=["w"], num_partitions=6).toPandas()
        pdf = pd.DataFrame(rows, columns=["g", "s", "id", "w"]).fillna({"g": "~"})
        pdf = pdf.sort_values(["g", "s", "id"], ascending=[True, False, True])
        pdf["pos"] = pdf.groupby("g").cumcount()
        pdf["before_w"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
        got = got.fillna({"g": "~"}).set_index("id").sort_index()
        want = pdf.set_index("id").sort_index()
        assert (got["pos"] == want["pos"]).all()
        assert (got["before_w"] == want["before_w"]).all()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_deciles_follow_ntile(spark):
    rnd = random.Random(5)
    rows = [(g, f"i{i:04d}", round(rnd.random(), 1), int(rnd.random() < 0.2)) for g, n in [("a", 103), ("b", 7), ("c", 40)] for i in range(n)]
    df = spark.createDataFrame(rows, "g string, imsi string, score double, label int")
    got = {(r["g"], r["decile"]): (r["rows"], r["positives"], r["min_score"]) for r in metrics.score_deciles(df, ["g"], "score", "imsi", "label").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "imsi", "score", "label"]).sort_values(["g", "score", "imsi"], ascending=[True, False, True])
    want = {}
    for g, part in pdf.groupby("g"):
        n = len(part)
        q, r = divmod(n, 10)
        sizes = [q + 1] * r + [q] * (10 - r)
        start = 0
        for d, size in enumerate(sizes, start=1):
            if size == 0:
                continue
            chunk = part.iloc[start:start + size]
            want[(g, d)] = (size, int(chunk["label"].sum()), float(chunk["score"].min()))
            start += size
    assert got == want
