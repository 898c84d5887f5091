"""Model jobs: exact counts, saved-model scoring and holdout AUC floors."""

from pyspark.sql import functions as F

import compare
from handsetiq.operators import model as model_ops
from handsetiq.plans import modeling, subscribers


def test_training_matrix_layout(spark):
    base = compare.data_dir("sf0.001")
    m = modeling.assemble_training_matrix(spark, base)
    feats = subscribers.features_for_months(spark, base, ["201503", "201504"])
    assert m.count() == feats.count()
    row = m.where(F.size("features") != 34).count()
    assert row == 0
    assert m.where(F.exists("features", lambda x: x.isNull())).count() == 0


def test_predict_handset_change_auc_floor(spark):
    base = compare.data_dir("sf0.01")
    r = modeling.predict_handset_change(spark, base, rounds=8, depth=4).first()
    assert r["train_rows"] == subscribers.build_feature_table(spark, base, "201503").count()
    assert r["test_positives"] >= 20 and r["auc"] >= 0.75


def test_pairwise_ranker_auc_floor(spark):
    base = compare.data_dir("sf0.01")
    r = modeling.train_pairwise_ranker(spark, base, rounds=6, depth=4).first()
    assert r["auc"] >= 0.75


def test_score_next_month_loads_saved_model(spark, tmp_path):
    base = compare.data_dir("sf0.01")
    model_dir = modeling.save_handset_model(spark, base, str(tmp_path / "model"), rounds=6, depth=4)
    scored = modeling.score_month(spark, base, model_dir, "201505")
    feats = subscribers.build_feature_table(spark, base, "201505").select("IMSI", "is_change")
    assert sorted(map(tuple, scored.select("IMSI", "is_change").collect())) == sorted(map(tuple, feats.collect()))
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    from handsetiq.operators import metrics

    assert metrics.auc(scored, "score", "is_change").first()["auc"] >= 0.75


def test_classify_libsvm_auc_floor(spark):
    r = modeling.classify_libsvm(spark, compare.data_dir("sf0.01")).first()
    assert r["test_rows"] + r["train_rows"] == 600
    assert r["auc"] >= 0.75


def test_parse_libsvm_odd_lines(spark):
    # Made-up lines: label only, trailing space, leading space.
    df = spark.createDataFrame([("1",), ("0 3:1 7:0.5 ",), (" 1 2:2",)], "line string")
    got = [(r.label, r.indices, r.values) for r in model_ops.parse_libsvm(df).collect()]
    assert got == [(1.0, [], []), (0.0, [3, 7], [1.0, 0.5]), (1.0, [2], [2.0])]


def test_features_are_built_once_when_a_first_model_is_fitted(spark, tmp_path, monkeypatch):
    build, calls = subscribers.profile_ops.current_profiles, []
    monkeypatch.setattr(subscribers.profile_ops, "current_profiles", lambda *args: calls.append(args) or build(*args))
    monkeypatch.setattr(modeling, "QUICK_ROUNDS", 1)
    monkeypatch.setattr(modeling, "DEPTH", 2)
    base, model = compare.data_dir("sf0.001"), str(tmp_path / "model")
    rows = lambda: sorted(map(tuple, modeling.score_next_month(spark, base, model_dir=model).collect()))
    first = rows()
    assert len(calls) == 1 and first == rows()
