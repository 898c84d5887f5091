"""The forecast looks at nothing that comes after the month it starts from."""

import compare
from handsetiq.operators import forecast, metrics
from handsetiq.operators.usage import usage_history_with_codes
from handsetiq.plans import modeling, subscribers
from handsetiq.sources import tables


def test_later_months_change_no_feature(spark):
    base = compare.data_dir("sf0.001")
    raw, catalog = tables.subscriber_months(spark, base), subscribers.catalog_table(spark, base)
    known = lambda rows: sorted(map(str, forecast.known_by(usage_history_with_codes(rows), catalog, "201504").collect()))
    rows = known(raw)
    assert rows == known(raw.where("month <= '201504'")) and len(rows) == raw.where("month = '201504'").select("imsi").distinct().count()


def test_history_of_made_up_subscribers(spark):
    row = lambda imsi, month, model: (imsi, month, "Acme", model, 1, 1, 1, 1, 0, 0, 0)
    rows = [row("1", m, h) for m, h in (("201501", "a"), ("201502", "b"), ("201503", "b"), ("201504", "c"))] + [row("2", "201501", "a"), row("2", "201503", "b"), row("3", "201504", "a")]
    history = spark.createDataFrame(rows, "IMSI string, month string, brand string, model string, data int, call_duration int, msg_num int, ARPU int, net int, sex int, age int")
    catalog = spark.createDataFrame([], "brand string, model string, create_time string")
    known = forecast.known_by(history, catalog, "201503").select("IMSI", *forecast.HISTORY_COLUMNS).collect()
    assert {tuple(r) for r in known} == {("1", 0, 1, 2, 3), ("2", 0, 0, 2, 2)}
    assert {tuple(r) for r in forecast.next_change(history, "201503").collect()} == {("1", 1), ("3", 0)}


def test_kept_model_ranks_changes_of_the_next_month(spark, tmp_path):
    base, model = compare.data_dir("sf0.01"), str(tmp_path / "model")
    modeling.fit_forecast(spark, base, model, rounds=5, depth=5)
    first = modeling.forecast_handset_change(spark, base, model_dir=model).cache()
    assert first.where("score between 0 and 1").count() == first.select("IMSI").distinct().count() == first.count()
    auc = metrics.auc(first.where("changed_next is not null"), "score", "changed_next").first()
    assert auc["positives"] > 100 and auc["auc"] > 0.6
    again = modeling.forecast_handset_change(spark, base, model_dir=model)
    assert again.exceptAll(first).isEmpty()


def test_history_is_derived_once_for_fitting_and_scoring(spark, monkeypatch):
    derive, fit, calls = usage_history_with_codes, modeling.fit_forecast, []
    monkeypatch.setattr(modeling.usage_ops, "usage_history_with_codes", lambda raw: calls.append(raw) or derive(raw))
    monkeypatch.setattr(modeling, "fit_forecast", lambda *args, **more: fit(*args, **more, rounds=1, depth=2))
    base = compare.data_dir("sf0.001")
    scored = modeling.forecast_handset_change(spark, base)
    assert scored.count() == tables.subscriber_months(spark, base).where("month = '201504'").select("imsi").distinct().count()
    assert len(calls) == 1
