"""Physical-plan properties: work stays in the JVM, filters and pruning reach the scans."""

import re

import pytest

import compare
from handsetiq.plans import cdr, scoring, subscribers

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

JVM_ONLY = [
    subscribers.build_feature_table, subscribers.features_for_months, subscribers.current_profiles,
    subscribers.load_handset_catalog, subscribers.validate_subscriber_rows, subscribers.monthly_subscriber_summary,
    cdr.split_cdr_log, cdr.call_graph_edges, cdr.call_durations, cdr.approx_heavy_senders, cdr.approx_call_duration_quantiles,
    scoring.top_risk_subscribers,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda j: j.__name__)
def test_no_python_in_core_jobs(spark, job):
    plan = _plan(job(spark, compare.data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_feature_table_pushes_month_filter_and_prunes_columns(spark):
    plan = _plan(subscribers.build_feature_table(spark, compare.data_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[In\(month, \[201501,201502,201503\]\)\]", plan)
    usage_scan = [l for l in plan.split("\n") if "In(month" in l][0]
    assert "net:" not in usage_scan and "sex:" not in usage_scan and "hits:" not in usage_scan


def test_log_jobs_read_only_the_line(spark):
    plan = _plan(cdr.call_graph_edges(spark, compare.data_dir("sf0.001")))
    assert "ReadSchema: struct<line:string>" in plan


def test_top_k_limits_before_the_shuffle(spark):
    df = scoring.top_risk_subscribers(spark, compare.data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "WindowGroupLimit" in plan


def test_pagerank_iterations_move_only_messages(spark, monkeypatch):
    from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

    from handsetiq.operators import graph

    plans = []
    original = ClassicDataFrame.persist

    def spy(self, *args, **kwargs):
        plans.append(_plan(self))
        return original(self, *args, **kwargs)

    monkeypatch.setattr(ClassicDataFrame, "persist", spy)
    edges = spark.createDataFrame([(f"v{i}", f"v{(i * 7) % 50}") for i in range(200)], "send string, receive string")
    graph.pagerank(edges, tol=0.5, checkpoint_every=10)
    iterations = plans[2:]
    assert iterations
    for plan in iterations:
        assert not re.search(r"hashpartitioning\(src#\d+, \d+\), ENSURE_REQUIREMENTS", plan)
        assert not re.search(r"hashpartitioning\(id#\d+, \d+\), ENSURE_REQUIREMENTS", plan)


def test_log_lines_are_chosen_before_they_are_split(spark):
    records = cdr.split_cdr_log(spark, compare.data_dir("sf0.001")).where("record_kind = 'call'")
    conditions = re.findall(r"Condition : (.*)", records._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")))
    assert conditions and not any("split(" in c for c in conditions)
