"""Physical plans: no Python in the hot path, pruned scans, broadcast lookups, partial top-k."""

from __future__ import annotations

import pytest

from shearline import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")
PLAIN_QUERIES = (
    "price_sales",
    "customer_metrics",
    "sales_detail",
    "referral_summary",
    "report_snapshot",
    "slot_demand",
    "customer_visit_gaps",
    "customer_360",
    "data_quality_summary",
    "csv_parse_exports",
    "approx_top_phones",
    "insight_history_metrics",
    "win_back_outcomes",
    "staff_utilisation",
    "referral_conversion",
    "customer_rfm_segments",
)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_price_lookup_is_broadcast_and_scans_are_pruned(spark, small_dir):
    text = plan(jobs.customer_metrics(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert "struct<data_hora:string,servico:string,telefone:string" in text
    assert "struct<servico:string,valor:string>" in text
    assert "nome:string,telefone:string,data_nascimento:string,bairro:string>" in text


def test_sales_are_aggregated_per_phone_before_the_customer_join(spark, small_dir):
    df = jobs.customer_metrics(spark, small_dir)
    physical = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in physical and "partial_sum" in physical


def test_top_per_neighborhood_limits_each_partition_first(spark, small_dir):
    text = jobs.top_customers_by_neighborhood(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_numbered_sales_never_sort_in_one_task(spark, small_dir):
    text = plan(jobs.price_sales(spark, small_dir))
    assert "SinglePartition" not in text.split("BroadcastExchange")[0]
