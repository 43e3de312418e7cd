"""The daily report run: figures, memory of recent tips, and the history entry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shearline.operators import marts, report, staging
from shearline.plans import history


def report_figures(customers: DataFrame, sales: DataFrame, goals: DataFrame, as_of: dt.date) -> tuple:
    """The report snapshot and the KPI frame it was computed from."""
    metrics = marts.customer_metrics(customers, sales, as_of)
    kpis = report.period_kpis_with_totals(sales, as_of)
    snapshot = report.report_snapshot(
        kpis,
        report.top_neighborhood(metrics),
        report.peak_slot(marts.sales_detail(sales, customers)),
        report.top_referrer(marts.referral_summary(customers, metrics)),
        report.goal_progress(goals, kpis, as_of),
        as_of,
    )
    return snapshot, kpis


def daily_report(
    spark: SparkSession,
    raw_signups: DataFrame,
    raw_visits: DataFrame,
    raw_prices: DataFrame,
    raw_goals: DataFrame,
    namespace_dir: str,
    as_of: dt.date,
    insight: str,
) -> tuple[DataFrame, list]:
    """Compute the report row, read the latest insights, then log this run.

    The recent insights are read before the new row is appended (they are the memory
    handed to whoever writes the next tip); a missing history gives an empty list.
    Returns the snapshot row (materialised) and the recent insights.
    """
    prices = staging.clean_prices(raw_prices)
    sales = staging.price_sales(raw_visits, prices, numbered=False)
    customers = staging.clean_customers(raw_signups)
    snapshot, kpis = report_figures(customers, sales, staging.clean_goals(raw_goals), as_of)
    snapshot = spark.createDataFrame(snapshot.collect(), snapshot.schema)
    past = history.read_history(spark, namespace_dir)
    memory = [] if past is None else [row["insight"] for row in report.recent_insights(past).collect()]
    row = history.history_rows(as_of, insight, report.metrics_json(kpis))
    history.append_run(spark, namespace_dir, row)
    return snapshot, memory
