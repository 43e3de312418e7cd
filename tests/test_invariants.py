"""Laws the outputs obey whatever the data: totals reconcile, partitioning does not matter,
refreshing twice changes nothing."""

from __future__ import annotations

import datetime as dt

from shearline import jobs
from shearline.operators import marts, quality, staging

AS_OF = dt.date(2026, 1, 14)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_revenue_reconciles(spark, odd_dir):
    row = jobs.revenue_reconciliation(spark, odd_dir).first()
    assert row["matched_revenue"] + row["unmatched_revenue"] == row["total_revenue"]
    assert row["inflation"] == row["mart_revenue"] - row["matched_revenue"]


def test_no_inflation_with_one_signup_per_phone(spark, small_dir):
    customers = staging.dedupe_customers(jobs.customers(spark, small_dir)).drop("signup_rows")
    customers = customers.filter("customer_id is not null")
    sales = jobs.sales(spark, small_dir, numbered=False)
    metrics = marts.customer_metrics(customers, sales, AS_OF)
    row = quality.revenue_reconciliation(sales, customers, metrics).first()
    assert row["inflation"] == 0


def test_results_do_not_depend_on_shuffle_partitions(spark, odd_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = _rows(jobs.customer_metrics(spark, odd_dir))
        few_ids = _rows(jobs.price_sales(spark, odd_dir))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = _rows(jobs.customer_metrics(spark, odd_dir))
        many_ids = _rows(jobs.price_sales(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many
    assert few_ids == many_ids
