"""A phone with a large share of the rows must not have them all sorted in one task."""

from __future__ import annotations

from pyspark.sql import functions as F

from shearline.operators import marts
from shearline.plans import erasure

MANY = 5_000_000


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_stream_past_a_large_customer_table(spark):
    customers = spark.range(MANY).selectExpr(
        "string(id) AS customer_id", "'ANA' AS name", "'CENTRO' AS neighborhood", "'SIM' AS referred_flag"
    )
    sales = spark.range(MANY).selectExpr(
        "string(id % 9) AS customer_id", "timestamp_ntz'2026-01-02 10:00:00' AS sold_at", "'corte' AS service", "10.00 AS revenue"
    )
    plan = _plan(marts.sales_detail(sales, customers))
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_sheets_stream_past_many_erased_phones(spark):
    phones = spark.range(MANY).select(F.col("id").cast("string").alias("phone_id"))
    sheet = spark.range(MANY).selectExpr("string(id % 9) AS telefone", "string(id % 7) AS tel_indicacao", "string(id) AS data_hora")
    for erased in erasure.erase_customers(sheet, sheet, phones):
        plan = _plan(erased)
        assert "ShuffledHashJoin" in plan and "Sort " not in plan
