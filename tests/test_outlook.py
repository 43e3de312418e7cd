"""The revenue outlook against the linear pace, and on sales that are made up for the test."""

from __future__ import annotations

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from shearline import jobs
from shearline.operators.outlook import goal_outlook

AS_OF = dt.date(2026, 1, 14)
GOALS = "year int, month int, goal decimal(10,2)"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_forecasts_beat_the_linear_pace(spark, data_root, scale):
    tables_dir = str(data_root / scale)
    rows = goal_outlook(jobs.shared_sales(spark, tables_dir), jobs.goals(spark, tables_dir), AS_OF).collect()
    past = [r for r in rows if r["actual_revenue"] is not None]
    assert len(past) >= 24 and len(rows) == len(past) + 1
    error = pace_error = within = 0
    for r in past:
        actual, days = float(r["actual_revenue"]), calendar.monthrange(r["month_start"].year, r["month_start"].month)[1]
        error += abs(r["forecast_revenue"] - actual)
        pace_error += abs(float(r["revenue_so_far"]) * days / AS_OF.day - actual)
        within += r["low"] <= actual <= r["high"]
    assert error <= pace_error
    assert 0.6 <= within / len(past) <= 0.95


def test_later_sales_have_no_part_in_a_forecast(spark, small_dir):
    sales, goals = jobs.shared_sales(spark, small_dir), jobs.goals(spark, small_dir)
    columns = ["revenue_so_far", "forecast_revenue", "low", "high", "goal_chance"]
    month = F.col("month_start") == F.lit(dt.date(2025, 6, 1))
    whole = goal_outlook(sales, goals, AS_OF).filter(month).select(columns).first()
    cut = goal_outlook(sales.filter("sold_at < '2025-06-15'"), goals, AS_OF).filter(month).select(columns).first()
    assert tuple(cut) == pytest.approx(tuple(whole))


def test_steady_sales(spark):
    # Ten a day from 20 September on; no sale on the last day of October.
    days = [dt.datetime(2025, 9, 20, 12) + dt.timedelta(days=i) for i in range(200)]
    rows = [(day, 10) for day in days if day.date() != dt.date(2025, 10, 31)] + [(None, 500)]
    sales = spark.createDataFrame(rows, "sold_at timestamp_ntz, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(10,2)"))
    goals = spark.sql("SELECT * FROM VALUES (2026, 1, 100), (2026, 1, 90), (2025, 12, 0), (2026, 13, 5), (NULL, 1, 7) AS g(year, month, goal)")
    found = goal_outlook(sales, goals.withColumn("goal", F.col("goal").cast("decimal(10,2)")), AS_OF).orderBy("month_start").collect()
    assert [r["month_start"] for r in found] == [dt.date(2025, 12, 1), dt.date(2026, 1, 1)]
    december, january = found
    assert december["actual_revenue"] == 310 and december["goal"] == 0 and december["goal_chance"] is None
    assert january["actual_revenue"] is None and january["revenue_so_far"] == 140 and january["goal_chance"] == 1.0
    assert january["forecast_revenue"] == pytest.approx(310, rel=0.03)


def test_no_sales(spark):
    sales = spark.createDataFrame([(None, None)], "sold_at timestamp_ntz, revenue decimal(10,2)")
    assert goal_outlook(sales, spark.createDataFrame([], GOALS), AS_OF).isEmpty()
