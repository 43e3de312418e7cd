"""How long new customers take to come back, from visits that may still be to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.visits import visit_days


def first_waits(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """``(days, ended)`` per customer: the wait from the first visit to the second.

    The wait of a customer with one visit has not ended and has lasted until ``as_of``.  A
    customer's days are bounded by the calendar, however often a phone buys.
    """
    days = visit_days(sales).filter(F.col("day") <= F.lit(as_of))
    first = days.groupBy("customer_id").agg(F.array_sort(F.collect_set("day")).alias("days"))
    second = F.get("days", F.lit(1))
    wait = F.datediff(F.coalesce(second, F.lit(as_of)), F.get("days", F.lit(0)))
    return first.select(wait.cast("long").alias("days"), second.isNotNull().alias("ended"))


def retention_survival(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """The estimated share of new customers still away after each number of days.

    This is the product-limit estimate: customers who are still away count among those at risk
    for as long as they have been watched, and no longer.
    """
    lengths = first_waits(sales, as_of).groupBy("days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("returned"))
    # One row per number of days, so the windows are small.
    longest_first = Window.orderBy(F.col("days").desc())
    at_risk = lengths.withColumn("at_risk", F.sum("waits").over(longest_first)).filter("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "returned", stayed.alias("still_away"))
