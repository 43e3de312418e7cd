"""Where a month's revenue will end, and how likely that reaches the goal."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A remaining day is expected to bring what its weekday brought on average over these weeks.
WEEKS = 8
# Forecasts learn from their own errors in this many months before.
MONTHS = 6
# Errors are taken to follow a logistic curve, whose scale is their mean size over 2 ln 2.
# 75 % of them lie within ln 7 scales to each side.
REACH = math.log(7)


def _remaining_same_weekdays(day: Column) -> Column:
    """How many days after the cutoff, up to the month's end, fall on the weekday of ``day``."""
    first = F.pmod(F.date_diff(day, F.col("cutoff")) - 1, F.lit(7)) + 1
    return F.floor((F.date_diff(F.last_day("month_start"), F.col("cutoff")) - first + 7) / 7)


def month_forecasts(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Revenue up to each month's cutoff, what the rest is expected to bring, and what it brought.

    Months run from the second with sales to that of ``as_of``, whose day number is the cutoff
    of all (or the month's last day).  After the first aggregate there is one row per day.
    """
    timed = sales.groupBy(F.to_date("sold_at").alias("day")).agg(F.sum("revenue").alias("revenue"))
    daily = timed.filter(F.col("day").isNotNull())
    first = daily.agg(F.min("day").alias("first_day")).filter(F.col("first_day") < as_of.replace(day=1))
    later = F.sequence(F.add_months(F.trunc("first_day", "month"), 1), F.lit(as_of.replace(day=1)), F.expr("INTERVAL 1 MONTH"))
    months = first.select("first_day", F.explode(later).alias("month_start"))
    cutoff = F.least(F.date_add("month_start", as_of.day - 1), F.last_day("month_start"))
    months = months.withColumn("cutoff", cutoff)
    # Whole weeks of sales before the cutoff, so that every weekday counts equally often.
    weeks = F.greatest(F.lit(1), F.least(F.lit(WEEKS), F.floor((F.date_diff("cutoff", "first_day") + 1) / 7)))
    months = months.withColumn("weeks", weeks)
    start = F.least("month_start", F.date_sub("cutoff", 7 * WEEKS - 1))
    days = months.select("*", F.explode(F.sequence(start, F.last_day("month_start"))).alias("day")).join(daily, "day", "left")

    day, revenue = F.col("day"), F.coalesce("revenue", F.lit(0).cast("decimal(38,2)"))
    in_month, known = day >= F.col("month_start"), day <= F.col("cutoff")
    recent = known & (F.date_diff("cutoff", day) < 7 * F.col("weeks"))
    expected = revenue.cast("double") * _remaining_same_weekdays(day) / F.col("weeks")
    return days.groupBy("month_start").agg(
        F.sum(F.when(in_month & known, revenue)).cast("decimal(38,2)").alias("revenue_so_far"),
        F.coalesce(F.sum(F.when(recent, expected)), F.lit(0.0)).alias("rest"),
        F.sum(F.when(in_month, revenue)).cast("decimal(38,2)").alias("actual_revenue"),
    )


def goal_outlook(sales: DataFrame, goals: DataFrame, as_of: dt.date) -> DataFrame:
    """Per month: its forecast at the cutoff with a range, the goal and the chance of reaching it.

    The range comes from how far the same forecast was off in the months before, so nothing
    after a month's cutoff has a part in it.  Past months carry what they really brought.
    """
    months = month_forecasts(sales, as_of)
    this_month = F.col("month_start") == F.lit(as_of.replace(day=1))
    so_far, whole = F.col("revenue_so_far").cast("double"), F.col("actual_revenue").cast("double")
    error = F.try_divide(whole - so_far - F.col("rest"), F.col("rest"))
    # One row per month: short windows.
    order = Window.orderBy("month_start")
    months = months.withColumns(
        {"_errors": F.collect_list(error).over(order.rowsBetween(-MONTHS, -1)), "_number": F.row_number().over(order)}
    )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    # Growth makes errors lean to one side.  Two errors of zero are added so that few don't weigh much.
    months = months.withColumn("_lean", total(F.col("_errors")) / (F.size("_errors") + 2))
    size = F.try_divide(total(F.transform("_errors", lambda e: F.abs(e - F.col("_lean")))), F.size("_errors"))
    spread = F.coalesce(size, F.lit(0.0)) / (2 * math.log(2)) * F.col("rest")
    months = months.withColumn("_spread", spread)

    monthly_goals = goals.groupBy("year", "month").agg(F.max("goal").alias("goal"))
    of_month = (F.year("month_start") == F.col("year")) & (F.month("month_start") == F.col("month"))
    forecast = so_far + F.greatest(F.lit(0.0), F.col("rest") * (1 + F.col("_lean")))
    needed = F.col("goal").cast("double") - forecast
    sure = F.when(F.col("revenue_so_far") >= F.col("goal"), 1.0).when(F.col("_spread") == 0, (needed <= 0).cast("double"))
    chance = sure.otherwise(1 / (1 + F.exp(F.least(F.lit(700.0), F.try_divide(needed, F.col("_spread"))))))
    return months.filter("_number >= 3").join(monthly_goals, of_month, "left").select(
        "month_start",
        "revenue_so_far",
        forecast.alias("forecast_revenue"),
        F.greatest(so_far, forecast - REACH * F.col("_spread")).alias("low"),
        (forecast + REACH * F.col("_spread")).alias("high"),
        F.when(~this_month, F.col("actual_revenue")).alias("actual_revenue"),
        "goal",
        F.when(F.col("goal") > 0, chance).alias("goal_chance"),
    )
