"""Visit rhythm and retention: gaps between visits, due dates, cohorts, new and returning.

Sales are first reduced to distinct (customer, day) or (customer, month) pairs, so every
per-customer window is bounded by the calendar, not by how often a phone buys; even the
walk-in placeholder phone holds at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.functions import month_end, month_start
from shearline.operators.common import attach_scalars
from shearline.operators.report import GOAL_INVALID, GOAL_OK, GOAL_UNDEFINED, month_goal


def identified_timed(sales: DataFrame) -> DataFrame:
    """Sales with a time and a non-empty phone."""
    return sales.filter(
        F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct (customer_id, day) pairs of identified, timed sales."""
    return identified_timed(sales).select("customer_id", F.to_date("sold_at").alias("day")).distinct()


def visit_gaps(sales: DataFrame) -> DataFrame:
    """Day differences between consecutive visit days of each customer."""
    previous = Window.partitionBy("customer_id").orderBy("day")
    days = visit_days(sales)
    return days.select(
        "customer_id", "day", F.datediff("day", F.lag("day").over(previous)).alias("gap")
    )


def customer_visit_gaps(sales: DataFrame) -> DataFrame:
    """Per customer: visit days, first and last visit, mean and median days between visits."""
    gaps = visit_gaps(sales)
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("day").alias("first_visit"),
        F.max("day").alias("last_visit"),
        F.avg(F.col("gap").cast("double")).alias("avg_gap_days"),
        F.median(F.col("gap").cast("double")).alias("median_gap_days"),
    )


def next_visit_due(gaps: DataFrame, as_of: dt.date) -> DataFrame:
    """When each regular customer (two or more visit days) is due back, and if overdue."""
    due = F.date_add(F.col("last_visit"), F.round(F.col("median_gap_days")).cast("int"))
    regular = gaps.filter(F.col("visit_days") >= 2).withColumn("due_date", due)
    overdue = F.col("due_date") < F.lit(as_of)
    return regular.select(
        "customer_id",
        "last_visit",
        "median_gap_days",
        "due_date",
        overdue.alias("overdue"),
        F.when(overdue, F.datediff(F.lit(as_of), F.col("due_date"))).otherwise(0).cast("long").alias("days_overdue"),
    )


def _customer_months(sales: DataFrame) -> DataFrame:
    """Distinct (customer, month) pairs with each customer's first month."""
    months = identified_timed(sales).select("customer_id", month_start(F.col("sold_at")).alias("month")).distinct()
    first = Window.partitionBy("customer_id")
    return months.withColumn("first_month", F.min("month").over(first))


def first_visit_cohorts(sales: DataFrame) -> DataFrame:
    """Of the customers first seen in each month, how many bought in each later month."""
    months = _customer_months(sales)
    active = months.groupBy(
        F.col("first_month").alias("cohort_month"),
        F.months_between("month", "first_month").cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("active"))
    sizes = active.filter(F.col("months_since") == 0).select("cohort_month", F.col("active").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select("cohort_month", "months_since", "active", "cohort_size")


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month: new buyers, returning buyers, and all timed sales and revenue."""
    months = _customer_months(sales)
    buyers = months.groupBy(F.col("month").alias("month_start")).agg(
        F.count(F.when(F.col("month") == F.col("first_month"), F.lit(1))).alias("new_customers"),
        F.count(F.when(F.col("month") > F.col("first_month"), F.lit(1))).alias("returning_customers"),
    )
    totals = (
        sales.filter(F.col("sold_at").isNotNull())
        .groupBy(month_start(F.col("sold_at")).alias("month_start"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    joined = totals.join(buyers, "month_start", "left")
    return joined.select(
        "month_start",
        F.coalesce(F.col("new_customers"), F.lit(0)).alias("new_customers"),
        F.coalesce(F.col("returning_customers"), F.lit(0)).alias("returning_customers"),
        "sales",
        "revenue",
    )


def month_to_date_pace(sales: DataFrame, goals: DataFrame, as_of: dt.date) -> DataFrame:
    """Each day of the month so far: revenue, running total and the linear goal pace."""
    first = as_of.replace(day=1)
    days_in_month = month_end(as_of).day
    spark = sales.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("day"))
    daily = (
        sales.filter(F.to_date("sold_at").between(F.lit(first), F.lit(as_of)))
        .groupBy(F.to_date("sold_at").alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    goal = month_goal(goals, as_of.year, as_of.month)
    zero = F.lit(0).cast("decimal(38,2)")
    # At most 31 days: one small ordered window for the running total.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # ``daily`` holds at most one row per day of the month so far (31 at most).
    days = (
        calendar.join(F.broadcast(daily), "day", "left")
        .withColumn("revenue", F.coalesce(F.col("revenue"), zero).cast("decimal(38,2)"))
        .withColumn("cumulative", F.sum("revenue").over(running).cast("decimal(38,2)"))
    )
    with_goal = attach_scalars(days, goal)
    ok = F.col("status") == GOAL_OK
    pace = F.col("goal").cast("double") * F.dayofmonth("day") / F.lit(float(days_in_month))
    return with_goal.select(
        "day",
        "revenue",
        "cumulative",
        F.when(ok, pace).alias("pace_target"),
        F.when(ok, F.col("cumulative").cast("double") >= pace).alias("ahead"),
    )


def goal_progress_history(sales: DataFrame, goals: DataFrame) -> DataFrame:
    """Revenue against goal for every month that has a goal row."""
    monthly_goals = (
        goals.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
        .groupBy("year", "month")
        .agg(F.max("goal").alias("goal"))
    )
    status = (
        F.when(F.col("goal").isNull(), GOAL_INVALID).when(F.col("goal") <= 0, GOAL_UNDEFINED).otherwise(GOAL_OK)
    )
    revenue = (
        sales.filter(F.col("sold_at").isNotNull())
        .groupBy(F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    joined = monthly_goals.join(revenue, ["year", "month"], "left").withColumn("status", status)
    ok = F.col("status") == GOAL_OK
    revenue_col = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(38,2)")
    return joined.select(
        "year",
        "month",
        "goal",
        "status",
        revenue_col.alias("revenue"),
        F.when(ok, F.try_divide(revenue_col.cast("double") * 100.0, F.col("goal").cast("double"))).alias("percent"),
        F.when(ok, revenue_col >= F.col("goal")).alias("goal_met"),
    )


__all__ = [
    "customer_visit_gaps",
    "first_visit_cohorts",
    "goal_progress_history",
    "month_to_date_pace",
    "new_vs_returning_monthly",
    "next_visit_due",
    "visit_days",
    "visit_gaps",
]


def _latest_checkpoint(as_of: dt.date, horizon: int) -> dt.date:
    """The last month end whose following ``horizon`` days end on or before ``as_of``."""
    candidate = month_end(as_of - dt.timedelta(days=horizon))
    if candidate + dt.timedelta(days=horizon) > as_of:
        candidate = candidate.replace(day=1) - dt.timedelta(days=1)
    return candidate


def win_back_outcomes(sales: DataFrame, as_of: dt.date, inactive_days: int = 30, horizon: int = 30) -> DataFrame:
    """At each month end: customers lapsed then, and how many came back within ``horizon`` days.

    A customer is lapsed at a month end when the last visit before it is more than
    ``inactive_days`` days old.  Each gap between consecutive visit days (or after the
    last one) covers a run of month ends; exploding those runs yields one row per lapsed
    customer and month, bounded by the calendar, with no customer-by-month product.
    Only month ends whose whole follow-up window lies on or before the report day count.
    """
    last = _latest_checkpoint(as_of, horizon)
    following = Window.partitionBy("customer_id").orderBy("day")
    gaps = visit_days(sales).select("customer_id", F.col("day").alias("prev"), F.lead("day").over(following).alias("next"))
    low = F.date_add(F.col("prev"), inactive_days + 1)
    high = F.least(F.coalesce(F.date_sub(F.col("next"), 1), F.lit(last)), F.lit(last))
    months = F.sequence(F.trunc(low, "month"), F.trunc(high, "month"), F.expr("INTERVAL 1 MONTH"))
    lapsed = (
        gaps.filter(low <= high)
        .select("next", F.explode(months).alias("_month"))
        .select("next", F.last_day("_month").alias("checkpoint_day"))
        .filter(F.col("checkpoint_day") <= F.lit(last))
        .filter(F.col("next").isNull() | (F.col("checkpoint_day") < F.col("next")))
    )
    came_back = F.col("next").isNotNull() & (F.col("next") <= F.date_add(F.col("checkpoint_day"), horizon))
    return lapsed.groupBy("checkpoint_day").agg(
        F.count(F.lit(1)).alias("lapsed"),
        F.count(F.when(came_back, F.lit(1))).alias("returned"),
        (F.count(F.when(came_back, F.lit(1))) / F.count(F.lit(1))).alias("return_rate"),
    )
