"""Customer segments: age bands, birthdays, profile, lapsed customers and the 360 view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.functions import age_band
from shearline.operators.common import attach_scalars, merge_one_row, ranked_top_per_group
from shearline.operators.report import INACTIVE_DAYS, activity_status


def age_bands(metrics: DataFrame) -> DataFrame:
    """Each customer-mart row with its documented age band."""
    return metrics.select("customer_id", "name", "neighborhood", "age", age_band(F.col("age")).alias("age_band"))


def age_band_revenue(metrics: DataFrame) -> DataFrame:
    """Customers, summed lifetime value and mean visits per age band (NULL band included)."""
    return (
        metrics.withColumn("age_band", age_band(F.col("age")))
        .groupBy("age_band")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("lifetime_value").cast("decimal(38,2)").alias("revenue"),
            F.avg(F.col("visits").cast("double")).alias("avg_visits"),
        )
    )


def birthday_customers(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Sign-ups born in the report month (any year), for a birthday offer."""
    return customers.filter(F.month("birth_date") == as_of.month).select(
        "customer_id", "name", "birth_date", F.dayofmonth("birth_date").alias("birth_day")
    )


def customer_profile(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One-row profile: customers, average age, commonest age band and birthdays this month.

    Exact repeats of a sign-up count once.  The band counts go through a grouped count,
    so the commonest band needs no per-group buffer.
    """
    distinct = customers.distinct().withColumn("_age", (F.lit(as_of.year) - F.year("birth_date")).cast("long"))
    totals = distinct.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("_age").cast("double")).alias("avg_age"),
        F.count(F.when(F.month("birth_date") == as_of.month, F.lit(1))).alias("birthdays"),
    )
    bands = (
        distinct.filter(F.col("_age").isNotNull())
        .groupBy(age_band(F.col("_age")).alias("band"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    commonest = bands.agg(F.min_by("band", F.struct(-F.col("n"), F.col("band"))).alias("top_age_band"))
    return merge_one_row([totals, commonest]).select("customers", "avg_age", "top_age_band", "birthdays")


def lapsed_customers(metrics: DataFrame, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Customers whose last visit is more than ``inactive_days`` days before the report day."""
    return metrics.filter(F.col("days_since_last_visit") > inactive_days).select(
        "customer_id", "name", "neighborhood", "visits", "lifetime_value", "last_visit", "days_since_last_visit"
    )


def top_customers_by_neighborhood(metrics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most valuable customers of each neighborhood."""
    order = [
        F.col("lifetime_value").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ]
    ranked = ranked_top_per_group(metrics.filter(F.col("neighborhood").isNotNull()), ["neighborhood"], k, order)
    return ranked.select("neighborhood", "rank", "customer_id", "name", "lifetime_value")


def neighborhood_revenue(metrics: DataFrame) -> DataFrame:
    """All neighborhoods ranked by summed lifetime value, with customer and buyer counts."""
    totals = metrics.groupBy("neighborhood").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("visits") > 0, F.lit(1))).alias("buyers"),
        F.sum("lifetime_value").cast("decimal(38,2)").alias("total_value"),
    )
    # One row per neighborhood: a short table, so a single ordered window is cheap.
    ranking = Window.orderBy(F.col("total_value").desc_nulls_last())
    return totals.withColumn("rank", F.dense_rank().over(ranking).cast("int"))


def customer_360(
    metrics_deduped: DataFrame,
    visit_gaps: DataFrame,
    customers: DataFrame,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """One wide row per phone: value, recency, status, age band, visit rhythm, referrals made."""
    known = metrics_deduped.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    referred = (
        customers.filter(
            F.col("referrer_id").isNotNull()
            & F.col("customer_id").isNotNull()
            & (F.col("customer_id") != F.col("referrer_id"))
        )
        .groupBy(F.col("referrer_id").alias("customer_id"))
        .agg(F.countDistinct("customer_id").alias("referred"))
    )
    gaps = visit_gaps.select("customer_id", "median_gap_days")
    joined = known.join(gaps, "customer_id", "left").join(referred, "customer_id", "left")
    return joined.select(
        "customer_id",
        "name",
        "neighborhood",
        "visits",
        "lifetime_value",
        "days_since_last_visit",
        activity_status(F.col("days_since_last_visit"), inactive_days).alias("status"),
        age_band(F.col("age")).alias("age_band"),
        "median_gap_days",
        F.coalesce(F.col("referred"), F.lit(0)).cast("long").alias("referred"),
    )


# Labels of the combined recency-frequency segments, checked in this order.
RFM_SEGMENTS = (
    ("champions", "r >= 4 AND f >= 4"),
    ("loyal", "f >= 4"),
    ("new", "r >= 4 AND f <= 1"),
    ("at_risk", "r <= 2 AND f >= 3"),
    ("lost", "r <= 1"),
    ("needs_attention", "true"),
)


def customer_rfm_segments(sales: DataFrame, as_of: dt.date, accuracy: int = 10_000) -> DataFrame:
    """Recency, frequency and value quintile scores (1 to 5, 5 best) per customer.

    Quintile boundaries come from one approximate-percentile aggregate over the
    customer table, broadcast as a single row, so scoring needs no global sort.
    Customers are identified phones with at least one timed sale.
    """
    timed = sales.filter(
        F.col("sold_at").isNotNull() & F.col("customer_id").isNotNull() & (F.col("customer_id") != "")
    )
    per_customer = timed.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of), F.to_date(F.max("sold_at"))).alias("recency_days"),
        F.countDistinct(F.to_date("sold_at")).alias("frequency"),
        F.sum("revenue").cast("decimal(38,2)").alias("monetary"),
    )
    cuts = [0.2, 0.4, 0.6, 0.8]
    bounds = per_customer.agg(
        F.percentile_approx("recency_days", cuts, accuracy).alias("r_cuts"),
        F.percentile_approx("frequency", cuts, accuracy).alias("f_cuts"),
        F.percentile_approx(F.col("monetary").cast("double"), cuts, accuracy).alias("m_cuts"),
    )

    def score(value: F.Column, boundaries: str, higher_is_better: bool) -> F.Column:
        above = F.size(F.filter(F.col(boundaries), lambda b: b < value))
        rank = F.lit(1) + above
        return (rank if higher_is_better else F.lit(6) - rank).cast("int")

    scored = attach_scalars(per_customer, bounds).select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        score(F.col("recency_days"), "r_cuts", False).alias("r"),
        score(F.col("frequency"), "f_cuts", True).alias("f"),
        score(F.col("monetary").cast("double"), "m_cuts", True).alias("m"),
    )
    segment = F.lit(None).cast("string")
    for label, condition in reversed(RFM_SEGMENTS):
        segment = F.when(F.expr(condition), label).otherwise(segment)
    return scored.select(
        "customer_id",
        F.col("recency_days").cast("long").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary",
        F.col("r").alias("recency_score"),
        F.col("f").alias("frequency_score"),
        F.col("m").alias("value_score"),
        segment.alias("segment"),
    )
