"""Demand and revenue over time: slots, hours, services, days, weeks, months and years.

All are grouped aggregates with a map-side combine; the only windows run over the
already-aggregated tables, whose size is bounded by the calendar or the service list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.functions import (
    daypart,
    lower_clean,
    sale_time_or_null,
    slot_label,
    upper_clean,
    week_start,
    weekday_name,
)
from shearline.operators.common import attach_scalars, bounded_broadcast


def _revenue_sum() -> F.Column:
    return F.sum("revenue").cast("decimal(38,2)")


def slot_demand(sales: DataFrame) -> DataFrame:
    """Sales and revenue per weekday and daypart (timed sales only).

    Untimed sales form the NULL-weekday group, dropped after aggregating; filtering
    first would make Spark evaluate the sale-time parse twice (in the filter and in the
    projection).
    """
    return (
        sales.groupBy(weekday_name(F.col("sold_at")).alias("weekday"), daypart(F.col("sold_at")).alias("daypart"))
        .agg(F.count(F.lit(1)).alias("sales"), _revenue_sum().alias("revenue"))
        .filter(F.col("weekday").isNotNull())
    )


def hourly_demand(sales: DataFrame) -> DataFrame:
    """Sales per weekday and hour, and their average per week that has any sale."""
    counts = (
        sales.groupBy(weekday_name(F.col("sold_at")).alias("weekday"), F.hour("sold_at").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("sales"))
        .filter(F.col("weekday").isNotNull())
    )
    weeks = sales.agg(F.countDistinct(week_start(F.col("sold_at"))).alias("_weeks"))
    return attach_scalars(counts, weeks).select(
        "weekday", "hour", "sales", (F.col("sales") / F.col("_weeks")).alias("avg_per_week")
    )


def service_mix(sales: DataFrame) -> DataFrame:
    """Per service key: sales, revenue, share of all sales and average revenue per sale."""
    per_service = sales.groupBy("service").agg(F.count(F.lit(1)).alias("sales"), _revenue_sum().alias("revenue"))
    # One row per service: a short table, summed without reading the sales again.
    return per_service.select(
        "service",
        "sales",
        "revenue",
        (F.col("sales") / F.sum("sales").over(Window.partitionBy())).alias("share"),
        (F.col("revenue").cast("double") / F.col("sales")).alias("avg_revenue"),
    )


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, sales and distinct buyers per calendar day."""
    return (
        sales.groupBy(F.to_date("sold_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            _revenue_sum().alias("revenue"),
            F.countDistinct("customer_id").alias("buyers"),
        )
        .filter(F.col("day").isNotNull())
    )


def weekly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue and sales per Monday-start week."""
    return (
        sales.groupBy(week_start(F.col("sold_at")).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("sales"), _revenue_sum().alias("revenue"))
        .filter(F.col("week_start").isNotNull())
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, sales and average ticket per calendar month."""
    return (
        sales.groupBy(F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            _revenue_sum().alias("revenue"),
            (F.sum("revenue").cast("double") / F.count(F.lit(1))).alias("avg_ticket"),
        )
        .filter(F.col("year").isNotNull())
    )


def year_over_year_monthly(sales: DataFrame) -> DataFrame:
    """Each month's revenue against the same month one year earlier."""
    monthly = (
        sales.groupBy(F.year("sold_at").alias("year"), F.month("sold_at").alias("month"))
        .agg(_revenue_sum().alias("revenue"))
        .filter(F.col("year").isNotNull())
    )
    prior = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_revenue")
    )
    joined = monthly.join(prior, ["year", "month"], "left")
    growth = F.when(
        F.col("prior_revenue") != 0,
        (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"),
    )
    return joined.select("year", "month", "revenue", "prior_revenue", growth.alias("growth"))


def service_by_daypart(sales: DataFrame) -> DataFrame:
    """Service mix within each daypart (a sale without time counts as 'Noite')."""
    per_pair = sales.groupBy(daypart(F.col("sold_at")).alias("daypart"), "service").agg(
        F.count(F.lit(1)).alias("sales"), _revenue_sum().alias("revenue")
    )
    # At most three dayparts times the service list: a short table.
    in_daypart = Window.partitionBy("daypart")
    return per_pair.withColumn("share", F.col("sales") / F.sum("sales").over(in_daypart))


def neighborhood_peak_slots(detail: DataFrame) -> DataFrame:
    """The busiest weekday-daypart slot of each customer neighborhood."""
    counts = (
        detail.filter(F.col("customer_neighborhood").isNotNull() & F.col("weekday").isNotNull())
        .groupBy(
            F.col("customer_neighborhood").alias("neighborhood"),
            slot_label(F.col("weekday"), F.col("daypart")).alias("slot"),
        )
        .agg(F.count(F.lit(1)).alias("sales"))
    )
    best = counts.groupBy("neighborhood").agg(F.min_by(F.struct("slot", "sales"), F.struct(-F.col("sales"), F.col("slot"))).alias("best"))
    return best.select("neighborhood", F.col("best.slot").alias("slot"), F.col("best.sales").alias("sales"))


def referred_vs_organic(detail: DataFrame) -> DataFrame:
    """Sales and revenue by the buyer's cleaned referral flag (NULL for unknown phones)."""
    return detail.groupBy("referred_flag").agg(F.count(F.lit(1)).alias("sales"), _revenue_sum().alias("revenue"))


def staff_utilisation(records: DataFrame, prices: DataFrame) -> DataFrame:
    """Sales and revenue per professional and daypart, from a sale sheet that names them.

    ``records`` holds raw sale cells (``data_hora``, ``servico``, ``telefone``) and
    ``professional``.  Times are read leniently here (a sheet kept by another shop), and
    records without a readable time are left out.  Revenue comes from the price list as
    for the shop's own sales; ``share`` is the part of the professional's sales.
    """
    lookup = prices.select("service", "price").filter(F.col("service").isNotNull())
    sales = records.select(
        upper_clean(F.col("professional")).alias("professional"),
        sale_time_or_null(F.col("data_hora")).alias("sold_at"),
        lower_clean(F.col("servico")).alias("service"),
    ).filter(F.col("sold_at").isNotNull())
    priced = sales.join(bounded_broadcast(lookup), "service", "left").withColumn(
        "revenue", F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)"))
    )
    per_slot = priced.groupBy("professional", daypart(F.col("sold_at")).alias("daypart")).agg(
        F.count(F.lit(1)).alias("sales"), _revenue_sum().alias("revenue")
    )
    # One row per professional and daypart: a short table.
    per_professional = Window.partitionBy("professional")
    return per_slot.withColumn("share", F.col("sales") / F.sum("sales").over(per_professional))
