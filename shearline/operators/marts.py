"""Marts: customer metrics, financial summary, sales detail and referral summary.

The customer mart reduces sales to one row per phone before joining, and the customer
side to its distinct grouping keys with a multiplicity.  Multiplying by that count keeps
the result equal to joining every sign-up to every sale, without ever materialising the
product, and absorbs hot phones (such as a walk-in placeholder) in the partial aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.functions import days_between, daypart, weekday_name
from shearline.operators.common import streamed_past
from shearline.operators.staging import customer_directory

METRIC_COLUMNS = (
    "customer_id",
    "name",
    "neighborhood",
    "visits",
    "lifetime_value",
    "last_visit",
    "days_since_last_visit",
    "age",
)
UNKNOWN_REFERRER = "Desconhecido"


def sales_per_phone(sales: DataFrame) -> DataFrame:
    """Sale count, revenue sum and latest sale time per non-null phone."""
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("revenue").alias("revenue"),
            F.max("sold_at").alias("last_visit"),
        )
    )


def customer_metrics(customers: DataFrame, sales: DataFrame, as_of: dt.date, keep_birth_date: bool = False) -> DataFrame:
    """Visits, lifetime value, last visit, recency and age per customer group.

    Groups are the distinct (phone, name, neighborhood, birth date) of the sign-ups;
    customers without sales are kept with 0 visits and NULL value.  k identical sign-ups
    multiply their group's visits and value by k, and sign-ups sharing only the phone
    each receive the phone's full totals.
    """
    return customer_metrics_from_totals(customers, sales_per_phone(sales), as_of, keep_birth_date)


def customer_metrics_from_totals(
    customers: DataFrame, per_phone: DataFrame, as_of: dt.date, keep_birth_date: bool = False
) -> DataFrame:
    """The customer mart from per-phone totals (``sales``, ``revenue``, ``last_visit``)."""
    groups = customers.groupBy("customer_id", "name", "neighborhood", "birth_date").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    joined = groups.join(per_phone.select("customer_id", "sales", "revenue", "last_visit"), "customer_id", "left")
    copies = F.col("_copies")
    result = joined.select(
        "customer_id",
        "name",
        "neighborhood",
        F.coalesce(F.col("sales") * copies, F.lit(0)).cast("long").alias("visits"),
        (F.col("revenue") * copies).cast("decimal(38,2)").alias("lifetime_value"),
        F.col("last_visit"),
        days_between(as_of, F.col("last_visit")).alias("days_since_last_visit"),
        (F.lit(as_of.year) - F.year("birth_date")).cast("long").alias("age"),
        "birth_date",
    )
    if keep_birth_date:
        return result
    return result.drop("birth_date")


def financial_summary(sales: DataFrame) -> DataFrame:
    """One row: total revenue, average ticket, most sold service and number of sales.

    ``mode`` keeps one counter per distinct service (a short vocabulary) and merges
    partial counters, so the summary is a single pass with a map-side combine.
    """
    return sales.agg(
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.try_divide(F.sum("revenue").cast("double"), F.count("revenue")).alias("avg_ticket"),
        F.mode("service", deterministic=True).alias("top_service"),
        F.count(F.lit(1)).alias("total_sales"),
    )


def sales_detail(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale with weekday, hour, daypart and the buyer's attributes.

    A sale matched by k sign-ups appears k times; unknown phones keep one row with NULL
    customer fields.  A small customer table is broadcast; past a larger one the sales
    stream unsorted, so a phone with very many sales (a walk-in placeholder) needs no more
    memory than any other.
    """
    buyers = customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        F.col("neighborhood").alias("customer_neighborhood"),
        "referred_flag",
    ).filter(F.col("customer_id").isNotNull())
    if "sale_id" not in sales.columns:
        sales = sales.withColumn("sale_id", F.lit(None).cast("long"))
    joined = sales.join(streamed_past(buyers), "customer_id", "left")
    return joined.select(
        "sale_id",
        "sold_at",
        weekday_name(F.col("sold_at")).alias("weekday"),
        F.hour("sold_at").cast("long").alias("hour"),
        daypart(F.col("sold_at")).alias("daypart"),
        "service",
        "revenue",
        "customer_name",
        "customer_neighborhood",
        "referred_flag",
    )


def referral_summary(customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per referrer phone: name, people referred and the lifetime value they generated.

    Referrals follow the phone alone: the yes/no flag is ignored and self-referrals
    count.  Repeated sign-ups multiply counts and value, as the mart does.  Sign-ups and
    mart rows are summed per phone before they meet, so a phone that many people share (an
    empty one, above all) never pairs all its sign-ups with all its mart rows.
    """
    referred = customers.filter(F.col("referrer_id") != "").groupBy("referrer_id", "customer_id").agg(
        F.count(F.lit(1)).alias("_signups")
    )
    values = metrics.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("lifetime_value").alias("_value")
    )
    signups = F.col("_signups")
    people = F.when(F.col("customer_id").isNotNull(), signups * F.coalesce(F.col("_rows"), F.lit(1)))
    totals = referred.join(values, "customer_id", "left").groupBy("referrer_id").agg(
        F.coalesce(F.sum(people), F.lit(0)).alias("referred_count"),
        F.sum(F.col("_value") * signups).cast("decimal(38,2)").alias("referred_revenue"),
    )
    names = customer_directory(customers).select(F.col("customer_id").alias("referrer_id"), F.col("name").alias("_name"))
    summary = totals.join(names, "referrer_id", "left").select(
        "referrer_id",
        F.coalesce("_name", F.lit(UNKNOWN_REFERRER)).alias("referrer_name"),
        "referred_count",
        "referred_revenue",
    )
    # Published with the most productive referrers first (one row per referrer phone).
    return summary.orderBy(F.col("referred_count").desc(), F.col("referrer_id").asc())
