"""The older sheet layout: integer customer ids and an amount on each sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.functions import days_between


def legacy_customer_metrics(customers: DataFrame, sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Visits, lifetime value, recency and age for customers of the older layout.

    Same shape as the current customer mart: sales reduced per id first, repeated
    customer rows multiply their group's totals.
    """
    per_id = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").alias("revenue"), F.max("sold_on").alias("last_sale"))
    )
    groups = customers.groupBy("customer_id", "name", "neighborhood", "birth_date").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    joined = groups.join(per_id, "customer_id", "left")
    return joined.select(
        "customer_id",
        "name",
        "neighborhood",
        F.coalesce(F.col("sales") * F.col("_copies"), F.lit(0)).cast("long").alias("visits"),
        (F.col("revenue") * F.col("_copies")).cast("decimal(38,2)").alias("lifetime_value"),
        "last_sale",
        days_between(as_of, F.col("last_sale")).alias("days_since_last_sale"),
        (F.lit(as_of.year) - F.year("birth_date")).cast("long").alias("age"),
    )


def legacy_to_current_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Older-layout sales in the current sale shape, tagged with their source."""
    names = customers.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("name").alias("customer_name")
    )
    joined = sales.join(names, "customer_id", "left")
    return joined.select(
        F.lit("legacy").alias("source"),
        F.col("customer_id").cast("string").alias("customer_key"),
        F.col("sold_on").cast("timestamp_ntz").alias("sold_at"),
        "service",
        "revenue",
        "customer_name",
    )
