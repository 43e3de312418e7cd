"""The customer base: who a phone belongs to, where new buyers live, and the birthday offer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNTRY_CODE = "55"


def phone_identities(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Every phone as typed and the full number it stands for, with its rows in each sheet.

    The country code is dropped.  A number without area code takes the only known number
    that ends in it; when several customers share those digits it stays as it is.
    """
    uses = [(customers, "customer_id", "signup_rows"), (customers, "referrer_id", "referral_rows"), (sales, "customer_id", "sales")]
    names = [name for _, _, name in uses]
    rows = None
    for frame, column, use in uses:
        counted = [F.lit(int(name == use)).cast("long").alias(name) for name in names]
        found = frame.filter(F.col(column) != "").select(F.col(column).alias("phone_id"), *counted)
        rows = found if rows is None else rows.unionByName(found)
    phones = rows.groupBy("phone_id").agg(*[F.sum(name).alias(name) for name in names])

    digits = F.length("phone_id")
    has_country = digits.isin(12, 13) & F.col("phone_id").startswith(COUNTRY_CODE)
    phones = phones.withColumn("number", F.when(has_country, F.substring("phone_id", 3, 11)).otherwise(F.col("phone_id")))
    complete = phones.filter(F.length("number").isin(10, 11)).groupBy(F.substring("number", 3, 9).alias("local"))
    owners = complete.agg(F.min("number").alias("owner"), F.max("number").alias("_last")).filter("owner = _last")
    return phones.join(owners, phones["number"] == owners["local"], "left").select(
        "phone_id", F.coalesce("owner", "number").alias("person_id"), *names
    )


def neighborhood_growth(sales: DataFrame, dimension: DataFrame) -> DataFrame:
    """First-time buyers per month and neighborhood, and their running total.

    Buyers who never signed up or gave no neighborhood are the NULL neighborhood.
    """
    bought = sales.filter(F.col("sold_at").isNotNull() & (F.col("customer_id") != ""))
    first = bought.groupBy("customer_id").agg(F.trunc(F.to_date(F.min("sold_at")), "month").alias("month_start"))
    located = first.join(dimension.select("customer_id", "neighborhood"), "customer_id", "left")
    monthly = located.groupBy("month_start", "neighborhood").agg(F.count(F.lit(1)).alias("first_time_buyers"))
    # One row per month and neighborhood is left, so each window partition is a short history.
    so_far = Window.partitionBy("neighborhood").orderBy("month_start")
    return monthly.withColumn("buyers_to_date", F.sum("first_time_buyers").over(so_far))


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def birthday_visit_uplift(sales: DataFrame, dimension: DataFrame, as_of: dt.date) -> DataFrame:
    """Visits a month in each customer's birthday month against their other months.

    A customer's months run from the first visit to the last full month before the report
    day.  Several sales on one day are one visit.
    """
    this_month = as_of.year * 12 + as_of.month - 1
    born = dimension.filter(F.col("birth_date").isNotNull()).select("customer_id", F.month("birth_date").alias("birth_month"))
    days = sales.select("customer_id", F.to_date("sold_at").alias("day")).filter(F.col("day") < as_of.replace(day=1)).distinct()
    totals = days.join(born, "customer_id").groupBy("customer_id", "birth_month").agg(
        F.min(_month_number(F.col("day"))).alias("_first"),
        F.count(F.lit(1)).alias("_visits"),
        F.count(F.when(F.month("day") == F.col("birth_month"), 1)).alias("birthday_visits"),
    )
    # Birthday months before a month, counted from year 0.
    birthdays = F.expr(f"({this_month} - birth_month) div 12 - (_first - birth_month) div 12")
    rates = totals.withColumn("birthday_months", birthdays).select(
        "customer_id",
        "birth_month",
        "birthday_months",
        "birthday_visits",
        (F.lit(this_month) - F.col("_first") - F.col("birthday_months")).cast("long").alias("other_months"),
        (F.col("_visits") - F.col("birthday_visits")).alias("other_visits"),
    )
    for kind in ("birthday", "other"):
        rates = rates.withColumn(f"{kind}_rate", F.try_divide(F.col(f"{kind}_visits"), F.col(f"{kind}_months")))
    return rates.withColumn("uplift", F.col("birthday_rate") - F.col("other_rate"))


def overall_birthday_rates(uplift: DataFrame) -> DataFrame:
    """One row: visits a month in birthday months and in others, over all customers."""
    return uplift.agg(
        *[F.try_divide(F.sum(f"{k}_visits"), F.sum(f"{k}_months")).alias(f"{k}_rate") for k in ("birthday", "other")]
    )
