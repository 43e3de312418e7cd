"""Erase the personal data of customers who have stayed away for long.

Their sign-ups go and their sales stay without a phone, so past revenue is unchanged.  All
spellings of a phone count as one person.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shearline.functions import digits_only
from shearline.operators import demand, staging
from shearline.operators.common import streamed_past
from shearline.operators.customer_base import phone_identities
from shearline.plans import refresh
from shearline.sources import tables

KEEP_DAYS = 730


class RevenueChanged(RuntimeError):
    """Raised when the new sale sheet would give another daily revenue than the old one."""


def lapsed_phones(signups: DataFrame, visits: DataFrame, as_of: dt.date, keep_days: int = KEEP_DAYS) -> DataFrame:
    """``phone_id`` of everyone whose latest sale is more than ``keep_days`` days old.

    People without a timed sale have no date to count from and are not among them.
    """
    sales = staging.parse_sales(visits)
    people = phone_identities(staging.clean_customers(signups), sales).select("phone_id", "person_id")
    latest = sales.groupBy(F.col("customer_id").alias("phone_id")).agg(F.max("sold_at").alias("latest"))
    last_seen = people.join(latest, "phone_id").groupBy("person_id").agg(F.to_date(F.max("latest")).alias("day"))
    away = last_seen.filter(F.col("day") < as_of - dt.timedelta(days=keep_days))
    return people.join(away, "person_id", "left_semi").select("phone_id")


def _without_phones(sheet: DataFrame, column: str, phones: DataFrame) -> DataFrame:
    """``sheet`` with NULL in ``column`` where it holds one of ``phones``, however it is typed."""
    listed = phones.withColumn("_erased", F.lit(True))
    cell: Column = F.when(F.col("_erased").isNull(), F.col(column)).alias(column)
    joined = sheet.join(streamed_past(listed), digits_only(F.col(column)) == F.col("phone_id"), "left")
    return joined.select(*(cell if c == column else F.col(c) for c in sheet.columns))


def erase_customers(signups: DataFrame, visits: DataFrame, phones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sheets without ``phones``: no sign-ups of theirs, no referrals to them, sales without a phone."""
    staying = signups.join(streamed_past(phones), digits_only(F.col("telefone")) == F.col("phone_id"), "left_anti")
    return _without_phones(staying, "tel_indicacao", phones), _without_phones(visits, "telefone", phones)


def check_revenue(before: DataFrame, after: DataFrame, prices: DataFrame) -> None:
    """Fail unless two sale sheets give the same sales and revenue on every day."""
    old, new = (
        demand.daily_revenue(staging.price_sales(visits, prices, numbered=False)).select("day", "sales", "revenue")
        for visits in (before, after)
    )
    changed = old.exceptAll(new).union(new.exceptAll(old)).agg(F.min("day"), F.count("*")).first()
    if changed[1]:
        raise RevenueChanged(f"daily revenue differs from {changed[0]} on")


def erase_lapsed_customers(
    spark: SparkSession, tables_dir: str, new_dir: str, as_of: dt.date, keep_days: int = KEEP_DAYS
) -> DataFrame:
    """Write both sheets anew without lapsed customers, rebuild the marts and return the new sign-ups.

    ``new_dir`` receives the sheets, under their old names, and the marts.  The session's views and
    the marts move to the new sheets only once these are known to give the same daily revenue;
    otherwise the run fails.  Erased phones are held in memory only, never in a stored table.
    The old sheets are not touched: whoever owns ``tables_dir`` deletes them there.
    """
    signups, visits = tables.signups(spark, tables_dir), tables.visits(spark, tables_dir)
    phones = lapsed_phones(signups, visits, as_of, keep_days).persist()
    try:
        phones.count()  # Fills the cache, so that the joins know its size.
        for name, sheet in zip(("signups", "visits"), erase_customers(signups, visits, phones)):
            sheet.write.mode("errorifexists").parquet(tables.table_path(new_dir, name))
    finally:
        phones.unpersist()
    raw_prices, new_visits = tables.price_list(spark, tables_dir), tables.visits(spark, new_dir)
    check_revenue(visits, new_visits, staging.clean_prices(raw_prices))
    new_signups = tables.signups(spark, new_dir)
    refresh.daily_refresh(spark, new_signups, new_visits, raw_prices, tables.monthly_goals(spark, tables_dir), new_dir, as_of)
    return new_signups
