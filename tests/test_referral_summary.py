"""Referral totals stay exact, and their rows few, when many people share a phone."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shearline.operators import marts

CUSTOMER = "customer_id string, name string, neighborhood string, birth_date date, referred_flag string, referrer_id string"


def _summary(spark, signups, sales):
    customers = spark.createDataFrame(signups, CUSTOMER)
    sold = spark.createDataFrame(sales, "customer_id string, sold_at timestamp_ntz, service string, revenue decimal(10,2)")
    return marts.referral_summary(customers, marts.customer_metrics(customers, sold, dt.date(2026, 1, 14)))


def _signup(phone, name, referrer):
    return (phone, name, "CENTRO", None, "SIM", referrer)


def test_shared_and_missing_phones_count_as_joining_every_row_would(spark):
    # Made-up people: "" is a phone that two of them share, NULL an unreadable one.
    signups = [
        _signup("", "ANA", "9"), _signup("", "BIA", "9"), _signup("", "BIA", None), _signup(None, "CAU", "9"),
        _signup(None, "DUDA", "8"), _signup("5", "EVA", "7"), _signup("7", "FABI", ""), _signup("7", None, "7"),
    ]
    at = dt.datetime(2026, 1, 2, 10)
    rows = _summary(spark, signups, [("", at, "corte", Decimal(10)), ("7", at, "barba", Decimal(5))]).collect()
    # Two sign-ups with "" meet two mart rows each, worth 10 (ANA) and 20 (BIA, signed up twice).
    assert [tuple(r) for r in rows] == [
        ("9", marts.UNKNOWN_REFERRER, 4, Decimal("60.00")),
        ("7", "FABI", 3, Decimal("10.00")),
        ("8", marts.UNKNOWN_REFERRER, 0, None),
    ]


def test_a_phone_shared_by_many_makes_no_pairs(spark):
    # Made-up people who all gave the same phone; paired, they would be 90 billion rows.
    shared = spark.range(300_000).selectExpr(
        "'' AS customer_id", "concat('P', id) AS name", "'CENTRO' AS neighborhood", "CAST(NULL AS DATE) AS birth_date",
        "'SIM' AS referred_flag", "'9' AS referrer_id",
    )
    none_sold = spark.createDataFrame([], "customer_id string, sold_at timestamp_ntz, service string, revenue decimal(10,2)")
    row = marts.referral_summary(shared, marts.customer_metrics(shared, none_sold, dt.date(2026, 1, 14))).first()
    assert (row["referrer_id"], row["referred_count"], row["referred_revenue"]) == ("9", 300_000**2, None)
