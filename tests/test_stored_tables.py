"""Stored tables: history setup, append, per-day upsert and the customer dimension merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shearline.plans import customers as dimension
from shearline.plans import store

DAY = dt.date(2026, 1, 14)


def _document(spark):
    # A made-up KPI document; only its presence matters here.
    return spark.createDataFrame([('{"ticket_medio":"1.00"}',)], "metrics_json string")


def test_dimension_merge_inserts_overwrites_keeps_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "dim")
    schema = "customer_id string, name string, birth_date date, neighborhood string, referred_flag string, referrer_id string"
    first = spark.createDataFrame(
        [("1", "ANA", None, "CENTRO", "SIM", None), ("2", "BIA", None, None, "NAO", None), ("2", "BEA", None, None, None, None)],
        schema,
    )
    second = spark.createDataFrame([("2", "BIANCA", None, "LAPA", "SIM", "1"), ("3", "CAIO", None, None, None, None)], schema)
    dimension.upsert_customers(spark, table, first)
    merged = {r["customer_id"]: (r["name"], r["signup_rows"]) for r in dimension.upsert_customers(spark, table, second).collect()}
    assert merged == {"1": ("ANA", 1), "2": ("BIANCA", 1), "3": ("CAIO", 1)}
    version = store.current_version(spark, table)
    dimension.upsert_customers(spark, table, second)
    assert store.current_version(spark, table) == version


def test_replace_never_removes_earlier_versions(spark, tmp_path):
    table = str(tmp_path / "t")
    first = store.replace(spark.range(3).withColumn("v", F.lit(1)), table)
    store.replace(spark.range(2).withColumn("v", F.lit(2)), table)
    assert store.exists(spark, first)
    assert store.read_current(spark, table).count() == 2
