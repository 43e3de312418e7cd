"""Erasing customers who have stayed away, on sheets that are made up for the test."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from shearline.plans import erasure
from shearline.sources import tables

AS_OF = dt.date(2026, 1, 14)
SIGNUPS = [
    ("01/01/2023 08:00:00", "Gone Person", "(11) 98888-0001", "01/02/1990", "Centro", "Não", None),
    ("01/01/2023 08:00:00", "Gone Person", "98888-0001", None, "Centro", "Não", None),
    ("01/01/2023 09:00:00", " Staying Friend ", "11 98888-0002", None, None, "sim", "+55 11 98888-0001"),
    ("01/01/2023 09:00:00", " Staying Friend ", "11 98888-0002", None, None, "sim", "+55 11 98888-0001"),
    (None, "Never Came", "11 98888-0003", None, None, None, "11-98888-0002"),
    (None, "No Phone", None, None, None, None, None),
    (None, "On The Day", "11 98888-0004", None, None, None, None),
]
VISITS = [
    ("14/01/2024 10:00:00", "corte", "11988880001"),
    ("13/01/2024 10:00:00", "corte", "5511988880001"),
    ("15/01/2024 10:00:00", "corte", "11 98888-0004"),
    ("13/01/2026 10:00:00", "corte", "11 98888-0002"),
    ("02/01/2020 10:00:00", "corte", "11 98888-0002"),
    (None, "corte", "11 98888-0003"),
    ("03/01/2020 10:00:00", "barba", None),
]


@pytest.fixture
def sheets(spark, tmp_path) -> str:
    for name, rows, columns in (
        ("signups", SIGNUPS, tables.SIGNUP_COLUMNS),
        ("visits", VISITS, tables.VISIT_COLUMNS),
        ("price_list", [("corte", "01/01/2020", "40,00")], tables.PRICE_COLUMNS),
        ("monthly_goals", [("1", "2026", "1000")], tables.GOAL_COLUMNS),
    ):
        schema = ", ".join(f"{c} string" for c in columns)
        spark.createDataFrame(rows, schema).write.parquet(tables.table_path(str(tmp_path / "sheets"), name))
    return str(tmp_path / "sheets")


def test_changed_revenue_stops_the_run(spark, sheets):
    visits, prices = tables.visits(spark, sheets), tables.price_list(spark, sheets)
    prices = erasure.staging.clean_prices(prices)
    erasure.check_revenue(visits, visits.withColumn("telefone", visits["servico"]), prices)
    with pytest.raises(erasure.RevenueChanged, match="2020-01-03"):
        erasure.check_revenue(visits, visits.filter("servico <> 'barba'"), prices)
