"""Views that follow their raw tables, and the history table's default insert time.  All rows are made up."""

from __future__ import annotations

import random

import pytest

from shearline.operators import staging
from shearline.operators.numbering import number_rows

VISITS = "data_hora string, servico string, telefone string"


@pytest.fixture
def prices(spark):
    return spark.createDataFrame([("corte", "01/01/2024", "40"), ("barba", "01/01/2024", "25")], "servico string, data_criacao string, valor string")


def sale_rows(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    times = [None, "5/1/2026 00:00:00", "5/1/2026 10:30:00", "06/01/2026 09:00:00", "31/12/2025 18:05:10"]
    phones = ["(10) 90000-0000", "10911112222", None, "-", "10911112223", "(10) 91111-2222"]
    return [(rng.choice(times), rng.choice(["Corte", "barba ", None]), rng.choice(phones)) for _ in range(n)]


def test_live_numbers_equal_stored_ones(spark, prices):
    raw = spark.createDataFrame(sale_rows(500, 3), VISITS).repartition(5)
    clean = staging.clean_prices(prices)
    live = staging.live_sales(raw, clean)
    stored = number_rows(staging.price_sales(raw, clean, numbered=False), staging.SALE_ORDER, "sale_id").select(live.columns)
    assert sorted(map(repr, live.collect())) == sorted(map(repr, stored.collect()))


def test_counting_the_live_sales_does_not_number_them(spark, prices):
    live = staging.live_sales(spark.createDataFrame(sale_rows(500, 4), VISITS), staging.clean_prices(prices))
    counted = live.groupBy().count()
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    # The one join left looks up the prices.
    assert "Window" not in plan and plan.count("Join ") == 1
    assert counted.first()["count"] == 500
