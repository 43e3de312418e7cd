"""A hand-worked shop: five sign-ups, three prices, seven sales and one goal.

Every row here is invented for the test; the expected figures were worked out by hand
from the rules of each operator.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from shearline.operators import marts, staging

AS_OF = dt.date(2026, 1, 14)
SIGNUP_SCHEMA = "data_hora string, nome string, telefone string, data_nascimento string, bairro string, indicacao string, tel_indicacao string"
SIGNUPS = [
    (None, " ana ", "(00) 0000-0001", "31/12/2000", "centro", "Não", None),
    (None, "Bia", "0000000002", "5/1/1990", "Centro ", "Sim", "00 0000-0001"),
    (None, "Caio", "0000000003", "31/02/1990", "Lapa", "Sim", "0000000001"),
    (None, "Davi", "0000000004", "10/06/2010", None, "Sim", "0000000099"),
    (None, "Eva", "0000000005", "01/01/1980", "Lapa", "Não", "-"),
]
PRICE_SCHEMA = "servico string, data_criacao string, valor string"
PRICES = [("Corte", "01/01/2025", "35,00"), (" barba ", "01/01/2025", "20.50"), ("Luzes", "x", "R$ 80")]
VISIT_SCHEMA = "data_hora string, servico string, telefone string"
VISITS = [
    ("01/12/2025 09:00:00", "Corte", "0000000003"),
    ("11/01/2026 18:00:00", "Barba", "0000000001"),
    ("12/01/2026 12:00:00", " CORTE ", "0000000001"),
    ("13/01/2026 00:00:00", "Corte", "0000000002"),
    ("13/01/2026 11:59:59", "Luzes", "0000000002"),
    ("14/01/2026 17:59:59", "Corte", "0000000077"),
    (None, "Escova", "0000000005"),
]
GOAL_SCHEMA = "mes string, ano string, meta string"


def build(spark, signups=SIGNUPS, prices=PRICES, visits=VISITS, goals=(("1", "2026", "300"),)):
    customers = staging.clean_customers(spark.createDataFrame(list(signups), SIGNUP_SCHEMA))
    price_rows = staging.clean_prices(spark.createDataFrame(list(prices), PRICE_SCHEMA))
    sales = staging.price_sales(spark.createDataFrame(list(visits), VISIT_SCHEMA), price_rows)
    goal_rows = staging.clean_goals(spark.createDataFrame(list(goals), GOAL_SCHEMA))
    return customers, sales, goal_rows


def test_sales_are_priced_numbered_and_labelled(spark):
    customers, sales, _ = build(spark)
    detail = marts.sales_detail(sales, customers).orderBy("sale_id").collect()
    assert [r["sale_id"] for r in detail] == [1, 2, 3, 4, 5, 6, 7]
    assert [r["revenue"] for r in detail] == [Decimal(x) for x in ("35.00", "20.50", "35.00", "35.00", "0.00", "35.00", "0.00")]
    assert [r["weekday"] for r in detail] == ["Segunda", "Domingo", "Segunda", "Terça", "Terça", "Quarta", None]
    assert [r["daypart"] for r in detail] == ["Manhã", "Noite", "Tarde", "Manhã", "Manhã", "Tarde", "Noite"]


def test_financial_summary(spark):
    _, sales, _ = build(spark)
    row = marts.financial_summary(sales).first()
    assert row["total_revenue"] == Decimal("160.50")
    assert row["avg_ticket"] == pytest.approx(160.5 / 7)
    assert (row["top_service"], row["total_sales"]) == ("corte", 7)


def test_referral_summary(spark):
    customers, sales, _ = build(spark)
    metrics = marts.customer_metrics(customers, sales, AS_OF)
    rows = {r["referrer_id"]: tuple(r) for r in marts.referral_summary(customers, metrics).collect()}
    assert rows == {
        "0000000001": ("0000000001", "ANA", 2, Decimal("70.00")),
        "0000000099": ("0000000099", "Desconhecido", 1, None),
    }


def test_exact_repeat_of_a_signup_multiplies(spark):
    customers, sales, _ = build(spark, signups=SIGNUPS + [SIGNUPS[1]])
    metrics = marts.customer_metrics(customers, sales, AS_OF)
    bia = [r for r in metrics.collect() if r["name"] == "BIA"]
    assert [(r["visits"], r["lifetime_value"]) for r in bia] == [(4, Decimal("70.00"))]
    ana = marts.referral_summary(customers, metrics).filter("referrer_id = '0000000001'").first()
    assert (ana["referred_count"], ana["referred_revenue"]) == (3, Decimal("175.00"))


def test_repeat_under_another_name_gets_full_totals(spark):
    renamed = (None, "Bia M") + SIGNUPS[1][2:]
    customers, sales, _ = build(spark, signups=SIGNUPS + [renamed])
    metrics = marts.customer_metrics(customers, sales, AS_OF)
    bias = sorted((r["name"], r["visits"], r["lifetime_value"]) for r in metrics.collect() if r["name"].startswith("BIA"))
    assert bias == [("BIA", 2, Decimal("35.00")), ("BIA M", 2, Decimal("35.00"))]
    ana = marts.referral_summary(customers, metrics).filter("referrer_id = '0000000001'").first()
    assert (ana["referred_count"], ana["referred_revenue"]) == (5, Decimal("175.00"))


def test_second_price_row_multiplies_sales(spark):
    _, sales, _ = build(spark, prices=PRICES + [("corte", "01/01/2026", "40")])
    row = marts.financial_summary(sales).first()
    assert (row["total_sales"], row["total_revenue"]) == (11, Decimal("320.50"))
    assert sorted(r["sale_id"] for r in sales.collect()) == list(range(1, 12))


def test_unreadable_sale_time_fails(spark):
    with pytest.raises(PySparkException, match="unreadable sale time"):
        _, sales, _ = build(spark, visits=VISITS + [("2026-01-13", "Corte", "0000000001")])
        sales.collect()
