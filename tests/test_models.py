"""Predictive jobs checked on held-out data: later outcomes the model never saw."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shearline.operators import models, staging
from shearline.sources import tables

AS_OF = dt.date(2026, 1, 14)


@pytest.fixture(scope="module")
def sales(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    prices = staging.clean_prices(tables.price_list(spark, tables_dir))
    return staging.price_sales(tables.visits(spark, tables_dir), prices, numbered=False).checkpoint()


def test_lapse_model_ranks_held_out_customers(sales):
    model = models.fit_lapse_model(models.lapse_labels(sales, AS_OF - dt.timedelta(days=90)))
    held_out = models.lapse_labels(sales, AS_OF - dt.timedelta(days=30))
    scored = model.transform(held_out)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    assert auc > 0.7


def test_lapse_scores_are_probabilities(sales):
    scored = models.lapse_risk_model(sales, AS_OF)
    stats = scored.agg(F.min("lapse_risk"), F.max("lapse_risk"), F.count(F.lit(1)), F.countDistinct("customer_id")).first()
    assert 0.0 <= stats[0] <= stats[1] <= 1.0
    assert stats[2] == stats[3]


def test_forecast_beats_a_flat_average_on_held_out_weeks(sales):
    cutoff = AS_OF - dt.timedelta(days=28)
    forecast = models.visit_demand_forecast(sales, cutoff, horizon_days=28)
    actual = models.daily_slot_counts(sales).filter(F.col("day").between(F.lit(cutoff + dt.timedelta(days=1)), F.lit(AS_OF)))
    joined = forecast.join(actual, ["day", "daypart"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)))
    history = models.daily_slot_counts(sales).filter(F.col("day").between(F.lit(cutoff - dt.timedelta(days=55)), F.lit(cutoff)))
    flat = history.agg(F.sum("sales") / F.lit(56 * 3)).first()[0]
    errors = joined.agg(
        F.avg(F.abs(F.col("forecast_sales") - F.col("sales"))).alias("model"),
        F.avg(F.abs(F.lit(flat) - F.col("sales"))).alias("flat"),
    ).first()
    assert joined.count() == 28 * 3
    assert errors["model"] < errors["flat"]


def test_lapse_model_reads_the_sales_once(spark):
    # Made-up sales: every third customer stays away in the last weeks.
    read = spark.sparkContext.accumulator(0)

    @F.udf("decimal(10,2)")
    def counted(revenue):
        read.add(1)
        return revenue

    rows = [
        (str(c), dt.datetime(2025, 9, 1, 10) + dt.timedelta(days=9 * n + c % 5), 10 + c % 3)
        for c in range(60) for n in range(9 if c % 3 == 0 else 15)
    ]
    raw = spark.createDataFrame(rows, "customer_id string, sold_at timestamp_ntz, price int")
    sold = raw.withColumn("revenue", counted(F.col("price").cast("decimal(10,2)")))
    assert models.lapse_risk_model(sold, AS_OF).count() == 60
    assert read.value == len(rows)
