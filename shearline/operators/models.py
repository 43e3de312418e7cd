"""Predictive jobs: lapse risk per customer and a daily demand forecast.

Both start from grouped aggregates of the sales (one row per customer-day or per
day-daypart), so the modelling data is bounded by customers and calendar days rather
than by the number of sales, and both are fit with Spark itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.functions import DAYPARTS, daypart, weekday_name
from shearline.operators.common import bounded_broadcast, materialise
from shearline.operators.visits import identified_timed, visit_days

LAPSE_DAYS = 30
FEATURES = (
    "recency_days",
    "visit_days",
    "tenure_days",
    "avg_gap_days",
    "recent_visit_days",
    "recency_over_gap",
    "spend_per_visit",
)


def sales_per_day(sales: DataFrame) -> DataFrame:
    """One sale per customer and visit day with that day's revenue, all that the features need."""
    days = identified_timed(sales).groupBy("customer_id", F.to_date("sold_at").alias("day")).agg(F.sum("revenue").alias("revenue"))
    return days.select("customer_id", F.col("day").cast("timestamp_ntz").alias("sold_at"), "revenue")


def customer_features(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """Visit-history features of every identified customer as seen on ``cutoff``.

    Only visits on or before the cutoff count; customers with no such visit are absent.
    """
    days = visit_days(sales).filter(F.col("day") <= F.lit(cutoff))
    spend = (
        sales.filter(F.to_date("sold_at") <= F.lit(cutoff))
        .groupBy("customer_id")
        .agg(F.sum("revenue").cast("double").alias("spend"))
    )
    history = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visit_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.when(F.col("day") > F.lit(cutoff - dt.timedelta(days=90)), F.lit(1))).alias("recent_visit_days"),
    )
    recency = F.datediff(F.lit(cutoff), F.col("last_day")).cast("double")
    tenure = F.datediff(F.col("last_day"), F.col("first_day")).cast("double")
    avg_gap = F.when(F.col("visit_days") > 1, tenure / (F.col("visit_days") - 1))
    return history.join(spend, "customer_id", "left").select(
        "customer_id",
        "last_day",
        recency.alias("recency_days"),
        F.col("visit_days").cast("double").alias("visit_days"),
        tenure.alias("tenure_days"),
        F.coalesce(avg_gap, F.lit(365.0)).alias("avg_gap_days"),
        F.col("recent_visit_days").cast("double").alias("recent_visit_days"),
        (recency / F.coalesce(avg_gap, F.lit(365.0))).alias("recency_over_gap"),
        (F.coalesce(F.col("spend"), F.lit(0.0)) / F.col("visit_days")).alias("spend_per_visit"),
    )


def lapse_labels(sales: DataFrame, cutoff: dt.date, horizon: int = LAPSE_DAYS) -> DataFrame:
    """Training rows: features on ``cutoff`` and whether no visit followed within ``horizon`` days."""
    features = customer_features(sales, cutoff)
    returned = (
        visit_days(sales)
        .filter((F.col("day") > F.lit(cutoff)) & (F.col("day") <= F.lit(cutoff + dt.timedelta(days=horizon))))
        .select("customer_id")
        .distinct()
        .withColumn("returned", F.lit(True))
    )
    labelled = features.join(returned, "customer_id", "left")
    return labelled.withColumn("label", F.when(F.col("returned").isNull(), 1.0).otherwise(0.0)).drop("returned")


def fit_lapse_model(training: DataFrame):
    """Scaled logistic regression over the history features."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(training)


def lapse_risk_model(sales: DataFrame, as_of: dt.date, horizon: int = LAPSE_DAYS) -> DataFrame:
    """Risk that each customer goes more than ``horizon`` days without a visit.

    The model learns from the customers' state ``horizon`` days before the report day
    (whose outcome is already known) and scores their state on the report day.  Risk
    bands: ``high`` from 0.7, ``medium`` from 0.4, else ``low``.  The sales are read once,
    and fitting reads stored training rows.
    """
    sales = materialise(sales_per_day(sales), "sales_per_day")
    training = materialise(lapse_labels(sales, as_of - dt.timedelta(days=horizon), horizon), "lapse_training")
    model = fit_lapse_model(training)
    current = customer_features(sales, as_of)
    scored = model.transform(current).withColumn("lapse_risk", vector_to_array("probability")[1])
    band = F.when(F.col("lapse_risk") >= 0.7, "high").when(F.col("lapse_risk") >= 0.4, "medium").otherwise("low")
    return scored.select(
        "customer_id",
        F.col("last_day").alias("last_visit"),
        F.col("recency_days").cast("long").alias("days_since_last_visit"),
        F.col("visit_days").cast("long").alias("visit_days"),
        F.round("avg_gap_days", 1).alias("avg_gap_days"),
        F.round("lapse_risk", 4).alias("lapse_risk"),
        band.alias("risk_band"),
    )


def daily_slot_counts(sales: DataFrame) -> DataFrame:
    """Sales per calendar day and daypart (timed sales only)."""
    return (
        sales.groupBy(F.to_date("sold_at").alias("day"), daypart(F.col("sold_at")).alias("daypart"))
        .agg(F.count(F.lit(1)).alias("sales"))
        .filter(F.col("day").isNotNull())
    )


def _each_daypart(days: DataFrame) -> DataFrame:
    """One row per day and daypart of a short generated calendar."""
    return days.select("day", F.explode(F.array(*[F.lit(p) for p in DAYPARTS])).alias("daypart"))


def visit_demand_forecast(
    sales: DataFrame, as_of: dt.date, horizon_days: int = 28, history_weeks: int = 8
) -> DataFrame:
    """Forecast sales per day and daypart for the ``horizon_days`` after the report day.

    Each weekday-daypart pair is forecast by the mean of the same pair over the last
    ``history_weeks`` weeks up to the report day (days without sales count as zero),
    with an approximate 95% band from the spread of those weeks.
    """
    spark = sales.sparkSession
    first = as_of - dt.timedelta(days=7 * history_weeks - 1)
    counts = daily_slot_counts(sales).filter(F.col("day").between(F.lit(first), F.lit(as_of)))
    past = _each_daypart(spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(as_of))).alias("day")))
    filled = past.join(bounded_broadcast(counts), ["day", "daypart"], "left").select(
        weekday_name(F.col("day")).alias("weekday"), "daypart", F.coalesce(F.col("sales"), F.lit(0)).alias("sales")
    )
    profile = filled.groupBy("weekday", "daypart").agg(
        F.avg("sales").alias("mean"), F.coalesce(F.stddev_samp("sales"), F.lit(0.0)).alias("sd"), F.count(F.lit(1)).alias("n")
    )
    future_days = spark.range(1).select(
        F.explode(F.sequence(F.lit(as_of + dt.timedelta(days=1)), F.lit(as_of + dt.timedelta(days=horizon_days)))).alias("day")
    )
    future = _each_daypart(future_days).withColumn("weekday", weekday_name(F.col("day")))
    margin = F.lit(1.96) * F.col("sd")
    # ``profile`` has one row per weekday and daypart: 21 rows at most.
    return future.join(F.broadcast(profile), ["weekday", "daypart"], "left").select(
        "day",
        "weekday",
        "daypart",
        F.round(F.coalesce(F.col("mean"), F.lit(0.0)), 2).alias("forecast_sales"),
        F.round(F.greatest(F.lit(0.0), F.coalesce(F.col("mean") - margin, F.lit(0.0))), 2).alias("low"),
        F.round(F.coalesce(F.col("mean") + margin, F.lit(0.0)), 2).alias("high"),
    )
