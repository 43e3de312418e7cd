"""Alerts for customers who stay away, kept right while sale rows arrive.

Each batch adds its visits to a stored table of distinct visit days and derives the alerts from
all of them, so neither the order of rows nor repeated ones matter, and an alert that a late row
disproves is withdrawn.  What changed is logged once per batch, before the alerts are replaced: a
batch that is repeated after a stop finds its own entries and adds none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shearline.operators.staging import parse_sales
from shearline.plans import store
from shearline.streaming.sales_stream import visit_stream

ALERT_COLUMNS = ("customer_id", "last_visit", "alert_date")
VISIT_DAYS = "customer_id string, day date"
ALERTS = "customer_id string, last_visit date, alert_date date"


def lapse_alerts(visit_days: DataFrame, inactive_days: int = 30) -> DataFrame:
    """One row per visit that no other followed within ``inactive_days`` days.

    ``visit_days`` holds distinct days per customer.  The latest day of all rows is the present;
    rows without a customer only move it on.
    """
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    now = visit_days.agg(F.max("day")).first()[0]
    due = F.date_add("day", inactive_days + 1)
    known = visit_days.filter("customer_id <> ''").withColumn("next", following)
    is_away = (F.coalesce("next", F.lit(now)) >= due) & (F.lit(now) >= due)
    return known.filter(is_away).select("customer_id", F.col("day").alias("last_visit"), due.alias("alert_date"))


def merge_visits(state_dir: str, batch: DataFrame, batch_id: int, inactive_days: int = 30) -> None:
    """Add a batch of ``(customer_id, day)`` rows; update the alerts and the log of changes."""
    spark = batch.sparkSession
    tables = {"visit_days": VISIT_DAYS, "alerts": ALERTS, "alert_log": f"batch long, change string, {ALERTS}"}
    for name, schema in tables.items():
        store.create_if_absent(spark, f"{state_dir}/{name}", spark.createDataFrame([], schema).schema)
    seen = store.read_current(spark, f"{state_dir}/visit_days")
    store.replace(seen.union(batch.select("customer_id", "day")).distinct(), f"{state_dir}/visit_days")

    alerts = lapse_alerts(store.read_current(spark, f"{state_dir}/visit_days"), inactive_days)
    before = store.read_current(spark, f"{state_dir}/alerts")
    raised = alerts.join(before, list(ALERT_COLUMNS), "left_anti").withColumn("change", F.lit("raised"))
    withdrawn = before.join(alerts, list(ALERT_COLUMNS), "left_anti").withColumn("change", F.lit("withdrawn"))
    log = store.read_current(spark, f"{state_dir}/alert_log")
    if log.filter(F.col("batch") == batch_id).isEmpty():
        changes = raised.union(withdrawn).select(F.lit(batch_id).cast("long").alias("batch"), "change", *ALERT_COLUMNS)
        store.append(changes, f"{state_dir}/alert_log")
    store.replace(alerts, f"{state_dir}/alerts")


def stream_lapse_alerts(
    spark: SparkSession, visits_path: str, state_dir: str, inactive_days: int = 30, files_per_batch: int | None = None
) -> DataFrame:
    """Process the sale rows that have arrived since the last run; return the alerts that stand.

    An unreadable sale time fails the run, and its batch is taken up again by the next one.
    """
    sales = parse_sales(visit_stream(spark, visits_path, files_per_batch)).filter("sold_at IS NOT NULL")
    days = sales.select("customer_id", F.to_date("sold_at").alias("day"))
    query = days.writeStream.option("checkpointLocation", f"{state_dir}/_checkpoints/lapse_alerts").trigger(availableNow=True)
    query.foreachBatch(lambda batch, batch_id: merge_visits(state_dir, batch, batch_id, inactive_days)).start().awaitTermination()
    if not store.table_exists(spark, f"{state_dir}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return store.read_current(spark, f"{state_dir}/alerts").select(*ALERT_COLUMNS)
