"""The customer mart maintained by merging new sale rows instead of rebuilding it.

New sale files are taken as a stream; each micro-batch is reduced to per-phone totals
and merged into a stored per-phone table (counts and sums add, latest visit is the
maximum).  A merge rewrites that table, so one batch takes all files that are waiting:
the table is written once per run, however many files there are.  The mart is then rebuilt from those totals and the full sign-up sheet, which
is small next to the sales.  Each stored version records the last merged batch, so a
batch that is replayed after a stop is recognised and merged only once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shearline.operators.marts import customer_metrics_from_totals, sales_per_phone
from shearline.plans import store
from shearline.streaming.sales_stream import priced_stream, visit_stream


def _merged_batch(spark: SparkSession, totals_dir: str) -> int:
    if not store.table_exists(spark, totals_dir):
        return -1
    value = store.read_current(spark, totals_dir).agg(F.max("merged_batch")).first()[0]
    return -1 if value is None else int(value)


def merge_totals(spark: SparkSession, totals_dir: str, batch: DataFrame, batch_id: int) -> bool:
    """Add a batch's per-phone totals to the stored totals; False if already merged."""
    if batch_id <= _merged_batch(spark, totals_dir):
        return False
    fresh = sales_per_phone(batch)
    if store.table_exists(spark, totals_dir):
        stored = store.read_current(spark, totals_dir).drop("merged_batch")
        combined = stored.unionByName(fresh).groupBy("customer_id").agg(
            F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"), F.max("last_visit").alias("last_visit")
        )
    else:
        combined = fresh
    store.replace(combined.withColumn("merged_batch", F.lit(batch_id).cast("long")), totals_dir)
    return True


def incremental_customer_metrics(
    spark: SparkSession,
    visits_path: str,
    customers: DataFrame,
    prices: DataFrame,
    state_dir: str,
    as_of: dt.date,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge all sale files not merged yet, then return the stored customer mart.

    They are merged in one batch unless ``files_per_batch`` is set; the mart is the same.
    """
    totals_dir = f"{state_dir}/phone_totals"
    mart_dir = f"{state_dir}/customer_metrics"
    sales = priced_stream(visit_stream(spark, visits_path, files_per_batch), prices)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_totals(batch.sparkSession, totals_dir, batch, batch_id)

    query = (
        sales.writeStream.option("checkpointLocation", f"{state_dir}/_checkpoints/merge")
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if store.table_exists(spark, totals_dir):
        totals = store.read_current(spark, totals_dir)
    else:
        totals = spark.createDataFrame([], "customer_id string, sales long, revenue decimal(20,2), last_visit timestamp_ntz")
    store.replace(customer_metrics_from_totals(customers, totals, as_of), mart_dir)
    return store.read_current(spark, mart_dir)
