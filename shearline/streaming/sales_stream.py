"""Streaming sales aggregates upserted into stored result tables.

Sale rows are read as a stream of Parquet files and priced against the cleaned price
list as a static (broadcast) table.  A stateful streaming aggregation in ``update`` mode
emits, per micro-batch, the current totals of every key that changed; ``foreachBatch``
upserts those rows into a versioned result table.  The checkpoint records which files
and state each batch covered, so a restart neither loses nor double-counts rows, and an
unreadable sale time fails the query like the batch job does.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shearline.functions import daypart, weekday_name
from shearline.operators.common import bounded_broadcast
from shearline.operators.staging import parse_sales, zero_money
from shearline.plans import store

VISIT_SCHEMA = StructType([StructField(c, StringType()) for c in ("data_hora", "servico", "telefone")])


def visit_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw sale rows as a stream over the Parquet data at ``path``.

    ``path`` is a folder of sale files, or one ``.parquet`` file, which is then watched
    in its folder by name.
    """
    reader = spark.readStream.schema(VISIT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, name = path.rstrip("/").rsplit("/", 1)
    if name.endswith(".parquet") and not store.exists(spark, path + "/_SUCCESS") and _is_file(spark, path):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def priced_stream(raw_visits: DataFrame, prices: DataFrame) -> DataFrame:
    """Streamed sales priced from the static price list, as the batch pricing does."""
    lookup = bounded_broadcast(prices.select("service", "price").filter(F.col("service").isNotNull()))
    return parse_sales(raw_visits).join(lookup, "service", "left").select(
        "customer_id", "sold_at", "service", F.coalesce(F.col("price"), zero_money()).alias("revenue")
    )


def daily_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("sold_at").isNotNull())
        .groupBy(F.to_date("sold_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def customer_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
            F.max("sold_at").alias("last_visit"),
        )
    )


def slot_totals(sales: DataFrame) -> DataFrame:
    return (
        sales.filter(F.col("sold_at").isNotNull())
        .groupBy(weekday_name(F.col("sold_at")).alias("weekday"), daypart(F.col("sold_at")).alias("daypart"))
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )


def upsert_batch(table_dir: str, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer replacing the stored rows of the batch's keys."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if store.table_exists(spark, table_dir):
            current = store.read_current(spark, table_dir)
            merged = current.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
        else:
            merged = batch
        store.replace(merged, table_dir)

    return write


def run_upsert_stream(
    aggregated: DataFrame, keys: list[str], table_dir: str, checkpoint: str, once: bool = True
) -> DataFrame:
    """Run a streaming aggregate into an upserted result table; return the table."""
    query = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batch(table_dir, keys))
    )
    query = query.trigger(availableNow=True) if once else query.trigger(processingTime="1 minute")
    handle = query.start()
    if once:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise handle.exception()
    spark = aggregated.sparkSession
    if not store.table_exists(spark, table_dir):
        empty = spark.createDataFrame([], aggregated.schema)
        store.replace(empty, table_dir)
    return store.read_current(spark, table_dir)


def stream_daily_revenue(spark, visits_path, prices, state_dir) -> DataFrame:
    """Per-day sales and revenue, kept current as sale rows arrive."""
    totals = daily_totals(priced_stream(visit_stream(spark, visits_path), prices))
    return run_upsert_stream(totals, ["day"], f"{state_dir}/daily_revenue", f"{state_dir}/_checkpoints/daily_revenue")


def stream_customer_totals(spark, visits_path, prices, state_dir) -> DataFrame:
    """Per-phone sales, spend and last visit, kept current as sale rows arrive."""
    totals = customer_totals(priced_stream(visit_stream(spark, visits_path), prices))
    return run_upsert_stream(
        totals, ["customer_id"], f"{state_dir}/customer_totals", f"{state_dir}/_checkpoints/customer_totals"
    )


def stream_slot_counts(spark, visits_path, prices, state_dir) -> DataFrame:
    """Weekday and daypart demand, kept current as sale rows arrive."""
    totals = slot_totals(priced_stream(visit_stream(spark, visits_path), prices))
    return run_upsert_stream(
        totals, ["weekday", "daypart"], f"{state_dir}/slot_counts", f"{state_dir}/_checkpoints/slot_counts"
    )
