"""A stored customer dimension: one current row per phone, merged from sheet snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shearline.operators.staging import dedupe_customers
from shearline.plans import store

DIMENSION_COLUMNS = (
    "customer_id",
    "name",
    "birth_date",
    "neighborhood",
    "referred_flag",
    "referrer_id",
    "signup_rows",
)


def customer_snapshot(customers: DataFrame) -> DataFrame:
    """The chosen row per non-empty phone of one cleaned sign-up snapshot."""
    keyed = customers.filter(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    return dedupe_customers(keyed).select(*DIMENSION_COLUMNS)


def upsert_customers(spark: SparkSession, table_dir: str, customers: DataFrame) -> DataFrame:
    """Merge a sign-up snapshot into the stored dimension and return its current rows.

    New phones are inserted, stored phones take their snapshot row, and phones missing
    from the snapshot are kept.  When the merge would change nothing, no new version is
    written, so merging the same snapshot again is a no-op.
    """
    snapshot = customer_snapshot(customers)
    if not store.table_exists(spark, table_dir):
        store.replace(snapshot, table_dir)
        return store.read_current(spark, table_dir)
    stored = store.read_current(spark, table_dir).select(*DIMENSION_COLUMNS)
    untouched = stored.join(snapshot.select("customer_id"), "customer_id", "left_anti")
    merged = untouched.unionByName(snapshot)
    changed = merged.exceptAll(stored).limit(1).count() > 0 or stored.exceptAll(merged).limit(1).count() > 0
    if changed:
        store.replace(merged, table_dir)
    return store.read_current(spark, table_dir)
