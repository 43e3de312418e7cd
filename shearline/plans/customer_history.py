"""Every past version of each customer's sign-up data, from successive exports of the sheet.

Versions are kept in one stored table.  Each row also says through which export the table was
merged, and how many exports that were, so the rows and their progress are replaced together
and a run that was stopped can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shearline.operators.common import materialise
from shearline.operators.staging import clean_customers, dedupe_customers
from shearline.plans import store
from shearline.sources import csv_records
from shearline.sources.tables import SIGNUP_COLUMNS

FIELDS = ("name", "birth_date", "neighborhood", "referred_flag", "referrer_id")
VERSION_COLUMNS = ("customer_id", "version", *FIELDS, "valid_from", "valid_to")


def signup_snapshots(lines: DataFrame, tab: str = "clientes") -> DataFrame:
    """One cleaned row per customer and export: ``(exported_at, export_id, customer_id, ...)``.

    Cells are found by the names in each export's own header; a missing column is NULL.
    """
    lines = lines.filter(F.col("tab") == tab)
    times = lines.groupBy("export_id").agg(F.max("exported_at").cast("timestamp_ntz").alias("exported_at"))
    headers = csv_records.parse_headers(lines).select("export_id", "header").join(times, "export_id")
    records = csv_records.parse_exports(lines).join(headers, "export_id")

    def cell(name: str) -> F.Column:
        # Places count from 1, and an unknown name has place 0, before the first field.
        return F.get("fields", F.array_position("header", name).cast("int") - 1).alias(name)

    export = ["exported_at", "export_id"]
    cleaned = clean_customers(records.select(*export, *map(cell, SIGNUP_COLUMNS)), keep=export)
    return dedupe_customers(cleaned.filter("customer_id <> ''"), within=export).select(*export, "customer_id", *FIELDS)


def extended_versions(stored: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Continue the versions in ``stored`` by later snapshots.

    Only the open version of each customer is compared with the new rows.  A customer has at
    most one row per export, which bounds the windows.
    """
    rows = snapshots.select("*", F.lit(None).cast("int").alias("version"))
    closed = None
    if stored is not None:
        closed = stored.filter("valid_to IS NOT NULL").select(*VERSION_COLUMNS)
        opened = stored.filter("valid_to IS NULL").withColumnRenamed("valid_from", "exported_at")
        rows = rows.unionByName(opened.select("exported_at", "customer_id", *FIELDS, "version"), allowMissingColumns=True)
    # The open version comes first: later ones have no number yet.
    order = Window.partitionBy("customer_id").orderBy(F.col("version").asc_nulls_last(), "exported_at", "export_id")
    fields = F.struct(*FIELDS)
    changed = F.lag(fields).over(order).isNull() | (F.lag(fields).over(order) != fields)
    versions = rows.withColumn("changed", changed).filter("changed")
    number = F.coalesce(F.first("version").over(order), F.lit(1)) + F.row_number().over(order) - 1
    versions = versions.select(
        "customer_id",
        number.cast("int").alias("version"),
        *FIELDS,
        F.col("exported_at").alias("valid_from"),
        F.lead("exported_at").over(order).alias("valid_to"),
    )
    return versions if closed is None else closed.unionByName(versions)


def merge_customer_history(spark: SparkSession, table_dir: str, lines: DataFrame) -> DataFrame:
    """Merge the sign-up exports that are not merged yet into the stored versions; return all.

    If an export turns up that is older than one already merged, the versions are built anew
    from all exports.  Without new exports nothing is written.
    """
    snapshots = materialise(signup_snapshots(lines), "signup_snapshots")
    exports = snapshots.select("exported_at", "export_id").distinct()
    through, number = F.struct("exported_at", "export_id"), F.count("*")
    newest = exports.agg(F.max(through).alias("through"), number.alias("exports")).first()
    stored = store.read_current(spark, table_dir) if store.table_exists(spark, table_dir) else None
    merged = stored.select("merged_through", "merged_exports").first() if stored is not None else None
    if merged:
        later = through > F.struct(F.lit(merged[0][0]).alias("exported_at"), F.lit(merged[0][1]).alias("export_id"))
        if exports.filter(~later).count() == merged["merged_exports"]:
            snapshots = snapshots.filter(later)
        else:
            stored = None
    if stored is None or newest["exports"] > merged["merged_exports"]:
        progress = F.lit(newest["through"] and newest["through"][0]).cast("timestamp_ntz"), F.lit(newest["through"] and newest["through"][1])
        marked = extended_versions(stored if merged else None, snapshots).select(
            "*",
            F.struct(progress[0].alias("exported_at"), progress[1].cast("long").alias("export_id")).alias("merged_through"),
            F.lit(newest["exports"]).alias("merged_exports"),
        )
        store.replace(marked, table_dir)
    return store.read_current(spark, table_dir).select(*VERSION_COLUMNS)
