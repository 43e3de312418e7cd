"""Records that a sheet tab gained or lost between one export and the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.common import bounded_broadcast
from shearline.sources import csv_records


def export_changes(lines: DataFrame) -> DataFrame:
    """One row per record added or removed since the tab's export before, copies included.

    Each record's copies count for its own export and against the next one, so exports are
    compared by one grouped sum.  An altered record shows as one removed and one added.
    """
    readable = csv_records.export_headers(lines).filter(~F.col("is_html")).select("export_id")
    exports = lines.groupBy("tab", "export_id").agg(F.max("exported_at").alias("exported_at")).join(readable, "export_id")
    # One row per downloaded file.
    order = Window.partitionBy("tab").orderBy("exported_at", "export_id")
    sequence = exports.select(
        "export_id",
        F.lag("export_id").over(order).alias("before"),
        F.lead("export_id").over(order).alias("after"),
    )
    copies = csv_records.parse_exports(lines).groupBy("tab", "export_id", "fields").agg(F.count(F.lit(1)).alias("n"))
    placed = copies.join(bounded_broadcast(sequence), "export_id")
    here = F.struct(F.col("export_id").alias("export_id"), F.col("before").alias("previous_export_id"), F.col("n").alias("n"))
    there = F.struct(F.col("after").alias("export_id"), F.col("export_id").alias("previous_export_id"), (-F.col("n")).alias("n"))
    compared = placed.select("tab", "fields", F.explode(F.array(here, there)).alias("c")).select("tab", "fields", "c.*")
    changed = (
        compared.filter("export_id IS NOT NULL AND previous_export_id IS NOT NULL")
        .groupBy("tab", "export_id", "previous_export_id", "fields")
        .agg(F.sum("n").alias("n"))
        .filter("n <> 0")
    )
    change = F.when(F.col("n") > 0, "added").otherwise("removed")
    each = F.explode(F.array_repeat(change, F.abs("n").cast("int"))).alias("change")
    return changed.select("tab", "export_id", "previous_export_id", each, "fields")
