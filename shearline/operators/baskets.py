"""What customers buy together, and sales that were entered twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.operators.common import attach_scalars, bounded_broadcast

# The phone that all walk-in customers share.
WALK_IN_PHONE = "10900000000"


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Sales entered more than once, and the revenue that the extra rows add.

    ``sales`` has one row per sheet row.  Where only the date was typed (``timed`` is false)
    the rows may be separate sales.
    """
    same = sales.filter(F.col("sold_at").isNotNull()).groupBy("customer_id", "sold_at", "service")
    return (
        same.agg(F.count(F.lit(1)).alias("entries"), F.max("revenue").alias("revenue"))
        .filter("entries > 1")
        .select(
            "customer_id",
            "sold_at",
            "service",
            "entries",
            (F.col("revenue") * (F.col("entries") - 1)).cast("decimal(38,2)").alias("extra_revenue"),
            (F.col("sold_at") != F.to_date("sold_at").cast("timestamp_ntz")).alias("timed"),
        )
    )


def service_pairs(sales: DataFrame, walk_in_id: str = WALK_IN_PHONE) -> DataFrame:
    """Pairs of services that one customer bought on one day, with their lift.

    A basket holds each service once, so it is never longer than the list of services.
    """
    bought = sales.filter(
        F.col("sold_at").isNotNull()
        & F.col("service").isNotNull()
        & (F.col("customer_id") != "")
        & (F.col("customer_id") != walk_in_id)
    )
    baskets = bought.groupBy("customer_id", F.to_date("sold_at").alias("day")).agg(
        F.sort_array(F.collect_set("service")).alias("services")
    )
    held = baskets.select(F.explode("services").alias("service")).groupBy("service").agg(F.count(F.lit(1)).alias("held"))
    several = baskets.filter(F.size("services") > 1).select("services", F.posexplode("services").alias("place", "service_a"))
    later = F.filter("services", lambda service: service > F.col("service_a"))
    pairs = several.select("service_a", F.explode(later).alias("service_b")).groupBy("service_a", "service_b")
    counted = pairs.agg(F.count(F.lit(1)).alias("baskets"))
    for side in ("a", "b"):
        of_side = held.select(F.col("service").alias(f"service_{side}"), F.col("held").alias(f"held_{side}"))
        counted = counted.join(bounded_broadcast(of_side), f"service_{side}")
    counted = attach_scalars(counted, baskets.agg(F.count(F.lit(1)).alias("all_baskets")))
    share_a = F.col("baskets") / F.col("held_a")
    return counted.select(
        "service_a",
        "service_b",
        "baskets",
        share_a.alias("share_a"),
        (F.col("baskets") / F.col("held_b")).alias("share_b"),
        (share_a / (F.col("held_b") / F.col("all_baskets"))).alias("lift"),
    )
