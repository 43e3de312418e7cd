"""Days from which revenue settled at a new level."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.common import attach_scalars

STRETCH = 28
LEAST_CHANGE = 0.2
LEAST_DAYS = 22


def daily_series(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """``(service, day, revenue)`` for every calendar day, per service and, as service NULL, in total.

    All series run from the first day with a sale through ``as_of``, with zeros where nothing
    was sold.
    """
    timed = sales.filter(F.col("sold_at").isNotNull()).groupBy("service", F.to_date("sold_at").alias("day")).agg(F.sum("revenue").alias("revenue"))
    first_day = timed.agg(F.min("day").alias("first_day"))
    by_service = timed.filter("service IS NOT NULL").select(F.lit(False).alias("in_total"), "service", "day", "revenue")
    in_total = timed.select(F.lit(True).alias("in_total"), F.lit(None).cast("string").alias("service"), "day", "revenue")
    sold = by_service.union(in_total)
    # A service that was only sold at unknown times has a series of zeros, which never shifts.
    calendar = attach_scalars(sold.select("in_total", "service").distinct(), first_day).filter(F.col("first_day") <= F.lit(as_of))
    zeros = calendar.select("in_total", "service", F.explode(F.sequence("first_day", F.lit(as_of))).alias("day"), F.lit(0).alias("revenue"))
    within = sold.filter(F.col("day") <= F.lit(as_of)).union(zeros)
    return within.groupBy("service", "day").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def revenue_change_points(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Shifts of daily revenue by at least a fifth that most days of four weeks bear out.

    Days are compared with the same weekday four weeks earlier, so a weekly pattern causes no
    shift.  Of shifts less than four weeks apart the strongest counts, or the earlier of equals.
    Each series has one row per calendar day, which bounds the windows.
    """
    series = Window.partitionBy("service").orderBy("day")
    before, after = series.rowsBetween(-STRETCH, -1), series.rowsBetween(0, STRETCH - 1)
    change = F.col("revenue") - F.lag("revenue", STRETCH).over(series)
    days = daily_series(sales, as_of).withColumn("sign", F.signum(change))
    sums = days.select(
        "service",
        "day",
        F.sum("revenue").over(before).alias("revenue_before"),
        F.sum("revenue").over(after).alias("revenue_after"),
        (F.count("*").over(before) + F.count("*").over(after) == 2 * STRETCH).alias("complete"),
        F.sum((F.col("sign") > 0).cast("int")).over(after).alias("higher"),
        F.sum((F.col("sign") < 0).cast("int")).over(after).alias("lower"),
    ).withColumn("size", F.abs(F.col("revenue_after") - F.col("revenue_before")))
    borne_out = F.greatest("higher", "lower") >= LEAST_DAYS
    is_shift = F.col("complete") & (F.col("size") > 0) & (F.col("size") >= F.col("revenue_before") * F.lit(LEAST_CHANGE).cast("decimal(2,1)")) & borne_out
    # The greatest size first, then the earliest day, among shifts up to 27 days away.
    number = F.datediff("day", F.lit(dt.date(1970, 1, 1)))
    near = Window.partitionBy("service").orderBy("number").rangeBetween(1 - STRETCH, STRETCH - 1)
    strongest = F.max(F.struct("size", -F.col("number"))).over(near)
    return (
        sums.filter(is_shift)
        .withColumn("number", number)
        .withColumn("strongest", strongest)
        .filter(F.col("strongest") == F.struct("size", -F.col("number")))
        .select(
            "service",
            F.col("day").alias("change_date"),
            F.col("revenue_before").cast("decimal(38,2)").alias("revenue_before"),
            F.col("revenue_after").cast("decimal(38,2)").alias("revenue_after"),
        )
    )
