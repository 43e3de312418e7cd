"""Which services customers buy one after another on successive visits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.baskets import WALK_IN_PHONE
from shearline.operators.common import bounded_broadcast, materialise
from shearline.operators.numbering import range_count
from shearline.operators.visits import identified_timed

# Visits by which all sequences grow before the rare ones are left out again.
VISITS_PER_ROUND = 3
# Stored baskets whose sequences one task holds.
BASKET_BYTES = 8 * 1024 * 1024


def numbered_baskets(sales: DataFrame, walk_in_id: str = WALK_IN_PHONE) -> DataFrame:
    """``(customer_id, visit, service)``: distinct services of each visit day, visits counting from 1."""
    bought = identified_timed(sales).filter(F.col("service").isNotNull() & (F.col("customer_id") != walk_in_id))
    days = bought.select("customer_id", F.to_date("sold_at").alias("day"), "service").distinct()
    visit = F.dense_rank().over(Window.partitionBy("customer_id").orderBy("day"))
    return days.select("customer_id", visit.alias("visit"), "service")


def longer_sequences(baskets: DataFrame, frequent: Sequence[DataFrame]) -> DataFrame:
    """Distinct ``(customer_id, services)`` up to ``VISITS_PER_ROUND`` visits longer than those known.

    ``frequent`` holds the longest frequent sequences of each round so far; only sequences
    that begin with them are followed.  Each customer's visits are brought together once, and
    everything after that happens where they are.
    """
    size = 1 + VISITS_PER_ROUND * len(frequent)
    partitions = range_count(baskets, BASKET_BYTES)
    visits = baskets.repartition(partitions, "customer_id").groupBy("customer_id", "visit").agg(F.collect_list("service").alias("basket"))
    from_here = Window.partitionBy("customer_id").orderBy("visit").rowsBetween(0, size + VISITS_PER_ROUND - 1)
    places = visits.select("customer_id", F.collect_list("basket").over(from_here).alias("ahead"))

    places = places.select("customer_id", "ahead", F.explode(F.get("ahead", F.lit(0))).alias("next"))
    places = places.select("customer_id", "ahead", F.array("next").alias("services"))
    for visit in range(1, size):
        places = places.select("customer_id", "ahead", "services", F.explode(F.get("ahead", F.lit(visit))).alias("next"))
        places = places.select("customer_id", "ahead", F.concat("services", F.array("next")).alias("services"))
        if visit % VISITS_PER_ROUND == 0:
            known = frequent[visit // VISITS_PER_ROUND - 1]
            places = places.join(bounded_broadcast(known), "services", "left_semi")
    grown = []
    for visit in range(size, size + VISITS_PER_ROUND):
        places = places.select("*", F.explode_outer(F.get("ahead", F.lit(visit))).alias(f"next_{visit}"))
        grown.append(f"next_{visit}")
    # A sequence ends where the customer's visits do.
    longer = [
        F.when(F.col(grown[n]).isNotNull(), F.concat("services", F.array(*grown[: n + 1]))) for n in range(VISITS_PER_ROUND)
    ]
    owned = places.select("customer_id", F.explode(F.array(*longer)).alias("services"))
    return owned.filter(F.col("services").isNotNull()).distinct()


def service_sequences(sales: DataFrame, min_customers: int = 5, min_share: float = 0.01, walk_in_id: str = WALK_IN_PHONE) -> DataFrame:
    """Every sequence of services, one from each of several successive visits, that enough customers have.

    A sequence can only be frequent if it is so without its last service.  Each round therefore
    extends the frequent sequences by the services of the next visits and counts customers,
    until none of the longest is left.
    """
    baskets = materialise(numbered_baskets(sales, walk_in_id), "baskets")
    everyone = baskets.select("customer_id").distinct().count()
    is_frequent = (F.col("customers") >= min_customers) & (F.col("customers") / everyone >= min_share)

    singles = baskets.groupBy(F.array("service").alias("services")).agg(F.count_distinct("customer_id").alias("customers"))
    found = [materialise(singles, "sequences")]
    longest: list[DataFrame] = []
    while True:
        counted = longer_sequences(baskets, longest).groupBy("services").agg(F.count("*").alias("customers")).filter(is_frequent)
        found.append(materialise(counted, "sequences"))
        size = found[-1].agg(F.max(F.size("services"))).first()[0] or 0
        if size < VISITS_PER_ROUND * (len(found) - 1) + 1:
            break
        longest.append(found[-1].filter(F.size("services") == size).select("services"))

    sequences = reduce(DataFrame.union, found)
    shorter = sequences.select(F.col("services").alias("start"), F.col("customers").alias("starters"))
    start = F.slice("services", F.lit(1), F.size("services") - 1)
    several = sequences.filter(F.size("services") > 1).withColumn("start", start).join(shorter, "start")
    return several.select(
        "services", "customers", (F.col("customers") / everyone).alias("share"), (F.col("customers") / F.col("starters")).alias("next_share")
    )
