"""Which service each customer is most likely to buy next, of those they have not bought.

Customers who bought the same services get the same suggestions, so these are worked out once
for every set of services, not for every customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.operators.baskets import WALK_IN_PHONE
from shearline.operators.common import materialise

SUGGESTED = 3
# Services that are most often bought beside a service, kept for each.
COMPANIONS = 20


def first_purchases(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """``(customer_id, service, day)``: when each known customer first bought a service, up to ``as_of``."""
    known = (F.col("customer_id") != "") & (F.col("customer_id") != WALK_IN_PHONE) & F.col("service").isNotNull()
    bought = sales.filter(known).groupBy("customer_id", "service").agg(F.to_date(F.min("sold_at")).alias("day"))
    return bought.filter(F.col("day") <= as_of)


def _owned_sets(bought: DataFrame) -> DataFrame:
    return bought.groupBy("customer_id").agg(F.sort_array(F.collect_set("service")).alias("owned"))


def _by_buyers(bought: DataFrame) -> DataFrame:
    """Services numbered from the one with the most buyers on; one row per service."""
    buyers = bought.groupBy("service").agg(F.count("*").alias("buyers"))
    return buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "service")))


def _best(candidates: DataFrame, *order) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("owned").orderBy(*order, "service"))
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= SUGGESTED).select("owned", "rank", "service")


def popular_services(owned: DataFrame, ranked: DataFrame) -> DataFrame:
    """For each set in ``owned``, the services with the most buyers that it lacks.

    Of the first n + 3 services a set of n lacks at least three, so no more are looked at.
    """
    places = F.explode(F.sequence(F.lit(1), F.size("owned") + SUGGESTED)).alias("place")
    lacking = owned.select("owned", places).join(ranked, "place").filter(~F.array_contains("owned", F.col("service")))
    return _best(lacking, "place")


def likely_services(owned: DataFrame, sets: DataFrame, ranked: DataFrame) -> DataFrame:
    """For each set in ``owned``, the services that buyers of its services most often have too.

    ``sets`` has the number of ``customers`` of every set.  A service scores the share of buyers
    who have it, averaged over the services in the set.  The most bought services stand by
    where too few companions are known.
    """
    held = sets.select("customers", "owned", F.explode("owned").alias("service"))
    beside = held.select("customers", "service", F.explode("owned").alias("other")).filter("service <> other")
    pairs = beside.groupBy("service", "other").agg(F.sum("customers").alias("both"))
    closest = Window.partitionBy("service").orderBy(F.desc("both"), "other")
    pairs = pairs.withColumn("_n", F.row_number().over(closest)).filter(F.col("_n") <= COMPANIONS)
    shares = pairs.join(ranked, "service").select("service", "other", (F.col("both") / F.col("buyers")).alias("share"))
    met = owned.select("owned", F.explode("owned").alias("service")).join(shares, "service")
    scored = met.filter(~F.array_contains("owned", F.col("other"))).select("owned", F.col("other").alias("service"), "share")
    spare = popular_services(owned, ranked).select("owned", "service", F.lit(0.0).alias("share"))
    scores = scored.unionByName(spare).groupBy("owned", "service").agg(F.sum("share").alias("score"))
    return _best(scores.join(ranked.select("service", "buyers"), "service"), F.desc("score"), F.desc("buyers"))


def service_recommendations(bought: DataFrame) -> DataFrame:
    """``(customer_id, rank, service)``: up to three services for each customer in ``bought``.

    ``bought`` is what ``first_purchases`` returns.  There are fewer only where fewer remain.
    """
    customers = materialise(_owned_sets(bought), "services_by_customer")
    sets = customers.groupBy("owned").agg(F.count("*").alias("customers"))
    suggested = likely_services(sets.select("owned"), sets, _by_buyers(bought))
    return customers.join(suggested, "owned").select("customer_id", "rank", "service")


def hit_shares(bought: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """One row: how often a customer's next new service was among the three suggested before.

    Suggestions are made from what was bought more than ``days`` days before ``as_of``.  Those
    customers count who have since bought a service that was new to them but not to the shop.
    ``suggested`` is the share for ``likely_services``, ``popular`` that for ``popular_services``.
    """
    start = as_of - dt.timedelta(days=days)
    earlier, later = bought.filter(F.col("day") < start), bought.filter(F.col("day") >= start)
    customers = materialise(_owned_sets(earlier), "services_by_customer")
    sets, ranked = customers.groupBy("owned").agg(F.count("*").alias("customers")), _by_buyers(earlier)
    new = later.join(ranked.select("service"), "service", "left_semi").join(customers, "customer_id")
    hits = new.select("customer_id", "owned", "service")
    owned = sets.select("owned")
    for name, found in (("suggested", likely_services(owned, sets, ranked)), ("popular", popular_services(owned, ranked))):
        hits = hits.join(found.select("owned", "service", F.lit(1).alias(name)), ["owned", "service"], "left")
    per_customer = hits.groupBy("customer_id").agg(*[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("suggested", "popular")])
    return per_customer.agg(F.avg("suggested").alias("suggested"), F.avg("popular").alias("popular"), F.count("*").alias("customers"))
