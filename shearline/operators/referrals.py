"""Referral chains beyond one hop: descendants of each referrer and referral generations.

Both walk the referral graph breadth-first with joins.  Each round extends the frontier
by one hop, drops what was already reached and is checkpointed, so lineage stays short
and a lost executor only recomputes the current round.  The descendant walk keeps one row
per (referrer, descendant) pair — the relation the query counts — which grows with the
number of customers times the depth of their chains; the generation walk keeps one row
per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.session import checkpoint_dir


def referral_edges(customers: DataFrame) -> DataFrame:
    """Distinct edges (child referred by parent), both phones non-empty and different."""

    def valid(c: str) -> F.Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return (
        customers.filter(valid("customer_id") & valid("referrer_id") & (F.col("customer_id") != F.col("referrer_id")))
        .select(F.col("customer_id").alias("child"), F.col("referrer_id").alias("parent"))
        .distinct()
    )


def _materialise(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def reachable_descendants(edges: DataFrame) -> DataFrame:
    """(ancestor, descendant, depth) for every descendant, at its fewest hops.

    An ancestor never counts as its own descendant, even inside a cycle.
    """
    checkpoint_dir(edges.sparkSession)
    edges = _materialise(edges)
    reached = _materialise(
        edges.select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant"), F.lit(1).alias("depth"))
    )
    frontier = reached
    depth = 1
    while True:
        depth += 1
        step = (
            frontier.join(edges, frontier["descendant"] == edges["parent"])
            .select("ancestor", F.col("child").alias("descendant"))
            .filter(F.col("descendant") != F.col("ancestor"))
            .distinct()
        )
        fresh = _materialise(
            step.join(reached, ["ancestor", "descendant"], "left_anti").withColumn("depth", F.lit(depth))
        )
        if fresh.isEmpty():
            return reached
        reached = _materialise(reached.unionByName(fresh))
        frontier = fresh


def referral_descendants(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per referrer: distinct descendants, deepest fewest-hop distance and their revenue."""
    pairs = reachable_descendants(referral_edges(customers))
    revenue = (
        sales.filter(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("descendant"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    joined = pairs.join(revenue, "descendant", "left")
    return joined.groupBy(F.col("ancestor").alias("referrer_id")).agg(
        F.count(F.lit(1)).alias("descendants"),
        F.max("depth").cast("int").alias("max_depth"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("descendants_revenue"),
    )


def referral_generation(customers: DataFrame) -> DataFrame:
    """For each referred customer: hops to the nearest original customer and which one.

    Roots are phones that refer others but were never referred.  The walk goes down
    from all roots at once; a customer first reached in round k is k hops from its
    nearest root, and among the roots reached in that round the lowest phone wins.
    Customers reachable only through cycles keep NULL.
    """
    checkpoint_dir(customers.sparkSession)
    edges = _materialise(referral_edges(customers))
    referred = edges.select(F.col("child").alias("customer_id")).distinct()
    roots = (
        edges.select(F.col("parent").alias("customer_id"))
        .distinct()
        .join(referred, "customer_id", "left_anti")
    )
    frontier = _materialise(roots.select("customer_id", F.col("customer_id").alias("root_id")))
    assigned = _materialise(frontier.withColumn("generation", F.lit(0)))
    generation = 0
    while True:
        generation += 1
        step = (
            frontier.join(edges, frontier["customer_id"] == edges["parent"])
            .groupBy(F.col("child").alias("customer_id"))
            .agg(F.min("root_id").alias("root_id"))
        )
        fresh = _materialise(step.join(assigned, "customer_id", "left_anti"))
        if fresh.isEmpty():
            break
        assigned = _materialise(assigned.unionByName(fresh.withColumn("generation", F.lit(generation))))
        frontier = fresh
    found = assigned.filter(F.col("generation") > 0)
    return referred.join(found, "customer_id", "left").select(
        "customer_id", F.col("generation").cast("int").alias("generation"), "root_id"
    )


def referral_conversion(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per referrer phone: people referred, how many of them bought, and the share.

    Referred people are the distinct non-empty phones of sign-ups naming the referrer
    (never the referrer itself); a buyer has at least one sale under that phone.
    """
    referred = (
        customers.filter(
            (F.col("referrer_id") != "") & (F.col("customer_id") != "") & (F.col("customer_id") != F.col("referrer_id"))
        )
        .select("referrer_id", "customer_id")
        .distinct()
    )
    buyers = sales.filter(F.col("customer_id").isNotNull()).select("customer_id").distinct().withColumn("_bought", F.lit(1))
    joined = referred.join(buyers, "customer_id", "left")
    return joined.groupBy("referrer_id").agg(
        F.count(F.lit(1)).alias("referred"),
        F.count("_bought").alias("buyers"),
        (F.count("_bought") / F.count(F.lit(1))).alias("conversion"),
    )
