"""How much revenue each referrer's referrals set off, over any number of hops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.operators.common import materialise
from shearline.operators.referrals import referral_edges

# Each round doubles the hops covered; after 64 hops a half-weight chain is beyond a double's precision.
ROUNDS = 6


def referral_influence(customers: DataFrame, sales: DataFrame, damping: float = 0.5) -> DataFrame:
    """Per referrer: people referred, and their revenue plus ``damping`` times their own influence.

    A person with several referrers is shared equally among them.  With W the matrix of shares,
    the influence of all is the sum of (damping W)^k W own over all k.  Squaring the matrix in
    every round doubles the hops that the sum covers, so a few joins are enough, also where
    referrals run in circles.  Chains that end leave nothing to square and stop the rounds.
    """
    edges = referral_edges(customers)
    referrers = edges.groupBy("child").agg(F.count("*").alias("referrers"))
    shares = materialise(edges.join(referrers, "child").select("parent", "child", (1 / F.col("referrers")).alias("share")), "referral_shares")
    own = sales.groupBy(F.col("customer_id").alias("child")).agg(F.sum("revenue").cast("double").alias("own"))
    direct = shares.join(own, "child", "left").groupBy("parent")
    influence = direct.agg(F.count("*").alias("referred"), F.coalesce(F.sum(F.col("share") * F.col("own")), F.lit(0.0)).alias("influence"))
    influence = materialise(influence, "influence")
    hops = shares.withColumn("share", damping * F.col("share"))
    for _ in range(ROUNDS + 1):
        passed_on = hops.join(influence.select(F.col("parent").alias("child"), F.col("influence").alias("further")), "child")
        passed_on = passed_on.groupBy("parent").agg(F.sum(F.col("share") * F.col("further")).alias("further"))
        added = influence.join(passed_on, "parent", "left")
        influence = materialise(added.select("parent", "referred", (F.col("influence") + F.coalesce("further", F.lit(0.0))).alias("influence")), "influence")
        onward = hops.select(F.col("parent").alias("child"), F.col("child").alias("last"), F.col("share").alias("onward"))
        squared = hops.join(onward, "child").groupBy("parent", "last").agg(F.sum(F.col("share") * F.col("onward")).alias("share"))
        hops = materialise(squared.withColumnRenamed("last", "child"), "referral_hops")
        if hops.isEmpty():
            break
    return influence.select(F.col("parent").alias("referrer_id"), "referred", "influence")
