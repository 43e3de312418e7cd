"""Connected components of a large graph, by joins and grouped minima only.

Each round applies the large-star and small-star steps: every vertex's larger neighbours,
then its smaller ones, are re-linked to the smallest vertex that it sees.  The edges
shrink to stars around the smallest vertex of each component in a number of rounds that
grows with the logarithm of the component size.  No neighbourhood is gathered into one
task: a vertex with very many neighbours only takes part in a grouped minimum and in a
join whose large partitions Spark may split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.operators.common import materialise


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Re-link the neighbours ``b`` of each ``a`` to the smallest vertex that ``a`` sees."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    linked = links.join(lowest, "a")
    if larger:
        linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = lowest.select("a", F.col("low").alias("b"))
        linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)
    return linked.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(vertex, component)`` for every vertex that occurs in an edge.

    ``edges`` has two columns of one sortable type.  The component is its smallest vertex.
    Self-loops and edges with a NULL end are ignored, repeated edges count once, and a
    table without edges gives an empty result.
    """
    a, b = (F.col(c) for c in edges.columns)
    current = edges.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current = materialise(current, "components")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        seen = state
        large = _star(_both_ways(current), larger=True)
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        current = materialise(_star(down, larger=False), "components")
