"""Referral walks against a brute-force search on a small made-up graph with a cycle."""

from __future__ import annotations

from collections import deque
from decimal import Decimal

from shearline.operators import referrals

# Made-up phones: a chain 1 <- 2 <- 3 <- 4, a second root 9 with child 4, a cycle
# 5 <- 6 <- 5, a self-referral, a repeated edge and empty or missing referrers.
EDGES = [("2", "1"), ("3", "2"), ("4", "3"), ("4", "9"), ("6", "5"), ("5", "6"), ("7", "7"), ("3", "2"), ("8", ""), ("10", None)]


def _customers(spark):
    rows = [(child, f"N{child}", None, None, None, parent) for child, parent in EDGES]
    return spark.createDataFrame(
        rows, "customer_id string, name string, birth_date date, neighborhood string, referred_flag string, referrer_id string"
    )


def _graph():
    children = {}
    for child, parent in set(EDGES):
        if parent and child != parent:
            children.setdefault(parent, set()).add(child)
    return children


def _brute_descendants():
    children = _graph()
    result = {}
    for root in children:
        seen, queue = {}, deque([(root, 0)])
        while queue:
            node, depth = queue.popleft()
            for child in children.get(node, ()):
                if child != root and child not in seen:
                    seen[child] = depth + 1
                    queue.append((child, depth + 1))
        if seen:
            result[root] = (len(seen), max(seen.values()))
    return result


def test_descendants_match_brute_force(spark):
    sales = spark.createDataFrame([("4", 10), ("6", 5)], "customer_id string, revenue int").selectExpr(
        "customer_id", "cast(revenue as decimal(10,2)) as revenue"
    )
    rows = {r["referrer_id"]: r for r in referrals.referral_descendants(_customers(spark), sales).collect()}
    assert {k: (r["descendants"], r["max_depth"]) for k, r in rows.items()} == _brute_descendants()
    assert rows["1"]["descendants_revenue"] == Decimal("10.00")
    assert rows["5"]["descendants_revenue"] == Decimal("5.00")


def test_generations(spark):
    rows = {r["customer_id"]: (r["generation"], r["root_id"]) for r in referrals.referral_generation(_customers(spark)).collect()}
    assert rows == {"2": (1, "1"), "3": (2, "1"), "4": (1, "9"), "5": (None, None), "6": (None, None)}
