"""Frequent service sequences against brute force, on sales that are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest

from shearline.operators.sequences import longer_sequences, service_sequences


def test_sequences_match_brute_force(spark):
    rng = random.Random(2)
    baskets = defaultdict(lambda: defaultdict(set))
    for i in range(60):
        # Every tenth customer comes for the same service very often.
        for visit in range(12 if i % 10 == 0 else rng.randrange(1, 6)):
            for _ in range(rng.choice([1, 1, 2])):
                baskets[f"c{i}"][visit * 3].add("corte" if i % 10 == 0 else rng.choice(["corte", "barba", "tinta"]))
    start = dt.datetime(2026, 1, 1, 9)
    rows = [(c, start + dt.timedelta(days=d, hours=h), s) for c, days in baskets.items() for d, services in days.items() for s in services for h in (0, 2)]
    rows += [("10900000000", start + dt.timedelta(days=d), "corte") for d in range(9)] + [("", start, "corte"), ("c1", None, "corte"), ("c1", start, None)]

    owners = defaultdict(set)
    for customer, days in baskets.items():
        visits = [days[d] for d in sorted(days)]
        for first, last in itertools.combinations(range(len(visits) + 1), 2):
            for sequence in itertools.product(*visits[first:last]):
                owners[sequence].add(customer)
    n = {sequence: len(customers) for sequence, customers in owners.items()}
    expected = {s: (c, pytest.approx(c / 60), pytest.approx(c / n[s[:-1]])) for s, c in n.items() if len(s) > 1 and c >= 5}
    assert max(map(len, expected)) == 12

    sales = spark.createDataFrame(rows, "customer_id string, sold_at timestamp_ntz, service string").repartition(3)
    found = service_sequences(sales).collect()
    assert {tuple(r["services"]): tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_visits_are_brought_together_once_a_round(spark):
    baskets = spark.createDataFrame([("1", 1, "corte"), ("1", 2, "barba"), ("1", 2, "corte")], "customer_id string, visit int, service string")
    owned = longer_sequences(baskets, [])
    assert sorted(r["services"] for r in owned.collect()) == [["corte", "barba"], ["corte", "corte"]]
    assert owned._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1
