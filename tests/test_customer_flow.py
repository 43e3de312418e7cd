"""Retention, revenue shifts and referral influence on small tables that are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from shearline.operators.change_points import revenue_change_points
from shearline.operators.influence import referral_influence
from shearline.operators.retention import retention_survival

AS_OF = dt.date(2026, 1, 14)
SALES = "customer_id string, sold_at timestamp_ntz, service string, revenue decimal(10,2)"


def sales_table(spark, rows):
    made = [(c, day and dt.datetime.combine(day, dt.time(10, i % 50)), service, Decimal(revenue)) for i, (c, day, service, revenue) in enumerate(rows)]
    return spark.createDataFrame(made, SALES).repartition(3)


def test_survival_equals_a_worked_curve(spark):
    start = dt.date(2026, 1, 1)
    # Waits: a 2 days, b 2, c 5, d open since the 10th (4 days), e open since the 1st (13 days).
    visits = {"a": [0, 2, 9], "b": [1, 3], "c": [0, 5], "d": [9], "e": [0, 0, 20], "": [0, 1], None: [0, 1]}
    rows = [(c, start + dt.timedelta(d), "corte", 1) for c, days in visits.items() for d in days] + [("a", None, "corte", 1)]
    found = [tuple(r) for r in retention_survival(sales_table(spark, rows), AS_OF).orderBy("days").collect()]
    assert found == [(2, 5, 2, pytest.approx(0.6)), (5, 2, 1, pytest.approx(0.3))]


def brute_force_shifts(series: list[int], first: dt.date) -> set[tuple]:
    shifts = []
    for d in range(28, len(series) - 27):
        before, after = sum(series[d - 28 : d]), sum(series[d : d + 28])
        changes = [series[i] - series[i - 28] for i in range(d, d + 28)]
        most = max(sum(c > 0 for c in changes), sum(c < 0 for c in changes))
        if before != after and 5 * abs(after - before) >= before and most >= 22:
            shifts.append((abs(after - before), -d, before, after))
    return {
        (first + dt.timedelta(-d), before, after)
        for size, d, before, after in shifts
        if not any(abs(d - e) < 28 and (other, e) > (size, d) for other, e, *_ in shifts)
    }


def test_shifts_match_brute_force_and_find_planted_days(spark):
    rng = random.Random(3)
    first = AS_OF - dt.timedelta(399)
    weekly = [10, 20, 30, 40, 50, 90, 0]
    planted = {"corte": [(120, 2.0), (260, 0.5)], "barba": [], "hidratação": [(200, 3.0)]}
    series = {}
    for service, shifts in planted.items():
        noise = 0 if service == "barba" else 5
        level = [np.prod([f for day, f in shifts if i >= day]) for i in range(400)]
        series[service] = [int(level[i] * weekly[i % 7] + rng.randint(0, noise)) for i in range(400)]
    rows = [("x", first + dt.timedelta(i), s, v) for s, values in series.items() for i, v in enumerate(values) if v]
    rows += [("x", None, "corte", 500), ("x", AS_OF + dt.timedelta(3), "corte", 500)]
    series[None] = [sum(values) for values in zip(*series.values())]
    found = revenue_change_points(sales_table(spark, rows), AS_OF).collect()
    expected = {(service, *row) for service, values in series.items() for row in brute_force_shifts(values, first)}
    assert {tuple(r) for r in found} == expected
    for service, shifts in planted.items():
        days = sorted((r["change_date"] - first).days for r in found if r["service"] == service)
        assert len(days) == len(shifts) and all(abs(a - b) <= 3 for a, (b, _) in zip(days, shifts))


def test_influence_solves_the_equations(spark):
    rng = random.Random(8)
    people = [f"{i:02}" for i in range(30)]
    # Random referrals, with circles, a self-referral, a repeated row and unusable phones.
    edges = {(rng.choice(people), rng.choice(people)) for _ in range(45)} | {("00", "01"), ("01", "00"), ("02", "02")}
    signups = [*edges, ("00", "01"), (None, "03"), ("", "03"), ("04", None)]
    customers = spark.createDataFrame(signups, "customer_id string, referrer_id string")
    own = {p: rng.randrange(500) for p in people[:25]}
    sales = sales_table(spark, [(p, AS_OF, "corte", v) for p, v in own.items()])
    n = len(people)
    shares = np.zeros((n, n))
    for child, parent in edges:
        if child != parent:
            shares[int(parent), int(child)] = 1
    referred = shares.sum(axis=1)
    shares /= np.maximum(shares.sum(axis=0), 1)
    solved = np.linalg.solve(np.eye(n) - 0.5 * shares, shares @ np.array([own.get(p, 0) for p in people]))
    expected = {p: (referred[i], pytest.approx(solved[i], rel=1e-12)) for i, p in enumerate(people) if referred[i]}
    assert {r[0]: (r[1], r[2]) for r in referral_influence(customers, sales).collect()} == expected
