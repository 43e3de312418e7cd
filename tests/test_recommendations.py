"""Suggested services: what they promise on a small table, and how often they come true."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from shearline import jobs
from shearline.operators.recommendations import first_purchases, hit_shares, service_recommendations

AS_OF = dt.date(2026, 1, 14)
SCHEMA = "customer_id string, service string, sold_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_suggestions_come_true_as_often_as_the_most_bought_services(spark, data_root, scale):
    sales = jobs.sales(spark, str(data_root / scale), numbered=False)
    shares = hit_shares(first_purchases(sales, AS_OF), AS_OF).first()
    assert shares["customers"] > 50 and shares["suggested"] >= 0.9 * shares["popular"] > 0


def test_companions_come_first_and_nothing_is_suggested_twice(spark):
    # Made-up customers: those who dye their hair also have it washed; most others have a shave.
    bought = {f"a{i}": ["cut", "shave"] for i in range(20)} | {f"b{i}": ["dye", "wash"] for i in range(5)}
    bought |= {"new": ["dye"], "all": ["cut", "shave", "dye", "wash", "brow"], "most": ["cut", "shave", "dye"]}
    day = dt.datetime(2026, 1, 14, 18)
    rows = [(c, s, day) for c, services in bought.items() for s in services for _ in range(2)]
    odd = [("", "cut", day), (None, "cut", day), ("10900000000", "perm", day), ("new", None, day), ("new", "wash", None)]
    odd += [("late", "cut", day + dt.timedelta(days=1))]
    found = service_recommendations(first_purchases(spark.createDataFrame(rows + odd, SCHEMA), AS_OF)).collect()

    suggested = defaultdict(list)
    for row in sorted(found):
        suggested[row["customer_id"]].append(row["service"])
        assert row["rank"] == len(suggested[row["customer_id"]])
    assert set(suggested) == set(bought) - {"all"}
    assert suggested["new"][0] == "wash" and set(suggested["most"]) == {"wash", "brow"}
    for customer, services in suggested.items():
        left = {"cut", "shave", "dye", "wash", "brow"} - set(bought[customer])
        assert set(services) <= left and len(set(services)) == len(services) == min(3, len(left))


def test_no_purchases(spark):
    bought = first_purchases(spark.createDataFrame([], SCHEMA), AS_OF)
    assert service_recommendations(bought).isEmpty() and hit_shares(bought, AS_OF).first()["customers"] == 0
