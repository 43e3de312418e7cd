"""Recency-frequency-value scores against a brute-force scoring on the small tables."""

from __future__ import annotations

import datetime as dt
import math

from shearline.operators import segments, staging
from shearline.sources import tables

AS_OF = dt.date(2026, 1, 14)


def _cuts(values):
    ordered = sorted(values)
    return [ordered[max(0, math.ceil(q * len(ordered)) - 1)] for q in (0.2, 0.4, 0.6, 0.8)]


def test_scores_match_exact_quintiles(spark, small_dir):
    prices = staging.clean_prices(tables.price_list(spark, small_dir))
    sales = staging.price_sales(tables.visits(spark, small_dir), prices, numbered=False)
    rows = segments.customer_rfm_segments(sales, AS_OF).collect()
    r_cuts = _cuts([r["recency_days"] for r in rows])
    f_cuts = _cuts([r["frequency"] for r in rows])
    m_cuts = _cuts([float(r["monetary"]) for r in rows])
    for r in rows:
        assert r["recency_score"] == 5 - sum(1 for c in r_cuts if c < r["recency_days"])
        assert r["frequency_score"] == 1 + sum(1 for c in f_cuts if c < r["frequency"])
        assert r["value_score"] == 1 + sum(1 for c in m_cuts if c < float(r["monetary"]))
        assert r["segment"] in {label for label, _ in segments.RFM_SEGMENTS}
    assert len({r["customer_id"] for r in rows}) == len(rows)
