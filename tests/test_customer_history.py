"""Versions of sign-up data and lapse alerts, against replaying their input.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from shearline.plans import store
from shearline.plans.customer_history import FIELDS, merge_customer_history, signup_snapshots
from shearline.plans.customers import upsert_customers
from shearline.session import new_run_dir
from shearline.sources import tables
from shearline.streaming import lapse_alerts

LINES = "line_id long, export_id long, tab string, exported_at timestamp, line_no int, line string"


def exports(seed: int, number: int) -> list[tuple]:
    """Made-up exports of the sign-up sheet, with changing columns, repeats and a web page."""
    rng = random.Random(seed)
    rows = []
    for export in range(number):
        columns = rng.sample(["nome", "telefone", "bairro", "indicacao"], 4)
        columns = columns if export % 3 else [c for c in columns if c != "bairro"]
        body = [",".join(columns)]
        for _ in range(rng.randrange(8)):
            cells = {"nome": rng.choice(["ana", "Ana ", "bia", "NA"]), "telefone": rng.choice(["1", "(2)", "3", "-"])}
            cells |= {"bairro": rng.choice(["centro", "sul"]), "indicacao": "Sim"}
            body.append(",".join(cells[c] for c in columns))
        if export == 4:
            body = ["<!DOCTYPE html>", "1,2"]
        at = dt.datetime(2026, 1, 1 + export // 2)
        rows += [(len(rows) + i, export, "clientes", at, i + 1, line) for i, line in enumerate(body)]
    return rows


def replayed(snapshots: list) -> set[tuple]:
    versions: dict = {}
    for row in sorted(snapshots, key=lambda r: (r["exported_at"], r["export_id"])):
        own, fields = versions.setdefault(row["customer_id"], []), tuple(row[c] for c in FIELDS)
        if not own or own[-1][0] != fields:
            own.append((fields, row["exported_at"]))
    return {
        (c, n + 1, *fields, since, own[n + 1][1] if n + 1 < len(own) else None)
        for c, own in versions.items()
        for n, (fields, since) in enumerate(own)
    }


def test_versions_equal_a_replay_in_any_steps(spark):
    lines = spark.createDataFrame(exports(3, 12), LINES)
    snapshots = signup_snapshots(lines)
    expected = replayed(snapshots.collect())
    assert len(expected) > 8
    at_once, stepwise = new_run_dir(spark, "history"), new_run_dir(spark, "history")
    assert {tuple(r) for r in merge_customer_history(spark, at_once, lines).collect()} == expected
    version = store.current_version(spark, at_once)
    assert {tuple(r) for r in merge_customer_history(spark, at_once, lines).collect()} == expected
    assert store.current_version(spark, at_once) == version
    # The third step brings an export that is older than those already merged.
    for arrived in [F.col("export_id") < 5, (F.col("export_id") < 8) & (F.col("export_id") != 6), F.col("export_id") < 9, F.lit(True)]:
        stepped = merge_customer_history(spark, stepwise, lines.filter(arrived))
    assert {tuple(r) for r in stepped.collect()} == expected

    dimension = new_run_dir(spark, "dimension")
    for export in sorted({(r["exported_at"], r["export_id"]) for r in snapshots.collect()}):
        current = upsert_customers(spark, dimension, snapshots.filter(F.col("export_id") == export[1]))
    last = {(r[0], *r[2:7]) for r in stepped.filter("valid_to IS NULL").collect()}
    assert last == {tuple(r) for r in current.select("customer_id", *FIELDS).collect()}


def test_no_exports_give_no_versions(spark):
    empty = spark.createDataFrame([], LINES)
    assert merge_customer_history(spark, new_run_dir(spark, "history"), empty).count() == 0


def test_alerts_are_withdrawn_and_not_repeated(spark):
    state = new_run_dir(spark, "alerts")

    def arrive(batch_id: int, rows: list[tuple]) -> set[tuple]:
        days = [(c, dt.date(2026, 1, 1) + dt.timedelta(d)) for c, d in rows]
        lapse_alerts.merge_visits(state, spark.createDataFrame(days, lapse_alerts.VISIT_DAYS), batch_id)
        return {(r["customer_id"], (r["last_visit"] - dt.date(2026, 1, 1)).days) for r in store.read_current(spark, f"{state}/alerts").collect()}

    assert arrive(0, [("a", 0), ("b", 1), ("a", 0), (None, 30)]) == set()
    # Any row moves the present on, whoever bought.
    assert arrive(1, [(None, 31)]) == {("a", 0)}
    assert arrive(2, [("b", 70), ("", 5)]) == {("a", 0), ("b", 1)}
    # A late row shows that a was away twice, later than it seemed.
    late = [("a", 20), ("a", 20)]
    assert arrive(3, late) == {("a", 20), ("b", 1)}
    assert arrive(3, late) == {("a", 20), ("b", 1)}
    log = [(r["batch"], r["change"], r["customer_id"]) for r in store.read_current(spark, f"{state}/alert_log").collect()]
    assert sorted(log) == [(1, "raised", "a"), (2, "raised", "b"), (3, "raised", "a"), (3, "withdrawn", "a")]


def test_alert_stream_restarts_without_repeats(spark, small_dir):
    state, path = new_run_dir(spark, "alerts"), tables.table_path(small_dir, "visits")
    first = {tuple(r) for r in lapse_alerts.stream_lapse_alerts(spark, path, state).collect()}
    logged = store.read_current(spark, f"{state}/alert_log").count()
    assert first == {tuple(r) for r in lapse_alerts.stream_lapse_alerts(spark, path, state).collect()}
    assert logged == len(first) == store.read_current(spark, f"{state}/alert_log").count()
