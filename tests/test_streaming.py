"""Streaming aggregates equal the batch results and survive a restart without double counts."""

from __future__ import annotations

import datetime as dt

from shearline.operators import demand, marts, staging
from shearline.plans import store
from shearline.sources import tables
from shearline.streaming import incremental, sales_stream

AS_OF = dt.date(2026, 1, 14)


def _prices(spark, tables_dir):
    return staging.clean_prices(tables.price_list(spark, tables_dir))


def test_daily_stream_equals_batch_and_restart_adds_nothing(spark, small_dir, tmp_path):
    visits = tables.table_path(small_dir, "visits")
    state = str(tmp_path / "state")
    first = sales_stream.stream_daily_revenue(spark, visits, _prices(spark, small_dir), state)
    batch = demand.daily_revenue(staging.price_sales(tables.visits(spark, small_dir), _prices(spark, small_dir), numbered=False))
    expected = sorted(tuple(r) for r in batch.select("day", "sales", "revenue").collect())
    assert sorted(tuple(r) for r in first.collect()) == expected
    again = sales_stream.stream_daily_revenue(spark, visits, _prices(spark, small_dir), state)
    assert sorted(tuple(r) for r in again.collect()) == expected


def test_incremental_mart_merges_each_file_once(spark, small_dir, tmp_path):
    raw = tables.visits(spark, small_dir)
    folder = str(tmp_path / "incoming")
    halves = raw.randomSplit([0.5, 0.5], seed=3)
    halves[0].coalesce(1).write.parquet(folder + "/day1")
    customers = staging.clean_customers(tables.signups(spark, small_dir))
    prices = _prices(spark, small_dir)
    state = str(tmp_path / "mart")
    source = folder + "/*"
    incremental.incremental_customer_metrics(spark, source, customers, prices, state, AS_OF)
    halves[1].coalesce(1).write.parquet(folder + "/day2")
    incremental.incremental_customer_metrics(spark, source, customers, prices, state, AS_OF)
    result = incremental.incremental_customer_metrics(spark, source, customers, prices, state, AS_OF)
    expected = marts.customer_metrics(customers, staging.price_sales(raw, prices, numbered=False), AS_OF)
    assert sorted(map(tuple, result.select(*marts.METRIC_COLUMNS).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )


def test_replayed_batch_is_not_merged_twice(spark, tmp_path):
    totals = str(tmp_path / "totals")
    batch = spark.createDataFrame(
        [("1", dt.datetime(2026, 1, 1, 10), "corte", 35)], "customer_id string, sold_at timestamp_ntz, service string, revenue int"
    ).selectExpr("customer_id", "sold_at", "service", "cast(revenue as decimal(10,2)) as revenue")
    assert incremental.merge_totals(spark, totals, batch, 0)
    assert not incremental.merge_totals(spark, totals, batch, 0)
    assert store.read_current(spark, totals).first()["sales"] == 1


def test_waiting_files_are_merged_in_one_batch_and_any_batches_give_the_same_mart(spark, tmp_path):
    # Made-up sign-ups and sales; one file holds a sale that came late.
    customers = spark.createDataFrame([("1", "ANA"), ("2", "BIA"), ("3", "CAU")], "customer_id string, name string")
    customers = customers.selectExpr("*", "'CENTRO' AS neighborhood", "DATE'1990-05-01' AS birth_date")
    prices = spark.sql("SELECT 'corte' AS service, CAST(35 AS DECIMAL(10,2)) AS price")
    folder = str(tmp_path / "visits")
    for day, phone in (("05/01/2026", "1"), ("06/01/2026", "2"), ("02/01/2026", "1")):
        sale = spark.createDataFrame([(f"{day} 10:00:00", "Corte", phone)], "data_hora string, servico string, telefone string")
        sale.coalesce(1).write.mode("append").parquet(folder)
    marts_built = []
    for label, files in (("all", {}), ("each", {"files_per_batch": 1})):
        state = str(tmp_path / label)
        mart = incremental.incremental_customer_metrics(spark, folder, customers, prices, state, AS_OF, **files)
        marts_built.append(sorted(map(tuple, mart.collect())))
    assert marts_built[0] == marts_built[1]
    assert [(row[0], row[3]) for row in marts_built[0]] == [("1", 2), ("2", 1), ("3", 0)]
    written = [len(list((tmp_path / label / "phone_totals").glob("v*"))) for label in ("all", "each")]
    assert written == [1, 3]
