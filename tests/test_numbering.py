"""Gapless sale numbering: exactly 1..n, in order, stable under repartitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shearline.operators.numbering import fold_copies, number_rows


def _frame(spark):
    # Made-up rows with ties, NULLs and exact repeats.
    rows = []
    for i in range(300):
        ts = None if i % 37 == 0 else dt.datetime(2026, 1, 1 + i % 5, i % 24)
        rows.append((ts, str(i % 7) if i % 11 else None, "corte" if i % 3 else "barba"))
    rows += [rows[5]] * 40
    return spark.createDataFrame(rows, "sold_at timestamp_ntz, customer_id string, service string")


def test_numbers_are_one_to_n_and_follow_the_order(spark):
    df = _frame(spark)
    numbered = number_rows(df, ["sold_at", "customer_id", "service"], "n", partitions=7)
    rows = numbered.orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, df.count() + 1))
    keys = [(r["sold_at"] is None, r["sold_at"], r["customer_id"] is None, r["customer_id"] or "", r["service"]) for r in rows]
    assert keys == sorted(keys)


def test_result_does_not_depend_on_input_partitioning(spark):
    df = _frame(spark)
    order = ["sold_at", "customer_id", "service"]
    a = number_rows(df.repartition(1), order, "n", partitions=3).collect()
    b = number_rows(df.repartition(13, F.col("service")), order, "n", partitions=11).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_empty_input(spark):
    df = spark.createDataFrame([], "sold_at timestamp_ntz, customer_id string")
    assert number_rows(df, ["sold_at"], "n").count() == 0


def test_a_large_group_of_copies_gets_consecutive_numbers(spark):
    # Made-up rows: one row repeated as many times as all other rows together.
    distinct = [(dt.datetime(2026, 1, 2, h), str(h), "corte") for h in range(24)] * 10
    copy = (dt.datetime(2026, 1, 1, 12), "7", "barba")
    df = spark.createDataFrame(distinct + [copy] * 240, "sold_at timestamp_ntz, customer_id string, service string")
    rows = number_rows(df, ["sold_at", "customer_id", "service"], "n", partitions=5).orderBy("n").collect()
    assert [r["n"] for r in rows] == list(range(1, 481))
    assert all(tuple(r)[:3] == copy for r in rows[:240])


def test_rows_are_not_gathered_again_after_the_sorted_write(spark):
    numbered = number_rows(_frame(spark), ["sold_at", "customer_id", "service"], "n", partitions=3)
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    # The one window left adds up the sizes of the files.
    assert plan.count("Window [") == 1
    assert "Generate" not in plan


def test_rows_are_brought_together_before_copies_are_counted(spark):
    folded = fold_copies(_frame(spark), 9)
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")
    assert folded.agg(F.sum("_copies")).first()[0] == 340 and folded.count() == _frame(spark).distinct().count()
