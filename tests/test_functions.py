"""Column functions: trimming, phone keys, lenient and strict parsing, labels, rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shearline.functions import parse
from shearline.functions import (
    age_band,
    daypart,
    digits_only,
    lenient_date,
    money,
    round_half_up_div,
    sale_time,
    sale_time_or_null,
    strip_spaces,
    upper_clean,
    weekday_name,
    whole_number,
)


def values(spark, column_fn, inputs, dtype="string"):
    df = spark.createDataFrame([(v,) for v in inputs], f"v {dtype}")
    return [r[0] for r in df.select(column_fn(F.col("v"))).collect()]


def test_strip_spaces_removes_unicode_spaces_but_not_tabs(spark):
    got = values(spark, strip_spaces, ["  ana ", " bia ", "\tcaio\t", "  eva", "   ", None])
    assert got == ["ana", "bia", "\tcaio\t", "eva", "", None]


def test_upper_clean_keeps_accents(spark):
    assert values(spark, upper_clean, [" joão ", "ação"]) == ["JOÃO", "AÇÃO"]


def test_digits_only(spark):
    got = values(spark, digits_only, ["(00) 0000-0001", "+55 11 9", "-", "abc", "", None])
    assert got == ["0000000001", "55119", "", "", "", None]


def test_lenient_date(spark):
    got = values(
        spark,
        lenient_date,
        ["31/12/2000", "5/1/1990", " 07/03/1990 ", "31/02/1990", "1990-05-04", "05/04/90", "x", None],
    )
    assert got == [
        dt.date(2000, 12, 31),
        dt.date(1990, 1, 5),
        dt.date(1990, 3, 7),
        None,
        None,
        None,
        None,
        None,
    ]


def test_sale_time_reads_day_first_and_keeps_null(spark):
    got = values(spark, sale_time, ["01/12/2025 09:00:00", "8/9/2023 4:05:06", " 13/01/2026 00:00:00 ", None])
    assert got == [
        dt.datetime(2025, 12, 1, 9, 0, 0),
        dt.datetime(2023, 9, 8, 4, 5, 6),
        dt.datetime(2026, 1, 13, 0, 0, 0),
        None,
    ]


@pytest.mark.parametrize("text", ["2026-01-13", "13/01/2026", "31/02/2026 10:00:00"])
def test_sale_time_fails_on_unreadable_text(spark, text):
    with pytest.raises(PySparkException):
        values(spark, sale_time, [text])


def test_sale_time_or_null_never_fails(spark):
    assert values(spark, sale_time_or_null, ["2026-01-13", "31/02/2026 10:00:00", "1/1/2026 1:2:3"]) == [
        None,
        None,
        dt.datetime(2026, 1, 1, 1, 2, 3),
    ]


def test_money_reads_plain_decimals_half_up(spark):
    got = values(spark, money, ["35.00", "35", " 20.50 ", "25.999", "0.125", "R$ 80", "1.234,50", "1e3", "99999999.995", None])
    assert got == [
        Decimal("35.00"),
        Decimal("35.00"),
        Decimal("20.50"),
        Decimal("26.00"),
        Decimal("0.13"),
        None,
        None,
        None,
        None,
        None,
    ]


def test_whole_number_rounds_half_up(spark):
    assert values(spark, whole_number, ["01", " 2", "1.0", "1.5", "13", "x", None]) == [1, 2, 1, 2, 13, None, None]


def test_weekday_name_of_null_is_null(spark):
    got = values(spark, weekday_name, [dt.datetime(2026, 1, 11, 18), dt.datetime(2026, 1, 14, 1), None], "timestamp_ntz")
    assert got == ["Domingo", "Quarta", None]


def test_daypart_boundaries(spark):
    times = [dt.datetime(2026, 1, 13, 11, 59, 59), dt.datetime(2026, 1, 13, 12), dt.datetime(2026, 1, 13, 18), None]
    assert values(spark, daypart, times, "timestamp_ntz") == ["Manhã", "Tarde", "Noite", "Noite"]


def test_age_band(spark):
    got = values(spark, age_band, [-1, 17, 18, 25, 26, 40, 41, None], "long")
    assert got == ["Jovem", "Jovem", "Jovem Adulto", "Jovem Adulto", "Adulto", "Adulto", "Senior", None]


def test_round_half_up_div_is_exact(spark):
    df = spark.createDataFrame([(125, 1000), (-125, 1000), (2, 3), (1, 0), (16051, 7)], "n long, d long")
    got = [r[0] for r in df.select(round_half_up_div(F.col("n"), F.col("d"))).collect()]
    assert got == [0, 0, 1, None, 2293]


def test_texts_with_a_final_line_break_are_unreadable(spark):
    row = spark.createDataFrame([("35.00\n", "14/1/2026\n", "14/1/2026 10:00:00\n")], "n string, d string, t string")
    cells = [parse.money(F.col("n")), parse.whole_number(F.col("n")), parse.lenient_date(F.col("d")), parse.sale_time_or_null(F.col("t"))]
    assert list(row.select(*[c.alias(str(i)) for i, c in enumerate(cells)]).first()) == [None] * 4
