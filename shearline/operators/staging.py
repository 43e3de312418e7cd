"""Staging: typed, cleaned views of the raw sheets.

Each function maps raw text columns to typed columns without dropping rows, so repeated
and malformed rows stay visible to the marts and to the data-quality reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shearline.functions import (
    digits_only,
    lenient_date,
    lower_clean,
    money,
    sale_time,
    upper_clean,
    whole_number,
)
from shearline.operators.common import bounded_broadcast
from shearline.operators.numbering import number_rows, number_rows_on_read



def zero_money():
    """0.00 as ``decimal(10,2)``, the revenue of an unpriced sale."""
    return F.lit(0).cast("decimal(10,2)")

SALE_ORDER = ("sold_at", "customer_id", "service", "revenue")
SALE_COLUMNS = ("sale_id", "customer_id", "sold_at", "service", "revenue")


def clean_customers(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Sign-up rows keyed by a digits-only phone; names and labels trimmed and upper-cased.

    Columns to ``keep`` come first, unchanged.
    """
    return raw.select(
        *keep,
        digits_only(F.col("telefone")).alias("customer_id"),
        upper_clean(F.col("nome")).alias("name"),
        lenient_date(F.col("data_nascimento")).alias("birth_date"),
        upper_clean(F.col("bairro")).alias("neighborhood"),
        upper_clean(F.col("indicacao")).alias("referred_flag"),
        digits_only(F.col("tel_indicacao")).alias("referrer_id"),
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Price rows: lower-case service key, lenient creation date, price with a decimal comma."""
    return raw.select(
        lower_clean(F.col("servico")).alias("service"),
        lenient_date(F.col("data_criacao")).alias("created_date"),
        money(F.translate(F.col("valor"), ",", ".")).alias("price"),
    )


def clean_goals(raw: DataFrame) -> DataFrame:
    """Goal rows: whole month and year, goal amount without decimal-comma handling."""
    return raw.select(
        whole_number(F.col("mes"), "int").alias("month"),
        whole_number(F.col("ano"), "int").alias("year"),
        money(F.col("meta")).alias("goal"),
    )


def parse_sales(raw: DataFrame) -> DataFrame:
    """Sale rows with phone key, strict sale time and service key; unreadable times fail.

    The parsed rows are observed (row count and untimed rows, readable as the named
    metrics of the query).  The observation also keeps later filters on the sale time
    above the parse, so the parse runs once per row instead of again inside each pushed
    filter.
    """
    parsed = raw.select(
        digits_only(F.col("telefone")).alias("customer_id"),
        sale_time(F.col("data_hora")).alias("sold_at"),
        lower_clean(F.col("servico")).alias("service"),
    )
    return parsed.observe(
        f"staged_sales_{uuid.uuid4().hex[:12]}",
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("sold_at").isNull(), F.lit(1))).alias("untimed_rows"),
    )


def _numbered(priced: DataFrame, numbered: bool) -> DataFrame:
    if not numbered:
        return priced.select(*SALE_COLUMNS[1:])
    return number_rows(priced, SALE_ORDER, "sale_id").select(*SALE_COLUMNS)


def price_sales(raw_visits: DataFrame, prices: DataFrame, numbered: bool = True) -> DataFrame:
    """Price every sale from the price list and number the result in time order.

    A sale matching no price row gets revenue 0.00; a service with k price rows turns
    each of its sales into k rows, as a plain lookup join does.  The price sheet is small
    and bounded, so it is broadcast after a size check.
    """
    sales = parse_sales(raw_visits)
    lookup = prices.select("service", "price").filter(F.col("service").isNotNull())
    priced = sales.join(bounded_broadcast(lookup), "service", "left").select(
        "customer_id",
        "sold_at",
        "service",
        F.coalesce(F.col("price"), zero_money()).alias("revenue"),
    )
    return _numbered(priced, numbered)


def live_sales(raw_visits: DataFrame, prices: DataFrame) -> DataFrame:
    """The rows of ``price_sales`` as a plan for a view: ids are worked out when it is read."""
    # All sales of an instant may be many (those without a time, above all), so they are
    # divided by the first digits of their phones.
    phones = F.left("customer_id", F.lit(7))
    moment = F.struct(F.col("sold_at"), F.struct(phones.isNull(), phones))
    priced = price_sales(raw_visits, prices, numbered=False)
    return number_rows_on_read(priced, SALE_ORDER, "sale_id", F.to_date("sold_at"), moment).select(*SALE_COLUMNS)


def latest_price_per_service(prices: DataFrame) -> DataFrame:
    """One price row per service key: latest creation date, then highest price (NULL last)."""
    best = F.max(
        F.struct(
            F.col("created_date").isNotNull().alias("has_date"),
            F.col("created_date"),
            F.col("price").isNotNull().alias("has_price"),
            F.col("price"),
        )
    )
    return (
        prices.filter(F.col("service").isNotNull())
        .groupBy("service")
        .agg(best.alias("best"))
        .select("service", F.col("best.price").alias("price"))
    )


def price_sales_deduped(raw_visits: DataFrame, prices: DataFrame, numbered: bool = True) -> DataFrame:
    """Price sales with one price row per service, so no sale is multiplied."""
    return price_sales(raw_visits, latest_price_per_service(prices), numbered)


def price_periods(prices: DataFrame) -> DataFrame:
    """Validity periods of the price list: from each creation date to the next one.

    For each service and creation date the highest price wins (NULL last).  Rows without
    a creation date never apply.
    """
    per_day = (
        prices.filter(F.col("service").isNotNull() & F.col("created_date").isNotNull())
        .groupBy("service", "created_date")
        .agg(F.max(F.struct(F.col("price").isNotNull().alias("has_price"), F.col("price"))).alias("best"))
        .select("service", F.col("created_date").alias("valid_from"), F.col("best.price").alias("price"))
    )
    # The price sheet is small; each service's history is one short window partition.
    following = Window.partitionBy("service").orderBy("valid_from")
    return per_day.withColumn("valid_to", F.lead("valid_from").over(following))


def price_sales_dated(raw_visits: DataFrame, prices: DataFrame, numbered: bool = True) -> DataFrame:
    """Price each sale with the price in force on its date (an as-of lookup).

    The price periods are disjoint per service, so the range join matches at most one
    period and every sale keeps exactly one row.
    """
    sales = parse_sales(raw_visits).withColumn("_day", F.to_date("sold_at"))
    periods = bounded_broadcast(price_periods(prices)).alias("p")
    condition = (
        (F.col("s.service") == F.col("p.service"))
        & (F.col("p.valid_from") <= F.col("s._day"))
        & (F.col("p.valid_to").isNull() | (F.col("s._day") < F.col("p.valid_to")))
    )
    priced = sales.alias("s").join(periods, condition, "left").select(
        F.col("s.customer_id").alias("customer_id"),
        F.col("s.sold_at").alias("sold_at"),
        F.col("s.service").alias("service"),
        F.coalesce(F.col("p.price"), zero_money()).alias("revenue"),
    )
    return _numbered(priced, numbered)


def customer_directory(customers: DataFrame) -> DataFrame:
    """One display name per phone (NULL phone included): the greatest non-null name."""
    return customers.groupBy("customer_id").agg(F.max("name").alias("name"))


def dedupe_customers(customers: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One sign-up per non-null phone; rows without a phone are kept as they are.

    The kept row has the greatest name, then neighborhood, birth date, referral flag and
    referrer, each NULL last.  Phones may repeat where the columns ``within`` differ.
    """
    fields = ("name", "neighborhood", "birth_date", "referred_flag", "referrer_id")
    ranking = []
    for c in fields:
        ranking.append(F.col(c).isNotNull().alias(f"has_{c}"))
        ranking.append(F.col(c))
    chosen = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy(*within, "customer_id")
        .agg(F.max(F.struct(*ranking)).alias("best"), F.count(F.lit(1)).alias("signup_rows"))
        .select(*within, "customer_id", *[F.col(f"best.{c}").alias(c) for c in fields], "signup_rows")
    )
    without_phone = customers.filter(F.col("customer_id").isNull()).withColumn("signup_rows", F.lit(1).cast("long"))
    return chosen.unionByName(without_phone.select(*chosen.columns))


def legacy_layout_customers(raw: DataFrame) -> DataFrame:
    """Older customer layout: whole-number id, city and sex, cleaned like sign-ups."""
    return raw.select(
        whole_number(F.col("ID"), "long").alias("customer_id"),
        upper_clean(F.col("Nome")).alias("name"),
        lenient_date(F.col("Data_Nascimento")).alias("birth_date"),
        upper_clean(F.col("Bairro")).alias("neighborhood"),
        upper_clean(F.col("Cidade")).alias("city"),
        upper_clean(F.col("Sexo")).alias("sex"),
    )


def legacy_layout_sales(raw: DataFrame) -> DataFrame:
    """Older sale layout: a date and an amount on each sale, no price lookup."""
    return raw.select(
        whole_number(F.col("ID"), "long").alias("sale_id"),
        whole_number(F.col("ID_Cliente"), "long").alias("customer_id"),
        lenient_date(F.col("Data_Venda")).alias("sold_on"),
        lower_clean(F.col("Tipo_Venda")).alias("service"),
        F.coalesce(money(F.translate(F.col("Valor"), ",", ".")), zero_money()).alias("revenue"),
    )


def map_sheet_columns(raw: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Adapt a sheet with other column names to the standard layout.

    ``mapping`` maps the sheet's column names to standard ones; unmapped columns are
    dropped and a missing mapped column is an error, as cleaning selects by name.
    """
    missing = [source for source in mapping if source not in raw.columns]
    if missing:
        raise ValueError(f"sheet lacks columns {missing}")
    return raw.select(*[F.col(f"`{source}`").alias(target) for source, target in mapping.items()])
