"""Data-quality reports on the raw sheets: what is missing, unreadable, repeated or orphaned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shearline.functions import (
    digits_only,
    lenient_date,
    lower_clean,
    money,
    sale_time_or_null,
    strip_spaces,
    upper_clean,
    whole_number,
)
from shearline.operators.common import merge_one_row


def unpriced_services(sales_raw_keys: DataFrame, prices: DataFrame) -> DataFrame:
    """Sold service keys without a usable price, with their sales and whether a row exists.

    ``sales_raw_keys`` holds one row per raw sale with its ``service`` key.
    """
    per_key = sales_raw_keys.groupBy("service").agg(F.count(F.lit(1)).alias("sales"))
    price_keys = (
        prices.filter(F.col("service").isNotNull())
        .groupBy("service")
        .agg(F.count(F.lit(1)).alias("_rows"), F.count("price").alias("_priced"))
    )
    joined = per_key.join(price_keys, "service", "left")
    return joined.filter(F.coalesce(F.col("_priced"), F.lit(0)) == 0).select(
        "service", "sales", F.col("_rows").isNotNull().alias("has_price_row")
    )


def price_conflicts(prices: DataFrame) -> DataFrame:
    """Services listed more than once in the price sheet."""
    return (
        prices.filter(F.col("service").isNotNull())
        .groupBy("service")
        .agg(
            F.count(F.lit(1)).alias("price_rows"),
            F.countDistinct("price").alias("distinct_prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.max("created_date").alias("latest_created"),
        )
        .filter(F.col("price_rows") >= 2)
    )


def invalid_birth_dates(raw_signups: DataFrame) -> DataFrame:
    """Sign-ups whose birth date is filled in but unreadable."""
    raw = F.col("data_nascimento")
    return raw_signups.filter(
        raw.isNotNull() & (strip_spaces(raw) != "") & lenient_date(raw).isNull()
    ).select(
        digits_only(F.col("telefone")).alias("customer_id"),
        upper_clean(F.col("nome")).alias("name"),
        raw.alias("raw_birth_date"),
    )


def self_referrals(customers: DataFrame) -> DataFrame:
    """Sign-ups naming their own phone as referrer."""
    return customers.filter(
        (F.col("customer_id") != "") & (F.col("customer_id") == F.col("referrer_id"))
    ).select("customer_id", "name")


def orphan_referrals(customers: DataFrame) -> DataFrame:
    """Referrer phones that belong to nobody who signed up."""
    known = customers.select(F.col("customer_id").alias("referrer_id")).filter(F.col("referrer_id").isNotNull()).distinct()
    referring = customers.filter(F.col("referrer_id") != "")
    return (
        referring.join(known, "referrer_id", "left_anti")
        .groupBy("referrer_id")
        .agg(F.count(F.lit(1)).alias("referred_rows"), F.countDistinct("customer_id").alias("referred_customers"))
    )


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Phones with two or more sign-ups, with distinct rows and names among them.

    Rows are first reduced to distinct cleaned rows with their multiplicity, so each
    phone's second grouping sees only its distinct variants.
    """
    variants = (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy(*customers.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        variants.groupBy("customer_id")
        .agg(
            F.sum("_copies").alias("signup_rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct("name").alias("names"),
        )
        .filter(F.col("signup_rows") >= 2)
    )


def unknown_phone_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales from phones that match no sign-up, grouped by phone (NULL phone included)."""
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    unknown = sales.join(known, "customer_id", "left_anti")
    return unknown.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.min("sold_at").alias("first_sale"),
        F.max("sold_at").alias("last_sale"),
    )


def revenue_reconciliation(sales: DataFrame, customers: DataFrame, metrics: DataFrame) -> DataFrame:
    """Total, matched and unmatched sales revenue against the mart's summed lifetime value."""
    known = customers.select("customer_id").filter(F.col("customer_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    flagged = sales.join(known, "customer_id", "left")
    zero = F.lit(0).cast("decimal(38,2)")
    split = flagged.agg(
        F.coalesce(F.sum("revenue"), zero).cast("decimal(38,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("revenue"))), zero).cast("decimal(38,2)").alias("matched_revenue"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("revenue"))), zero).cast("decimal(38,2)").alias("unmatched_revenue"),
    )
    mart = metrics.agg(F.coalesce(F.sum("lifetime_value"), zero).cast("decimal(38,2)").alias("mart_revenue"))
    row = merge_one_row([split, mart])
    return row.select(
        "total_revenue",
        "matched_revenue",
        "unmatched_revenue",
        "mart_revenue",
        (F.col("mart_revenue") - F.col("matched_revenue")).cast("decimal(38,2)").alias("inflation"),
    )


def _column_quality(df: DataFrame, table: str, checks: dict) -> DataFrame:
    """One row per column: rows, NULL cells and non-null cells that clean to NULL or ''."""
    aggregates = [F.count(F.lit(1)).alias("_rows")]
    for column, cleaned in checks.items():
        raw = F.col(column)
        aggregates.append(F.count(F.when(raw.isNull(), F.lit(1))).alias(f"n__{column}"))
        if cleaned is None:
            bad = F.lit(False)
        else:
            bad = cleaned.isNull() | (cleaned.cast("string") == "")
        aggregates.append(F.count(F.when(raw.isNotNull() & bad, F.lit(1))).alias(f"i__{column}"))
    totals = df.agg(*aggregates)
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("table_name"),
                    F.lit(column).alias("column_name"),
                    F.col("_rows").alias("rows"),
                    F.col(f"n__{column}").alias("nulls"),
                    F.col(f"i__{column}").alias("invalid"),
                )
                for column in checks
            ]
        )
    )
    return totals.select(stacked)


def data_quality_summary(signups: DataFrame, visits: DataFrame, prices: DataFrame, goals: DataFrame) -> DataFrame:
    """Missing and unreadable cells per raw sheet column, one scan per sheet."""
    c = F.col
    parts = [
        _column_quality(
            signups,
            "signups",
            {
                "data_hora": None,
                "nome": upper_clean(c("nome")),
                "telefone": digits_only(c("telefone")),
                "data_nascimento": lenient_date(c("data_nascimento")),
                "bairro": upper_clean(c("bairro")),
                "indicacao": upper_clean(c("indicacao")),
                "tel_indicacao": digits_only(c("tel_indicacao")),
            },
        ),
        _column_quality(
            visits,
            "visits",
            {
                "data_hora": sale_time_or_null(c("data_hora")),
                "servico": lower_clean(c("servico")),
                "telefone": digits_only(c("telefone")),
            },
        ),
        _column_quality(
            prices,
            "price_list",
            {
                "servico": lower_clean(c("servico")),
                "data_criacao": lenient_date(c("data_criacao")),
                "valor": money(F.translate(c("valor"), ",", ".")),
            },
        ),
        _column_quality(
            goals,
            "monthly_goals",
            {
                "mes": whole_number(c("mes"), "int"),
                "ano": whole_number(c("ano"), "int"),
                "meta": money(c("meta")),
            },
        ),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
