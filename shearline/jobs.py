"""One entry point per published query: ``job(spark, tables_dir)`` returns a DataFrame.

``tables_dir`` is the folder holding the sheet tables as ``<name>.parquet``.  The report
day comes from the session setting ``shearline.as_of`` (``YYYY-MM-DD``) and defaults to
the report day of the bundled sheet exports.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shearline.operators import (
    approx,
    baskets,
    change_points,
    customer_base,
    demand,
    history,
    influence,
    legacy,
    marts,
    models,
    outlook,
    quality,
    recommendations,
    referrals,
    report,
    retention,
    segments,
    sequences,
    staging,
    visits,
)
from shearline.operators.common import materialise
from shearline.plans import customer_history, erasure, refresh, store
from shearline.plans import customers as dimension
from shearline.session import new_run_dir
from shearline.sources import csv_records, tables
from shearline.sources import export_changes as exports
from shearline.streaming import incremental, lapse_alerts, sales_stream

LOGGER = logging.getLogger(__name__)
AS_OF_CONF = "shearline.as_of"
DEFAULT_AS_OF = dt.date(2026, 1, 14)


def report_day(spark: SparkSession) -> dt.date:
    """The report day: ``shearline.as_of`` when set, else the default report day."""
    configured = spark.conf.get(AS_OF_CONF, None)
    return dt.date.fromisoformat(configured) if configured else DEFAULT_AS_OF


# ---------------------------------------------------------------- staging

def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_customers(tables.signups(spark, tables_dir))


def prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_prices(tables.price_list(spark, tables_dir))


def goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_goals(tables.monthly_goals(spark, tables_dir))


def sales(spark: SparkSession, tables_dir: str, numbered: bool = True) -> DataFrame:
    return staging.price_sales(tables.visits(spark, tables_dir), prices(spark, tables_dir), numbered)


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers(spark, tables_dir)


def clean_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices(spark, tables_dir)


def clean_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return goals(spark, tables_dir)


def price_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales(spark, tables_dir)


def price_sales_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.price_sales_deduped(tables.visits(spark, tables_dir), prices(spark, tables_dir))


def price_sales_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.price_sales_dated(tables.visits(spark, tables_dir), prices(spark, tables_dir))


def customer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.customer_directory(customers(spark, tables_dir))


def legacy_layout_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.legacy_layout_customers(tables.legacy_customers(spark, tables_dir))


def legacy_layout_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.legacy_layout_sales(tables.legacy_sales(spark, tables_dir))


# ---------------------------------------------------------------- marts

def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.customer_metrics(
        customers(spark, tables_dir), sales(spark, tables_dir, numbered=False), report_day(spark)
    )


def customer_metrics_deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    unique = staging.dedupe_customers(customers(spark, tables_dir)).drop("signup_rows")
    return marts.customer_metrics(unique, sales(spark, tables_dir, numbered=False), report_day(spark))


def financial_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.financial_summary(sales(spark, tables_dir, numbered=False))


def sales_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_detail(sales(spark, tables_dir), customers(spark, tables_dir))


def _detail_unnumbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales detail without sale ids, for aggregates that never read the id."""
    return marts.sales_detail(sales(spark, tables_dir, numbered=False), customers(spark, tables_dir))


def referral_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = customers(spark, tables_dir)
    metrics = marts.customer_metrics(c, sales(spark, tables_dir, numbered=False), report_day(spark))
    return marts.referral_summary(c, metrics)


# ---------------------------------------------------------------- report

def _kpis(spark: SparkSession, tables_dir: str, yesterday: str = "midnight") -> DataFrame:
    return report.period_kpis_with_totals(sales(spark, tables_dir, numbered=False), report_day(spark), yesterday)


def period_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.period_kpis(sales(spark, tables_dir, numbered=False), report_day(spark))


def period_kpis_calendar_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.period_kpis(sales(spark, tables_dir, numbered=False), report_day(spark), "calendar_day")


def top_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.top_neighborhood(customer_metrics(spark, tables_dir))


def peak_slot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.peak_slot(_detail_unnumbered(spark, tables_dir))


def top_referrer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.top_referrer(referral_summary(spark, tables_dir))


def vip_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.vip_customers(customer_metrics(spark, tables_dir))


def goal_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.goal_progress(goals(spark, tables_dir), _kpis(spark, tables_dir), report_day(spark))


def metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.metrics_json(_kpis(spark, tables_dir))


def shared_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced sales checkpointed once, for jobs whose plan reads them in several branches.

    Without it every branch would scan and parse the raw sale sheet again.
    """
    return materialise(sales(spark, tables_dir, numbered=False), "shared-sales")


def report_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    as_of = report_day(spark)
    c = customers(spark, tables_dir)
    s = shared_sales(spark, tables_dir)
    metrics = marts.customer_metrics(c, s, as_of)
    kpis = report.period_kpis_with_totals(s, as_of)
    detail = marts.sales_detail(s, c)
    return report.report_snapshot(
        kpis,
        report.top_neighborhood(metrics),
        report.peak_slot(detail),
        report.top_referrer(marts.referral_summary(c, metrics)),
        report.goal_progress(goals(spark, tables_dir), kpis, as_of),
        as_of,
    )


def recent_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest insights; empty when the history table does not exist yet."""
    if not store.exists(spark, tables.table_path(tables_dir, "insight_log")):
        return spark.createDataFrame([], "rank int, reference_date date, insight string")
    return report.recent_insights(tables.insight_log(spark, tables_dir))


# ---------------------------------------------------------------- segments

def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_metrics(spark, tables_dir)


def age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.age_bands(_metrics(spark, tables_dir))


def age_band_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.age_band_revenue(_metrics(spark, tables_dir))


def birthday_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.birthday_customers(customers(spark, tables_dir), report_day(spark))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_profile(customers(spark, tables_dir), report_day(spark))


def lapsed_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.lapsed_customers(_metrics(spark, tables_dir))


def top_customers_by_neighborhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.top_customers_by_neighborhood(_metrics(spark, tables_dir))


def neighborhood_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.neighborhood_revenue(_metrics(spark, tables_dir))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = customers(spark, tables_dir)
    s = shared_sales(spark, tables_dir)
    unique = staging.dedupe_customers(c).drop("signup_rows")
    deduped = marts.customer_metrics(unique, s, report_day(spark))
    return segments.customer_360(deduped, visits.customer_visit_gaps(s), c)


# ---------------------------------------------------------------- demand

def _unnumbered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales(spark, tables_dir, numbered=False)


def slot_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.slot_demand(_unnumbered(spark, tables_dir))


def hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.hourly_demand(_unnumbered(spark, tables_dir))


def service_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.service_mix(_unnumbered(spark, tables_dir))


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.daily_revenue(_unnumbered(spark, tables_dir))


def weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.weekly_revenue(_unnumbered(spark, tables_dir))


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.monthly_revenue(_unnumbered(spark, tables_dir))


def year_over_year_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.year_over_year_monthly(_unnumbered(spark, tables_dir))


def service_by_daypart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.service_by_daypart(_unnumbered(spark, tables_dir))


def neighborhood_peak_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.neighborhood_peak_slots(_detail_unnumbered(spark, tables_dir))


def referred_vs_organic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.referred_vs_organic(_detail_unnumbered(spark, tables_dir))


# ---------------------------------------------------------------- data quality

def unpriced_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = staging.parse_sales(tables.visits(spark, tables_dir)).select("service")
    return quality.unpriced_services(keys, prices(spark, tables_dir))


def price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_conflicts(prices(spark, tables_dir))


def invalid_birth_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invalid_birth_dates(tables.signups(spark, tables_dir))


def self_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.self_referrals(customers(spark, tables_dir))


def orphan_referrals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_referrals(customers(spark, tables_dir))


def duplicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_customers(customers(spark, tables_dir))


def unknown_phone_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unknown_phone_sales(_unnumbered(spark, tables_dir), customers(spark, tables_dir))


def revenue_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = customers(spark, tables_dir)
    s = _unnumbered(spark, tables_dir)
    return quality.revenue_reconciliation(s, c, marts.customer_metrics(c, s, report_day(spark)))


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_summary(
        tables.signups(spark, tables_dir),
        tables.visits(spark, tables_dir),
        tables.price_list(spark, tables_dir),
        tables.monthly_goals(spark, tables_dir),
    )


# ---------------------------------------------------------------- visit rhythm

def customer_visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.customer_visit_gaps(_unnumbered(spark, tables_dir))


def next_visit_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.next_visit_due(customer_visit_gaps(spark, tables_dir), report_day(spark))


def first_visit_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.first_visit_cohorts(_unnumbered(spark, tables_dir))


def new_vs_returning_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.new_vs_returning_monthly(_unnumbered(spark, tables_dir))


def month_to_date_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.month_to_date_pace(_unnumbered(spark, tables_dir), goals(spark, tables_dir), report_day(spark))


def goal_progress_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.goal_progress_history(_unnumbered(spark, tables_dir), goals(spark, tables_dir))


# ---------------------------------------------------------------- history and older layout

def insight_history_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.insight_history_metrics(tables.insight_log(spark, tables_dir))


def history_latest_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.history_latest_per_day(tables.insight_log(spark, tables_dir))


def repeated_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.repeated_insights(tables.insight_log(spark, tables_dir))


def legacy_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.legacy_customer_metrics(
        legacy_layout_customers(spark, tables_dir), legacy_layout_sales(spark, tables_dir), report_day(spark)
    )


def legacy_to_current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.legacy_to_current_sales(legacy_layout_sales(spark, tables_dir), legacy_layout_customers(spark, tables_dir))


# ---------------------------------------------------------------- referral graph

def referral_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrals.referral_descendants(customers(spark, tables_dir), _unnumbered(spark, tables_dir))


def referral_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrals.referral_generation(customers(spark, tables_dir))


# ---------------------------------------------------------------- approximate summaries

def approx_top_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_phones(_unnumbered(spark, tables_dir))


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_unnumbered(spark, tables_dir))


def approx_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_gap_quantiles(_unnumbered(spark, tables_dir))


def approx_ltv_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_ltv_deciles(_metrics(spark, tables_dir))


# ---------------------------------------------------------------- raw CSV exports

def csv_parse_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.parse_exports(tables.sheet_lines(spark, tables_dir))


def csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.quarantined_records(tables.sheet_lines(spark, tables_dir))


def html_export_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.html_exports(tables.sheet_lines(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_records.export_audit(tables.sheet_lines(spark, tables_dir))


def mapped_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.sheet_lines(spark, tables_dir).filter(F.col("tab") == "agenda")
    return csv_records.map_columns(
        csv_records.parse_exports(lines), csv_records.parse_headers(lines), csv_records.AGENDA_MAPPING
    )


# ---------------------------------------------------------------- stored tables and daily jobs

DEFAULT_INSIGHT_CONF = "shearline.insight"
# Text logged when no tip was written for the day.
FALLBACK_INSIGHT = "Nenhuma dica foi escrita para este dia."
# Text that stands for the tip while a message is only being laid out.
PLACEHOLDER_INSIGHT = "Teste"


def insight_text(spark: SparkSession) -> str:
    """The tip to log with a report run: ``shearline.insight`` or the fallback text."""
    return spark.conf.get(DEFAULT_INSIGHT_CONF, None) or FALLBACK_INSIGHT


def customer_dimension_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    table_dir = new_run_dir(spark, "customer_dimension")
    return dimension.upsert_customers(spark, table_dir, customers(spark, tables_dir))


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.daily_refresh(
        spark,
        tables.signups(spark, tables_dir),
        tables.visits(spark, tables_dir),
        tables.price_list(spark, tables_dir),
        tables.monthly_goals(spark, tables_dir),
        new_run_dir(spark, "warehouse"),
        report_day(spark),
    )


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_stream.stream_daily_revenue(
        spark, tables.table_path(tables_dir, "visits"), prices(spark, tables_dir), new_run_dir(spark, "stream")
    )


def stream_customer_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_stream.stream_customer_totals(
        spark, tables.table_path(tables_dir, "visits"), prices(spark, tables_dir), new_run_dir(spark, "stream")
    )


def stream_slot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_stream.stream_slot_counts(
        spark, tables.table_path(tables_dir, "visits"), prices(spark, tables_dir), new_run_dir(spark, "stream")
    )


def incremental_customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.incremental_customer_metrics(
        spark,
        tables.table_path(tables_dir, "visits"),
        customers(spark, tables_dir),
        prices(spark, tables_dir),
        new_run_dir(spark, "incremental"),
        report_day(spark),
    ).select(*marts.METRIC_COLUMNS)


# ---------------------------------------------------------------- predictive jobs

def lapse_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.lapse_risk_model(_unnumbered(spark, tables_dir), report_day(spark))


def visit_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.visit_demand_forecast(_unnumbered(spark, tables_dir), report_day(spark))


# ---------------------------------------------------------------- further shop reports

def service_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.price_periods(prices(spark, tables_dir)).select("service", "valid_from", "valid_to", "price")


def customer_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segments.customer_rfm_segments(_unnumbered(spark, tables_dir), report_day(spark))


def referral_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return referrals.referral_conversion(customers(spark, tables_dir), _unnumbered(spark, tables_dir))


def win_back_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits.win_back_outcomes(_unnumbered(spark, tables_dir), report_day(spark))


# Columns of the other shop's agenda sheet used by the staff report, including who served.
AGENDA_STAFF_MAPPING = {**csv_records.AGENDA_MAPPING, "Profissional": "professional"}


def staff_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = csv_records.latest_export_records(tables.sheet_lines(spark, tables_dir), "agenda", AGENDA_STAFF_MAPPING)
    return demand.staff_utilisation(records, prices(spark, tables_dir))


def repeated_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    visits_sheet, price_sheet = tables.visits(spark, tables_dir), prices(spark, tables_dir)
    return baskets.repeated_sales(staging.price_sales_deduped(visits_sheet, price_sheet, numbered=False))


def service_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.service_pairs(shared_sales(spark, tables_dir))


def phone_identities(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = staging.parse_sales(tables.visits(spark, tables_dir))
    return customer_base.phone_identities(customers(spark, tables_dir), parsed)


def neighborhood_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = dimension.customer_snapshot(customers(spark, tables_dir))
    return customer_base.neighborhood_growth(_unnumbered(spark, tables_dir), current)


def birthday_visit_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer; the rates over all customers together are logged as a warning, which shows by default."""
    current = dimension.customer_snapshot(customers(spark, tables_dir))
    uplift = customer_base.birthday_visit_uplift(_unnumbered(spark, tables_dir), current, report_day(spark))
    uplift = materialise(uplift, "birthday-uplift")
    overall = customer_base.overall_birthday_rates(uplift).first()
    LOGGER.warning("visits a month: %s in birthday months, %s in others", overall["birthday_rate"], overall["other_rate"])
    return uplift


def export_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.export_changes(tables.sheet_lines(spark, tables_dir))


def customer_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.sheet_lines(spark, tables_dir)
    return customer_history.merge_customer_history(spark, new_run_dir(spark, "customer_history"), lines)


def retention_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = staging.parse_sales(tables.visits(spark, tables_dir))
    return retention.retention_survival(parsed, report_day(spark))


def service_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sequences.service_sequences(_unnumbered(spark, tables_dir))


def revenue_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return change_points.revenue_change_points(shared_sales(spark, tables_dir), report_day(spark))


def stream_lapse_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lapse_alerts.stream_lapse_alerts(spark, tables.table_path(tables_dir, "visits"), new_run_dir(spark, "stream"))


def referral_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return influence.referral_influence(customers(spark, tables_dir), _unnumbered(spark, tables_dir))


def report_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report as the lines of text that the owner reads, with a placeholder unless a tip is set."""
    insight = spark.conf.get(DEFAULT_INSIGHT_CONF, None) or PLACEHOLDER_INSIGHT
    return report.report_message(report_snapshot(spark, tables_dir), vip_customers(spark, tables_dir), insight)


def goal_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outlook.goal_outlook(_unnumbered(spark, tables_dir), goals(spark, tables_dir), report_day(spark))


def service_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three services per customer; how often such suggestions came true before is logged as a warning."""
    as_of = report_day(spark)
    bought = recommendations.first_purchases(_unnumbered(spark, tables_dir), as_of)
    bought = materialise(bought, "first_purchases")
    shares = recommendations.hit_shares(bought, as_of).first()
    LOGGER.warning(
        "of %s customers with a new service in the last 90 days, suggestions had it for %s, the most bought services for %s",
        shares["customers"], shares["suggested"], shares["popular"],
    )
    return recommendations.service_recommendations(bought)


def customer_data_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return erasure.erase_lapsed_customers(spark, tables_dir, new_run_dir(spark, "erasure"), report_day(spark))
