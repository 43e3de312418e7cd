"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from shearline.functions.dates import (
    AGE_BANDS,
    DAYPARTS,
    WEEKDAYS,
    age_band,
    daypart,
    days_between,
    month_end,
    month_start,
    slot_label,
    week_start,
    weekday_name,
)
from shearline.functions.money import cents, cents_to_money, floor_div, money_text, round_half_up_div
from shearline.functions.parse import lenient_date, money, sale_time, sale_time_or_null, whole_number
from shearline.functions.text import digits_only, lower_clean, strip_spaces, upper_clean

__all__ = [
    "AGE_BANDS",
    "DAYPARTS",
    "WEEKDAYS",
    "age_band",
    "cents",
    "cents_to_money",
    "floor_div",
    "daypart",
    "days_between",
    "digits_only",
    "lenient_date",
    "lower_clean",
    "money",
    "money_text",
    "month_end",
    "month_start",
    "round_half_up_div",
    "sale_time",
    "sale_time_or_null",
    "slot_label",
    "strip_spaces",
    "upper_clean",
    "week_start",
    "weekday_name",
    "whole_number",
]
