"""Calendar labels and date arithmetic for sales and customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday names, starting on Sunday as Spark's dayofweek does (1 = Sunday).
WEEKDAYS = ("Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado")
# Parts of the day: before 12:00, before 18:00, and the rest.
DAYPARTS = ("Manhã", "Tarde", "Noite")


def weekday_name(ts: Column) -> Column:
    """Weekday label of a timestamp or date; NULL stays NULL."""
    return F.elt(F.dayofweek(ts), *[F.lit(name) for name in WEEKDAYS])


def daypart(ts: Column) -> Column:
    """'Manhã' before 12, 'Tarde' before 18, otherwise 'Noite' (a NULL time included)."""
    hour = F.hour(ts)
    return F.when(hour < 12, DAYPARTS[0]).when(hour < 18, DAYPARTS[1]).otherwise(DAYPARTS[2])


def slot_label(weekday: Column, part: Column) -> Column:
    """'<weekday> - <daypart>'; NULL when either side is NULL."""
    return F.concat(weekday, F.lit(" - "), part)


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(F.to_date(d), "week")


def month_start(d: Column) -> Column:
    """The first day of the month of a date."""
    return F.trunc(F.to_date(d), "month")


def month_end(day: dt.date) -> dt.date:
    """The last day of the month of a Python date."""
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def days_between(later: Column | dt.date, earlier: Column) -> Column:
    """Midnights crossed from ``earlier`` to ``later`` as a long (negative if later)."""
    later_col = F.lit(later) if isinstance(later, dt.date) else later
    return F.datediff(later_col, F.to_date(earlier)).cast("long")


# Documented age bands: under 18, 18 to 25, 26 to 40 (40 included) and above 40.
AGE_BANDS = ("Jovem", "Jovem Adulto", "Adulto", "Senior")


def age_band(age: Column) -> Column:
    """Age band label; NULL age gives NULL and negative ages fall in the first band."""
    return (
        F.when(age.isNull(), F.lit(None).cast("string"))
        .when(age < 18, AGE_BANDS[0])
        .when(age <= 25, AGE_BANDS[1])
        .when(age <= 40, AGE_BANDS[2])
        .otherwise(AGE_BANDS[3])
    )
