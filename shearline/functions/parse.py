"""Parsing of sheet text into dates, timestamps, money and whole numbers.

Sheet cells arrive as free text.  Dates and numbers are read leniently (unreadable text
gives NULL), while sale times are strict: a sale time that is present but unreadable
stops the job, because silently dropping it would change every revenue figure.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shearline.functions.text import strip_spaces

# Texts end at \z, since $ also matches before a final line break.
_DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_DAY_MONTH_YEAR_TIME = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
# Optional sign, digits and at most one decimal point.
_DAY_MONTH_YEAR_TIME_PARTS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
_PLAIN_NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def lenient_date(c: Column) -> Column:
    """Trimmed ``D/M/YYYY`` text naming a real calendar date, else NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(_DAY_MONTH_YEAR), F.try_to_date(t, "d/M/yyyy"))


def sale_time_or_null(c: Column) -> Column:
    """Trimmed ``D/M/YYYY H:M:S`` as a zone-free timestamp, NULL when unreadable."""
    t = strip_spaces(c)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _DAY_MONTH_YEAR_TIME_PARTS, i).cast("int")

    second = part(6)
    return F.when(
        t.rlike(_DAY_MONTH_YEAR_TIME) & (second < 60),
        F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), second),
    )


def sale_time(c: Column) -> Column:
    """Strict sale time: NULL stays NULL, any other unreadable text fails the query."""
    t = strip_spaces(c)
    failure = F.raise_error(F.concat(F.lit("unreadable sale time: "), c)).cast("timestamp_ntz")
    parsed = F.to_timestamp_ntz(t, F.lit("d/M/yyyy H:m:s"))
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(t.rlike(_DAY_MONTH_YEAR_TIME), F.coalesce(parsed, failure))
        .otherwise(failure)
    )


def money(c: Column) -> Column:
    """Trimmed plain decimal text rounded half up to cents as ``decimal(10,2)``.

    Anything else (currency signs, thousands separators, exponents) and values beyond
    99999999.99 give NULL.
    """
    t = strip_spaces(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("decimal(10,2)"))


def whole_number(c: Column, dtype: str = "int") -> Column:
    """Trimmed plain decimal text rounded half up to a whole number, else NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(_PLAIN_NUMBER), t.try_cast("decimal(38,0)").try_cast(dtype))
