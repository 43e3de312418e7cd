"""Text cleaning: Unicode-space trimming, case folding and digit-only phone keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode space separators (general category Zs): U+0020, U+00A0, U+1680,
# U+2000 to U+200A, U+202F, U+205F and U+3000.  Tabs and line breaks are not among them.
UNICODE_SPACES = "\u0020\u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u202f\u205f\u3000"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing Unicode space separators (a character trim, no regex)."""
    return F.btrim(c, F.lit(UNICODE_SPACES))


def upper_clean(c: Column) -> Column:
    """Trimmed and upper-cased text, as used for names, neighborhoods and flags."""
    return F.upper(strip_spaces(c))


def lower_clean(c: Column) -> Column:
    """Trimmed and lower-cased text, as used for the service key."""
    return F.lower(strip_spaces(c))


def digits_only(c: Column) -> Column:
    """Keep only the characters 0-9.  NULL stays NULL; text without digits gives ''."""
    return F.regexp_replace(c.cast("string"), "[^0-9]", "")
