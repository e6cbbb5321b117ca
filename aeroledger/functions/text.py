"""Column expressions that turn raw feed text into typed values.

Every function here returns a ``Column`` built only from Spark's built-in
functions, so the whole cleaning step stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from both ends of a field: space, tab, line feed,
# carriage return and form feed.
EDGE_SPACE = " \t\n\r\f"

# Text the monthly feeds use for a missing value besides an empty field.
MISSING_MARKERS = ("NA",)


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space (plain ``trim`` keeps tabs)."""
    return F.btrim(c, F.lit(EDGE_SPACE))


def nullify_blank(s: Column) -> Column:
    """Already-trimmed text with empty text and missing-value markers as NULL."""
    return F.when((s == "") | s.isin(*MISSING_MARKERS), F.lit(None).cast("string")).otherwise(s)


# Date layouts the monthly feeds use: ISO dates and US dates, each optionally
# followed by a 12-hour clock time.
ISO_DATE = "yyyy-MM-dd"
ISO_DATE_TIME = "yyyy-MM-dd h:mm:ss a"
US_DATE = "M/d/yyyy"
US_DATE_TIME = "M/d/yyyy h:mm:ss a"


# Conversions of text that is already trimmed and blank-free (see
# ``nullify_blank``), used by the cleaning projection.


def whole_int_prepared(s: Column, kind: str = "int") -> Column:
    d = s.try_cast("decimal(38,18)")
    return F.coalesce(s.try_cast(kind), F.when(d == F.floor(d), d.try_cast(kind)))


def nonzero_flag_prepared(s: Column) -> Column:
    return F.coalesce(F.abs(s.try_cast("decimal(38,18)")) >= 1, F.lit(False))


def parse_date_prepared(s: Column) -> Column:
    """The four accepted layouts, trying only the one the text's shape allows.

    A US date has slashes, a clock time follows a space; no other layout can
    match such text, so one parse per row gives the same result as trying
    every layout in turn, without the cost of failed parses.
    """
    us = s.contains("/")
    timed = s.contains(" ")
    return (
        F.when(us & timed, F.try_to_date(s, US_DATE_TIME))
        .when(us, F.try_to_date(s, US_DATE))
        .when(timed, F.try_to_date(s, ISO_DATE_TIME))
        .otherwise(F.try_to_date(s, ISO_DATE))
    )
