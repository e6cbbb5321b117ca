"""Cleaning of the merged monthly on-time rows into typed staging rows.

One narrow projection: no shuffle, no row dropped, repeats kept. Every step is
a built-in expression, so Spark runs the whole cleaning inside one codegen
stage right after the scan, and column pruning reaches the file reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger import schemas as S
from aeroledger.functions import text

DELAY_THRESHOLD_MINUTES = 15


def rename_raw_columns(raw: DataFrame) -> DataFrame:
    """Raw on-time header names to staging names; other columns pass through."""
    return raw.withColumnsRenamed({r: s for r, s in S.ONTIME_COLUMNS if r in raw.columns})


def route_of(origin: Column, destination: Column) -> Column:
    """``origin-destination``; NULL when either side is NULL."""
    return F.concat(origin, F.lit("-"), destination)


def departure_hour(scheduled: Column) -> Column:
    """Hour of an HHMM clock time; 2400 gives 24."""
    return F.floor(scheduled / F.lit(100)).cast("int")


def delayed(delay: Column, minutes: int = DELAY_THRESHOLD_MINUTES) -> Column:
    """Delay of at least ``minutes``; a missing delay counts as not delayed."""
    return F.coalesce(delay >= F.lit(minutes), F.lit(False))


def clean_ontime_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed, cleaned staging rows (27 columns) from raw on-time text rows; ``carry`` names further columns to keep.

    Text and date fields are trimmed once in their own projection. Numeric
    and flag fields go straight to ``try_cast``, which already ignores
    surrounding white space and returns NULL for blanks, ``NA`` and junk;
    whole numbers take the fast integer cast and fall back to a decimal
    parse only for text such as ``830.0``.
    """
    names = [name for _, name in S.ONTIME_COLUMNS]
    trim_first = set(S.TEXT_COLUMNS) | {"flight_date"}
    r = rename_raw_columns(raw)
    prepared = r.select(
        *carry,
        *[(text.nullify_blank(text.strip_text(F.col(n))) if n in trim_first else F.col(n)).alias(n) for n in names],
    )
    typed: dict[str, Column] = {"flight_date": text.parse_date_prepared(F.col("flight_date"))}
    for c in S.TEXT_COLUMNS:
        typed[c] = F.col(c)
    for c in S.INT_COLUMNS:
        typed[c] = text.whole_int_prepared(F.col(c))
    for c in S.DECIMAL_COLUMNS:
        typed[c] = F.col(c).try_cast("decimal(10,2)")
    for c in S.FLAG_COLUMNS:
        typed[c] = text.nonzero_flag_prepared(F.col(c))
    base = prepared.select(*carry, *[typed[name].alias(name) for name in names])
    return base.select(
        *carry,
        *[F.col(name) for _, name in S.ONTIME_COLUMNS],
        route_of(F.col("origin_airport"), F.col("destination_airport")).alias("route"),
        departure_hour(F.col("scheduled_departure_time")).alias("departure_hour"),
        delayed(F.col("arrival_delay")).alias("is_arrival_delayed_15"),
        delayed(F.col("departure_delay")).alias("is_departure_delayed_15"),
    )
