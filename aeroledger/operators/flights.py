"""The flights fact table: staging rows with a dense ``flight_id`` and calendar columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger import schemas as S
from aeroledger.operators.keys import assign_dense_ids, sort_order


def with_calendar(df: DataFrame, date_column: str = "flight_date") -> DataFrame:
    """Year, month, weekday number (Sunday = 0) and full English weekday name."""
    d = F.col(date_column)
    return df.withColumns(
        {
            "flight_year": F.year(d),
            "flight_month": F.month(d),
            "day_of_week_number": F.dayofweek(d) - F.lit(1),
            "day_of_week_name": F.date_format(d, "EEEE"),
        }
    )


def flight_id_order() -> list[Column]:
    """The six natural-key columns, then every other staging column.

    The extra columns only break ties, so rows that still tie are identical
    and the ids are reproducible as a multiset of (id, row).
    """
    rest = [c for c in S.STAGING_COLUMNS if c not in S.FLIGHT_SORT_KEY]
    return sort_order(S.FLIGHT_SORT_KEY + rest)


def build_flights(staging: DataFrame) -> DataFrame:
    """One row per staging row, repeats included, with ``flight_id`` 1..N."""
    numbered = assign_dense_ids(staging.select(*S.STAGING_COLUMNS), flight_id_order(), "flight_id")
    return with_calendar(numbered).select(*S.FLIGHTS_COLUMNS)
