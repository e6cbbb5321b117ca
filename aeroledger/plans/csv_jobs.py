"""Cleaned flights and fare sales handed over as CSV files, and loaded from these into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroledger import schemas as S
from aeroledger.plans import ontime_jobs as J
from aeroledger.sources.typed_csv import CsvColumn, LoadedCsv, load_typed_csv, write_typed_csv

LENGTHS = dict(S.STAGING_TEXT_LIMITS)
TYPES = dict.fromkeys(S.DECIMAL_COLUMNS, "decimal(10,2)") | dict.fromkeys(S.INT_COLUMNS + ["departure_hour"], "int")
TYPES |= dict.fromkeys(S.FLAG_COLUMNS + ["is_arrival_delayed_15", "is_departure_delayed_15"], "boolean") | {"flight_date": "date"}
FLIGHTS_STAGING = [CsvColumn(name, TYPES.get(name, "string"), LENGTHS.get(name)) for name in S.STAGING_COLUMNS]
FARE_SALES = [
    CsvColumn("flight_id", "bigint", required=True),
    CsvColumn("fare_class", length=S.FARE_CLASS_LENGTH, required=True),
    CsvColumn("seat_capacity", "int", required=True),
    CsvColumn("passengers", "int", required=True),
    CsvColumn("average_fare", "decimal(10,2)", required=True),
    CsvColumn("ticket_revenue", "decimal(14,2)", required=True),
]


def hand_over(spark: SparkSession, table: DataFrame, columns: list[CsvColumn], folder: str) -> LoadedCsv:
    """Write the table's CSV files to ``folder``/csv and load them into ``folder``/table."""
    write_typed_csv(table.select([c.name for c in columns]), f"{folder}/csv")
    # These files were just written, so their quotes close.
    return load_typed_csv(spark, f"{folder}/csv", columns, f"{folder}/table", check_quotes=False)


def load_fare_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The modelled fare sales, by way of CSV files; those without a fare are rejected."""
    return hand_over(spark, J.sales(spark, folder), FARE_SALES, f"{J.warehouse_for(spark, folder)}-csv/fare_sales").rows()


def load_clean_flights_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned flights, by way of CSV files; the fare sales are handed over with them.

    Rejected records stay beside each table, with their text and the reason.
    """
    load_fare_sales_csv(spark, folder)
    return hand_over(spark, J.staging(spark, folder), FLIGHTS_STAGING, f"{J.warehouse_for(spark, folder)}-csv/flights_staging").rows()
