"""Cleaning rules on hand-built raw rows with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from aeroledger.operators.staging import clean_ontime_rows
from aeroledger.schemas import ONTIME_COLUMNS, ONTIME_RAW_SCHEMA


def raw_rows(spark, rows):
    """Raw text rows, made up for the tests; unspecified fields are NULL."""
    names = [r for r, _ in ONTIME_COLUMNS] + ["source_file"]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, ONTIME_RAW_SCHEMA)


def test_dates_in_every_layout(spark):
    df = raw_rows(
        spark,
        [
            {"FL_DATE": "2024-01-07"},
            {"FL_DATE": "1/7/2024 12:00:00 AM"},
            {"FL_DATE": "2/30/2024 12:00:00 AM"},
            {"FL_DATE": "2024-02-30"},
            {"FL_DATE": "12/31/2024"},
            {"FL_DATE": None},
        ],
    )
    got = [r.flight_date for r in clean_ontime_rows(df).collect()]
    assert got == [dt.date(2024, 1, 7), dt.date(2024, 1, 7), None, None, dt.date(2024, 12, 31), None]


def test_codes_are_trimmed_and_blank_is_null(spark):
    df = raw_rows(spark, [{"ORIGIN": " BOS ", "DEST": "  "}, {"ORIGIN": "\t", "DEST": "JFK"}, {"ORIGIN": "SEA", "DEST": "LAX"}])
    got = [(r.origin_airport, r.destination_airport, r.route) for r in clean_ontime_rows(df).collect()]
    assert got == [("BOS", None, None), (None, "JFK", None), ("SEA", "LAX", "SEA-LAX")]


def test_clock_times_and_departure_hour(spark):
    df = raw_rows(spark, [{"CRS_DEP_TIME": t} for t in ["0830", "830.0", "2400", "x", "830.5", None]])
    got = [(r.scheduled_departure_time, r.departure_hour) for r in clean_ontime_rows(df).collect()]
    assert got == [(830, 8), (830, 8), (2400, 24), (None, None), (None, None), (None, None)]


def test_flags_truncate_toward_zero(spark):
    df = raw_rows(spark, [{"CANCELLED": t} for t in ["1.00", "2", "0.5", "", None, "junk", "0"]])
    assert [r.cancelled for r in clean_ontime_rows(df).collect()] == [True, True, False, False, False, False, False]


def test_delays_flags_and_missing_markers(spark):
    df = raw_rows(spark, [{"ARR_DELAY": t} for t in ["14.00", "15.00", None, "NA", "-5.00", "NaN"]])
    rows = clean_ontime_rows(df).collect()
    assert [r.arrival_delay for r in rows] == [Decimal("14.00"), Decimal("15.00"), None, None, Decimal("-5.00"), None]
    assert [r.is_arrival_delayed_15 for r in rows] == [False, True, False, False, False, False]


def test_no_row_is_dropped_or_merged(spark):
    row = {"FL_DATE": "2024-03-01", "OP_UNIQUE_CARRIER": "DL", "ORIGIN": "ATL", "DEST": "BOS"}
    df = raw_rows(spark, [row, row, {"FL_DATE": "garbage"}])
    assert clean_ontime_rows(df).count() == 3


def test_months_merge_by_name_and_csv_round_trip(spark, scratch):
    from aeroledger.sources.tables import merge_months, preview, read_ontime_csv, write_csv

    jan = raw_rows(spark, [{"FL_DATE": "2024-01-07", "ORIGIN": "BOS", "DEST": "JFK"}]).drop("source_file")
    feb = raw_rows(spark, [{"FL_DATE": "2024-02-07", "ORIGIN": "SEA", "DEST": "LAX"}]).drop("source_file", "AIR_TIME")
    merged = merge_months([jan, feb, jan])
    assert merged.count() == 3 and merged.filter("AIR_TIME IS NULL").count() == 3
    # Columns written in another order are read back by header name.
    write_csv(merged.select(*reversed(merged.columns)), f"{scratch}/csv")
    back = read_ontime_csv(spark, f"{scratch}/csv")
    assert sorted(r.ORIGIN for r in back.collect()) == ["BOS", "BOS", "SEA"]
    assert [r.ORIGIN for r in preview(back, ["FL_DATE", "ORIGIN"], n=2).collect()] == ["BOS", "BOS"]
