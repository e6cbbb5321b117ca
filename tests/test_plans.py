"""Resumable refresh and restartable streams."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aeroledger.operators.staging import clean_ontime_rows
from aeroledger.plans.refresh import STAGES, Warehouse, refresh_flight_analytics
from aeroledger.schemas import ONTIME_RAW_SCHEMA
from aeroledger.sources.tables import AlternatingTable
from aeroledger.streaming.ontime import (
    daily_airport_counts,
    daily_airport_delays,
    headed_flights,
    latest_positions,
    stream_aircraft_positions,
    stream_clean_ontime,
    stream_daily_airport_delays,
)


def test_refresh_resumes_after_a_stop_and_reruns_identically(spark, small, scratch):
    raw = os.path.join(small, "ontime_rows.parquet")
    resumed, fresh = f"{scratch}/resumed", f"{scratch}/fresh"
    assert refresh_flight_analytics(spark, raw, resumed, stop_after="commercial_flights") is None
    first = refresh_flight_analytics(spark, raw, resumed).first()
    again = refresh_flight_analytics(spark, raw, resumed).first()
    other = refresh_flight_analytics(spark, raw, fresh).first()
    assert first == again == other
    assert first.staging_rows == first.flight_rows == spark.read.parquet(raw).count()
    assert first.fare_sales_rows == 3 * first.commercial_flights == 3 * first.economics_rows
    assert first.published_views == 8
    a, b = Warehouse(spark, resumed), Warehouse(spark, fresh)
    for t in STAGES:
        assert a.read(t).exceptAll(b.read(t)).count() == 0 and b.read(t).exceptAll(a.read(t)).count() == 0


def _land(spark, raw, landing, months):
    df = spark.read.schema(ONTIME_RAW_SCHEMA).parquet(raw)
    for m in months:
        df.filter(F.col("source_file").contains(f"_2024_{m:02d}_")).coalesce(1).write.mode("append").parquet(landing)


def test_streams_survive_restarts_without_loss_or_repeats(spark, small, scratch):
    raw = os.path.join(small, "ontime_rows.parquet")
    landing = f"{scratch}/landing"
    _land(spark, raw, landing, [1, 2, 3])
    stream_clean_ontime(spark, landing, f"{scratch}/staging", f"{scratch}/ck1")
    stream_daily_airport_delays(spark, landing, f"{scratch}/daily", f"{scratch}/ck2")
    _land(spark, raw, landing, range(4, 13))
    for _ in range(2):
        stream_clean_ontime(spark, landing, f"{scratch}/staging", f"{scratch}/ck1")
        stream_daily_airport_delays(spark, landing, f"{scratch}/daily", f"{scratch}/ck2")
    expected = clean_ontime_rows(spark.read.schema(ONTIME_RAW_SCHEMA).parquet(raw))
    got = spark.read.parquet(f"{scratch}/staging")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    daily = daily_airport_delays(AlternatingTable(spark, f"{scratch}/daily").read())
    batch = daily_airport_delays(daily_airport_counts(expected))
    assert daily.exceptAll(batch).count() == 0 and batch.exceptAll(daily).count() == 0


def test_aircraft_positions_ignore_the_order_of_arrival(spark, small, scratch):
    raw = os.path.join(small, "ontime_rows.parquet")
    for months in ([7, 8, 12], [1, 2, 7]):  # January's rows come after December's, and July's twice
        _land(spark, raw, f"{scratch}/landing", months)
        stream_aircraft_positions(spark, f"{scratch}/landing", f"{scratch}/positions", f"{scratch}/checkpoint")
    got = AlternatingTable(spark, f"{scratch}/positions").read()
    expected = latest_positions(headed_flights(clean_ontime_rows(spark.read.schema(ONTIME_RAW_SCHEMA).parquet(f"{scratch}/landing"))))
    assert got.count() == got.select("tail_number").distinct().count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0
    assert sorted(f for f in os.listdir(f"{scratch}/positions") if f.startswith("slot")) == ["slot0", "slot1"]


def test_latest_positions_are_found_without_sorting_all_flights(spark):
    rows = [
        ("A", "2024-01-02", 900, "X", False),
        ("A", "2024-01-02", 2359, "X", True),
        ("A", "2024-01-02", 2359, "X", False),
        ("A", "2024-01-02", 2359, "B", False),
        ("A", "2024-01-03", None, "Z", False),
        ("B", "1969-12-30", -5, "X", True),
        ("B", "1969-12-30", -7, "Y", False),
        ("C", None, 100, "X", False),
        (None, "2024-01-02", 100, "X", False),
    ]
    flights = spark.createDataFrame(rows, "tail_number string, day string, scheduled_departure_time int, airport string, diverted boolean")
    found = latest_positions(flights.withColumn("flight_date", F.to_date("day")).drop("day"))
    assert {(r[0], str(r[1]), *r[2:]) for r in found.collect()} == {("A", "2024-01-02", 2359, "X", False), ("B", "1969-12-30", -5, "X", True)}
    first = found._jdf.queryExecution().sparkPlan().toString().splitlines()
    aggregates = [line for line in first if "Aggregate(" in line]
    assert "HashAggregate(" in aggregates[-1] and "SortAggregate(" not in aggregates[-1]


def test_alternating_table_keeps_its_last_result_when_a_batch_stops(spark, scratch):
    table = AlternatingTable(spark, f"{scratch}/t")
    assert table.read() is None

    def add(current):
        return spark.range(1) if current is None else current.union(spark.range(1))

    def fail(current):
        raise RuntimeError("stopped")

    table.update(0, add)
    table.update(1, add)
    try:
        table.update(2, fail)
    except RuntimeError:
        pass
    table.update(1, add)  # replayed
    assert table.read().count() == 2
    table.update(2, add)
    assert table.read().count() == 3
