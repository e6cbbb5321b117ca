"""What a rerun builds again, what stops a load, and what a run leaves behind."""

from __future__ import annotations

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from aeroledger.operators.economics import DEFAULT_COST_MODEL
from aeroledger.operators.staging import clean_ontime_rows
from aeroledger.plans.refresh import STAGES, RefreshSettings, ValidationError
from aeroledger.plans.star import load_star_schema
from aeroledger.schemas import ONTIME_RAW_SCHEMA
from aeroledger.streaming.ontime import daily_airport_counts, stream_aircraft_positions, stream_clean_ontime, stream_daily_airport_delays


def test_a_new_cost_model_changes_economics_only():
    before = RefreshSettings().fingerprints("input")
    after = RefreshSettings(cost_model=replace(DEFAULT_COST_MODEL, fixed_cost=DEFAULT_COST_MODEL.fixed_cost + 1)).fingerprints("input")
    assert [s for s in STAGES if before[s] != after[s]] == ["flight_economics"]
    assert not set(before.values()) & set(RefreshSettings().fingerprints("other input").values())


def test_star_stages_build_what_they_need(spark, small, scratch):
    # Only these two tables are there: reading any other would fail.
    for t in ("airport_codes", "travelers"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{scratch}/in/{t}.parquet")
    for stage in ("airports", "customers"):
        assert load_star_schema(spark, f"{scratch}/in", f"{scratch}/wh", only=stage).read(stage).count() > 0
    assert set(os.listdir(f"{scratch}/wh/_stages")) == {"airports", "customers"}


def test_orphan_keys_stop_the_load_before_flights_are_written(spark, small, scratch):
    with pytest.raises(ValidationError, match="tail_number"):
        load_star_schema(spark, small, f"{scratch}/wh", only="star_flights", max_orphans=0)
    assert not os.path.exists(f"{scratch}/wh/star_load/rows")
    report = spark.read.parquet(f"{scratch}/wh/star_references")
    most = report.agg(F.max("orphan_rows")).first()[0]
    flights = load_star_schema(spark, small, f"{scratch}/wh", only="star_flights", max_orphans=most).read("star_flights")
    known = spark.read.parquet(f"{small}/tail_registry.parquet").select("tail_number")
    lost = flights.where("tail_number is not null").join(known, "tail_number", "left_anti").count()
    assert lost == report.where("relation = 'tail_number'").first()["orphan_rows"] > 0


def test_the_daily_stream_updates_each_key_once(spark, small, scratch):
    rows = spark.read.schema(ONTIME_RAW_SCHEMA).parquet(f"{small}/ontime_rows.parquet")
    rows.coalesce(1).write.parquet(f"{scratch}/landing")
    query = stream_daily_airport_delays(spark, f"{scratch}/landing", f"{scratch}/daily", f"{scratch}/progress")
    updated = sum(p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["numInputRows"])
    assert updated == daily_airport_counts(clean_ontime_rows(rows)).count()


def _landed(spark, small, scratch):
    """The on-time rows, arrived as six files."""
    rows = spark.read.schema(ONTIME_RAW_SCHEMA).parquet(f"{small}/ontime_rows.parquet")
    rows.repartition(6).write.parquet(f"{scratch}/landing")
    return f"{scratch}/landing"


def _batches(query):
    return [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]]


def test_the_daily_stream_takes_a_backlog_of_small_files_at_once(spark, small, scratch):
    query = stream_daily_airport_delays(spark, _landed(spark, small, scratch), f"{scratch}/daily", f"{scratch}/progress")
    assert len(_batches(query)) == 1


def test_aircraft_positions_take_a_backlog_of_small_files_at_once(spark, small, scratch):
    query = stream_aircraft_positions(spark, _landed(spark, small, scratch), f"{scratch}/positions", f"{scratch}/progress")
    assert len(_batches(query)) == 1


def test_the_staging_stream_takes_a_backlog_of_small_files_at_once(spark, small, scratch):
    query = stream_clean_ontime(spark, _landed(spark, small, scratch), f"{scratch}/staging", f"{scratch}/progress")
    assert len(_batches(query)) == 1
