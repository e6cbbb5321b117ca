"""Runnable streaming jobs: each takes a Spark session and the folder holding
the raw tables, drains the on-time stream that has arrived, and returns the
resulting table. Progress is kept in the shared work folder, so rerunning a
job neither loses nor repeats rows."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from aeroledger.session import shared_work_dir
from aeroledger.sources.tables import AlternatingTable
from aeroledger.streaming import ontime as ST


def _root(spark: SparkSession, folder: str, job: str) -> str:
    key = hashlib.sha256(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/aeroledger/stream-{job}-{key}"


def _feed(folder: str) -> str:
    """The on-time files: single ones, or folders of part files."""
    return f"{folder}/ontime_rows*.parquet"


def stream_clean_ontime(spark: SparkSession, folder: str) -> DataFrame:
    root = _root(spark, folder, "staging")
    ST.stream_clean_ontime(spark, _feed(folder), f"{root}/flights_staging", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/flights_staging")


def stream_daily_airport_delays(spark: SparkSession, folder: str) -> DataFrame:
    root = _root(spark, folder, "daily-delays")
    ST.stream_daily_airport_delays(spark, _feed(folder), f"{root}/daily", f"{root}/_checkpoint")
    return ST.daily_airport_delays(AlternatingTable(spark, f"{root}/daily").read())


def stream_aircraft_positions(spark: SparkSession, folder: str) -> DataFrame:
    root = _root(spark, folder, "positions")
    ST.stream_aircraft_positions(spark, _feed(folder), f"{root}/positions", f"{root}/_checkpoint")
    return AlternatingTable(spark, f"{root}/positions").read()
