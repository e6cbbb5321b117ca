"""Feeds that arrive late, in parts or malformed. All lines are made up for the tests."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from aeroledger.functions.text import nonzero_flag_prepared, whole_int_prepared
from aeroledger.plans.stream_jobs import stream_clean_ontime
from aeroledger.schemas import ONTIME_RAW_SCHEMA
from aeroledger.sources.reporting import parse_reporting_lines, quarantined_lines, split_csv_line, usable_rows
from aeroledger.sources.tables import materialize


def test_stream_reads_part_files_and_late_old_files(spark, small, scratch):
    rows = spark.read.schema(ONTIME_RAW_SCHEMA).parquet(f"{small}/ontime_rows.parquet").limit(90).repartition(3)
    rows.write.parquet(f"{scratch}/ontime_rows.parquet")
    assert stream_clean_ontime(spark, scratch).count() == 90
    rows.limit(20).coalesce(1).write.mode("append").parquet(f"{scratch}/ontime_rows.parquet")
    newest = max((f for f in os.scandir(f"{scratch}/ontime_rows.parquet") if f.name.endswith(".parquet")), key=lambda f: f.stat().st_mtime_ns)
    old = time.time() - 30 * 86400
    os.utime(newest.path, (old, old))
    assert stream_clean_ontime(spark, scratch).count() == 110


def test_fields_split_outside_quotes(spark):
    lines = {
        "a,b,,": ["a", "b", "", ""],
        '"Calsor, EL",x': ["Calsor, EL", "x"],
        'a,"say ""b, c"" now",d': ["a", 'say "b, c" now', "d"],
        'a, "b, c",d': ["a", "b, c", "d"],
        'a,"cut': ["a", "cut"],
        "": [""],
    }
    rows = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_csv_line(F.col("line")).alias("fields")).collect()
    assert {r["line"]: r["fields"] for r in rows} == lines


def test_quoted_header_and_file_without_header(spark):
    lines = [
        ("a.csv", 1, '" FlightDate ",Reporting_Airline,"Origin",OriginCityName,DEST'),
        ("a.csv", 2, '2024-01-02,AA,ABC,"X ""Y, Z""",DEF'),
        ("b.csv", 2, "2024-01-02,AA,ABC,X,DEF"),
    ]
    parsed = parse_reporting_lines(spark.createDataFrame(lines, "file_name string, line_number int, line string"))
    assert [(r["origin"], r["dest"]) for r in usable_rows(parsed).collect()] == [("ABC", "DEF")]
    assert [(r["file_name"], r["line_number"]) for r in quarantined_lines(parsed).collect()] == [("b.csv", 2)]


def test_numbers_are_not_rounded_into_range(spark):
    rows = spark.createDataFrame([("830.0000001",), ("830.0",), ("0.9999999",), ("-1",)], "s string")
    found = rows.select(whole_int_prepared(F.col("s")), nonzero_flag_prepared(F.col("s"))).collect()
    assert [tuple(r) for r in found] == [(None, True), (830, True), (None, False), (-1, True)]


def test_empty_partitioned_table_can_be_read(spark, scratch):
    materialize(spark.range(0).withColumn("year", F.lit(1)), f"{scratch}/t", partition_by=["year"])
    assert spark.read.parquet(f"{scratch}/t").columns == ["id", "year"]
