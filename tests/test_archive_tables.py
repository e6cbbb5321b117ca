"""Archives kept as table rows. All archives and flights are made up for the tests."""

from __future__ import annotations

import io
import zipfile

import duckdb
import pytest
from pyspark.sql import functions as F

from aeroledger.operators.turnarounds import INHERITED_AIRCRAFT_DELAY_SQL, inherited_aircraft_delay
from aeroledger.sources.archive_tables import archive_inventory, archive_lines, archive_ontime_rows, first_csv, rejected_archives


def packed(**files: str) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, text in files.items():
            z.writestr(name.replace("_csv", ".csv").replace("_CSV", ".CSV"), text)
    return out.getvalue()


@pytest.fixture(scope="module")
def archives(spark):
    good = packed(readme="x", B_CSV="h\n", a_csv='﻿ORIGIN,"FL_DATE",X\r\n ABC ,"2024, ""x""",1\r\n\r\nDEF\r\n,NA,')
    damaged = bytearray(good)
    damaged[damaged.index(b"ABC")] ^= 1
    rows = [("a.zip", good), ("b.zip", good[:-30]), ("c.zip", bytes(damaged)), ("d.zip", None), ("e.zip", packed(readme="x")), ("f.zip", b"<html>")]
    return spark.createDataFrame(rows, "archive_name string, content binary")


def test_lines(archives):
    found = [tuple(r) for r in archive_lines(archives).orderBy("file_name", "line_number").collect()]
    lines = ['ORIGIN,"FL_DATE",X', ' ABC ,"2024, ""x""",1', "", "DEF", ",NA,"]
    assert found == [("a.zip::B.CSV", 1, "h")] + [("a.zip::a.csv", i, line) for i, line in enumerate(lines, 1)]


def test_ontime_rows(archives):
    found = archive_ontime_rows(archives).select("FL_DATE", "ORIGIN", "DEST", "source_file").collect()
    assert [tuple(r)[:3] for r in found] == [('2024, "x"', " ABC ", None), (None, "DEF", None), ("NA", None, None)]
    assert {r["source_file"] for r in found} == {"a.zip::a.csv"}


def test_leading_blank_lines_and_open_quotes(spark):
    """Made-up files: the first starts with blank lines, the others hold a quote that never closes."""
    files = {
        "blank.zip": '\r\n\r\nORIGIN,DEST\r\nABC,"D\nE"\r\n5" X,F',
        "short.zip": 'ORIGIN,DEST\nABC,"DEF\n' + "GHI,JKL\n" * 50,
        "long.zip": 'ORIGIN,DEST\nABC,"DEF\n' + "GHI,JKL\n" * 50_000,
    }
    archives = spark.createDataFrame([(n, packed(a_csv=t)) for n, t in files.items()], "archive_name string, content binary")
    found = archive_ontime_rows(archives).select("ORIGIN", "DEST", "source_file").collect()
    assert sorted(map(tuple, found)) == [('5" X', "F", "blank.zip::a.csv"), ("ABC", "D\nE", "blank.zip::a.csv")]
    rejected = {r["archive_name"]: r["reason"] for r in rejected_archives(archives, first_csv, need_csv=True).collect()}
    assert rejected == dict.fromkeys(["short.zip", "long.zip"], "a quote stays open in a.csv")


def test_rejected(archives):
    assert {r["archive_name"] for r in rejected_archives(archives).collect()} == {"b.zip", "c.zip", "d.zip", "f.zip"}
    assert {r["archive_name"] for r in rejected_archives(archives, first_csv, need_csv=True).collect()} == {"b.zip", "c.zip", "d.zip", "e.zip", "f.zip"}


def test_inventory(archives):
    found = {(r["archive_name"], r["member"]): r for r in archive_inventory(archives).collect()}
    assert {k: r["status"] for k, r in found.items() if k[1] is None} == {(f"{n}.zip", None): "no csv" if n == "e" else "unreadable" for n in "bcdef"}
    second = found["a.zip", "a.csv"]
    assert (second["column_count"], second["columns"], second["differs_from_first"]) == (3, ["ORIGIN", "FL_DATE", "X"], True)
    assert second["sample"] == [' ABC ,"2024, ""x""",1', "", "DEF", ",NA,"] and found["a.zip", "B.CSV"]["sample"] == []
    with pytest.raises(ValueError):
        archive_inventory(archives.where("false"))


def test_archives_of_one_partition_spread_over_tasks(spark):
    rows = [(f"{i}.zip", packed(a_csv="h\n")) for i in range(12)]
    archives = spark.createDataFrame(rows, "archive_name string, content binary").coalesce(1)
    found = archive_lines(archives).select("file_name", F.spark_partition_id().alias("task")).collect()
    assert len(found) == 12 and len({r["task"] for r in found}) > 4


def test_inherited_delay(spark):
    rows = [
        ("T1", "2024-01-01", 600, "A", "B", 10, 20),
        ("T1", "2024-01-01", 600, "A", "B", 10, 20),
        ("T1", "2024-01-01", 800, "B", "C", 30, 5),
        ("T1", "2024-01-01", 900, "C", "D", -3, -9),
        ("T1", "2024-01-02", 700, "D", "E", 50, 50),
        ("T2", "2024-01-01", 700, "X", "B", 1, 14),
        ("T2", "2024-01-01", 900, "B", "X", 10, 0),
        (None, "2024-01-01", 900, "B", "X", 10, 0),
    ]
    names = "tail_number string, flight_date string, scheduled_departure_time int, origin_airport string, destination_airport string, departure_delay int, arrival_delay int"
    flights_staging = spark.createDataFrame(rows, names).selectExpr("*", "false cancelled", "false diverted")
    found = sorted(tuple(map(lambda v: float(v) if v is not None and not isinstance(v, str) else v, r)) for r in inherited_aircraft_delay(flights_staging).collect())
    assert found == [("B", 2.0, 1.0, 40.0, 30.0, 75.0), ("C", 1.0, 0.0, 0.0, 0.0, None)]
    flights_staging = flights_staging.toPandas()
    assert sorted(duckdb.sql(INHERITED_AIRCRAFT_DELAY_SQL).fetchall()) == [r[:5] for r in found]
