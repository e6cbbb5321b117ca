"""Headers that drift from file to file. All headers are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from aeroledger.plans import star_jobs as SJ
from aeroledger.sources.header_changes import header_changes, longest_rising

SCHEMA = "file_name string, line_number int, line string"


def changes(spark, headers: dict[str, str | None]) -> dict[str, tuple]:
    lines = [(name, 1, line) for name, line in headers.items()] + [(name, 2, "1,2") for name in headers]
    found = header_changes(spark.createDataFrame(lines, SCHEMA)).drop("baseline_file").collect()
    return {r["file_name"]: tuple(r)[1:] for r in found}


def test_added_removed_moved_and_respelled_columns(spark):
    found = changes(
        spark,
        {
            "01.csv": "Date,Carrier,Origin,Dest,Delay",
            "02.csv": "Date,Carrier,Origin,Dest,Delay",
            "03.csv": "Delay,Date,Carrier,Origin,Dest",
            "04.csv": 'Date, carrier ,"Tail, number",Origin,Delay',
            "05.csv": "Dest,Dest,Date",
            "06.csv": "",
            "07.csv": None,
        },
    )
    assert found == {
        "01.csv": ([], [], [], []),
        "02.csv": ([], [], [], []),
        "03.csv": ([], [], ["delay"], []),
        "04.csv": (["tail, number"], ["dest"], [], [" carrier "]),
        "05.csv": ([], ["carrier", "origin", "delay"], found["05.csv"][2], []),
        "06.csv": ([""], ["date", "carrier", "origin", "dest", "delay"], [], []),
    }
    assert len(found["05.csv"][2]) == 1


def test_no_lines_and_no_headers(spark):
    assert header_changes(spark.createDataFrame([], SCHEMA)).collect() == []
    assert header_changes(spark.createDataFrame([("a.csv", 2, "x")], SCHEMA)).collect() == []


def test_longest_rising_subsequence_against_all_subsets(spark):
    draw = random.Random(5)
    cases = [draw.sample(range(20), n) for n in range(9) for _ in range(6)]
    rows = spark.createDataFrame([(c,) for c in cases], "places array<bigint>").select("places", longest_rising(F.col("places")).alias("kept"))
    for places, kept in rows.collect():
        rising = [s for n in range(len(places) + 1) for s in combinations(places, n) if list(s) == sorted(s)]
        assert tuple(kept) in rising and len(kept) == max(map(len, rising))


def test_files_with_drift_have_changes(spark, small):
    drift = {r["file_name"]: r["has_drift"] for r in SJ.header_drift_report(spark, small).collect()}
    found = {r["file_name"]: any([r["added"], r["removed"], r["moved"], r["respelled"]]) for r in SJ.header_changes(spark, small).collect()}
    assert found == drift
