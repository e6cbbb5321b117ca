"""CSV files under a declared table. All records are made up for the tests."""

from __future__ import annotations

import os

import pytest

from aeroledger.sources.typed_csv import CsvColumn, load_typed_csv, write_typed_csv

TEXTS = [None, "", " a ", 'q"x', '"', '""', "a,b", "\\", '\\"', "a\\", "l1\nl2", "r\rx", "crlf\r\ny", "\n", "São ☃ 😀", "#c", "null", "\u0000z", "x" * 300_000]


def test_values_come_back_as_written(spark, scratch):
    rows = spark.createDataFrame([(t, i, t) for i, t in enumerate(TEXTS)], "first string, n int, last string")
    columns = [CsvColumn("first"), CsvColumn("n", "int"), CsvColumn("last")]
    for data in (rows, rows.where("n < 3"), rows.where("false")):
        write_typed_csv(data, f"{scratch}/csv", records_per_file=2)
        loaded = load_typed_csv(spark, f"{scratch}/csv", columns, f"{scratch}/table")
        assert sorted(loaded.rows().collect(), key=lambda r: r["n"]) == sorted(data.collect(), key=lambda r: r["n"])
        assert loaded.rows().schema == data.schema and loaded.rejected().count() == 0


def _load(spark, scratch, files: dict[str, str]):
    os.mkdir(f"{scratch}/csv")
    for name, text in files.items():
        with open(f"{scratch}/csv/{name}", "w", newline="") as f:
            f.write(text)
    columns = [CsvColumn("code", length=3, required=True), CsvColumn("n", "int"), CsvColumn("note")]
    loaded = load_typed_csv(spark, f"{scratch}/csv", columns, f"{scratch}/table")
    return {tuple(r) for r in loaded.rows().collect()}, {tuple(r) for r in loaded.rejected().collect()}


def test_bad_records_are_kept_with_their_reasons(spark, scratch):
    text = 'code,n,note\na,1,b\na,1\na,1,b,c\n"x\ny",zz,"q""r"\n\nlong,5,\n,6,\nb,99999999999,\nc,7,"two\nlines"\n'
    rows, rejected = _load(spark, scratch, {"a.csv": text})
    assert rows == {("a", 1, "b"), ("c", 7, "two\nlines")}
    assert rejected == {
        ("a,1", "wrong number of fields"),
        ("a,1,b,c", "wrong number of fields"),
        ('"x\ny",zz,"q""r"', "n is no int"),
        ("long,5,", "code is longer than 3"),
        (",6,", "missing code"),
        ("b,99999999999,", "n is no int"),
    }


def test_an_open_quote_costs_one_record(spark, scratch):
    files = {"open.csv": 'code,n,note\na,1,"x, y"\nb,2,"open\nc,3,\nd,4,""\ne,5\n', "sound.csv": 'code,n,note\nf,6,"two\nlines"\n'}
    rows, rejected = _load(spark, scratch, files)
    assert rows == {("a", 1, "x, y"), ("c", 3, None), ("d", 4, ""), ("f", 6, "two\nlines")}
    assert rejected == {('b,2,"open', "a quote stays open"), ("e,5", "wrong number of fields")}


def test_files_must_name_the_declared_columns(spark, scratch):
    with pytest.raises(Exception, match="(?i)header"):
        _load(spark, scratch, {"a.csv": "n,code,note\n1,a,b\n"})
