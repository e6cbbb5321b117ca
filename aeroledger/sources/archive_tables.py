"""Monthly ZIP archives kept as table rows (archive_name, content), read into lines and rows.

An archive can't be split, so each is read by one task, member by member, and
handed on in bounded batches. What a failed download left behind gives no rows at
all: every file that would be read is first checked to its end.
"""

from __future__ import annotations

import csv
import io
import itertools
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.schemas import ONTIME_RAW_SCHEMA

BATCH_ROWS = 20_000
SAMPLE_LINES = 5


class Unsound(Exception):
    """An archive that can't be used, with the reason."""


def every_csv(names: list[str]) -> list[str]:
    return [n for n in names if n.lower().endswith(".csv")]


def first_csv(names: list[str]) -> list[str]:
    return [n for n in names if n.endswith(".csv")][:1]


def csv_records(archive: zipfile.ZipFile, member: str, *more: str) -> Iterator[list[str]]:
    """The records of a CSV file, blank lines left out, and of more lines behind it."""
    with archive.open(member) as f:
        lines = io.TextIOWrapper(f, encoding="utf-8-sig", errors="replace", newline="")
        yield from filter(None, csv.reader(itertools.chain(lines, more)))


def quotes_close(archive: zipfile.ZipFile, member: str) -> bool:
    """Whether a line behind the file is read as a record of its own, and not as part of a quoted field."""
    last = None
    try:
        for last in csv_records(archive, member, "end"):
            pass
    except csv.Error:  # an open quote made a field longer than any can be
        return False
    return last == ["end"]


def open_archive(content: bytes | None, choose: Callable[[list[str]], list[str]], records: bool = False) -> tuple[zipfile.ZipFile, list[str]]:
    """The archive and its chosen members, all of which have passed their checksum; for ``records`` their quotes close too."""
    if content is None:
        raise Unsound("no content")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = choose(archive.namelist())
        for member in members:
            with archive.open(member) as f:
                while f.read(1 << 20):
                    pass
    except (zipfile.BadZipFile, zlib.error, EOFError, OSError, NotImplementedError, RuntimeError, ValueError) as e:
        raise Unsound(f"unreadable: {e}") from e
    for member in members if records else []:
        if not quotes_close(archive, member):
            raise Unsound(f"a quote stays open in {member}")
    return archive, members


def lines_of(archive: zipfile.ZipFile, member: str) -> Iterator[str]:
    """Lines end at a line feed, with or without a carriage return before it."""
    with archive.open(member) as f:
        for line in io.TextIOWrapper(f, encoding="utf-8-sig", errors="replace", newline="\n"):
            yield line.removesuffix("\n").removesuffix("\r") if line.endswith("\n") else line


def _rows(archives: DataFrame, schema: str, names: list[str], read: Callable[[str, bytes | None], Iterator[tuple]]) -> DataFrame:
    """read(archive_name, content) of every archive."""
    arrow = pa.schema([(n, pa.int32() if n == "line_number" else pa.string()) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("archive_name"), batch.column("content")):
                held: list[tuple] = []
                for row in read(name.as_py(), content.as_py()):
                    held.append(row)
                    if len(held) == BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)
                        held = []
                if held:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), arrow)], schema=arrow)

    # A given number of partitions, as Spark would join small ones again; archives are small until they are unzipped.
    spread = archives.select("archive_name", "content").repartition(max(1, archives.count()))
    return spread.mapInArrow(run, schema)


def archive_lines(archives: DataFrame) -> DataFrame:
    """file_name, line_number (from 1, header included) and line of every CSV file in the sound archives."""

    def read(name: str, content: bytes | None) -> Iterator[tuple]:
        try:
            archive, members = open_archive(content, every_csv)
        except Unsound:
            return
        for member in members:
            for i, line in enumerate(lines_of(archive, member), 1):
                yield f"{name}::{member}", i, line

    return _rows(archives, "file_name string, line_number int, line string", ["file_name", "line_number", "line"], read)


def archive_ontime_rows(archives: DataFrame) -> DataFrame:
    """Raw on-time rows from the first CSV file of each sound archive, bound by its own header.

    Values stay as written. Empty fields and absent columns are null. A file with a quote
    that never closes gives no rows, as it can't be told where its records end.
    """
    names = [f.name for f in ONTIME_RAW_SCHEMA.fields if f.name != "source_file"]

    def read(name: str, content: bytes | None) -> Iterator[tuple]:
        try:
            archive, members = open_archive(content, first_csv, records=True)
        except Unsound:
            return
        for member in members:
            records = csv_records(archive, member)
            header = next(records, [])
            places = [header.index(n) if n in header else len(header) + 10_000 for n in names]
            for record in records:
                yield *((record[p] or None) if p < len(record) else None for p in places), f"{name}::{member}"

    return _rows(archives, ", ".join(f"{n} string" for n in [*names, "source_file"]), [*names, "source_file"], read)


def rejected_archives(archives: DataFrame, choose: Callable[[list[str]], list[str]] = every_csv, need_csv: bool = False) -> DataFrame:
    """archive_name and reason of every archive that gives no rows because it is unsound, or lacks a CSV file with closed quotes where one is needed."""

    def read(name: str, content: bytes | None) -> Iterator[tuple]:
        try:
            if not open_archive(content, choose, records=need_csv)[1] and need_csv:
                yield name, "no CSV file"
        except Unsound as e:
            yield name, str(e)

    return _rows(archives, "archive_name string, reason string", ["archive_name", "reason"], read)


def archive_inventory(archives: DataFrame) -> DataFrame:
    """One row per CSV file, or per archive without a usable one: header, first lines, and whether the header differs from the first file's."""
    if archives.isEmpty():
        raise ValueError("there are no archives to inspect")

    def read(name: str, content: bytes | None) -> Iterator[tuple]:
        try:
            archive, members = open_archive(content, every_csv)
        except Unsound:
            yield name, None, "unreadable", None, None, None
            return
        if not members:
            yield name, None, "no csv", None, None, None
        for i, member in enumerate(members):
            lines = [line for _, line in zip(range(SAMPLE_LINES + 1), lines_of(archive, member))]
            header = next(csv.reader(lines[:1]), [])
            # A unit separator can't stand in a header, so it parts the fields on their way to Spark.
            yield name, member, "ok", "\x1f".join(header), "\x1f".join(lines[1:]) if lines[1:] else None, f"{i:08d}"

    names = ["archive_name", "member", "status", "header", "lines", "place"]
    found = _rows(archives, ", ".join(f"{n} string" for n in names), names, read)
    columns = F.when(F.col("status") == "ok", F.split("header", "\x1f"))
    sample = F.when(F.col("status") == "ok", F.coalesce(F.split("lines", "\x1f"), F.array().cast("array<string>")))
    found = found.select("archive_name", "member", "status", columns.alias("columns"), sample.alias("sample"), "place").persist()
    first = found.where("status = 'ok'").orderBy("archive_name", "place").select("columns").first()
    differs = F.col("columns") != F.array(*[F.lit(c) for c in first["columns"]]) if first else F.lit(None).cast("boolean")
    count = F.when(F.col("status") == "ok", F.size("columns"))
    return found.select("archive_name", "member", "status", count.alias("column_count"), "columns", "sample", differs.alias("differs_from_first"))
