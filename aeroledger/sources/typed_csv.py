"""CSV files in and out under a declared table: names, types, text lengths and required columns.

Values come back exactly as they were written: NULL and an empty text differ, and texts
may hold quotes, commas, backslashes and line breaks. Records that break the declaration
are set aside with their text and the reason, and the others load.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.sources.tables import materialize

# Quotes are doubled inside quoted fields, and white space belongs to the values.
DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
RECORDS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class CsvColumn:
    """A declared column. ``length`` limits a text's characters; a ``required`` value can't be NULL."""

    name: str
    type: str = "string"
    length: int | None = None
    required: bool = False


def write_typed_csv(df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """Replace ``path`` with CSV files whose first line names the columns.

    A file with line breaks inside quotes is read by one task, so files are kept to ``records_per_file``.
    """
    if len(df.columns) < 2:
        raise ValueError("NULL in a table's only column would be a blank line, which is no record")
    df.write.mode("overwrite").options(**DIALECT, nullValue="", emptyValue='""', maxRecordsPerFile=records_per_file).csv(path)


def _problem(columns: list[CsvColumn], malformed: Column) -> Column:
    """The first fault of a record, or NULL."""
    found = F.when(malformed, "wrong number of fields")
    for c in columns:
        raw = F.col(f"raw.`{c.name}`")
        if c.required:
            found = found.when(raw.isNull(), f"missing {c.name}")
        if c.type != "string":
            found = found.when(raw.isNotNull() & raw.try_cast(c.type).isNull(), f"{c.name} is no {c.type}")
        if c.length is not None:
            found = found.when(F.length(raw) > c.length, f"{c.name} is longer than {c.length}")
    return found


def files_with_open_quotes(lines: DataFrame) -> list[str]:
    """The files (few, unless a feed is broken) whose quotes don't pair up."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    files = lines.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.sum(quotes).alias("quotes"))
    return [r["file"] for r in files.where("quotes % 2 = 1").collect()]


def read_typed_csv(spark: SparkSession, path: str, columns: list[CsvColumn], check_quotes: bool = True) -> DataFrame:
    """Every record under ``path``: ``record`` (the typed columns), ``text`` and ``reason`` (both NULL unless it is rejected).

    Lines end in a line feed, and the first one of each file must name the declared columns in order,
    or the read fails. A quote that never closes would swallow the records behind it. Where a file's quotes
    don't pair up, each line is thus a record of its own, and lines with an odd quote are rejected.
    Finding such files takes a scan, which ``check_quotes=False`` saves for files that are known to be sound.
    """
    # Spark reads an empty text as NULL unless it has a mark of its own, which no value may equal.
    empty, whole = uuid.uuid4().hex, f"text_{uuid.uuid4().hex}"
    schema = ", ".join(f"`{c.name}` string" for c in columns) + f", {whole} string"
    options = DIALECT | {"nullValue": "", "emptyValue": empty, "maxCharsPerColumn": -1, "mode": "PERMISSIVE", "columnNameOfCorruptRecord": whole}

    def as_written(fields: str) -> Column:
        values = [F.col(f"{fields}`{c.name}`") for c in columns]
        return F.struct(*[F.when(v == empty, "").otherwise(v).alias(c.name) for v, c in zip(values, columns)]).alias("raw")

    records = spark.read.schema(schema).options(**options, multiLine=True, enforceSchema=False, columnPruning=False).csv(path)
    lines = spark.read.option("lineSep", "\n").text(path)
    broken = files_with_open_quotes(lines) if check_quotes else []
    if broken:
        records = records.where(~F.col("_metadata.file_path").isin(broken))
    records = records.select(as_written(""), F.col(whole).alias("text"), F.lit(False).alias("open"))
    if broken:
        header = F.replace("value", F.lit('"')) == ",".join(c.name for c in columns)
        parsed = F.from_csv("value", schema, {k: str(v) for k, v in options.items() if k not in ("header", "lineSep")})
        lines = lines.where(F.col("_metadata.file_path").isin(broken) & ~header & (F.col("value") != "")).select("value", parsed.alias("line"))
        is_open = F.regexp_count("value", F.lit('"')) % 2 == 1
        records = records.union(lines.select(as_written("line."), F.when(is_open, F.col("value")).otherwise(F.col(f"line.{whole}")), is_open))

    typed = F.struct(*[F.col(f"raw.`{c.name}`").try_cast(c.type).alias(c.name) for c in columns])
    reason = F.when(F.col("open"), "a quote stays open").otherwise(_problem(columns, F.col("text").isNotNull()))
    rebuilt = F.to_csv("raw", {k: str(v) for k, v in DIALECT.items() if k != "lineSep"} | {"emptyValue": '""'})
    return records.select("raw", typed.alias("record"), "text", reason.alias("reason")).select(
        "record", F.when(F.col("reason").isNotNull(), F.coalesce("text", rebuilt)).alias("text"), "reason"
    )


class LoadedCsv:
    """A table loaded from CSV files: its rows, and the records it rejected, kept side by side in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.records = spark.read.parquet(path)

    def rows(self) -> DataFrame:
        return self.records.where("not boolean(rejected)").select("record.*")

    def rejected(self) -> DataFrame:
        return self.records.where("boolean(rejected)").select("text", "reason")


def load_typed_csv(spark: SparkSession, source: str, columns: list[CsvColumn], target: str, check_quotes: bool = True) -> LoadedCsv:
    """Load the CSV files under ``source`` into ``target``, replacing earlier rows. The files are parsed once."""
    records = read_typed_csv(spark, source, columns, check_quotes)
    materialize(records.withColumn("rejected", F.col("reason").isNotNull()), target, partition_by=["rejected"])
    return LoadedCsv(spark, target)
