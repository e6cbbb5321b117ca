"""The reporting-carrier feed: monthly CSV files whose headers drift.

Files differ in header case, leading spaces, column order and even column
set, so a file can only be read through its own header. The lines arrive as
a table (file name, line number, line text); each file's header row is parsed
once into one small row of field positions, joined back to that file's data
lines, and every field is then picked by position. Splitting honours
double-quoted fields (city names hold commas).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger import schemas as S

# One CSV field after its leading comma: text and double-quoted runs up to the
# next comma outside quotes. A quote that is never closed is plain text. The
# line gets a comma in front, so an empty first field is still found.
CSV_FIELD = r',((?:[^",]++|"[^"]*+"|")*+)'


def split_csv_line(line: Column) -> Column:
    """Fields of one CSV line in order, without the quotes around them; doubled ones inside become one."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), 1)
    bare = F.transform(fields, lambda f: F.regexp_replace(f, r'^\s*"|"\s*$', ""))
    return F.when(line.contains('""'), F.transform(bare, lambda f: F.replace(f, F.lit('""'), F.lit('"')))).otherwise(bare)


def _header_fields(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda f: F.regexp_replace(f, r'^"|"$', ""))


def first_lines(lines: DataFrame) -> DataFrame:
    """file_name and line of every file's header."""
    return lines.where("line_number = 1").groupBy("file_name").agg(F.max("line").alias("line"))


def inspect_monthly_files(lines: DataFrame) -> DataFrame:
    """One row per file: ordered header fields as written, field count, data lines, status.

    Data lines are counted without reading their text.
    """
    counts = lines.groupBy("file_name").agg(
        F.count_if(F.col("line_number") > 1).alias("data_lines"),
        F.max((F.col("line_number") == 1).cast("int")).alias("__has_header"),
    )
    headers = first_lines(lines).select(F.col("file_name").alias("__file"), F.col("line").alias("__header"))
    per_file = counts.join(headers, F.col("file_name").eqNullSafe(F.col("__file")), "left")
    cols = F.when(F.col("__has_header") == 1, _header_fields(F.col("__header")))
    return per_file.select(
        "file_name",
        cols.alias("columns"),
        F.size(cols).cast("int").alias("column_count"),
        F.col("data_lines").cast("bigint"),
        F.when(F.col("__has_header") == 1, F.lit("ok")).otherwise(F.lit("no header")).alias("status"),
    )


def header_drift_report(lines: DataFrame) -> DataFrame:
    """Flag files whose ordered header differs from that of the first file by name.

    The inventory has one row per file, and the baseline is a one-row table
    joined on a constant key (a broadcast of a single row).
    """
    inv = inspect_monthly_files(lines).select("file_name", "columns")
    base = inv.agg(F.min_by(F.struct("file_name", "columns"), F.col("file_name")).alias("b")).select(
        F.col("b.file_name").alias("baseline_file"), F.col("b.columns").alias("__base_cols"), F.lit(1).alias("__k")
    )
    return (
        inv.withColumn("__k", F.lit(1))
        .join(F.broadcast(base), "__k")
        .select(
            "file_name",
            "baseline_file",
            (~F.coalesce(F.col("columns") == F.col("__base_cols"), F.lit(False)) & (F.col("file_name") != F.col("baseline_file"))).alias(
                "has_drift"
            ),
        )
    )


def header_positions(lines: DataFrame) -> DataFrame:
    """Per file, the 1-based position of each mapped field in its header (0 when absent)."""
    names = F.transform(split_csv_line(F.col("line")), lambda h: F.lower(F.regexp_replace(h, r"^\s+|\s+$", "")))
    hdr = lines.filter(F.col("line_number") == 1).select("file_name", names.alias("__names"))
    return hdr.select(
        "file_name",
        *[F.array_position(F.col("__names"), src).cast("int").alias(f"__p_{dst}") for src, dst, _ in S.STAR_FIELDS],
    )


def _typed(raw: Column, kind: str) -> Column:
    if kind == "date":
        return F.try_to_date(raw, "yyyy-MM-dd")
    if kind == "string":
        return raw
    if kind == "flag":
        return F.coalesce(raw.try_cast("decimal(38,18)") == 1, F.lit(False))
    return raw.try_cast(kind)


def _convertible(raw: Column, kind: str) -> Column:
    if kind == "string":
        return F.lit(True)
    probe = raw.try_cast("decimal(38,18)") if kind == "flag" else _typed(raw, kind)
    return raw.isNull() | probe.isNotNull()


MAX_BROADCAST_FILES = 100_000
REQUIRED = ("flight_date", "reporting_airline", "origin", "dest")


def parse_reporting_lines(lines: DataFrame) -> DataFrame:
    """Typed candidate rows, one per data line, with a ``__problem`` column.

    ``__problem`` is NULL for a usable row, else names the first failing field.
    """
    data = lines.filter(F.col("line_number") > 1)
    # One header row per file. A few files may hold all lines, so they aren't shuffled by name
    # while the headers are few. Lines of a file without a header find no field and are quarantined.
    headers = header_positions(lines)
    if headers.count() <= MAX_BROADCAST_FILES:
        headers = F.broadcast(headers)
    pos_cols = [f"__p_{d}" for _, d, _ in S.STAR_FIELDS]
    joined = data.join(headers, "file_name", "left").select(
        "file_name", "line_number", split_csv_line(F.col("line")).alias("__fields"), *pos_cols
    )
    fields = F.col("__fields")
    raws = {}
    for _, dst, _ in S.STAR_FIELDS:
        pos = F.col(f"__p_{dst}")
        raws[dst] = F.when(pos > 0, F.try_element_at(fields, pos))
    picked = joined.select("file_name", "line_number", *[raws[d].alias(f"__v_{d}") for _, d, _ in S.STAR_FIELDS])
    staged = picked.select(
        "file_name",
        "line_number",
        *[F.when(F.trim(F.col(f"__v_{d}")) != "", F.col(f"__v_{d}")).alias(f"__raw_{d}") for _, d, _ in S.STAR_FIELDS],
    )
    problem = None
    for _, dst, kind in S.STAR_FIELDS:
        raw = F.col(f"__raw_{dst}")
        checks = []
        if dst in REQUIRED:
            checks.append((raw.isNull(), f"missing {dst}"))
        checks.append((~_convertible(raw, kind), f"bad {dst}"))
        for cond, reason in checks:
            problem = F.when(cond, F.lit(reason)) if problem is None else problem.when(cond, F.lit(reason))
    return staged.select(
        "file_name",
        "line_number",
        *[_typed(F.col(f"__raw_{d}"), k).alias(d) for _, d, k in S.STAR_FIELDS],
        problem.alias("__problem"),
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Unusable data lines with their file, line number and reason."""
    return parsed.filter(F.col("__problem").isNotNull()).select(
        "file_name", "line_number", F.col("__problem").alias("reason")
    )


def usable_rows(parsed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return parsed.filter(F.col("__problem").isNull()).select(*carry, *[d for _, d, _ in S.STAR_FIELDS])


def star_id_order() -> list[Column]:
    names = [d for _, d, _ in S.STAR_FIELDS]
    rest = [c for c in names if c not in S.STAR_SORT_KEY]
    return [F.col(c).asc_nulls_last() for c in S.STAR_SORT_KEY + rest]
