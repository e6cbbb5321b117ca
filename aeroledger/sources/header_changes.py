"""What changed in the headers of monthly files: columns that came, went, moved or are written in another way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.sources.reporting import first_lines, split_csv_line


def longest_rising(places: Column) -> Column:
    """A longest rising subsequence of an array of different numbers.

    Each number goes to the end of the longest run found so far that it can extend.
    Runs of equal length are told apart by their numbers, so reruns agree.
    """
    none = F.array().cast("array<bigint>")

    def extend(runs: Column, place: Column) -> Column:
        fitting = F.filter(runs, lambda run: F.element_at(run, -1) < place)
        longest = F.array_max(F.transform(fitting, lambda run: F.struct(F.size(run).alias("length"), run.alias("run"))))
        return F.concat(runs, F.array(F.concat(F.coalesce(longest["run"], none), F.array(place))))

    runs = F.aggregate(places, F.array().cast("array<array<bigint>>"), extend)
    best = F.array_max(F.transform(runs, lambda run: F.struct(F.size(run).alias("length"), run.alias("run"))))
    return F.coalesce(best["run"], none)


def header_changes(lines: DataFrame) -> DataFrame:
    """Each file's header against that of the first file by name.

    Returns file_name, baseline_file and four lists of column names: added, removed, moved and
    respelled. Names are compared without case and outer spaces. Two headers are aligned by the
    longest common subsequence of their names, so moved holds the fewest columns whose move explains
    the new order. respelled holds names, as this file writes them, that the first file writes in
    another way. Where a header repeats a name, its first place counts. Files without a header
    aren't listed. There is one row per file, so only the headers are ever compared.
    """
    written = split_csv_line(F.col("line"))
    names = F.array_distinct(F.transform(written, lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))))
    headers = first_lines(lines).where("line is not null").select("file_name", written.alias("written"), names.alias("names"))
    first = headers.agg(F.min_by(F.struct("file_name", "written", "names"), "file_name").alias("first"))
    both = headers.withColumn("one", F.lit(1)).join(F.broadcast(first.withColumn("one", F.lit(1))), "one")
    common = F.array_intersect("names", "first.names")
    places = F.transform(common, lambda name: F.array_position("first.names", name))
    both = both.withColumns({"common": common, "places": places}).withColumn("in_order", longest_rising(F.col("places")))
    moved = F.filter("common", lambda name: ~F.array_contains("in_order", F.array_position("first.names", name)))
    known = F.filter("written", lambda c: F.array_contains("common", F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))))
    return both.select(
        "file_name",
        F.col("first.file_name").alias("baseline_file"),
        F.array_except("names", "first.names").alias("added"),
        F.array_except("first.names", "names").alias("removed"),
        moved.alias("moved"),
        F.array_except(known, "first.written").alias("respelled"),
    )
