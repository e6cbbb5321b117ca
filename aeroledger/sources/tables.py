"""Readers and writers for the raw inputs and the derived tables.

Raw feeds are always read under a fixed text schema, never inferred, so a
column that happens to look numeric in one file cannot change type in another.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aeroledger import schemas as S

OPEN_FOLDERS = 12  # by one task


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


def read_ontime_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged monthly on-time rows, every field as text."""
    return read_table(spark, folder, "ontime_rows", S.ONTIME_RAW_SCHEMA)


def read_ontime_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly on-time CSV files under ``path``, every field as text.

    Each file is read with its own header, so a file whose columns come in
    another order, or with headers in another case or with spaces around
    them, binds every value to the right column; a column a file lacks is
    NULL. ``source_file`` is the file's name. One small header read per file
    (the file list is the monthly files, not the rows).
    """
    files = [
        r["path"]
        for r in spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(path).select("path").collect()
    ]
    frames = []
    for f in sorted(files):
        df = spark.read.option("header", True).option("inferSchema", False).csv(f)
        by_name = {c.strip().upper(): c for c in df.columns}
        frames.append(
            df.select(
                *[
                    (F.col(f"`{by_name[raw]}`") if raw in by_name else F.lit(None).cast("string")).alias(raw)
                    for raw, _ in S.ONTIME_COLUMNS
                ],
                F.lit(f.rstrip("/").rsplit("/", 1)[-1]).alias("source_file"),
            )
        )
    if not frames:
        return spark.createDataFrame([], S.ONTIME_RAW_SCHEMA)
    return merge_months(frames)


def merge_months(frames: list[DataFrame]) -> DataFrame:
    """Bag union of monthly frames aligned by column name.

    Columns missing from a month are NULL there; repeated rows stay.
    """
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def preview(df: DataFrame, order_by: list[str], n: int | None = 25) -> DataFrame:
    """An ordered look at a table: the first ``n`` rows, or a full sort with ``n=None``.

    With ``n`` set, Spark plans a top-k (each task keeps only ``n`` rows).
    """
    ordered = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return ordered if n is None else ordered.limit(n)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with a folder of header-carrying CSV parts."""
    df.write.mode("overwrite").option("header", True).csv(path)


@contextmanager
def folders_written_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let each task write to several folders at once, up to ``OPEN_FOLDERS``.

    Otherwise Spark sorts all rows by folder first, on disk if a task has many.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def materialize(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    sort_by: list[str] | None = None,
) -> None:
    """Rerunnable write of a derived table: the output is replaced, never appended.

    ``partition_by`` lays the table out in folders that queries filtering on
    those columns prune; ``sort_by`` orders rows inside each file so Parquet
    row-group statistics skip data for filters on the sort columns.
    """
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    if not partition_by:
        out.write.mode("overwrite").parquet(path)
        return
    with folders_written_side_by_side(df.sparkSession):
        out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    try:
        df.sparkSession.read.parquet(path)
    except AnalysisException:  # no rows made no partition, so nothing holds the columns yet
        df.limit(0).write.mode("overwrite").parquet(path)


def input_fingerprint(spark: SparkSession, path: str | list[str]) -> str:
    """Digest of the file listing (name, size, modification time) under ``path``
    (one path or several, listed in one job).

    Only file metadata is read: the ``content`` column of the binary-file
    source is never selected, so no data is loaded.
    """
    paths = [path] if isinstance(path, str) else list(path)
    listing = (
        spark.read.format("binaryFile")
        .load(paths)
        .select("path", "length", F.col("modificationTime").cast("string").alias("mtime"))
        .orderBy("path")
        .collect()
    )
    h = hashlib.sha256()
    for row in listing:
        h.update(f"{row['path']}|{row['length']}|{row['mtime']}\n".encode())
    return h.hexdigest()


class VersionedTable:
    """A table rewritten once per micro-batch into a new version folder.

    A batch writes version ``n`` from version ``n - 1`` plus its changes, then
    records ``n`` in a small ledger. A batch that is replayed after a failure
    simply rewrites the same version, so every batch lands exactly once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest_version(self, before: int | None = None) -> int | None:
        try:
            versions = self.spark.read.parquet(f"{self.root}/_ledger")
        except AnalysisException:
            return None
        if before is not None:
            versions = versions.filter(F.col("version") < before)
        return versions.agg(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        v = self.latest_version() if version is None else version
        return None if v is None else self.spark.read.parquet(f"{self.root}/v{v}")

    def commit(self, version: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/v{version}")
        self.spark.createDataFrame([(version,)], "version long").write.mode("append").parquet(f"{self.root}/_ledger")


class AlternatingTable:
    """A table that every micro-batch rewrites, in two folders by turns, so it never takes more than twice its size.

    A ledger says which folder holds what batch wrote. A batch that stops halfway leaves
    the last result untouched, and one that is replayed after it was recorded changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _last(self) -> tuple[int, int] | None:
        """The last batch recorded, and its folder's number."""
        try:
            ledger = self.spark.read.schema("batch long, slot int").parquet(f"{self.root}/_ledger")
        except AnalysisException:
            return None
        last = ledger.agg(F.max(F.struct("batch", "slot")).alias("last")).first()["last"]
        return last and (last["batch"], last["slot"])

    def read(self) -> DataFrame | None:
        last = self._last()
        return self.spark.read.parquet(f"{self.root}/slot{last[1]}") if last else None

    def update(self, batch: int, change: Callable[[DataFrame | None], DataFrame]) -> None:
        """Replace the table with what ``change`` makes of it (of None at first)."""
        last = self._last()
        if last and last[0] >= batch:
            return
        slot = 1 - last[1] if last else 0
        change(self.read()).write.mode("overwrite").parquet(f"{self.root}/slot{slot}")
        self.spark.createDataFrame([(batch, slot)], "batch long, slot int").coalesce(1).write.mode("append").parquet(f"{self.root}/_ledger")
