"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from aeroledger.session import shared_work_dir

BROADCAST_BYTES = 64 << 20
_open_scopes: list[list[str]] = []


def new_table(spark: SparkSession) -> str:
    """A path for a table that nothing else uses."""
    return f"{shared_work_dir(spark)}/tables/{uuid4().hex}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def delete_table(spark: SparkSession, path: str) -> None:
    """Delete a table whose path came from ``new_table``."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def stored(df: DataFrame) -> DataFrame:
    """Write df as a table in the shared folder and read it back.

    What it holds is computed once and survives the loss of executors.
    """
    path = new_table(df.sparkSession)
    if _open_scopes:
        _open_scopes[-1].append(path)
    return write_table(df, path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are ``stored`` inside once it ends; what is needed afterwards must be ``kept``."""
    _open_scopes.append([])
    try:
        yield
    finally:
        for path in _open_scopes.pop():
            delete_table(spark, path)


def kept(df: DataFrame) -> DataFrame:
    """Store df so that it outlives the innermost ``passing_tables``."""
    inner = _open_scopes.pop() if _open_scopes else None
    try:
        return stored(df)
    finally:
        if inner is not None:
            _open_scopes.append(inner)


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of df, a stored table, if its rows take at most max_bytes; beyond that Spark joins by shuffle."""

    def width(value: F.Column, kind: DataType) -> F.Column:
        if isinstance(kind, (StringType, BinaryType)):
            return F.coalesce(F.octet_length(value), F.lit(0)) + 16
        if isinstance(kind, ArrayType):
            fields = len(kind.elementType) if isinstance(kind.elementType, StructType) else 1
            return F.coalesce(F.size(value), F.lit(0)) * (8 * fields + 16 * (fields > 1)) + 24
        return F.lit(8)

    row = sum((width(F.col(f.name), f.dataType) for f in df.schema), F.lit(16))
    size = df.agg(F.sum(row.cast("long"))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df
