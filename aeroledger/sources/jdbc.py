"""Relational database import and export over JDBC.

These are thin, standard Spark reader and writer settings: partitioned reads
(one query per range of the partition column, run by the executors) and
batched inserts. They need a database reachable from every executor and its
JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Result of ``query``, read in ``num_partitions`` slices of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 2000,
    mode: str = "append",
    num_connections: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Insert ``df`` into ``table`` in batches of ``batch_size`` rows per statement.

    ``num_connections`` caps the concurrent writers (the partition count is
    reduced to it), so a large table does not open one connection per task.
    """
    out = df.coalesce(num_connections) if num_connections else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
