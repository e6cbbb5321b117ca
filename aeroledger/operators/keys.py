"""Dense surrogate keys and natural-key checks.

``assign_dense_ids`` numbers rows 1..N in a total order without funnelling the
data through one partition: a global sort range-partitions the rows (sampling
balances the ranges, so a hot leading key such as one busy date is split over
many tasks), each row notes its partition and position, the per-partition row
counts (one small row per partition) are turned into start offsets, and those
offsets are broadcast back. The tagged rows are stored as a table in the cluster's
shared folder first, so the counts and the final ids always come from the
same physical layout, even when an executor is lost and tasks rerun. As a
compressed table they take about a tenth of what a checkpoint of rows would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.sources.stored import stored

_PID = "__part"
_POS = "__pos"
_START = "__start"
_DIGEST = "__digest"
SORTED_ROWS = 500_000  # by one task
_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id keeps the partition in the upper bits


def sort_order(columns: list[str]) -> list[Column]:
    """Ascending order with NULLs last, as a relational ORDER BY would do."""
    return [F.col(c).asc_nulls_last() for c in columns]


def sorted_in_memory(df: DataFrame, order: list[Column]) -> DataFrame:
    """df in this order over all tasks, each with so few rows that it needs no disk to sort them.

    ``orderBy`` deals the rows out to a fixed number of tasks, however many there are.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // SORTED_ROWS + 1)
    return df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)


def assign_dense_ids(df: DataFrame, order: list[Column], id_column: str) -> DataFrame:
    """Prepend ``id_column`` = 1..N following ``order``.

    Rows tied on every column of ``order`` take consecutive ids in an arbitrary
    order among themselves; callers that need reproducible ids pass an order
    that only ties on identical rows.

    The result reads a ``stored`` table: write it out inside ``passing_tables`` to
    have that deleted afterwards.
    """
    tagged = stored(
        sorted_in_memory(df, order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.col(_PID).cast("bigint") * F.lit(_PARTITION_SHIFT),
        )
    )
    # One row per partition: bounded by the partition count, so the single
    # partition window and the broadcast below stay tiny at any data size.
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    starts = counts.select(
        _PID,
        F.coalesce(
            F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_START),
    )
    numbered = tagged.join(F.broadcast(starts), _PID).withColumn(
        id_column, (F.col(_START) + F.col(_POS) + F.lit(1)).cast("bigint")
    )
    return numbered.select(id_column, *df.columns)


def key_digest(keys: list[str]) -> Column:
    return F.xxhash64(*keys)


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Natural-key values that repeat or have a NULL part.

    Grouping compares NULLs as equal. ``row_count`` counts the rows of each
    key value and ``has_null`` tells whether any part is NULL.

    All rows are counted by a digest of eight bytes first. Only rows whose digest
    repeats, or whose key has a NULL, are then grouped by the key itself, so keys
    that merely share a digest are told apart. Both aggregates are partial on the
    map side, so a hot key costs one row per task.
    """
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    rows = df.select(*keys).withColumn(_DIGEST, key_digest(keys))
    suspects = rows.groupBy(_DIGEST).agg(F.count(F.lit(1)).alias("__n"), F.bool_or(has_null).alias("__null")).where("__n > 1 or __null")
    return (
        rows.join(suspects, _DIGEST, "left_semi")
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("has_null", has_null)
        .filter((F.col("row_count") > 1) | F.col("has_null"))
    )
