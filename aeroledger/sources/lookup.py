"""Tables laid out for lookups by any of several columns.

Rows are ordered along a Z-shaped curve through the hashes of the lookup columns: one
bit of each in turn. Rows with equal values in any one of them therefore share a fixed
part of their position, and lie in few of the files, whichever column is asked for. A
Bloom filter per row group and column then tells readers which ones can be skipped.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 10  # of each column's hash
FEW = 200  # values that a filter may name one by one


def curve_position(columns: list[str]) -> Column:
    """The hashes' bits, interleaved; the first bit of every column comes first."""
    hashes = [F.xxhash64(c) for c in columns]
    size = BITS * len(columns)
    bits = [
        F.shiftleft(F.shiftright(h, 63 - bit).bitwiseAND(F.lit(1)), size - 1 - (bit * len(columns) + i))
        for bit in range(BITS)
        for i, h in enumerate(hashes)
    ]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def write_lookup_table(df: DataFrame, path: str, columns: list[str], files: int | None = None, row_group_bytes: int = 16 << 20) -> None:
    """Replace the table at path by df, laid out for lookups by each of these columns.

    Rows are dealt by sampled ranges of the curve, ties spread by all of the row's
    columns, so a frequent value doesn't fill one file.
    """
    order = [F.col("__position"), F.xxhash64(*df.columns)]
    placed = df.withColumn("__position", curve_position(columns))
    dealt = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    writer = dealt.sortWithinPartitions("__position").drop("__position").write.mode("overwrite").option("parquet.block.size", row_group_bytes)
    for c in columns:
        # Row groups that list their values in a dictionary are skipped by it, the others by this filter.
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true").option(f"parquet.bloom.filter.expected.ndv#{c}", "20000")
    writer.parquet(path)


def matches(column: str, values: Iterable[str]) -> Column:
    """column equals one of a few values, stated so that each reaches the files' Bloom filters."""
    return reduce(or_, [F.col(column) == F.lit(v) for v in sorted(values)], F.lit(False))


def look_up(table: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The rows of table whose column is among the values of wanted (one column, repeats and NULLs allowed)."""
    wanted = wanted.select(F.col(wanted.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
    some = [r[0] for r in wanted.limit(FEW + 1).collect()]
    if len(some) <= FEW:
        return table.where(matches(column, some))
    return table.join(wanted, column, "left_semi").select(*table.columns)
