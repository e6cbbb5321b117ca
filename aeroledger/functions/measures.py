"""Aggregate measures shared by every report.

Conventions: sums of money are ``decimal(20,2)``; ratios and means are computed
in exact decimal arithmetic and rounded once, half away from zero; a zero
divisor gives NULL (``try_divide``), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
PCT = "decimal(10,2)"
MEAN = "decimal(14,2)"
RATE4 = "decimal(12,4)"


def ratio(
    num: Column,
    den: Column,
    scale: int = 2,
    times: int = 1,
    out: str | None = None,
    num_scale: int = 2,
) -> Column:
    """``round(num * times / den, scale)`` with NULL for a zero divisor.

    Operands are cast to narrow decimals first so that Spark's decimal
    division keeps at least 14 fractional digits before the single rounding.
    """
    n = num.cast(f"decimal({18 + num_scale},{num_scale})")
    if times != 1:
        n = n * F.lit(times).cast(f"decimal({len(str(times))},0)")
    q = F.round(F.try_divide(n, den.cast("decimal(20,2)")), scale)
    return q.cast(out or f"decimal(14,{scale})")


def mean(c: Column, scale: int = 2, out: str = MEAN) -> Column:
    """Mean of the non-NULL values as sum / count, rounded once."""
    return ratio(F.sum(c), F.count(c), scale=scale, out=out)


def share_pct(c: Column) -> Column:
    """Percentage of rows where the boolean ``c`` is true (NULL counts as false)."""
    return ratio(F.count_if(F.coalesce(c, F.lit(False))), F.count(F.lit(1)), times=100, out=PCT)


def money_sum(c: Column) -> Column:
    return F.sum(c).cast(MONEY)


def count_rows() -> Column:
    return F.count(F.lit(1))


class RowMeasures:
    """Counts, means and shares over one row per flight."""

    def rows(self) -> Column:
        return count_rows()

    def mean(self, column: str) -> Column:
        return mean(F.col(column))

    def share_pct(self, flag: str) -> Column:
        return share_pct(F.col(flag))

    def seat_miles(self) -> Column:
        return F.sum(F.col("seat_capacity") * F.col("distance"))


class MergedMeasures(RowMeasures):
    """The same over partial sums, in which a row stands for many flights (``operators.partial_sums``)."""

    def rows(self) -> Column:
        return F.coalesce(F.sum("flights"), F.lit(0)).cast("bigint")

    def mean(self, column: str) -> Column:
        return ratio(F.sum(column), F.sum(f"{column}_known"), out=MEAN)

    def share_pct(self, flag: str) -> Column:
        return ratio(F.sum(flag), F.sum("flights"), times=100, out=PCT)

    def seat_miles(self) -> Column:
        return F.sum("seat_miles")


OF_ROWS = RowMeasures()


def core_measures(of: RowMeasures = OF_ROWS) -> dict[str, Column]:
    """Flights, passengers, money, margin and weighted load factor (economics rows)."""
    return {
        "total_flights": of.rows(),
        "total_passengers": F.sum("passengers").cast("bigint"),
        "total_revenue": money_sum(F.col("ticket_revenue")),
        "total_operating_cost": money_sum(F.col("estimated_operating_cost")),
        "total_profit": money_sum(F.col("estimated_profit")),
        "profit_margin_pct": ratio(F.sum("estimated_profit"), F.sum("ticket_revenue"), times=100, out=PCT),
        "weighted_load_factor_pct": ratio(F.sum("passengers"), F.sum("seat_capacity"), times=100, out=PCT),
    }


def delay_measures(of: RowMeasures = OF_ROWS) -> dict[str, Column]:
    return {
        "average_arrival_delay": of.mean("arrival_delay"),
        "arrival_delay_rate_pct": of.share_pct("is_arrival_delayed_15"),
    }
