"""Modelled fare sales: seat capacity, passengers and three fare-class rows per flight.

The model's rules (capacity bands by distance, a seasonal load factor, a class
split that conserves passengers, a distance-based base fare with per-class
multipliers, noise and floors) are applied as column expressions on each
flight row, with every random value taken from ``functions.draws``. The only
row multiplication is a three-way ``inline``; nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.functions import draws


@dataclass(frozen=True)
class FareClass:
    name: str
    seat_share: float
    fare_multiplier: float
    fare_floor_cents: int


@dataclass(frozen=True)
class FareModel:
    seed: int = 42
    # (upper distance bound, lowest seats, highest seats); the last band is open.
    capacity_bands: tuple[tuple[float, int, int], ...] = ((600.0, 76, 150), (1500.0, 140, 200), (float("inf"), 180, 290))
    base_load: float = 0.76
    peak_months: tuple[int, ...] = (3, 6, 7, 8, 11, 12)
    peak_uplift: float = 0.06
    weekend_days: tuple[int, ...] = (4, 5, 6)  # Friday to Sunday, Monday = 0
    weekend_uplift: float = 0.03
    load_sd: float = 0.07
    load_min: float = 0.48
    load_max: float = 0.98
    base_fare: float = 165.0
    fare_per_mile: float = 0.055
    fare_sd: float = 18.0
    base_fare_min: float = 120.0
    noise_low: float = 0.90
    noise_high: float = 1.12
    # Economy takes its share plus whatever the floored shares leave over.
    classes: tuple[FareClass, ...] = (
        FareClass("Economy", 0.82, 1.00, 11000),
        FareClass("Premium Economy", 0.12, 1.65, 18000),
        FareClass("Business", 0.06, 2.90, 32000),
    )


DEFAULT_MODEL = FareModel()


def seat_capacity(distance: Column, u: Column, model: FareModel = DEFAULT_MODEL) -> Column:
    """Uniform seat count from the distance band; a missing distance gives 0."""
    d = distance.cast("double")
    expr = None
    for upper, low, high in model.capacity_bands:
        seats = draws.uniform_int(u, low, high)
        cond = d < F.lit(upper) if upper != float("inf") else d.isNotNull()
        expr = F.when(cond, seats) if expr is None else expr.when(cond, seats)
    return expr.otherwise(F.lit(0)).cast("int")


def load_factor(flight_date: Column, z: Column, model: FareModel = DEFAULT_MODEL) -> Column:
    peak = F.when(F.month(flight_date).isin(*model.peak_months), F.lit(1.0)).otherwise(F.lit(0.0))
    weekend = F.when(F.weekday(flight_date).isin(*model.weekend_days), F.lit(1.0)).otherwise(F.lit(0.0))
    raw = (
        F.lit(model.base_load)
        + F.lit(model.peak_uplift) * peak
        + F.lit(model.weekend_uplift) * weekend
        + F.lit(model.load_sd) * z
    )
    return F.least(F.greatest(raw, F.lit(model.load_min)), F.lit(model.load_max))


def with_flight_draws(flights: DataFrame, model: FareModel = DEFAULT_MODEL) -> DataFrame:
    """Per-flight capacity, passengers, class split and base fare."""
    key = [F.col("flight_id")]
    (u_cap,) = draws.uniforms(model.seed, "capacity", key, 1)
    l1, l2 = draws.uniforms(model.seed, "load", key, 2)
    b1, b2 = draws.uniforms(model.seed, "base_fare", key, 2)
    dist = F.col("distance").cast("double")
    raw_base = F.lit(model.base_fare) + dist * F.lit(model.fare_per_mile) + F.lit(model.fare_sd) * draws.standard_normal(b1, b2)
    econ, *others = model.classes
    split = {
        f"__pax_{i + 1}": F.floor(F.lit(c.seat_share) * F.col("__pax")).cast("int") for i, c in enumerate(others)
    }
    return (
        flights.withColumn("__seats", seat_capacity(F.col("distance"), u_cap, model))
        .withColumn(
            "__pax",
            F.floor(F.col("__seats") * load_factor(F.col("flight_date"), draws.standard_normal(l1, l2), model)).cast("int"),
        )
        .withColumns(split)
        .withColumn("__pax_0", F.col("__pax") - sum((F.col(k) for k in split), F.lit(0)))
        # greatest() skips NULLs, so keep a missing distance missing.
        .withColumn("__base", F.when(dist.isNotNull(), F.greatest(raw_base, F.lit(model.base_fare_min))))
    )


def fare_sales(commercial: DataFrame, model: FareModel = DEFAULT_MODEL, carry: tuple[str, ...] = ()) -> DataFrame:
    """Three sales rows per flight: Economy, Premium Economy, Business; ``carry`` names further columns to keep.

    ``average_fare`` is rounded to whole cents before the class floor, and
    ``ticket_revenue`` = final passengers x rounded fare, computed in cents so
    it is exact.
    """
    base = with_flight_draws(commercial.select("flight_id", "flight_date", "distance", *carry), model)
    noise = draws.uniforms(model.seed, "class_noise", [F.col("flight_id")], len(model.classes))
    rows = []
    for i, c in enumerate(model.classes):
        raw = F.col("__base") * F.lit(c.fare_multiplier) * draws.uniform_between(noise[i], model.noise_low, model.noise_high)
        # greatest() skips NULLs, so a flight without a base fare keeps a NULL fare.
        cents = F.when(raw.isNotNull(), F.greatest(F.floor(raw * F.lit(100.0) + F.lit(0.5)), F.lit(c.fare_floor_cents)))
        rows.append(
            F.struct(
                F.lit(c.name).alias("fare_class"),
                F.col(f"__pax_{i}").alias("passengers"),
                cents.cast("bigint").alias("fare_cents"),
            )
        )
    exploded = base.select("flight_id", *carry, F.col("__seats").alias("seat_capacity"), F.inline(F.array(*rows)))
    return exploded.select(
        "flight_id",
        *carry,
        "fare_class",
        "seat_capacity",
        "passengers",
        (F.col("fare_cents").cast("decimal(12,0)") / F.lit(100)).cast("decimal(10,2)").alias("average_fare"),
        ((F.col("fare_cents") * F.col("passengers")).cast("decimal(16,0)") / F.lit(100))
        .cast("decimal(14,2)")
        .alias("ticket_revenue"),
    )


def sales_run_summary(sales: DataFrame) -> DataFrame:
    """Per class: passengers, revenue and the plain (unweighted) mean fare."""
    from aeroledger.functions.measures import MONEY, mean

    return sales.groupBy("fare_class").agg(
        F.sum("passengers").cast("bigint").alias("passengers"),
        F.sum("ticket_revenue").cast(MONEY).alias("ticket_revenue"),
        mean(F.col("average_fare")).alias("average_fare"),
    )
