"""Per-flight economics: summed fare sales, modelled operating cost, profit and
unit metrics, plus the delay and distance bands the reports group by."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger import schemas as S
from aeroledger.functions.measures import ratio


@dataclass(frozen=True)
class CostModel:
    fixed_cost: int = 12000
    cost_per_mile: int = 15
    cost_per_passenger: int = 22
    # (arrival delay at least, surcharge), checked from the top.
    delay_surcharges: tuple[tuple[int, int], ...] = ((180, 15000), (120, 9000), (60, 4500), (15, 1500))


DEFAULT_COST_MODEL = CostModel()

# Arrival-delay bands: (order, label, lower bound in minutes); NULL is 'Unknown'.
DELAY_BANDS = (
    (1, "On time or under 15 minutes", None),
    (2, "15-59 minutes", 15),
    (3, "60-119 minutes", 60),
    (4, "120-179 minutes", 120),
    (5, "180+ minutes", 180),
)
UNKNOWN_DELAY_BAND = (6, "Unknown")

# Distance bands: (order, label, lower bound in miles); NULL falls in the last band.
DISTANCE_BANDS = (
    (1, "Under 300 miles", None),
    (2, "300-599 miles", 300),
    (3, "600-999 miles", 600),
    (4, "1,000-1,499 miles", 1000),
    (5, "1,500-2,499 miles", 1500),
    (6, "2,500+ miles", 2500),
)


def delay_surcharge(arrival_delay: Column, model: CostModel = DEFAULT_COST_MODEL) -> Column:
    """Cost added for a late arrival; on time or a missing delay adds 0."""
    expr = None
    for minutes, amount in model.delay_surcharges:
        cond = arrival_delay >= F.lit(minutes)
        expr = F.when(cond, F.lit(amount)) if expr is None else expr.when(cond, F.lit(amount))
    return expr.otherwise(F.lit(0)).cast("int")


def with_delay_band(df: DataFrame, delay: str = "arrival_delay") -> DataFrame:
    d = F.col(delay)
    order = F.when(d.isNull(), F.lit(UNKNOWN_DELAY_BAND[0]))
    label = F.when(d.isNull(), F.lit(UNKNOWN_DELAY_BAND[1]))
    for o, name, low in reversed(DELAY_BANDS):
        if low is None:
            order, label = order.otherwise(F.lit(o)), label.otherwise(F.lit(name))
        else:
            order, label = order.when(d >= F.lit(low), F.lit(o)), label.when(d >= F.lit(low), F.lit(name))
    return df.withColumns({"delay_order": order.cast("int"), "delay_category": label})


def with_distance_band(df: DataFrame, distance: str = "distance") -> DataFrame:
    d = F.col(distance)
    top_order, top_name, _ = DISTANCE_BANDS[-1]
    order = F.when(d.isNull(), F.lit(top_order))
    label = F.when(d.isNull(), F.lit(top_name))
    for o, name, low in reversed(DISTANCE_BANDS):
        if low is None:
            order, label = order.otherwise(F.lit(o)), label.otherwise(F.lit(name))
        else:
            order, label = order.when(d >= F.lit(low), F.lit(o)), label.when(d >= F.lit(low), F.lit(name))
    return df.withColumns({"distance_order": order.cast("int"), "distance_band": label})


def sales_summary(sales: DataFrame) -> DataFrame:
    """Per flight: seats (the max, as every class row repeats it), passengers,
    revenue and revenue per passenger."""
    return (
        sales.groupBy("flight_id")
        .agg(
            F.max("seat_capacity").alias("seat_capacity"),
            F.sum("passengers").cast("bigint").alias("passengers"),
            F.sum("ticket_revenue").cast("decimal(14,2)").alias("ticket_revenue"),
        )
        .withColumn("revenue_per_passenger", ratio(F.col("ticket_revenue"), F.col("passengers"), out="decimal(14,2)"))
    )


def operating_cost(distance: Column, passengers: Column, arrival_delay: Column, model: CostModel = DEFAULT_COST_MODEL) -> Column:
    return (
        F.lit(model.fixed_cost)
        + F.lit(model.cost_per_mile) * distance
        + F.lit(model.cost_per_passenger) * passengers
        + delay_surcharge(arrival_delay, model)
    ).cast("decimal(14,2)")


def flight_economics(commercial: DataFrame, sales: DataFrame, model: CostModel = DEFAULT_COST_MODEL) -> DataFrame:
    """One row per commercial flight that has sales rows.

    Sales are aggregated before the join, so the join sees one row per flight
    on each side. Both are shuffled by ``flight_id``, unless they come
    partitioned by it.
    """
    flights = commercial.select(*S.ECONOMICS_FLIGHT_COLUMNS)
    joined = flights.join(sales_summary(sales), "flight_id")
    cost = operating_cost(F.col("distance"), F.col("passengers"), F.col("arrival_delay"), model)
    return (
        joined.withColumn("estimated_operating_cost", cost)
        .withColumn("estimated_profit", (F.col("ticket_revenue") - F.col("estimated_operating_cost")).cast("decimal(14,2)"))
        .withColumns(
            {
                "load_factor": ratio(F.col("passengers"), F.col("seat_capacity"), scale=4, out="decimal(10,4)"),
                "profit_margin": ratio(F.col("estimated_profit"), F.col("ticket_revenue"), scale=4, out="decimal(10,4)"),
                "revenue_per_mile": ratio(F.col("ticket_revenue"), F.col("distance"), scale=4, out="decimal(12,4)"),
                "revenue_per_available_seat_mile": ratio(
                    F.col("ticket_revenue"), F.col("seat_capacity") * F.col("distance"), scale=4, out="decimal(12,4)"
                ),
            }
        )
        .select(
            *S.ECONOMICS_FLIGHT_COLUMNS,
            "seat_capacity",
            "passengers",
            "ticket_revenue",
            "revenue_per_passenger",
            "load_factor",
            "estimated_operating_cost",
            "estimated_profit",
            "profit_margin",
            "revenue_per_mile",
            "revenue_per_available_seat_mile",
        )
    )
