"""The commercial subset: completed 2024 flights of the three network carriers
on the busiest directional routes."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SubsetRules:
    carriers: tuple[str, ...] = ("AA", "DL", "UA")
    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2025, 1, 1)  # exclusive
    top_n: int = 130


DEFAULT_RULES = SubsetRules()


def completed_flights(flights: DataFrame, rules: SubsetRules = DEFAULT_RULES) -> DataFrame:
    """Flights of the chosen carriers in the date window, neither cancelled nor diverted.

    A NULL flag does not count as false, exactly like ``IS FALSE``. On the
    flights table, which is laid out by year and month, the same window is
    also stated on ``flight_year`` so the reader skips other years' folders.
    """
    if "flight_year" in flights.columns:
        last = rules.end - dt.timedelta(days=1)
        flights = flights.filter(F.col("flight_year").between(rules.start.year, last.year))
    return flights.filter(
        F.col("carrier_code").isin(*rules.carriers)
        & (F.col("flight_date") >= F.lit(rules.start))
        & (F.col("flight_date") < F.lit(rules.end))
        & F.col("cancelled").eqNullSafe(False)
        & F.col("diverted").eqNullSafe(False)
    )


def route_volume(completed: DataFrame) -> DataFrame:
    """``annual_flights`` per directional airport pair; NULL airports group together."""
    return completed.groupBy("origin_airport", "destination_airport").agg(
        F.count(F.lit(1)).alias("annual_flights")
    )


def route_ranking():
    return [
        F.col("annual_flights").desc(),
        F.col("origin_airport").asc_nulls_last(),
        F.col("destination_airport").asc_nulls_last(),
    ]


def top_routes(flights: DataFrame, rules: SubsetRules = DEFAULT_RULES) -> DataFrame:
    """The ``top_n`` busiest routes with their rank 1..top_n.

    The per-route counts are partially aggregated on the map side, and the
    ordered limit is a top-k (``TakeOrderedAndProject``), so only ``top_n``
    rows per task travel to the final step.
    """
    ranked = route_volume(completed_flights(flights, rules)).orderBy(*route_ranking()).limit(rules.top_n)
    # At most top_n rows remain, so the single-partition row_number is tiny.
    return ranked.select(
        F.row_number().over(Window.orderBy(*route_ranking())).cast("int").alias("route_rank"),
        "origin_airport",
        "destination_airport",
        "annual_flights",
    )


def commercial_subset(flights: DataFrame, rules: SubsetRules = DEFAULT_RULES) -> DataFrame:
    """Completed flights on a kept route, all flight columns unchanged.

    The kept-route table has at most ``top_n`` rows, a proven bound, so it is
    broadcast into a left-semi join; the flights are never shuffled. A route
    with a NULL airport keeps its ranking place but matches nothing, as an
    equi-join on NULL never matches.
    """
    kept = top_routes(flights, rules).select("origin_airport", "destination_airport")
    completed = completed_flights(flights, rules)
    cond = (completed["origin_airport"] == kept["origin_airport"]) & (
        completed["destination_airport"] == kept["destination_airport"]
    )
    return completed.join(F.broadcast(kept), cond, "left_semi").select(*flights.columns)
