"""Delay distributions, fleet spread and route-network reachability.

* Percentiles and distinct-aircraft counts use Spark's mergeable sketches
  (``percentile_approx``'s quantile summaries, ``approx_count_distinct``'s
  HyperLogLog++). Each task builds a small sketch and only sketches are
  shuffled, so a hot carrier or airport costs no more than a quiet one.
* Reachability is a breadth-first search run as repeated joins: each round
  extends the newest frontier by one leg and keeps only pairs not reached
  before. The result has at most airports x airports rows whatever the
  number of flights, and every round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative error of the percentile sketch (1 / accuracy of the row count).
PERCENTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_delay_percentiles(staging: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per carrier: exact flight count and approximate p50, p90, p99 arrival delay."""
    rows = staging.filter(F.col("arrival_delay").isNotNull() & F.col("carrier_code").isNotNull())
    q = F.percentile_approx("arrival_delay", [0.5, 0.9, 0.99], accuracy)
    return (
        rows.groupBy("carrier_code")
        .agg(F.count(F.lit(1)).alias("flights"), q.alias("__q"))
        .select(
            "carrier_code",
            "flights",
            F.col("__q")[0].cast("decimal(10,2)").alias("p50_arrival_delay"),
            F.col("__q")[1].cast("decimal(10,2)").alias("p90_arrival_delay"),
            F.col("__q")[2].cast("decimal(10,2)").alias("p99_arrival_delay"),
        )
    )


def approx_distinct_tails_by_airport(staging: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per origin airport: exact departures and an estimate of distinct tails."""
    return (
        staging.filter(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport")
        .agg(F.count(F.lit(1)).alias("departures"), F.approx_count_distinct("tail_number", rsd).alias("approx_tails"))
    )


def route_edges(staging: DataFrame) -> DataFrame:
    """Distinct directed airport pairs flown by non-cancelled flights."""
    return (
        staging.filter(
            ~F.col("cancelled")
            & F.col("origin_airport").isNotNull()
            & F.col("destination_airport").isNotNull()
            & (F.col("origin_airport") != F.col("destination_airport"))
        )
        .select(F.col("origin_airport").alias("src"), F.col("destination_airport").alias("dst"))
        .distinct()
    )


def airport_reachability(staging: DataFrame, max_legs: int | None = None) -> DataFrame:
    """Fewest legs between every ordered pair of airports connected by flown routes.

    ``max_legs`` optionally stops the search early; by default it runs until
    no new pair is found, which takes as many rounds as the network's
    diameter.
    """
    edges = route_edges(staging).checkpoint()
    reached = edges.select(F.col("src").alias("from_airport"), F.col("dst").alias("to_airport"), F.lit(1).alias("min_legs"))
    frontier = reached
    legs = 1
    while max_legs is None or legs < max_legs:
        step = (
            frontier.join(edges, frontier["to_airport"] == edges["src"])
            .select("from_airport", F.col("dst").alias("to_airport"))
            .filter(F.col("from_airport") != F.col("to_airport"))
            .distinct()
        )
        new = step.join(reached.select("from_airport", "to_airport"), ["from_airport", "to_airport"], "left_anti")
        new = new.withColumn("min_legs", F.lit(legs + 1)).checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new).checkpoint()
        frontier = new
        legs += 1
    return reached.select("from_airport", "to_airport", F.col("min_legs").cast("int"))
