"""How delay travels on with an aircraft from one flight to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions.measures import PCT, ratio

INHERITED_AIRCRAFT_DELAY_SQL = """
WITH flown AS (
    SELECT DISTINCT tail_number, flight_date, scheduled_departure_time, origin_airport, destination_airport, departure_delay, arrival_delay
    FROM flights_staging
    WHERE NOT cancelled AND NOT diverted AND tail_number IS NOT NULL AND flight_date IS NOT NULL AND scheduled_departure_time IS NOT NULL
      AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND departure_delay IS NOT NULL AND arrival_delay IS NOT NULL
), chained AS (
    SELECT *, lag(destination_airport) OVER w AS landed_at, lag(arrival_delay) OVER w AS inbound FROM flown
    WINDOW w AS (PARTITION BY tail_number, flight_date ORDER BY scheduled_departure_time, origin_airport, destination_airport, departure_delay, arrival_delay)
)
SELECT origin_airport AS airport, count(*) AS turnarounds, count(*) FILTER (WHERE inbound >= 15) AS late_inbound,
    sum(greatest(departure_delay, 0)) AS departure_delay_minutes, sum(greatest(least(departure_delay, inbound), 0)) AS inherited_delay_minutes
FROM chained WHERE landed_at = origin_airport GROUP BY origin_airport
"""


def inherited_aircraft_delay(staging: DataFrame) -> DataFrame:
    """Per airport: turnarounds, those with a late inbound flight, and how many of the delay minutes came in with the aircraft.

    A turnaround is a flight whose aircraft landed at its origin just before, on the same day.
    """
    columns = ["tail_number", "flight_date", "scheduled_departure_time", "origin_airport", "destination_airport", "departure_delay", "arrival_delay"]
    flown = staging.where("not cancelled and not diverted").select(columns).dropna().distinct()
    order = Window.partitionBy("tail_number", "flight_date").orderBy(columns[2:])
    chained = flown.withColumns({"landed_at": F.lag("destination_airport").over(order), "inbound": F.lag("arrival_delay").over(order)})
    none = F.lit(0)
    late = F.greatest("departure_delay", none)
    inherited = F.greatest(F.least("departure_delay", "inbound"), none)
    totals = chained.where("landed_at = origin_airport").groupBy(F.col("origin_airport").alias("airport")).agg(
        F.count("*").alias("turnarounds"),
        F.count_if(F.col("inbound") >= 15).alias("late_inbound"),
        F.sum(late).cast("decimal(20,2)").alias("departure_delay_minutes"),
        F.sum(inherited).cast("decimal(20,2)").alias("inherited_delay_minutes"),
    )
    share = ratio(F.col("inherited_delay_minutes"), F.col("departure_delay_minutes"), times=100, out=PCT)
    return totals.withColumn("inherited_share_pct", share)
