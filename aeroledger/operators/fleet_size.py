"""The fewest aircraft that can fly a day's schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.operators.connections import timetable
from aeroledger.operators.ontime_sql import CLEAN_ONTIME_STAGING_SQL

# Minutes between an aircraft's scheduled arrival and its next departure.
TURNAROUND = 30

MINIMUM_FLEET_SIZE_SQL = f"""
WITH flown AS (
    SELECT carrier_code, flight_date, origin_airport, destination_airport, tail_number,
        scheduled_departure_time // 100 * 60 + scheduled_departure_time % 100 AS dep,
        scheduled_arrival_time // 100 * 60 + scheduled_arrival_time % 100
            + CASE WHEN scheduled_arrival_time < scheduled_departure_time THEN 1440 ELSE 0 END AS arr
    FROM (SELECT DISTINCT * FROM ({CLEAN_ONTIME_STAGING_SQL}))
    WHERE carrier_code IS NOT NULL AND flight_date IS NOT NULL AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND scheduled_departure_time BETWEEN 0 AND 2400 AND scheduled_departure_time % 100 < 60
      AND scheduled_arrival_time BETWEEN 0 AND 2400 AND scheduled_arrival_time % 100 < 60
), short AS (
    SELECT d.carrier_code, d.flight_date, d.origin_airport, d.dep,
        (SELECT count(*) FROM flown x WHERE x.carrier_code = d.carrier_code AND x.flight_date = d.flight_date
            AND x.origin_airport = d.origin_airport AND x.dep <= d.dep)
        - (SELECT count(*) FROM flown x WHERE x.carrier_code = d.carrier_code AND x.flight_date = d.flight_date
            AND x.destination_airport = d.origin_airport AND x.arr + {TURNAROUND} <= d.dep) AS missing
    FROM (SELECT DISTINCT carrier_code, flight_date, origin_airport, dep FROM flown) d
), needed AS (
    SELECT carrier_code, flight_date, sum(missing) AS aircraft_needed
    FROM (SELECT carrier_code, flight_date, greatest(max(missing), 0) AS missing FROM short GROUP BY carrier_code, flight_date, origin_airport)
    GROUP BY carrier_code, flight_date
)
SELECT carrier_code, flight_date, count(*) AS flights, CAST(any_value(aircraft_needed) AS BIGINT) AS aircraft_needed,
    count(DISTINCT tail_number) AS aircraft_assigned
FROM flown JOIN needed USING (carrier_code, flight_date) GROUP BY carrier_code, flight_date
"""


def minimum_fleet_size(staging: DataFrame) -> DataFrame:
    """Per carrier and day: flights, the fewest aircraft that can fly them all, and how many were assigned.

    Any aircraft that is ready at an airport can take the next departure, so an airport must start the day
    with as many as its departures ever run ahead of the aircraft ready by then; these add up
    to the carrier's fleet. The running count covers one carrier's day at one airport.
    Rows equal in every column count once.
    """
    flown = timetable(staging.distinct().withColumn("tail", F.coalesce("tail_number", F.lit(""))), "flight_date", "tail")
    leaving = F.struct(F.col("origin_airport").alias("airport"), F.col("leaves").alias("minute"), F.lit(1).alias("missing"))
    ready = F.struct(F.col("destination_airport").alias("airport"), (F.col("lands") + TURNAROUND).alias("minute"), F.lit(-1).alias("missing"))
    moves = flown.select("carrier_code", "flight_date", F.inline(F.array(leaving, ready)))
    by_minute = moves.groupBy("carrier_code", "flight_date", "airport", "minute").agg(F.sum("missing").alias("missing"))
    so_far = Window.partitionBy("carrier_code", "flight_date", "airport").orderBy("minute")
    starts = by_minute.withColumn("missing", F.sum("missing").over(so_far)).groupBy("carrier_code", "flight_date", "airport")
    needed = starts.agg(F.greatest(F.max("missing"), F.lit(0)).alias("start")).groupBy("carrier_code", "flight_date").agg(F.sum("start").alias("aircraft_needed"))
    flights = flown.groupBy("carrier_code", "flight_date").agg(
        F.count("*").alias("flights"), F.count_distinct(F.nullif("tail", F.lit(""))).alias("aircraft_assigned")
    )
    return flights.join(needed, ["carrier_code", "flight_date"]).select("carrier_code", "flight_date", "flights", "aircraft_needed", "aircraft_assigned")
