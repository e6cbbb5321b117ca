"""Column layouts of the raw feeds and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

# On-time feed header names and the staging column each one becomes,
# in file order.
ONTIME_COLUMNS = [
    ("FL_DATE", "flight_date"),
    ("OP_UNIQUE_CARRIER", "carrier_code"),
    ("TAIL_NUM", "tail_number"),
    ("OP_CARRIER_FL_NUM", "flight_number"),
    ("ORIGIN_AIRPORT_ID", "origin_airport_id"),
    ("ORIGIN", "origin_airport"),
    ("DEST_AIRPORT_ID", "destination_airport_id"),
    ("DEST", "destination_airport"),
    ("CRS_DEP_TIME", "scheduled_departure_time"),
    ("DEP_TIME", "actual_departure_time"),
    ("DEP_DELAY", "departure_delay"),
    ("DEP_DELAY_NEW", "departure_delay_nonnegative"),
    ("CRS_ARR_TIME", "scheduled_arrival_time"),
    ("ARR_TIME", "actual_arrival_time"),
    ("ARR_DELAY", "arrival_delay"),
    ("ARR_DELAY_NEW", "arrival_delay_nonnegative"),
    ("CANCELLED", "cancelled"),
    ("CANCELLATION_CODE", "cancellation_code"),
    ("DIVERTED", "diverted"),
    ("CRS_ELAPSED_TIME", "scheduled_elapsed_time"),
    ("ACTUAL_ELAPSED_TIME", "actual_elapsed_time"),
    ("AIR_TIME", "air_time"),
    ("DISTANCE", "distance"),
]

# The raw on-time rows: every field is text, plus the file it came from.
ONTIME_RAW_SCHEMA = T.StructType(
    [T.StructField(raw, T.StringType()) for raw, _ in ONTIME_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

TEXT_COLUMNS = ["carrier_code", "tail_number", "origin_airport", "destination_airport", "cancellation_code"]
INT_COLUMNS = [
    "flight_number",
    "origin_airport_id",
    "destination_airport_id",
    "scheduled_departure_time",
    "actual_departure_time",
    "scheduled_arrival_time",
    "actual_arrival_time",
]
DECIMAL_COLUMNS = [
    "departure_delay",
    "departure_delay_nonnegative",
    "arrival_delay",
    "arrival_delay_nonnegative",
    "scheduled_elapsed_time",
    "actual_elapsed_time",
    "air_time",
    "distance",
]
FLAG_COLUMNS = ["cancelled", "diverted"]

STAGING_COLUMNS = [name for _, name in ONTIME_COLUMNS] + [
    "route",
    "departure_hour",
    "is_arrival_delayed_15",
    "is_departure_delayed_15",
]

CALENDAR_COLUMNS = ["flight_year", "flight_month", "day_of_week_number", "day_of_week_name"]

FLIGHTS_COLUMNS = ["flight_id"] + STAGING_COLUMNS + CALENDAR_COLUMNS

# Natural key of a flight, in flight_id order.
FLIGHT_SORT_KEY = [
    "flight_date",
    "carrier_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_time",
]

SALES_COLUMNS = ["flight_id", "fare_class", "seat_capacity", "passengers", "average_fare", "ticket_revenue"]

ECONOMICS_FLIGHT_COLUMNS = [
    "flight_id",
    "flight_date",
    "flight_year",
    "flight_month",
    "day_of_week_number",
    "day_of_week_name",
    "carrier_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "route",
    "distance",
    "departure_delay",
    "arrival_delay",
    "is_departure_delayed_15",
    "is_arrival_delayed_15",
]

# Text length limits of the staging table.
STAGING_TEXT_LIMITS = [
    ("carrier_code", 10),
    ("tail_number", 20),
    ("origin_airport", 10),
    ("destination_airport", 10),
    ("cancellation_code", 5),
    ("route", 25),
]

FARE_CLASS_LENGTH = 30

# Reporting-carrier feed: lower-cased header name -> star_flights column and type.
STAR_FIELDS = [
    ("flightdate", "flight_date", "date"),
    ("reporting_airline", "reporting_airline", "string"),
    ("flight_number_reporting_airline", "flight_number", "string"),
    ("tail_number", "tail_number", "string"),
    ("origin", "origin", "string"),
    ("dest", "dest", "string"),
    ("crsdeptime", "crs_dep_time", "smallint"),
    ("deptime", "dep_time", "smallint"),
    ("depdelayminutes", "dep_delay_minutes", "decimal(6,1)"),
    ("crsarrtime", "crs_arr_time", "smallint"),
    ("arrtime", "arr_time", "smallint"),
    ("arrdelayminutes", "arr_delay_minutes", "decimal(6,1)"),
    ("cancelled", "cancelled", "flag"),
    ("cancellationcode", "cancellation_code", "string"),
    ("diverted", "diverted", "flag"),
    ("distance", "distance", "decimal(8,1)"),
    ("airtime", "air_time", "decimal(6,1)"),
    ("crselapsedtime", "crs_elapsed_time", "decimal(6,1)"),
    ("actualelapsedtime", "actual_elapsed_time", "decimal(6,1)"),
]

STAR_FLIGHT_COLUMNS = ["flight_id"] + [c for _, c, _ in STAR_FIELDS]
STAR_SORT_KEY = ["flight_date", "reporting_airline", "flight_number", "origin", "dest", "crs_dep_time"]
