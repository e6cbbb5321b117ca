"""Runnable star-schema jobs: each takes a Spark session and the folder holding
the raw tables, and returns its result as a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.operators import questions as D
from aeroledger.operators import star as ST
from aeroledger.plans.star import load_star_flights_incremental as _incremental
from aeroledger.plans.star import load_star_schema
from aeroledger.session import shared_work_dir
from aeroledger.sources import header_changes as HC
from aeroledger.sources import reporting as RP
from aeroledger.sources.tables import table_path


def _table(spark: SparkSession, folder: str, stage: str, name: str | None = None) -> DataFrame:
    return load_star_schema(spark, folder, only=stage).read(name or stage)


def _lines(spark, folder):
    return spark.read.parquet(table_path(folder, "reporting_lines"))


def star_flights(spark, folder):
    return _table(spark, folder, "star_flights")


def star_quarantine(spark, folder):
    return _table(spark, folder, "star_flights", "star_quarantine")


def airports(spark, folder):
    return _table(spark, folder, "airports")


def aircraft(spark, folder):
    return _table(spark, folder, "aircraft")


def fleet_seats(spark, folder):
    return _table(spark, folder, "fleet_seats")


def customers(spark, folder):
    return _table(spark, folder, "customers")


def bookings(spark, folder):
    return _table(spark, folder, "bookings")


load_star_flights = star_flights
load_airports = airports
derive_aircraft = aircraft
fleet_seat_capacity = fleet_seats
enrich_customers = customers
generate_bookings = bookings


def load_star_flights_incremental(spark, folder):
    key = hashlib.sha256(os.path.abspath(folder).encode()).hexdigest()[:16]
    target = f"{shared_work_dir(spark)}/aeroledger/star-incremental-{key}"
    return _incremental(spark, _lines(spark, folder), target)


def inspect_monthly_files(spark, folder):
    return RP.inspect_monthly_files(_lines(spark, folder))


def header_drift_report(spark, folder):
    return RP.header_drift_report(_lines(spark, folder))


def header_changes(spark, folder):
    return HC.header_changes(_lines(spark, folder))


def tail_distance(spark, folder):
    return ST.tail_distance(star_flights(spark, folder))


def tier_distribution(spark, folder):
    return ST.tier_distribution(customers(spark, folder))


def revenue_by_route(spark, folder):
    return D.revenue_by_route(bookings(spark, folder), star_flights(spark, folder))


def ticket_price_by_route(spark, folder):
    return D.ticket_price_by_route(bookings(spark, folder), star_flights(spark, folder))


def revenue_by_month(spark, folder):
    return D.revenue_by_month(bookings(spark, folder), star_flights(spark, folder))


def revenue_by_airport(spark, folder):
    return D.revenue_by_airport(bookings(spark, folder), star_flights(spark, folder), airports(spark, folder))


def delay_by_airport(spark, folder):
    return D.delay_by_airport(star_flights(spark, folder))


def delay_by_airline(spark, folder):
    return D.delay_by_airline(star_flights(spark, folder))


def worst_delay_routes(spark, folder):
    return D.worst_delay_routes(star_flights(spark, folder))


def monthly_ops_trend(spark, folder):
    out = D.monthly_ops_trend(star_flights(spark, folder))
    out.createOrReplaceTempView("monthly_ops_summary")
    return out


def cancellation_hotspots(spark, folder):
    return D.cancellation_hotspots(star_flights(spark, folder))


def aircraft_utilization(spark, folder):
    return D.aircraft_utilization(star_flights(spark, folder))


def flights_per_aircraft(spark, folder):
    return D.flights_per_aircraft(star_flights(spark, folder))


def profit_by_aircraft_type(spark, folder):
    return D.profit_by_aircraft_type(bookings(spark, folder), star_flights(spark, folder), aircraft(spark, folder))


def customer_lifetime_value(spark, folder):
    out = D.customer_lifetime_value(customers(spark, folder), bookings(spark, folder))
    out.createOrReplaceTempView("customer_ltv")
    return out


def repeat_customers(spark, folder):
    return D.repeat_customers(bookings(spark, folder))


def customers_hit_by_delays(spark, folder):
    return D.customers_hit_by_delays(bookings(spark, folder), star_flights(spark, folder), customers(spark, folder))


def loyalty_tier_spending(spark, folder):
    return D.loyalty_tier_spending(customers(spark, folder), bookings(spark, folder))


def revenue_by_ticket_class(spark, folder):
    return D.revenue_by_ticket_class(bookings(spark, folder), ST.ticket_classes(spark))


def underperforming_airports(spark, folder):
    return D.underperforming_airports(star_flights(spark, folder))


def star_referential_checks(spark, folder):
    return _table(spark, folder, "star_references")


def refresh_star_schema(spark, folder):
    """Build all star tables, or those still missing or outdated, and report in one row what they hold."""
    wh = load_star_schema(spark, folder)
    flights, booked, registry = wh.read("star_flights"), wh.read("bookings"), wh.read("registered_aircraft")
    counts = {
        "airport_rows": wh.read("airports").count(),
        "aircraft_rows": registry.count(),
        "flight_rows": flights.count(),
        "quarantined_lines": wh.read("star_quarantine").count(),
        "ticket_class_rows": wh.read("ticket_classes").count(),
        "customer_rows": wh.read("customers").count(),
        "booking_rows": booked.count(),
        "orphan_flights": ST.orphan_flights(flights, wh.read("airports"), registry).count(),
        "orphan_bookings": ST.orphan_booking_count(booked, flights, wh.read("customers"), wh.read("ticket_classes")),
    }
    return spark.range(1).select(*[F.lit(n).cast("bigint").alias(name) for name, n in counts.items()])
