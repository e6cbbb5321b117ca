"""Rankings and checks on a few made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aeroledger.operators import quality as Q
from aeroledger.operators import reports as R
from aeroledger.operators.questions import worst_delay_routes
from aeroledger.operators.star import orphan_booking_count, orphan_flights

# Route, flights, profit of each flight, and late flights. Each flight takes in 100
# from 50 passengers on 100 seats; the first route is 10 miles long, the second 20, and so on.
ROUTES = [("A-B", 3, 30, 1), ("C-D", 2, -10, 1), ("E-F", 4, 20, 4), ("G-H", 1, 99, 1)]


def _economics(spark):
    rows = []
    for place, (route, flights, profit, late) in enumerate(ROUTES, 1):
        origin, destination = route.split("-")
        rows += [(route, origin, destination, i < late, Decimal(profit), 10 * place) for i in range(flights)]
    e = spark.createDataFrame(
        rows,
        "route string, origin_airport string, destination_airport string, is_arrival_delayed_15 boolean, estimated_profit decimal(14,2), distance int",
    )
    revenue, delay = F.lit(100).cast("decimal(14,2)"), F.when(F.col("is_arrival_delayed_15"), 20).otherwise(0).cast("decimal(10,2)")
    return e.withColumns(
        {
            "ticket_revenue": revenue,
            "estimated_operating_cost": (revenue - F.col("estimated_profit")).cast("decimal(14,2)"),
            "passengers": F.lit(50),
            "seat_capacity": F.lit(100),
            "arrival_delay": delay,
        }
    )


def test_profit_rankings(spark):
    e = _economics(spark)
    most = R.most_profitable_routes(e, min_flights=2, k=2).collect()
    assert [(r.route, r.total_flights, r.total_profit, r.profit_margin_pct) for r in most] == [("A-B", 3, 90, 30), ("E-F", 4, 80, 20)]
    least = R.least_profitable_routes(e, min_flights=2).collect()
    assert [(r.route, r.total_profit) for r in least] == [("C-D", -20), ("E-F", 80), ("A-B", 90)]
    assert [r.arrival_delay_rate_pct for r in least] == [50, 100, Decimal("33.33")]


def test_unreliable_routes_and_revenue_efficiency(spark):
    e = _economics(spark)
    unreliable = R.unreliable_high_revenue_routes(e, min_flights=2, min_rate=0.5).collect()
    assert [(r.route, r.total_revenue) for r in unreliable] == [("E-F", 400), ("C-D", 200)]
    efficient = R.route_revenue_efficiency(e, min_flights=2).collect()
    assert [(r.route, r.route_rasm) for r in efficient] == [("A-B", Decimal("0.1000")), ("C-D", Decimal("0.0500")), ("E-F", Decimal("0.0333"))]


def test_worst_delay_routes(spark):
    # Two of three late, one of two, and one of one that is too few; a flight without a report is no arrival.
    rows = [("A", "B", 20), ("A", "B", 15), ("A", "B", 0), ("C", "D", 14), ("C", "D", 16), ("C", "D", None), ("E", "F", 99)]
    flights = spark.createDataFrame(rows, "origin string, dest string, arr_delay_minutes int").withColumn("arr_delay_minutes", F.col("arr_delay_minutes").cast("decimal(6,1)"))
    found = [tuple(r) for r in worst_delay_routes(flights, min_flights=2).collect()]
    assert found == [("A", "B", 3, 2, Decimal("66.67")), ("C", "D", 2, 1, Decimal("50.00"))]


def test_staging_ranges(spark):
    rows = [(-1, 5, 5, 5, 0), (1, -1, 5, -2, 24), (1, -3, -1, -1, -1), (None, None, None, None, None), (0, 0, 0, 0, 23), (1, 1, 1, -1, 1)]
    staging = spark.createDataFrame(rows, "distance int, scheduled_elapsed_time int, actual_elapsed_time int, air_time int, departure_hour int")
    assert tuple(Q.staging_range_checks(staging).first()) == (1, 2, 1, 3, 2)


def test_text_limits(spark):
    staging = spark.createDataFrame([("abc", "é" * 4), ("abcd", None), ("abcde", "12345")], "a string, b string")
    assert [tuple(r) for r in Q.column_contract_check(staging, [("a", 3), ("b", 4)]).collect()] == [("a", 3, 2), ("b", 4, 1)]


def test_calendar_and_routes(spark):
    sunday = dt.date(2024, 9, 1)
    rows = [(sunday, 2024, 9, 0), (sunday, 2023, 9, 0), (sunday, 2024, 13, 0), (sunday, 2024, 8, 7), (None, None, None, None)]
    flights = spark.createDataFrame(rows, "flight_date date, flight_year int, flight_month int, day_of_week_number int")
    assert tuple(Q.calendar_consistency(flights).first()) == (1, 2, 1, 1, 1)
    rows = [("A", "B", "A-B"), ("A", "B", "B-A"), ("A", None, None), ("A", None, "A-"), ("A", "B", None)]
    assert Q.route_consistency(spark.createDataFrame(rows, "origin_airport string, destination_airport string, route string")).first()[0] == 3


def test_fare_sales_rules(spark):
    good = ("Economy", 10, 5, 1, 5)
    bad = [("First", 10, 5, 1, 5), ("Business", 10, 11, 1, 11), ("Business", 10, 5, -1, -5), ("Business", -1, -2, 1, 0), ("Economy", None, 5, 1, 5)]
    rows = [(i, *r) for i, r in enumerate([good, *bad])] + [(0, *good)]
    sales = spark.createDataFrame(rows, "flight_id long, fare_class string, seat_capacity int, passengers int, average_fare int, ticket_revenue int")
    found = Q.fare_sales_constraints(sales).first().asDict()
    assert found == {
        "invalid_fare_classes": 1,
        "negative_amounts": 2,
        "passengers_over_capacity": 1,
        "invalid_capacity_records": 2,
        "null_records": 1,
        "duplicate_keys": 1,
    }
    assert Q.orphan_fare_sales(sales, spark.range(1, 4).withColumnRenamed("id", "flight_id")).first()[0] == 4


def test_orphans_count_once(spark):
    flights = spark.createDataFrame([(1, "A", "B", "T"), (2, "A", "Z", "U"), (3, "A", "B", None), (4, "B", "A", "U")], "flight_id long, origin string, dest string, tail_number string")
    airports = spark.createDataFrame([("A",), ("B",), (None,)], "airport_code string")
    registry = spark.createDataFrame([("T",), ("T",), (None,)], "tail_number string")
    assert sorted(r.flight_id for r in orphan_flights(flights, airports, registry).collect()) == [2, 4]
    booked = spark.createDataFrame([(1, 1, 1), (9, 9, 9), (1, 2, 1), (2, 1, 4)], "flight_id long, customer_id long, class_id int")
    ones = spark.createDataFrame([(1, 1)], "customer_id long, class_id int")
    assert orphan_booking_count(booked, flights, ones, ones) == 3
