"""How questions over the bookings, by far the largest table, move their rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aeroledger.operators import questions as D
from aeroledger.operators import star as ST


@pytest.fixture()
def large_tables(spark):
    """Joins as Spark plans them when no side is small enough for a broadcast of its own accord."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def bookings(spark):
    return spark.range(60).selectExpr("id % 20 AS flight_id", "id % 7 AS customer_id", "1S AS class_id", "cast(50 AS decimal(8,2)) AS ticket_price")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_repeat_customers_shuffles_bookings_once(spark, large_tables):
    found = D.repeat_customers(bookings(spark))
    assert plan_of(found).count("Exchange hashpartitioning") == 1
    assert {(r["customer_id"], r["distinct_flights"] <= r["bookings"]) for r in found.collect()} == {(i, True) for i in range(7)}


def test_late_flights_are_sent_to_the_bookings(spark, large_tables):
    flights = spark.range(20).selectExpr("id AS flight_id", "date'2024-01-01' AS flight_date", "cast(id * 10 AS decimal(6,1)) AS arr_delay_minutes")
    people = spark.range(7).selectExpr("id AS customer_id", "'a' AS email", "'Basic' AS loyalty_tier")
    found = D.customers_hit_by_delays(bookings(spark), flights, people)
    assert "BroadcastHashJoin [flight_id" in plan_of(found)
    assert found.agg(F.sum("hit_bookings")).first()[0] == 6


def test_orphan_bookings_count_once(spark, large_tables):
    flights, people, classes = spark.range(1, 20).toDF("flight_id"), spark.range(1, 7).toDF("customer_id"), spark.range(1, 4).toDF("class_id")
    booked = bookings(spark)
    lost = booked.where("flight_id = 0 OR customer_id = 0").count()
    unnamed = booked.limit(2).withColumn("customer_id", F.lit(None).cast("long")).withColumn("flight_id", F.lit(1).cast("long"))
    assert ST.orphan_booking_count(booked.union(unnamed.select(booked.columns)), flights, people, classes) == lost + 2
    assert ST.orphan_booking_count(booked.where("flight_id > 0 AND customer_id > 0"), flights, people, classes) == 0


def test_bookings_find_their_customers_without_a_shuffle(spark, large_tables):
    flights = spark.range(1, 9).selectExpr("id AS flight_id", "date'2024-01-01' AS flight_date", "cast(500 AS decimal(8,1)) AS distance", "false AS cancelled")
    customers = ST.enrich_customers(spark.range(3000).selectExpr("id AS customer_id", "'A' AS first_name", "'B' AS last_name"))
    booked = ST.generate_bookings(flights, flights.selectExpr("flight_id", "150 AS seat_capacity"), customers)
    assert "BroadcastHashJoin" in plan_of(booked)
    assert booked.join(customers, "customer_id").count() == booked.count() > 800


def test_bookings_are_made_by_all_tasks(spark):
    flights = spark.range(1, 400).coalesce(1).selectExpr("id AS flight_id", "date'2024-01-01' AS flight_date", "cast(500 AS decimal(8,1)) AS distance", "false AS cancelled")
    customers = ST.enrich_customers(spark.range(300).selectExpr("id AS customer_id", "'A' AS first_name", "'B' AS last_name"))
    booked = ST.generate_bookings(flights, flights.selectExpr("flight_id", "150 AS seat_capacity"), customers)
    tasks = booked.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == spark.sparkContext.defaultParallelism
    assert booked.select("booking_id").distinct().count() == sum(r["count"] for r in tasks)


def test_lost_keys_are_found_without_moving_bookings(spark, large_tables, monkeypatch):
    people = spark.range(1, 7).toDF("customer_id")
    lost = ST.lost_keys(bookings(spark), people, "customer_id")
    plan = plan_of(lost)
    assert "BroadcastHashJoin" in plan and plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")  # only lost keys travel
    assert [r[0] for r in lost.collect()] == [0]
    monkeypatch.setattr(ST, "SENT_KEYS", 3)
    assert [r[0] for r in ST.lost_keys(bookings(spark), people, "customer_id").collect()] == [0]
