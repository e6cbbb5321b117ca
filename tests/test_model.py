"""Flight ids, the commercial subset, the fare model and economics."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aeroledger.operators import keys as key_checks
from aeroledger.operators.commercial import SubsetRules, commercial_subset, completed_flights, top_routes
from aeroledger.operators.economics import flight_economics, with_delay_band, with_distance_band
from aeroledger.operators.fares import fare_sales, with_flight_draws
from aeroledger.operators.flights import with_calendar
from aeroledger.operators.keys import assign_dense_ids, key_violations, sort_order
from aeroledger.operators.quality import distinct_ids
from aeroledger.operators.reports import executive_kpis, monthly_performance, unreliable_high_revenue_routes


def test_dense_ids_follow_the_order_with_a_hot_key(spark):
    # A third of all rows share the leading key; nulls sort last.
    rows = [(dt.date(2024, 5, 1), i) for i in range(3000)] + [(dt.date(2024, 1, 1) + dt.timedelta(days=i % 300), i) for i in range(6000)]
    rows += [(None, -1)]
    df = spark.createDataFrame(rows, "d date, k int").repartition(7)
    out = assign_dense_ids(df, sort_order(["d", "k"]), "id").collect()
    ids = sorted(r.id for r in out)
    assert ids == list(range(1, len(rows) + 1))
    by_id = sorted(out, key=lambda r: r.id)
    keys = [(r.d is None, r.d or dt.date.min, r.k) for r in by_id]
    assert keys == sorted(keys)
    assert by_id[-1].d is None


def test_calendar_columns(spark):
    df = with_calendar(spark.createDataFrame([(dt.date(2024, 1, 7),), (None,)], "flight_date date")).collect()
    assert (df[0].flight_year, df[0].flight_month, df[0].day_of_week_number, df[0].day_of_week_name) == (2024, 1, 0, "Sunday")
    assert df[1].day_of_week_name is None


def test_key_violations_compare_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k int, v string")
    got = sorted((r.k, r.v, r.row_count, r.has_null) for r in key_violations(df, ["k", "v"]).collect())
    assert got == [(1, "a", 2, False), (2, None, 1, True)]


def test_keys_that_share_a_digest_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(key_checks, "key_digest", lambda columns: F.lit(7))
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "a")], "k int, v string")
    assert sorted(map(tuple, key_violations(df, ["k", "v"]).collect())) == [(1, "a", 2, False), (2, None, 1, True)]


def test_distinct_ids_by_bitmap(spark):
    ids = [1, 2, 2, 32768, 32769, 32769, 1 << 40, 0, -5, -5, None, None]
    df = spark.createDataFrame([(i,) for i in ids], "flight_id long")
    assert distinct_ids(df.repartition(3), "flight_id").first()[0] == len({*ids} - {None})
    assert distinct_ids(df.where("false"), "flight_id").first()[0] == 0


def _flight_rows(spark, rows):
    """Flight rows made up for the tests."""
    schema = (
        "flight_id bigint, flight_date date, carrier_code string, origin_airport string, destination_airport string, "
        "cancelled boolean, diverted boolean"
    )
    return spark.createDataFrame(rows, schema)


def test_completed_flights_window_and_null_flags(spark):
    rows = [
        (1, dt.date(2023, 12, 31), "AA", "A", "B", False, False),
        (2, dt.date(2024, 12, 31), "AA", "A", "B", False, False),
        (3, dt.date(2025, 1, 1), "AA", "A", "B", False, False),
        (4, dt.date(2024, 6, 1), "AA", "A", "B", None, False),
        (5, dt.date(2024, 6, 1), "aa", "A", "B", False, False),
        (6, dt.date(2024, 6, 1), "WN", "A", "B", False, False),
    ]
    got = [r.flight_id for r in completed_flights(_flight_rows(spark, rows)).collect()]
    assert got == [2]


def test_top_routes_rank_and_null_routes_match_nothing(spark):
    rows = []
    fid = 0
    for origin, dest, n in [("A", "B", 5), (None, "C", 4), ("A", "C", 3), ("B", "A", 3)]:
        for _ in range(n):
            fid += 1
            rows.append((fid, dt.date(2024, 3, 1), "DL", origin, dest, False, False))
    flights = _flight_rows(spark, rows)
    rules = SubsetRules(top_n=3)
    top = [(r.route_rank, r.origin_airport, r.destination_airport, r.annual_flights) for r in top_routes(flights, rules).collect()]
    assert top == [(1, "A", "B", 5), (2, None, "C", 4), (3, "A", "C", 3)]
    kept = {(r.origin_airport, r.destination_airport) for r in commercial_subset(flights, SubsetRules(top_n=2)).collect()}
    # The NULL-origin route takes rank 2 but matches no flight.
    assert kept == {("A", "B")}


def test_fare_model_conserves_passengers_and_floors_fares(spark):
    flights = spark.range(1, 2001).select(
        F.col("id").alias("flight_id"),
        F.lit(dt.date(2024, 7, 5)).alias("flight_date"),
        (F.col("id") % 3000).cast("decimal(10,2)").alias("distance"),
    )
    sales = fare_sales(flights).cache()
    per = sales.groupBy("flight_id").agg(
        F.count("*").alias("n"), F.sum("passengers").alias("p"), F.max("seat_capacity").alias("s"), F.min("seat_capacity").alias("s0")
    )
    assert per.filter((F.col("n") != 3) | (F.col("p") > F.col("s")) | (F.col("s") != F.col("s0"))).count() == 0
    floors = {"Economy": Decimal("110.00"), "Premium Economy": Decimal("180.00"), "Business": Decimal("320.00")}
    for r in sales.groupBy("fare_class").agg(F.min("average_fare").alias("m")).collect():
        assert r.m >= floors[r.fare_class]
    draws = with_flight_draws(flights).agg(F.sum("__pax").alias("p"), F.sum("__pax_0").alias("e"), F.sum("__pax_1").alias("pe"), F.sum("__pax_2").alias("b")).first()
    assert draws.p == draws.e + draws.pe + draws.b
    again = fare_sales(flights)
    assert again.exceptAll(sales).count() == 0


def test_fare_model_distribution_bounds(spark):
    n = 20000
    flights = spark.range(1, n + 1).select(
        F.col("id").alias("flight_id"),
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 366).cast("int")).alias("flight_date"),
        F.lit(Decimal("800.00")).cast("decimal(10,2)").alias("distance"),
    )
    d = with_flight_draws(flights).select(
        (F.col("__pax") / F.col("__seats")).alias("load"), "__seats", "__base"
    ).agg(F.avg("load").alias("load"), F.avg("__seats").alias("seats"), F.avg("__base").alias("base")).first()
    # Seats uniform on 140..200 (mean 170); base fare mean 165 + 0.055 * 800 = 209.
    assert abs(d.seats - 170) / 170 < 0.02
    assert abs(d.base - 209.0) / 209.0 < 0.02
    # Expected load: 0.76 + 0.06 * 6/12 + 0.03 * 3/7 before clipping and flooring.
    assert 0.75 < d.load < 0.81


def _economics_inputs(spark):
    commercial = spark.createDataFrame(
        [(1, dt.date(2024, 5, 3), 2024, 5, 5, "Friday", "DL", 10, "A", "B", "A-B", Decimal("1000.00"), Decimal("55.00"), Decimal("60.00"), True, True)],
        "flight_id bigint, flight_date date, flight_year int, flight_month int, day_of_week_number int, day_of_week_name string, "
        "carrier_code string, flight_number int, origin_airport string, destination_airport string, route string, "
        "distance decimal(10,2), departure_delay decimal(10,2), arrival_delay decimal(10,2), is_departure_delayed_15 boolean, "
        "is_arrival_delayed_15 boolean",
    )
    sales = spark.createDataFrame(
        [
            (1, "Economy", 150, 100, Decimal("250.00"), Decimal("25000.00")),
            (1, "Premium Economy", 150, 14, Decimal("400.00"), Decimal("5600.00")),
            (1, "Business", 150, 6, Decimal("700.00"), Decimal("4200.00")),
        ],
        "flight_id bigint, fare_class string, seat_capacity int, passengers int, average_fare decimal(10,2), ticket_revenue decimal(14,2)",
    )
    return commercial, sales


def test_economics_worked_example(spark):
    commercial, sales = _economics_inputs(spark)
    e = flight_economics(commercial, sales).first()
    assert e.ticket_revenue == Decimal("34800.00")
    assert e.estimated_operating_cost == Decimal("34140.00")
    assert e.estimated_profit == Decimal("660.00")
    assert e.revenue_per_passenger == Decimal("290.00")
    assert e.load_factor == Decimal("0.8000")
    assert e.profit_margin == Decimal("0.0190")
    assert e.revenue_per_mile == Decimal("34.8000")
    assert e.revenue_per_available_seat_mile == Decimal("0.2320")


def test_bands(spark):
    d = spark.createDataFrame([(x,) for x in [-5, 15, 59, 60, 120, 180, None]], "arrival_delay int")
    assert [r.delay_order for r in with_delay_band(d).collect()] == [1, 2, 2, 3, 4, 5, 6]
    m = spark.createDataFrame([(x,) for x in [299, 300, 600, 1000, 1500, 2500, None]], "distance int")
    assert [r.distance_order for r in with_distance_band(m).collect()] == [1, 2, 3, 4, 5, 6, 6]


def test_executive_kpis_on_no_rows(spark):
    commercial, sales = _economics_inputs(spark)
    e = flight_economics(commercial, sales).limit(0)
    r = executive_kpis(e).collect()
    assert len(r) == 1 and r[0].total_flights == 0 and r[0].total_revenue is None


def test_month_name_is_padded(spark):
    commercial, sales = _economics_inputs(spark)
    r = monthly_performance(flight_economics(commercial, sales)).first()
    assert r.month_name == "May      "


def test_late_share_threshold_is_unrounded(spark):
    rows = []
    fid = 0
    for route, flights, late in [("A-B", 1000, 200), ("C-D", 5001, 1000), ("E-F", 999, 999)]:
        o, d = route.split("-")
        for i in range(flights):
            fid += 1
            rows.append((fid, route, o, d, i < late, Decimal("100.00")))
    e = spark.createDataFrame(
        rows, "flight_id bigint, route string, origin_airport string, destination_airport string, is_arrival_delayed_15 boolean, ticket_revenue decimal(14,2)"
    ).withColumns(
        {
            "estimated_profit": F.lit(Decimal("1.00")).cast("decimal(14,2)"),
            "arrival_delay": F.lit(None).cast("decimal(10,2)"),
        }
    )
    assert [r.route for r in unreliable_high_revenue_routes(e).collect()] == ["A-B"]


def _clipped_normal_mean(mu, sd, lo, hi):
    from math import erf, exp, pi, sqrt

    def cdf(x):
        return 0.5 * (1 + erf(x / sqrt(2)))

    def pdf(x):
        return exp(-x * x / 2) / sqrt(2 * pi)

    a, b = (lo - mu) / sd, (hi - mu) / sd
    return lo * cdf(a) + hi * (1 - cdf(b)) + mu * (cdf(b) - cdf(a)) + sd * (pdf(a) - pdf(b))


def test_load_draw_mean_matches_its_expectation(spark):
    from aeroledger.functions import draws
    from aeroledger.operators.fares import DEFAULT_MODEL as m
    from aeroledger.operators.fares import load_factor

    n = 20000
    flights = spark.range(1, n + 1).select(
        F.col("id").alias("flight_id"), F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 366).cast("int")).alias("flight_date")
    )
    l1, l2 = draws.uniforms(m.seed, "load", [F.col("flight_id")], 2)
    got = flights.select(load_factor(F.col("flight_date"), draws.standard_normal(l1, l2)).alias("l")).agg(F.avg("l")).first()[0]
    mix = flights.select(
        F.month("flight_date").isin(*m.peak_months).cast("int").alias("p"), F.weekday("flight_date").isin(*m.weekend_days).cast("int").alias("w")
    ).groupBy("p", "w").count().collect()
    expected = sum(
        r["count"] * _clipped_normal_mean(m.base_load + m.peak_uplift * r.p + m.weekend_uplift * r.w, m.load_sd, m.load_min, m.load_max)
        for r in mix
    ) / n
    assert abs(got - expected) < 0.01


def test_dense_ids_spread_a_hot_date_over_partitions(spark):
    # A third of the rows share one date; the range sort must still balance tasks.
    n = 30000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(dt.date(2024, 7, 4)))
        .otherwise(F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 365).cast("int")))
        .alias("d"),
        (F.col("id") * 7919 % 100003).alias("k"),
    )
    # Small test data would be merged into one partition by adaptive
    # execution; switch that off so the range split itself is measured.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = assign_dense_ids(df, sort_order(["d", "k"]), "id")
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id().alias("p")).count().collect()]
    finally:
        spark.conf.set(key, before)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sum(sizes) == n
    assert len(sizes) > 1 and max(sizes) < 2.0 * n / parts


def test_dense_ids_leave_no_copy_of_the_rows(spark):
    from pathlib import Path

    from aeroledger.sources.stored import passing_tables

    def kept():
        root = Path(spark.conf.get("spark.checkpoint.dir"))
        return {p for p in root.rglob("*part-*") if p.is_file()}

    before = kept()
    with passing_tables(spark):
        assert assign_dense_ids(spark.range(100).toDF("k"), sort_order(["k"]), "id").where("id = k + 1").count() == 100
    assert kept() == before
