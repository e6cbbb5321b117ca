"""Reporting-feed parsing, customers, bookings and the incremental load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from aeroledger.operators import star as ST
from aeroledger.plans.star import load_star_flights_incremental, read_incremental
from aeroledger.sources.reporting import header_drift_report, parse_reporting_lines, quarantined_lines, usable_rows


def _lines(spark, files):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i, line))
    return spark.createDataFrame(rows, "file_name string, line_number int, line string")


# Feed lines below are made up for the tests.
HEADER_A = "FlightDate,Reporting_Airline,Flight_Number_Reporting_Airline,Origin,OriginCityName,Dest,Distance,Cancelled,ArrDelayMinutes"
HEADER_B = " dest,ARRDELAYMINUTES,distance,ORIGIN,cancelled,flightdate,reporting_airline,flight_number_reporting_airline"


def test_each_file_binds_by_its_own_header(spark):
    lines = _lines(
        spark,
        {
            "m1.csv": [HEADER_A, '2024-01-02,DL,100,ATL,"Atlanta, GA",BOS,946.00,0.00,12.00', "2024-01-03,DL,101,ATL,,BOS,,1.00,"],
            "m2.csv": [HEADER_B, "BOS,3.00,946.00,ATL,0.00,2024-02-02,UA,7", ",3.00,946.00,ATL,0.00,2024-02-02,UA,8", "JFK,x,1.0,ATL,0,2024-02-03,UA,9"],
        },
    )
    parsed = parse_reporting_lines(lines)
    good = sorted((r.flight_number, r.origin, r.dest, r.distance, r.cancelled, r.arr_delay_minutes) for r in usable_rows(parsed).collect())
    assert good == [
        ("100", "ATL", "BOS", Decimal("946.0"), False, Decimal("12.0")),
        ("101", "ATL", "BOS", None, True, None),
        ("7", "ATL", "BOS", Decimal("946.0"), False, Decimal("3.0")),
    ]
    bad = sorted((r.file_name, r.line_number, r.reason) for r in quarantined_lines(parsed).collect())
    assert bad == [("m2.csv", 3, "missing dest"), ("m2.csv", 4, "bad arr_delay_minutes")]


def test_empty_first_field_and_short_lines(spark):
    header = "DepDelayMinutes,FlightDate,Reporting_Airline,Origin,Dest,Distance"
    lines = _lines(spark, {"m.csv": [header, ",2024-03-01,AA,ORD,DFW,802.00", "5.00,2024-03-02,AA,ORD"]})
    parsed = parse_reporting_lines(lines)
    good = [(r.dep_delay_minutes, r.flight_date, r.dest) for r in usable_rows(parsed).collect()]
    assert good == [(None, dt.date(2024, 3, 1), "DFW")]
    assert [r.reason for r in quarantined_lines(parsed).collect()] == ["missing dest"]


def test_header_drift(spark):
    lines = _lines(spark, {"a.csv": ["X,Y"], "b.csv": ["X,Y"], "c.csv": ["Y,X"], "d.csv": [" X,Y"]})
    got = {r.file_name: (r.baseline_file, r.has_drift) for r in header_drift_report(lines).collect()}
    assert got == {"a.csv": ("a.csv", False), "b.csv": ("a.csv", False), "c.csv": ("a.csv", True), "d.csv": ("a.csv", True)}


def test_insert_if_absent_keeps_existing_rows(spark):
    existing = spark.createDataFrame([("BOS", "old")], "airport_code string, airport_name string")
    incoming = spark.createDataFrame([("BOS", "new", 0), ("JFK", "first", 1), ("JFK", "second", 2)], "airport_code string, airport_name string, o long")
    got = sorted(tuple(r) for r in ST.insert_if_absent(existing, incoming, ["airport_code"], order="o").collect())
    assert got == [("BOS", "old"), ("JFK", "first")]


def test_customer_tiers_dates_and_emails(spark):
    # Names are made up for the test.
    people = spark.range(1, 20001).select(
        F.col("id").alias("customer_id"), F.lit(" Zoë ").alias("first_name"), F.lit("Sørensen").alias("last_name")
    )
    c = ST.enrich_customers(people).cache()
    n = c.count()
    shares = {r.loyalty_tier: r["count"] / n for r in c.groupBy("loyalty_tier").count().collect()}
    for tier, w in ST.LOYALTY_TIERS:
        assert abs(shares[tier] - w) < 0.01
    mean_day = c.agg(F.avg(F.datediff("signup_date", F.lit(ST.SIGNUP_START)))).first()[0]
    mid = (ST.SIGNUP_END - ST.SIGNUP_START).days / 2
    assert abs(mean_day - mid) < 30
    r = c.filter(F.col("customer_id") == 7).first()
    assert r.email == "zoë.sørensen7@example.com" and r.first_name == "Zoë"
    assert c.agg(F.min("signup_date"), F.max("signup_date")).first()[0] >= ST.SIGNUP_START


def test_bookings_invariants_and_mix(spark):
    flights = spark.range(1, 1501).select(
        F.col("id").alias("flight_id"),
        F.lit(dt.date(2024, 6, 1)).alias("flight_date"),
        F.when(F.col("id") % 50 == 7, F.lit(None)).otherwise(F.lit(Decimal("500.0"))).cast("decimal(8,1)").alias("distance"),
        (F.col("id") % 10 == 0).alias("cancelled"),
    )
    fleet = flights.select("flight_id", F.lit(150).alias("seat_capacity"))
    people = spark.range(1, 2001).select(F.col("id").alias("customer_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"))
    customers = ST.enrich_customers(people)
    b = ST.generate_bookings(flights, fleet, customers).cache()
    assert b.select("booking_id").distinct().count() == b.count()
    assert b.join(flights.filter("cancelled"), "flight_id").count() == 0
    assert b.join(customers, "customer_id", "left_anti").count() == 0
    per_flight = b.groupBy("flight_id").count().agg(F.avg("count")).first()[0]
    assert abs(per_flight - (0.8 * 150 - 0.5)) / (0.8 * 150 - 0.5) < 0.01
    null_distance = b.join(flights.filter(F.col("distance").isNull()), "flight_id").agg(F.min("ticket_price"), F.max("ticket_price")).first()
    assert null_distance[0] == null_distance[1] == Decimal("35.00")
    assert b.filter(F.col("booking_date") >= F.lit(dt.date(2024, 6, 1))).count() == 0
    assert b.filter(F.col("booking_date") < F.lit(dt.date(2024, 6, 1) - dt.timedelta(days=331))).count() == 0
    again = ST.generate_bookings(flights, fleet, customers)
    assert again.exceptAll(b).count() == 0


def test_incremental_load_resumes_without_repeats(spark, scratch):
    files = {
        f"m{i:02d}.csv": [HEADER_A] + [f"2024-{i:02d}-0{d},DL,{d},ATL,x,BOS,100.00,0.00,1.00" for d in range(1, 6)] for i in range(1, 5)
    }
    lines = _lines(spark, files)
    target = f"{scratch}/inc"
    load_star_flights_incremental(spark, lines, target, max_files=2)
    first = {r.flight_id: tuple(r) for r in read_incremental(spark, target).collect()}
    assert len(first) == 10
    out = load_star_flights_incremental(spark, lines, target)
    rows = out.collect()
    assert len(rows) == 20 and len({r.flight_id for r in rows}) == 20
    assert all(first[k] == tuple(r) for r in rows for k in [r.flight_id] if k in first)
    by_month = {}
    for r in rows:
        by_month.setdefault(r.flight_date.month, []).append(r.flight_id)
    months = sorted(by_month)
    for a, b in zip(months, months[1:]):
        assert max(by_month[a]) < min(by_month[b])
    assert load_star_flights_incremental(spark, lines, target).count() == 20


def test_reloading_keeps_existing_airports_and_aircraft(spark, small, scratch):
    from aeroledger.plans.star import load_star_schema

    folder = f"{scratch}/in"
    for t in ("reporting_lines", "tail_registry", "travelers"):
        spark.read.parquet(f"{small}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    codes = spark.read.parquet(f"{small}/airport_codes.parquet").filter(F.col("country") == "US")
    first_code = codes.orderBy("code").first()["code"]
    codes.write.parquet(f"{folder}/airport_codes.parquet")
    wh = load_star_schema(spark, folder, warehouse=f"{scratch}/wh")
    before = {r.airport_code: r.airport_name for r in wh.read("airports").collect()}
    tails_before = {r.tail_number: r.seat_capacity for r in wh.read("aircraft").collect()}
    # A later airport list renames an existing airport and adds a new one.
    renamed = codes.withColumn("name", F.when(F.col("code") == first_code, F.lit("Renamed")).otherwise(F.col("name")))
    extra = spark.createDataFrame([("ZZZ", "New Field", "Nowhere", "XX", "US", 1.0, 2.0)], renamed.schema)
    renamed.unionByName(extra).write.mode("overwrite").parquet(f"{folder}/airport_codes.parquet")
    wh = load_star_schema(spark, folder, warehouse=f"{scratch}/wh")
    after = {r.airport_code: r.airport_name for r in wh.read("airports").collect()}
    assert after[first_code] == before[first_code] != "Renamed"
    assert after["ZZZ"] == "New Field" and len(after) == len(before) + 1
    assert {r.tail_number: r.seat_capacity for r in wh.read("aircraft").collect()} == tails_before


def test_aircraft_seat_choices_are_uniform_per_band(spark):
    rows = [(f"T{i}", Decimal(d)) for i, d in enumerate(["100.0"] * 900 + ["1000.0"] * 1200 + ["2000.0"] * 900)]
    flights = spark.createDataFrame(rows, "tail_number string, distance decimal(8,1)")
    got = ST.derive_aircraft(flights).groupBy("seat_capacity").count().collect()
    counts = {r.seat_capacity: r["count"] for r in got}
    for band_tails, choices in [(900, (50, 70, 76)), (1200, (140, 150, 160, 176)), (900, (180, 220, 250))]:
        for c in choices:
            assert abs(counts[c] / band_tails - 1 / len(choices)) < 0.08


def test_booking_tier_and_class_mix(spark):
    flights = spark.range(1, 2001).select(
        F.col("id").alias("flight_id"),
        F.lit(dt.date(2024, 6, 1)).alias("flight_date"),
        F.lit(Decimal("800.0")).cast("decimal(8,1)").alias("distance"),
        F.lit(False).alias("cancelled"),
    )
    fleet = flights.select("flight_id", F.lit(150).alias("seat_capacity"))
    people = spark.range(1, 5001).select(F.col("id").alias("customer_id"), F.lit("A").alias("first_name"), F.lit("B").alias("last_name"))
    customers = ST.enrich_customers(people).cache()
    b = ST.generate_bookings(flights, fleet, customers).join(customers.select("customer_id", "loyalty_tier"), "customer_id").cache()
    n = b.count()
    tiers = {r.loyalty_tier: r["count"] for r in customers.groupBy("loyalty_tier").count().collect()}
    weight = {t: tiers.get(t, 0) * ST.TIER_BOOKING_WEIGHT_TENTHS[t] for t, _ in ST.LOYALTY_TIERS}
    total = sum(weight.values())
    got_tier = {r.loyalty_tier: r["count"] / n for r in b.groupBy("loyalty_tier").count().collect()}
    for t, w in weight.items():
        assert abs(got_tier.get(t, 0) - w / total) < 0.01
    expected_class = [sum(weight[t] / total * ST.CLASS_ODDS_BY_TIER[t][k] for t in weight) for k in range(3)]
    got_class = {r.class_id: r["count"] / n for r in b.groupBy("class_id").count().collect()}
    for k in range(3):
        assert abs(got_class[k + 1] - expected_class[k]) < 0.01


def test_incremental_load_parses_waiting_files_together(spark, scratch, monkeypatch):
    from aeroledger.plans import star

    files = {f"m{i}.csv": [HEADER_A, f"2024-0{i}-01,DL,1,ATL,x,BOS,100.00,0.00,1.00", "cut"] for i in range(1, 5)}
    parsed, parse = [], star.parse_reporting_lines
    monkeypatch.setattr(star, "parse_reporting_lines", lambda lines: parsed.append(1) or parse(lines))
    assert load_star_flights_incremental(spark, _lines(spark, files), scratch).count() == 4
    assert len(parsed) == 1
    assert sorted(r["file_name"] for r in spark.read.parquet(f"{scratch}/quarantine").collect()) == sorted(files)
