"""Operational and commercial questions over the star schema: reporting
flights, bookings, customers, airports and aircraft.

Each answer is a grouped aggregate (partially aggregated before its shuffle)
or a join of such aggregates; window functions only ever run over the small
aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions import measures as M
from aeroledger.operators.economics import DEFAULT_COST_MODEL, delay_surcharge
from aeroledger.operators.star import LOYALTY_TIERS, left_join_nonnull_key
from aeroledger.sources.stored import broadcast_if_small


def _late(c: str = "arr_delay_minutes") -> Column:
    return F.col(c) >= F.lit(15)


def booked_flights(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Per flight with bookings: booked revenue and booking count, with the flight's columns.

    Bookings are aggregated to one row per flight before the join, so the
    join and every later grouping move flight-sized data, not booking-sized.
    Booking ids are unique, so the booking count is also the distinct count.
    """
    per_flight = bookings.groupBy("flight_id").agg(
        F.sum("ticket_price").alias("__revenue"), F.count(F.lit(1)).alias("__bookings")
    )
    return per_flight.join(flights.drop("cancelled", "diverted"), "flight_id")


def _booked_totals() -> list[Column]:
    return [M.money_sum(F.col("__revenue")).alias("total_revenue"), F.sum("__bookings").cast("bigint").alias("bookings")]


def revenue_by_route(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Booked revenue and bookings per directional route."""
    return booked_flights(bookings, flights).groupBy("origin", "dest").agg(*_booked_totals())


def ticket_price_by_route(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings and mean booked ticket price per directional route."""
    return booked_flights(bookings, flights).groupBy("origin", "dest").agg(
        F.sum("__bookings").cast("bigint").alias("bookings"),
        M.ratio(F.sum("__revenue"), F.sum("__bookings"), out=M.MEAN).alias("average_ticket_price"),
    )


def revenue_by_month(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Booked revenue and bookings per flight year and month (the flight's date, not the booking's)."""
    b = booked_flights(bookings, flights)
    return b.groupBy(F.year("flight_date").alias("flight_year"), F.month("flight_date").alias("flight_month")).agg(
        *_booked_totals()
    )


def revenue_by_airport(bookings: DataFrame, flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Booked revenue and bookings per origin airport, with the airport's name when it is known."""
    per_origin = booked_flights(bookings, flights).groupBy("origin").agg(*_booked_totals())
    names = airports.select(F.col("airport_code").alias("origin"), "airport_name")
    return per_origin.join(names, "origin", "left").select("origin", "airport_name", "total_revenue", "bookings")


def delay_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin: flights, flights reporting a departure delay and their mean (clamped) delay."""
    return flights.groupBy("origin").agg(
        M.count_rows().alias("flights"),
        F.count("dep_delay_minutes").alias("delay_reports"),
        M.mean(F.col("dep_delay_minutes")).alias("average_departure_delay"),
    )


def delay_by_airline(flights: DataFrame) -> DataFrame:
    """Per reporting airline: flights, flights reporting an arrival delay and their mean delay."""
    return flights.groupBy("reporting_airline").agg(
        M.count_rows().alias("flights"),
        F.count("arr_delay_minutes").alias("delay_reports"),
        M.mean(F.col("arr_delay_minutes")).alias("average_arrival_delay"),
    )


def worst_delay_routes(flights: DataFrame, min_flights: int = 100, k: int = 20) -> DataFrame:
    """Routes with the highest late-arrival share among those with enough arrivals.

    Ordering compares the unrounded shares exactly by cross-multiplying the
    integer counts inside the top-k sort.
    """
    g = flights.groupBy("origin", "dest").agg(
        F.count("arr_delay_minutes").alias("arrivals"), F.count_if(_late()).alias("late_arrivals")
    )
    return (
        g.filter(F.col("arrivals") >= F.lit(min_flights))
        .withColumn("late_arrival_rate_pct", M.ratio(F.col("late_arrivals"), F.col("arrivals"), times=100, out=M.PCT))
        .withColumn("__rate", F.col("late_arrivals").cast("decimal(38,18)") / F.col("arrivals"))
        .orderBy(F.col("__rate").desc(), F.col("origin").asc_nulls_last(), F.col("dest").asc_nulls_last())
        .limit(k)
        .select("origin", "dest", "arrivals", "late_arrivals", "late_arrival_rate_pct")
    )


def monthly_ops_trend(flights: DataFrame) -> DataFrame:
    """Monthly volumes and delay with the change from the previous month present."""
    g = flights.groupBy(F.year("flight_date").alias("flight_year"), F.month("flight_date").alias("flight_month")).agg(
        M.count_rows().alias("flights"),
        F.count_if(F.col("cancelled")).alias("cancelled_flights"),
        M.mean(F.col("arr_delay_minutes")).alias("average_arrival_delay"),
    )
    # One row per month: the un-partitioned lag window is over a tiny table.
    w = Window.orderBy("flight_year", "flight_month")
    return g.select(
        "flight_year",
        "flight_month",
        "flights",
        "cancelled_flights",
        M.ratio(F.col("cancelled_flights"), F.col("flights"), times=100, out=M.PCT).alias("cancellation_rate_pct"),
        "average_arrival_delay",
        (F.col("average_arrival_delay") - F.lag("average_arrival_delay").over(w)).cast(M.MEAN).alias("delay_change"),
    ).orderBy("flight_year", "flight_month")


def cancellation_hotspots(flights: DataFrame) -> DataFrame:
    """Per origin: flights, cancellations, cancellation rate and cancellations per reason code A-D."""
    c = F.col("cancelled")
    code = F.col("cancellation_code")
    return flights.groupBy("origin").agg(
        M.count_rows().alias("flights"),
        F.count_if(c).alias("cancelled_flights"),
        M.ratio(F.count_if(c), F.count(F.lit(1)), times=100, out=M.PCT).alias("cancellation_rate_pct"),
        *[F.count_if(c & (code == F.lit(x))).alias(f"code_{x.lower()}") for x in "ABCD"],
    )


def aircraft_utilization(flights: DataFrame) -> DataFrame:
    """Per tail: flights, active days, air hours and air hours per active day."""
    t = flights.filter(F.col("tail_number").isNotNull())
    return (
        t.groupBy("tail_number")
        .agg(
            M.count_rows().alias("flights"),
            F.count_distinct("flight_date").alias("active_days"),
            F.sum("air_time").alias("__air"),
        )
        .select(
            "tail_number",
            "flights",
            "active_days",
            M.ratio(F.col("__air"), F.lit(60), out=M.MEAN).alias("air_hours"),
            M.ratio(F.col("__air"), F.lit(60) * F.col("active_days"), out=M.MEAN).alias(
                "air_hours_per_active_day"
            ),
        )
    )


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Per tail: flights and completed (neither cancelled nor diverted) flights."""
    return (
        flights.filter(F.col("tail_number").isNotNull())
        .groupBy("tail_number")
        .agg(M.count_rows().alias("flights"), F.count_if(~F.col("cancelled") & ~F.col("diverted")).alias("completed_flights"))
    )


def profit_by_aircraft_type(bookings: DataFrame, flights: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Modelled profit per flight from its bookings, grouped by aircraft model and seats."""
    per_flight = bookings.groupBy("flight_id").agg(
        F.sum("ticket_price").alias("__rev"), M.count_rows().alias("__pax")
    )
    f = flights.select("flight_id", "tail_number", "distance", "arr_delay_minutes")
    cost = (
        F.lit(DEFAULT_COST_MODEL.fixed_cost)
        + F.lit(DEFAULT_COST_MODEL.cost_per_mile) * F.col("distance")
        + F.lit(DEFAULT_COST_MODEL.cost_per_passenger) * F.col("__pax")
        + delay_surcharge(F.col("arr_delay_minutes"))
    ).cast("decimal(16,2)")
    typed = (
        left_join_nonnull_key(per_flight.join(f, "flight_id"), aircraft.select("tail_number", "model", "seat_capacity"), "tail_number")
        .withColumn("__cost", cost)
        .withColumn("__profit", F.col("__rev") - F.col("__cost"))
    )
    return typed.groupBy("model", "seat_capacity").agg(
        M.count_rows().alias("flights"),
        M.money_sum(F.col("__rev")).alias("total_revenue"),
        M.money_sum(F.col("__cost")).alias("total_operating_cost"),
        M.money_sum(F.col("__profit")).alias("total_profit"),
        M.mean(F.col("__profit")).alias("average_profit_per_flight"),
    )


def customer_lifetime_value(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every customer, booked or not: bookings, spend and first and last booking date."""
    per_customer = bookings.groupBy("customer_id").agg(
        M.count_rows().alias("__n"),
        F.sum("ticket_price").alias("__spend"),
        F.min("booking_date").alias("first_booking_date"),
        F.max("booking_date").alias("last_booking_date"),
    )
    return customers.select("customer_id", "loyalty_tier").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "loyalty_tier",
        F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.col("__spend"), F.lit(0)).cast(M.MONEY).alias("total_spend"),
        "first_booking_date",
        "last_booking_date",
    )


def repeat_customers(bookings: DataFrame) -> DataFrame:
    """Customers whose bookings cover at least two distinct flights, with their bookings and spend.

    Few customers book a flight twice, so summing up before the shuffle would only cost
    memory: bookings are dealt out by customer once, and both groupings follow from that.
    """
    dealt = bookings.select("customer_id", "flight_id", "ticket_price").repartition("customer_id")
    return (
        dealt.groupBy("customer_id", "flight_id")
        .agg(M.count_rows().alias("__n"), F.sum("ticket_price").alias("__spend"))
        .groupBy("customer_id")
        .agg(
            F.count("flight_id").alias("distinct_flights"),
            F.sum("__n").cast("bigint").alias("bookings"),
            M.money_sum(F.col("__spend")).alias("total_spend"),
        )
        .filter(F.col("distinct_flights") >= 2)
    )


def loyalty_tier_spending(customers: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per loyalty tier, all four listed: customers, their total spend and spend per customer."""
    spend = bookings.groupBy("customer_id").agg(F.sum("ticket_price").alias("__s"))
    per_tier = (
        customers.select("customer_id", "loyalty_tier")
        .join(spend, "customer_id", "left")
        .groupBy("loyalty_tier")
        .agg(M.count_rows().alias("__c"), F.sum("__s").alias("__t"))
    )
    spark = customers.sparkSession
    tiers = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LOYALTY_TIERS)], "__o int, loyalty_tier string")
    total = F.coalesce(F.col("__t"), F.lit(0))
    return (
        tiers.join(per_tier, "loyalty_tier", "left")
        .select(
            "loyalty_tier",
            F.coalesce(F.col("__c"), F.lit(0)).cast("bigint").alias("customers"),
            total.cast(M.MONEY).alias("total_spend"),
            M.ratio(total, F.coalesce(F.col("__c"), F.lit(0)), out=M.MEAN).alias("spend_per_customer"),
            "__o",
        )
        .orderBy("__o")
        .drop("__o")
    )


def revenue_by_ticket_class(bookings: DataFrame, classes: DataFrame) -> DataFrame:
    """Per ticket class: bookings, revenue and share of all booked revenue."""
    g = bookings.groupBy("class_id").agg(M.count_rows().alias("bookings"), M.money_sum(F.col("ticket_price")).alias("total_revenue"))
    total = F.sum("total_revenue").over(Window.partitionBy())
    # At most three classes: the ticket class table is a fixed three-row seed.
    return g.join(F.broadcast(classes.select("class_id", "class_name")), "class_id", "left").select(
        F.col("class_id").cast("short"),
        "class_name",
        "bookings",
        "total_revenue",
        M.ratio(F.col("total_revenue"), total, times=100, out=M.PCT).alias("revenue_share_pct"),
    )


def underperforming_airports(flights: DataFrame) -> DataFrame:
    """Origins ranked by the months their late-arrival rate beat the network's."""
    month = [F.year("flight_date").alias("__y"), F.month("flight_date").alias("__m")]
    per = flights.groupBy("origin", *month).agg(
        F.count_if(_late()).alias("__late"), F.count("arr_delay_minutes").alias("__arr")
    )
    net = per.groupBy("__y", "__m").agg(F.sum("__late").alias("__nl"), F.sum("__arr").alias("__na"))
    beats = (F.col("__arr") > 0) & (F.col("__na") > 0) & (
        F.col("__late").cast("decimal(38,0)") * F.col("__na") > F.col("__nl").cast("decimal(38,0)") * F.col("__arr")
    )
    scored = per.join(net, ["__y", "__m"]).groupBy("origin").agg(
        F.count_if(beats).alias("months_above_network"),
        F.sum("__late").alias("__tl"),
        F.sum("__arr").alias("__ta"),
    )
    # One row per origin airport: the ranking window runs over a small table.
    return scored.select(
        "origin",
        "months_above_network",
        M.ratio(F.col("__tl"), F.col("__ta"), times=100, out=M.PCT).alias("arrival_delay_rate_pct"),
        F.dense_rank().over(Window.orderBy(F.col("months_above_network").desc())).cast("int").alias("delay_rank"),
    )


def star_referential_checks(flights: DataFrame, airports: DataFrame, registry: DataFrame) -> DataFrame:
    """Orphan rows and distinct orphan keys per foreign key of star flights."""

    def orphans(relation: str, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
        child = flights.select(F.col(key).alias("__k")).filter(F.col("__k").isNotNull())
        keys = parent.select(F.col(parent_key).alias("__k")).distinct()
        missing = child.join(keys, "__k", "left_anti")
        return missing.agg(M.count_rows().alias("orphan_rows"), F.count_distinct("__k").alias("orphan_values")).select(
            F.lit(relation).alias("relation"), "orphan_rows", "orphan_values"
        )

    return (
        orphans("origin", "origin", airports, "airport_code")
        .unionByName(orphans("dest", "dest", airports, "airport_code"))
        .unionByName(orphans("tail_number", "tail_number", registry, "tail_number"))
    )


def customers_hit_by_delays(bookings: DataFrame, flights: DataFrame, customers: DataFrame, minutes: int = 180) -> DataFrame:
    """Customers whose booked flights arrived at least ``minutes`` late, with their tier and what they paid.

    Only the bookings of late flights go on to the customers, summed up per flight first.
    Few flights are that late, so they are sent to the bookings, not the other way round.
    """
    late = flights.where(F.col("arr_delay_minutes") >= minutes).select("flight_id", "flight_date", "arr_delay_minutes")
    by_flight = bookings.join(broadcast_if_small(late), "flight_id").groupBy("customer_id", "flight_id").agg(
        F.count("*").alias("bookings"), F.sum("ticket_price").alias("paid"), F.max("arr_delay_minutes").alias("delay"), F.max("flight_date").alias("day")
    )
    hit = by_flight.groupBy("customer_id").agg(
        F.sum("bookings").alias("hit_bookings"),
        F.count("*").alias("hit_flights"),
        F.sum("paid").cast("decimal(20,2)").alias("amount_paid"),
        F.max("delay").alias("worst_delay_minutes"),
        F.max("day").alias("last_flight_date"),
    )
    return customers.select("customer_id", "email", "loyalty_tier").join(hit, "customer_id")
