"""Data-quality reports that gate each stage's write.

Each report is a single aggregate pass (``count_if`` per rule, so a rule whose
predicate is NULL counts as no violation) returning one row, or a small grouped
table. They read only the columns they test, which the Parquet reader prunes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger import schemas as S
from aeroledger.functions import measures as M


def count_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row with ``count_if(rule)`` per named rule."""
    return df.agg(*[F.count_if(rule).alias(name) for name, rule in rules.items()])


def one_pass(df: DataFrame, reports: dict[str, dict[str, Column]]) -> DataFrame:
    """Several one-row reports over the same table in a single scan.

    ``reports`` maps a report name to its named aggregate expressions. The
    result is one row whose columns are ``<report>__<column>``; see
    ``from_pass`` to get one report back.
    """
    return df.agg(*[c.alias(f"{r}__{n}") for r, measures in reports.items() for n, c in measures.items()])


def from_pass(row: DataFrame, report: str) -> DataFrame:
    """One report's columns, under their own names, from a ``one_pass`` row."""
    prefix = f"{report}__"
    return row.select(*[F.col(c).alias(c[len(prefix):]) for c in row.columns if c.startswith(prefix)])


def _nulls(columns: dict[str, str]) -> dict[str, Column]:
    return {out: F.count_if(F.col(c).isNull()) for out, c in columns.items()}


def _rules(rules: dict[str, Column]) -> dict[str, Column]:
    return {name: F.count_if(rule) for name, rule in rules.items()}


def staging_profile_measures() -> dict[str, Column]:
    return {
        "total_rows": M.count_rows(),
        "first_flight_date": F.min("flight_date"),
        "last_flight_date": F.max("flight_date"),
        "total_carriers": F.count_distinct("carrier_code"),
        "total_routes": F.count_distinct("route"),
    }


def staging_null_measures() -> dict[str, Column]:
    return _nulls(
        {
            "missing_flight_dates": "flight_date",
            "missing_carriers": "carrier_code",
            "missing_origins": "origin_airport",
            "missing_destinations": "destination_airport",
            "missing_flight_numbers": "flight_number",
        }
    )


def staging_range_measures() -> dict[str, Column]:
    return _rules(
        {
            "negative_distance_records": F.col("distance") < 0,
            "negative_scheduled_elapsed_records": F.col("scheduled_elapsed_time") < 0,
            "negative_actual_elapsed_records": F.col("actual_elapsed_time") < 0,
            "negative_air_time_records": F.col("air_time") < 0,
            "invalid_departure_hours": (F.col("departure_hour") < 0) | (F.col("departure_hour") > 23),
        }
    )


def staging_delay_measures() -> dict[str, Column]:
    return _rules(
        {
            "invalid_nonnegative_departure_delays": F.col("departure_delay_nonnegative") < 0,
            "invalid_nonnegative_arrival_delays": F.col("arrival_delay_nonnegative") < 0,
            "inconsistent_departure_delay_flags": F.col("is_departure_delayed_15") & (F.col("departure_delay") < 15),
            "inconsistent_arrival_delay_flags": F.col("is_arrival_delayed_15") & (F.col("arrival_delay") < 15),
        }
    )


def column_limit_measures(limits: list[tuple[str, int]] = S.STAGING_TEXT_LIMITS) -> dict[str, Column]:
    return _rules({f"__{c}": F.char_length(F.col(c)) > F.lit(n) for c, n in limits})


def staging_profile(staging: DataFrame) -> DataFrame:
    return from_pass(one_pass(staging, {"r": staging_profile_measures()}), "r")


def staging_null_counts(staging: DataFrame) -> DataFrame:
    return from_pass(one_pass(staging, {"r": staging_null_measures()}), "r")


def staging_range_checks(staging: DataFrame) -> DataFrame:
    return from_pass(one_pass(staging, {"r": staging_range_measures()}), "r")


def staging_delay_consistency(staging: DataFrame) -> DataFrame:
    return from_pass(one_pass(staging, {"r": staging_delay_measures()}), "r")


def column_limits_from_counts(counts: DataFrame, limits: list[tuple[str, int]] = S.STAGING_TEXT_LIMITS) -> DataFrame:
    """One row per limited column from the one-row ``column_limit_measures`` counts."""
    pairs = ", ".join(f"'{c}', {n}, `__{c}`" for c, n in limits)
    return counts.selectExpr(f"stack({len(limits)}, {pairs}) as (column_name, max_length, violations)").select(
        "column_name", F.col("max_length").cast("int"), F.col("violations").cast("bigint")
    )


def column_contract_check(staging: DataFrame, limits: list[tuple[str, int]] = S.STAGING_TEXT_LIMITS) -> DataFrame:
    """Violations of the text length limits, one row per limited column.

    One aggregate pass computes every count; ``stack`` turns the single row
    into one row per column.
    """
    return column_limits_from_counts(from_pass(one_pass(staging, {"r": column_limit_measures(limits)}), "r"), limits)


STAGING_CHECKS = {
    "staging_profile": staging_profile_measures,
    "staging_null_counts": staging_null_measures,
    "staging_range_checks": staging_range_measures,
    "staging_delay_consistency": staging_delay_measures,
    "column_contract_check": column_limit_measures,
}


def flights_profile_measures() -> dict[str, Column]:
    return {
        "total_flights": M.count_rows(),
        "minimum_flight_id": F.min("flight_id"),
        "maximum_flight_id": F.max("flight_id"),
        "first_flight_date": F.min("flight_date"),
        "last_flight_date": F.max("flight_date"),
    }


def distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """One row with the exact number of different whole numbers in column, as distinct_ids.

    Each id sets one bit, and 32,768 neighbouring ids share a bitmap, so a table laid out by
    dense ids shuffles about a bit per row instead of every id.
    """
    ids = df.where(F.col(column).isNotNull()).select(
        F.bitmap_bucket_number(F.col(column)).alias("bucket"), F.bitmap_bit_position(F.col(column)).alias("position")
    )
    maps = ids.groupBy("bucket").agg(F.bitmap_construct_agg("position").alias("bits"))
    return maps.agg(F.coalesce(F.sum(F.bitmap_count("bits")), F.lit(0)).alias("distinct_ids"))


def with_distinct_flights(row: DataFrame, flights: DataFrame, name: str = "distinct_flight_ids") -> DataFrame:
    """Add the number of different flight ids to a one-row report."""
    ids = distinct_ids(flights, "flight_id").select(F.col("distinct_ids").alias(name), F.lit(1).alias("__k"))
    return row.withColumn("__k", F.lit(1)).join(ids, "__k").drop("__k")


def flights_profile(flights: DataFrame) -> DataFrame:
    row = with_distinct_flights(flights.agg(*[c.alias(n) for n, c in flights_profile_measures().items()]), flights)
    return row.select(
        "total_flights", "distinct_flight_ids", "minimum_flight_id", "maximum_flight_id", "first_flight_date", "last_flight_date"
    )


def staging_final_reconciliation(staging: DataFrame, final: DataFrame) -> DataFrame:
    """Row counts of both tables; each side is a one-row aggregate."""
    s = staging.agg(M.count_rows().alias("staging_rows")).withColumn("__k", F.lit(1))
    f = final.agg(M.count_rows().alias("final_rows")).withColumn("__k", F.lit(1))
    return s.join(f, "__k").select(
        "staging_rows", "final_rows", (F.col("staging_rows") - F.col("final_rows")).alias("row_count_difference")
    )


def flights_null_measures() -> dict[str, Column]:
    return _nulls(
        {
            "missing_flight_ids": "flight_id",
            "missing_flight_dates": "flight_date",
            "missing_carriers": "carrier_code",
            "missing_origins": "origin_airport",
            "missing_destinations": "destination_airport",
            "missing_routes": "route",
        }
    )


def calendar_measures() -> dict[str, Column]:
    d = F.col("flight_date")
    return _rules(
        {
            "invalid_flight_years": F.col("flight_year") != F.year(d),
            "invalid_flight_months": F.col("flight_month") != F.month(d),
            "invalid_day_of_week_numbers": F.col("day_of_week_number") != (F.dayofweek(d) - 1),
            "out_of_range_day_numbers": (F.col("day_of_week_number") < 0) | (F.col("day_of_week_number") > 6),
            "out_of_range_months": (F.col("flight_month") < 1) | (F.col("flight_month") > 12),
        }
    )


def route_measures() -> dict[str, Column]:
    expected = F.concat(F.col("origin_airport"), F.lit("-"), F.col("destination_airport"))
    return _rules({"inconsistent_routes": ~F.col("route").eqNullSafe(expected)})


def flights_null_counts(flights: DataFrame) -> DataFrame:
    return from_pass(one_pass(flights, {"r": flights_null_measures()}), "r")


def calendar_consistency(flights: DataFrame) -> DataFrame:
    return from_pass(one_pass(flights, {"r": calendar_measures()}), "r")


def route_consistency(flights: DataFrame) -> DataFrame:
    return from_pass(one_pass(flights, {"r": route_measures()}), "r")


FLIGHTS_CHECKS = {
    "flights_profile": flights_profile_measures,
    "flights_null_counts": flights_null_measures,
    "calendar_consistency": calendar_measures,
    "route_consistency": route_measures,
}


def flights_checks(flights: DataFrame) -> DataFrame:
    """All reports of ``FLIGHTS_CHECKS`` in one row; see ``from_pass``."""
    row = one_pass(flights, {name: build() for name, build in FLIGHTS_CHECKS.items()})
    return with_distinct_flights(row, flights, "flights_profile__distinct_flight_ids")


def subset_profile(commercial: DataFrame) -> DataFrame:
    return commercial.agg(
        M.count_rows().alias("total_flights"),
        F.count_distinct("route").alias("total_routes"),
        F.count_distinct("carrier_code").alias("total_carriers"),
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
    )


def subset_month_coverage(commercial: DataFrame) -> DataFrame:
    return (
        commercial.groupBy("flight_month")
        .agg(M.count_rows().alias("commercial_flights"))
        .orderBy(F.col("flight_month").asc_nulls_last())
    )


def fare_sales_profile(sales: DataFrame) -> DataFrame:
    return sales.agg(
        M.count_rows().alias("total_sales_records"),
        F.count_distinct("flight_id").alias("distinct_flights"),
        F.count_distinct("fare_class").alias("fare_classes"),
    )


FARE_CLASS_NAMES = ("Economy", "Premium Economy", "Business")


def fare_sales_constraints(sales: DataFrame) -> DataFrame:
    """Declared-constraint violations of the sales table.

    ``duplicate_keys`` needs a grouping by (flight_id, fare_class); it is
    aggregated separately and joined as a second one-row table.
    """
    seats, pax, fare, rev = (F.col(c) for c in ("seat_capacity", "passengers", "average_fare", "ticket_revenue"))
    any_null = F.lit(False)
    for c in S.SALES_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    rules = count_violations(
        sales,
        {
            "invalid_fare_classes": ~F.col("fare_class").isin(*FARE_CLASS_NAMES),
            "negative_amounts": (seats < 0) | (pax < 0) | (fare < 0) | (rev < 0),
            "passengers_over_capacity": pax > seats,
            "invalid_capacity_records": (pax > seats) | (pax < 0) | (seats < 0),
            "null_records": any_null,
        },
    ).withColumn("__k", F.lit(1))
    dupes = (
        sales.groupBy("flight_id", "fare_class")
        .agg(M.count_rows().alias("__n"))
        .agg(F.count_if(F.col("__n") > 1).alias("duplicate_keys"))
        .withColumn("__k", F.lit(1))
    )
    return rules.join(dupes, "__k").drop("__k")


def orphan_rows(child: DataFrame, parent: DataFrame, keys: list[str]) -> DataFrame:
    """Child rows whose key has no parent row."""
    return child.join(parent.select(*keys).distinct(), keys, "left_anti")


def orphan_fare_sales(sales: DataFrame, commercial: DataFrame) -> DataFrame:
    return orphan_rows(sales.select("flight_id"), commercial, ["flight_id"]).agg(
        M.count_rows().alias("unmatched_flights")
    )


def fare_sales_by_class(sales: DataFrame) -> DataFrame:
    return (
        sales.groupBy("fare_class")
        .agg(
            F.sum("passengers").cast("bigint").alias("passengers"),
            M.money_sum(F.col("ticket_revenue")).alias("revenue"),
            M.ratio(F.sum("ticket_revenue"), F.sum("passengers"), out=M.MEAN).alias("weighted_average_fare"),
        )
        .orderBy("fare_class")
    )


def economics_checks(e: DataFrame) -> DataFrame:
    null_money = F.lit(False)
    for c in ("ticket_revenue", "estimated_operating_cost", "estimated_profit", "load_factor"):
        null_money = null_money | F.col(c).isNull()
    return e.agg(
        M.count_rows().alias("total_flights"),
        F.count_distinct("flight_id").alias("distinct_flight_ids"),
        F.count_if(null_money).alias("null_economics_records"),
        F.count_if((F.col("load_factor") < 0) | (F.col("load_factor") > 1)).alias("invalid_load_factor_records"),
        F.count_distinct("route").alias("total_routes"),
    )


def economics_totals(e: DataFrame) -> DataFrame:
    return e.agg(
        M.money_sum(F.col("ticket_revenue")).alias("total_revenue"),
        M.money_sum(F.col("estimated_operating_cost")).alias("total_cost"),
        M.money_sum(F.col("estimated_profit")).alias("total_profit"),
        M.ratio(F.sum("estimated_profit"), F.sum("ticket_revenue"), times=100, out=M.PCT).alias(
            "overall_profit_margin_pct"
        ),
        M.ratio(F.sum("load_factor"), F.count("load_factor"), times=100, out=M.PCT, num_scale=4).alias(
            "average_load_factor_pct"
        ),
    )
