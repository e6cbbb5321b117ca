"""Runnable on-time jobs: each takes a Spark session and the folder holding the
raw tables, and returns its result as a DataFrame.

The stage tables are built by the resumable refresh (``plans.refresh``) into a
warehouse inside the cluster's shared checkpoint folder, one warehouse per
input folder; a job only builds the stages it needs, and reuses stages an
earlier job already finished on the same input.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.functions.text import strip_text
from aeroledger.operators import connections as C
from aeroledger.operators import network as N
from aeroledger.operators import quality as Q
from aeroledger.operators import risk
from aeroledger.operators import reports as R
from aeroledger.operators import turnarounds as TA
from aeroledger.operators.commercial import top_routes as _top_routes
from aeroledger.operators.fair_delays import carrier_delay_adjusted as _carrier_delay_adjusted
from aeroledger.operators.fares import sales_run_summary as _sales_run_summary
from aeroledger.operators.fleet_size import minimum_fleet_size as _minimum_fleet_size
from aeroledger.operators.keys import key_violations
from aeroledger.plans.monthly import refresh_by_file as _refresh_by_file
from aeroledger.plans.refresh import RefreshSettings, Warehouse, refresh_flight_analytics
from aeroledger.schemas import FLIGHT_SORT_KEY
from aeroledger.session import shared_work_dir
from aeroledger.sources.lookup import look_up, write_lookup_table
from aeroledger.sources.tables import read_ontime_rows, read_table, table_path


def warehouse_for(spark: SparkSession, folder: str) -> str:
    key = hashlib.sha256(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/aeroledger/ontime-{key}"


def _built(spark: SparkSession, folder: str, stage: str) -> Warehouse:
    root = warehouse_for(spark, folder)
    refresh_flight_analytics(spark, table_path(folder, "ontime_rows"), root, RefreshSettings(), stop_after=stage)
    return Warehouse(spark, root)


def _table(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    return _built(spark, folder, stage).read(stage)


def staging(spark, folder):
    return _table(spark, folder, "flights_staging")


def flights(spark, folder):
    return _table(spark, folder, "flights")


def commercial(spark, folder):
    return _table(spark, folder, "commercial_flights")


def sales(spark, folder):
    return _table(spark, folder, "flight_fare_sales")


def economics(spark, folder):
    return _table(spark, folder, "flight_economics")


# Stage tables.
clean_ontime_staging = staging
build_flights_table = flights
commercial_flight_subset = commercial
generate_fare_sales = sales
build_flight_economics = economics


def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Full run over every stage, publishing the dashboard views."""
    return refresh_flight_analytics(spark, table_path(folder, "ontime_rows"), warehouse_for(spark, folder))


def refresh_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the files that aren't in the monthly flights yet, and report what each month holds."""
    return _refresh_by_file(spark, read_ontime_rows(spark, folder), f"{warehouse_for(spark, folder)}-monthly").coverage()


LOOKUP_COLUMNS = ["tail_number", "route", "carrier_code"]


def flights_for_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """The flights, laid out for lookups by aircraft, route or carrier; written anew only when the flights change."""
    warehouse = _built(spark, folder, "flights")
    current, done = warehouse.markers(), "flights_lookup"
    if current.get(done) != current["flights"]:
        warehouse.unmark(done)
        write_lookup_table(warehouse.read("flights"), warehouse.path(done), LOOKUP_COLUMNS)
        warehouse.mark(done, current["flights"])
    return warehouse.read(done)


def oldest_aircraft(registry: DataFrame) -> DataFrame:
    """The tail numbers of the earliest year of manufacture."""
    first = registry.agg(F.min("year_manufactured").alias("year_manufactured"))
    return registry.join(F.broadcast(first), "year_manufactured").select("tail_number")


def affected_aircraft_flights(spark: SparkSession, folder: str, tails: list[str] | None = None) -> DataFrame:
    """Every flight of the aircraft that a safety notice names; by default those of the oldest aircraft."""
    if tails is None:
        named = oldest_aircraft(read_table(spark, folder, "tail_registry"))
    else:
        named = spark.createDataFrame([(t,) for t in tails], "tail_number string")
    found = look_up(flights_for_lookup(spark, folder), "tail_number", named.select(strip_text(F.col("tail_number"))))
    return found.select(
        "tail_number",
        "flight_date",
        "carrier_code",
        "flight_number",
        "origin_airport",
        "destination_airport",
        "scheduled_departure_time",
        "cancelled",
        "diverted",
    )


def top_routes(spark, folder):
    return _top_routes(flights(spark, folder))


def publish_views(spark, folder):
    return R.publish_dashboard_views(economics(spark, folder), sales(spark, folder))


# Validation reports.
def staging_profile(spark, folder):
    return Q.staging_profile(staging(spark, folder))


def staging_null_counts(spark, folder):
    return Q.staging_null_counts(staging(spark, folder))


def staging_range_checks(spark, folder):
    return Q.staging_range_checks(staging(spark, folder))


def staging_delay_consistency(spark, folder):
    return Q.staging_delay_consistency(staging(spark, folder))


def column_contract_check(spark, folder):
    return Q.column_contract_check(staging(spark, folder))


def flight_key_uniqueness(spark, folder):
    return key_violations(staging(spark, folder), FLIGHT_SORT_KEY)


def flights_profile(spark, folder):
    return Q.flights_profile(flights(spark, folder))


def staging_final_reconciliation(spark, folder):
    return Q.staging_final_reconciliation(staging(spark, folder), flights(spark, folder))


def flights_null_counts(spark, folder):
    return Q.flights_null_counts(flights(spark, folder))


def calendar_consistency(spark, folder):
    return Q.calendar_consistency(flights(spark, folder))


def route_consistency(spark, folder):
    return Q.route_consistency(flights(spark, folder))


def subset_profile(spark, folder):
    return Q.subset_profile(commercial(spark, folder))


def subset_month_coverage(spark, folder):
    return Q.subset_month_coverage(commercial(spark, folder))


def fare_sales_profile(spark, folder):
    return Q.fare_sales_profile(sales(spark, folder))


def fare_sales_constraints(spark, folder):
    return Q.fare_sales_constraints(sales(spark, folder))


def orphan_fare_sales(spark, folder):
    return Q.orphan_fare_sales(sales(spark, folder), commercial(spark, folder))


def fare_sales_by_class(spark, folder):
    return Q.fare_sales_by_class(sales(spark, folder))


def sales_run_summary(spark, folder):
    return _sales_run_summary(sales(spark, folder))


def economics_checks(spark, folder):
    return Q.economics_checks(economics(spark, folder))


def economics_totals(spark, folder):
    return Q.economics_totals(economics(spark, folder))


# Business reports and dashboard views.
def _over_economics(report):
    def job(spark, folder):
        return report(economics(spark, folder))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


def _over_sales(report):
    def job(spark, folder):
        return report(sales(spark, folder))

    job.__name__ = report.__name__
    job.__doc__ = report.__doc__
    return job


executive_kpis = _over_economics(R.executive_kpis)
most_profitable_routes = _over_economics(R.most_profitable_routes)
least_profitable_routes = _over_economics(R.least_profitable_routes)
carrier_performance = _over_economics(R.carrier_performance)
monthly_performance = _over_economics(R.monthly_performance)
delay_financial_effect = _over_economics(R.delay_financial_effect)
day_of_week_performance = _over_economics(R.day_of_week_performance)
unreliable_high_revenue_routes = _over_economics(R.unreliable_high_revenue_routes)
route_revenue_efficiency = _over_economics(R.route_revenue_efficiency)
fare_class_performance = _over_sales(R.fare_class_performance)
vw_executive_summary = _over_economics(R.vw_executive_summary)
vw_carrier_performance = _over_economics(R.vw_carrier_performance)
vw_monthly_performance = _over_economics(R.vw_monthly_performance)
vw_route_performance = _over_economics(R.vw_route_performance)
vw_delay_impact = _over_economics(R.vw_delay_impact)
vw_fare_class_performance = _over_sales(R.vw_fare_class_performance)
vw_day_of_week_performance = _over_economics(R.vw_day_of_week_performance)
vw_distance_band_performance = _over_economics(R.vw_distance_band_performance)
highest_margin_routes = _over_economics(R.highest_margin_routes)
cost_per_seat_by_carrier = _over_economics(R.cost_per_seat_by_carrier)
capacity_expansion_candidates = _over_economics(R.capacity_expansion_candidates)
delay_improvement_priorities = _over_economics(R.delay_improvement_priorities)
route_delay_cost_by_month = _over_economics(R.route_delay_cost_by_month)



# Delay distributions, fleet spread, the route network and delay risk.
def approx_delay_percentiles(spark, folder):
    return N.approx_delay_percentiles(staging(spark, folder))


def approx_distinct_tails_by_airport(spark, folder):
    return N.approx_distinct_tails_by_airport(staging(spark, folder))


def airport_reachability(spark, folder):
    return N.airport_reachability(staging(spark, folder))


def delay_risk_model(spark, folder):
    """Scores for November-December 2024; the model is saved in the warehouse."""
    path = f"{warehouse_for(spark, folder)}/models/delay_risk"
    return risk.delay_risk_model(flights(spark, folder), path)


def inherited_aircraft_delay(spark, folder):
    return TA.inherited_aircraft_delay(staging(spark, folder))


def missed_connections(spark, folder):
    return C.missed_connections(staging(spark, folder))


def markets_without_nonstop(spark, folder):
    return C.markets_without_nonstop(staging(spark, folder))


def minimum_fleet_size(spark, folder):
    return _minimum_fleet_size(staging(spark, folder))


def carrier_delay_adjusted(spark, folder):
    return _carrier_delay_adjusted(staging(spark, folder))
