"""Physical plans: work stays in the JVM and fact rows never funnel into one partition."""

from __future__ import annotations

import os

from aeroledger.operators import reports as R
from aeroledger.operators.commercial import commercial_subset
from aeroledger.operators.economics import flight_economics
from aeroledger.operators.fares import fare_sales
from aeroledger.operators.staging import clean_ontime_rows
from aeroledger.plans import ontime_jobs as J
from aeroledger.plans.refresh import Warehouse
from aeroledger.sources.reporting import parse_reporting_lines
from aeroledger.sources.tables import read_ontime_rows


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plans_have_no_python_and_no_single_partition(spark, small):
    J.economics(spark, small)
    wh = Warehouse(spark, J.warehouse_for(spark, small))
    plans = {
        "clean": clean_ontime_rows(read_ontime_rows(spark, small)),
        "subset": commercial_subset(wh.read("flights")),
        "fares": fare_sales(wh.read("commercial_flights")),
        "economics": flight_economics(wh.read("commercial_flights"), wh.read("flight_fare_sales")),
        "routes": R.vw_route_performance(wh.read("flight_economics")),
        "parse": parse_reporting_lines(spark.read.parquet(os.path.join(small, "reporting_lines.parquet"))),
    }
    for name, df in plans.items():
        p = plan_of(df)
        assert "EvalPython" not in p, name
        assert "SinglePartition" not in p, name


def test_filters_and_columns_reach_the_scan(spark, small):
    J.economics(spark, small)
    wh = Warehouse(spark, J.warehouse_for(spark, small))
    p = plan_of(commercial_subset(wh.read("flights")))
    assert "PartitionFilters: [isnotnull(flight_year" in p or "flight_year" in p.split("PartitionFilters")[1][:200]
    assert "In(carrier_code, [AA,DL,UA])" in p
    report = plan_of(R.carrier_performance(wh.read("flight_economics")))
    read_schema = report.split("ReadSchema: ")[1].split("\n")[0]
    assert "tail_number" not in read_schema and "flight_date" not in read_schema
    assert "partial_sum" in report
