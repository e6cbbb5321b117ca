"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from aeroledger.__main__ import jobs, main


def test_job_list_covers_the_pipelines():
    names = set(jobs())
    for name in ("refresh_flight_analytics", "executive_kpis", "load_star_flights", "generate_bookings", "stream_clean_ontime"):
        assert name in names
    assert not names & {"warehouse_for", "load_star_schema", "staging"}


def test_cli_writes_a_job_result(spark, small, scratch):
    assert main(["fare_sales_profile", small, "--out", f"{scratch}/out"]) == 0
    row = spark.read.parquet(f"{scratch}/out").first()
    assert row.total_sales_records == 3 * row.distinct_flights and row.fare_classes == 3
