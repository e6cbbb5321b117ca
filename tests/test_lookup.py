"""Lookup layout: same rows, and most of the table isn't read."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeroledger.plans import ontime_jobs as J
from aeroledger.sources.lookup import FEW, look_up, write_lookup_table


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """200,000 made-up flights of 500 aircraft, 100 routes and 10 carriers; one aircraft flies a tenth of them."""
    n = F.col("id")
    tail = F.when(n % 10 == 0, "hot").otherwise(F.concat(F.lit("N"), F.pmod(F.hash("id"), F.lit(500)).cast("string")))
    flights = spark.range(200_000).select(tail.alias("tail"), F.pmod(F.xxhash64("id"), F.lit(100)).cast("string").alias("route"), (n % 10).cast("string").alias("carrier"), "id")
    path = str(tmp_path_factory.mktemp("lookup") / "flights")
    write_lookup_table(flights, path, ["tail", "route", "carrier"], files=128, row_group_bytes=64 << 10)
    return flights.cache(), path


def rows_read(df) -> int:
    """Rows that the scan of df handed on."""
    leaf = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    return leaf.metrics().apply("numOutputRows").value()


# Seven bits choose among 128 files: three of the tail and two of the route. The stretches of the
# curve that hold a value end inside files, which can double what is read.
@pytest.mark.parametrize(("column", "value", "share"), [("tail", "N7", 2 / 8), ("route", "42", 2 / 4), ("tail", "nowhere", 0.05)])
def test_lookups_skip_most_rows(spark, made, column, value, share):
    flights, path = made
    table = spark.read.parquet(path)
    found = look_up(table, column, spark.createDataFrame([(value,), (value,), (None,)], "name string"))
    assert Counter(r["id"] for r in found.collect()) == Counter(r["id"] for r in flights.where(F.col(column) == value).collect())
    assert rows_read(found) <= 1.1 * share * 200_000


def test_many_names_and_none(spark, made):
    flights, path = made
    table = spark.read.parquet(path)
    names = flights.select("tail").distinct().limit(FEW + 50)
    assert look_up(table, "tail", names).count() == flights.join(names, "tail", "left_semi").count()
    assert look_up(table, "tail", names.where("false")).count() == 0
    sizes = [r["count"] for r in table.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 5 * sum(sizes) / len(sizes)  # the busy aircraft is spread over files


def test_flights_of_named_aircraft(spark, small):
    flights = J.flights(spark, small).where("tail_number is not null")
    tail = flights.groupBy("tail_number").count().orderBy(F.desc("count"), "tail_number").first()
    found = J.affected_aircraft_flights(spark, small, [f" {tail['tail_number']} ", tail["tail_number"], "none"])
    assert found.count() == tail["count"]
    registry = spark.read.parquet(f"{small}/tail_registry.parquet").toPandas()
    oldest = {t.strip() for t in registry[registry.year_manufactured == registry.year_manufactured.min()].tail_number}
    expected = Counter(str(r) for r in flights.select(*found.columns).collect() if r["tail_number"] in oldest)
    assert Counter(map(str, J.affected_aircraft_flights(spark, small).collect())) == expected
