"""Sorting and writing large tables: no task gets more rows than it can hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from aeroledger.operators import keys
from aeroledger.sources.tables import folders_written_side_by_side, materialize


def test_tasks_that_sort_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(keys, "SORTED_ROWS", 500)
    rows = spark.range(40_000).select(F.xxhash64("id").alias("x"))
    sizes = [r["count"] for r in keys.sorted_in_memory(rows, [F.col("x")]).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 70 and max(sizes) < 1500
    numbered = keys.assign_dense_ids(rows, [F.col("x")], "n").orderBy("n").collect()
    assert [r["n"] for r in numbered] == list(range(1, 40_001))
    assert [r["x"] for r in numbered] == sorted(r["x"] for r in numbered)


def test_rows_are_not_sorted_by_folder(spark, scratch):
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", "id % 20 AS folder")
    materialize(rows, f"{scratch}/t", partition_by=["folder"])
    assert spark.read.parquet(f"{scratch}/t").groupBy("folder").count().where("count = 50").count() == 20
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows.createOrReplaceTempView("rows_by_folder")
    into = f"EXPLAIN CREATE TABLE by_folder USING parquet PARTITIONED BY (folder) LOCATION '{scratch}/u' AS SELECT * FROM rows_by_folder"
    with folders_written_side_by_side(spark):
        assert "Sort" not in spark.sql(into).first()[0]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
