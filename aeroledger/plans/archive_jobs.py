"""Jobs that start from the monthly ZIP archives.

Each saves the archives it had to reject, with the reasons, beside its output.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from aeroledger.session import shared_work_dir
from aeroledger.sources import archive_tables as A
from aeroledger.sources.tables import materialize


def archive_folder(spark: SparkSession, folder: str, feed: str) -> str:
    """Where the tables read from a folder's archives lie: rows and rejected."""
    key = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/aeroledger/archives-{feed}-{key}"


def _loaded(spark: SparkSession, rows: DataFrame, rejected: DataFrame, target: str) -> DataFrame:
    materialize(rejected, f"{target}/rejected")
    materialize(rows, f"{target}/rows")
    return spark.read.schema(rows.schema).parquet(f"{target}/rows")


def reporting_lines_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered raw lines of the reporting archives, as the star flights load reads them."""
    archives = spark.read.parquet(f"{folder}/reporting_archives.parquet")
    return _loaded(spark, A.archive_lines(archives), A.rejected_archives(archives), archive_folder(spark, folder, "reporting"))


def ontime_rows_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Raw flight rows of the on-time archives, as one table that the analytics refresh can start from."""
    archives = spark.read.parquet(f"{folder}/ontime_archives.parquet")
    rejected = A.rejected_archives(archives, A.first_csv, need_csv=True)
    return _loaded(spark, A.archive_ontime_rows(archives), rejected, archive_folder(spark, folder, "ontime"))


def inspect_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory of the on-time archives before they are loaded."""
    return A.archive_inventory(spark.read.parquet(f"{folder}/ontime_archives.parquet"))
