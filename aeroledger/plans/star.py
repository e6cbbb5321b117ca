"""The star-schema load: reporting lines -> star flights (with a quarantine of
unusable lines) -> airports, aircraft, customers -> bookings.

Stages are written under one warehouse folder with the same resumable
completion markers as the on-time refresh. Each depends only on the raw tables
and stages that it reads, so a job builds no more than it needs. ``load_star_flights_incremental``
appends file after file with exactly-once bookkeeping.
"""

from __future__ import annotations

import hashlib
from functools import cache
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aeroledger.operators import star as ST
from aeroledger.operators.keys import assign_dense_ids
from aeroledger.operators.questions import star_referential_checks
from aeroledger.plans.refresh import ValidationError, Warehouse
from aeroledger.schemas import STAR_FIELDS, STAR_FLIGHT_COLUMNS
from aeroledger.session import shared_work_dir
from aeroledger.sources.reporting import parse_reporting_lines, quarantined_lines, star_id_order, usable_rows
from aeroledger.sources.stored import passing_tables, stored
from aeroledger.sources.tables import VersionedTable, input_fingerprint, table_path

# Ledger of the files an incremental target holds; each entry's folder holds
# that file's rows with their final ids.
LEDGER = "_files_loaded"
FILES_AT_ONCE = 60  # parsed and written together

# Version of each stage, and the raw tables and stages that it reads. Raise the
# version when its code gives other rows, so that tables stored by older code are rebuilt.
STAR_STAGES = {
    "star_lines": (1, ["reporting_lines"], []),
    "airports": (1, ["airport_codes"], []),
    "star_references": (1, ["tail_registry"], ["star_lines", "airports"]),
    "star_flights": (1, [], ["star_lines"]),
    "aircraft": (1, [], ["star_flights"]),
    "registered_aircraft": (1, ["tail_registry"], []),
    "ticket_classes": (1, [], []),
    "fleet_seats": (1, ["tail_registry"], ["star_flights"]),
    "customers": (1, ["travelers"], []),
    "bookings": (1, [], ["star_flights", "fleet_seats", "customers"]),
}


def write_parsed_lines(lines: DataFrame, folder: str) -> None:
    """Parse ``lines`` once into ``folder/parsed``, and write the quarantine
    (``folder/quarantine``) from there. Parsing is the expensive step; no later
    one repeats it."""
    parse_reporting_lines(lines).write.mode("overwrite").parquet(f"{folder}/parsed")
    parsed = lines.sparkSession.read.parquet(f"{folder}/parsed")
    quarantined_lines(parsed).write.mode("overwrite").parquet(f"{folder}/quarantine")


def write_star_flights(spark: SparkSession, folder: str) -> None:
    """Write the usable ones of the parsed lines as ``folder/rows``, with dense ids."""
    parsed = spark.read.parquet(f"{folder}/parsed")
    with passing_tables(spark):
        flights = assign_dense_ids(usable_rows(parsed), star_id_order(), "flight_id")
        flights.select(*STAR_FLIGHT_COLUMNS).write.mode("overwrite").parquet(f"{folder}/rows")


def _stage_fns(spark: SparkSession, folder: str, wh: Warehouse):
    def star_lines():
        write_parsed_lines(spark.read.parquet(table_path(folder, "reporting_lines")), wh.path("star_load"))

    def airports():
        # Insert-if-absent into the previous version: existing codes keep their rows.
        codes = spark.read.parquet(table_path(folder, "airport_codes"))
        table = VersionedTable(spark, wh.path("airports"))
        table.commit((table.latest_version() or 0) + 1, ST.load_airports(codes, existing=table.read()))

    def star_references():
        registry = spark.read.parquet(table_path(folder, "tail_registry"))
        checks = star_referential_checks(usable_rows(wh.read("star_lines")), wh.read("airports"), registry)
        checks.coalesce(1).write.mode("overwrite").parquet(wh.path("star_references"))

    def star_flights():
        write_star_flights(spark, wh.path("star_load"))

    def aircraft():
        # Only tails not in the previous version are added.
        table = VersionedTable(spark, wh.path("aircraft"))
        table.commit((table.latest_version() or 0) + 1, ST.derive_aircraft(wh.read("star_flights"), existing=table.read()))

    def registered_aircraft():
        spark.read.parquet(table_path(folder, "tail_registry")).write.mode("overwrite").parquet(wh.path("registered_aircraft"))

    def ticket_classes():
        ST.ticket_classes(spark).coalesce(1).write.mode("overwrite").parquet(wh.path("ticket_classes"))

    def fleet_seats():
        registry = spark.read.parquet(table_path(folder, "tail_registry"))
        ST.fleet_seat_capacity(wh.read("star_flights"), registry).write.mode("overwrite").parquet(wh.path("fleet_seats"))

    def customers():
        travelers = spark.read.parquet(table_path(folder, "travelers"))
        ST.enrich_customers(travelers).write.mode("overwrite").parquet(wh.path("customers"))

    def bookings():
        with passing_tables(spark):
            booked = ST.generate_bookings(wh.read("star_flights"), wh.read("fleet_seats"), wh.read("customers"))
            booked.write.mode("overwrite").parquet(wh.path("bookings"))
        check_bookings(wh)

    stages = (star_lines, airports, star_references, star_flights, aircraft, registered_aircraft, ticket_classes, fleet_seats, customers, bookings)
    return dict(zip(STAR_STAGES, stages))


def check_bookings(wh: Warehouse) -> None:
    """Every booking's flight and customer must exist; stop the load otherwise.

    Keys are compared, not rows: the bookings themselves don't move.
    """
    b = wh.read("bookings")
    parents = {"flight_id": wh.read("star_flights"), "customer_id": wh.read("customers")}
    if any(not ST.lost_keys(b, parent, key).isEmpty() for key, parent in parents.items()):
        raise ValidationError("bookings reference flights or customers that do not exist")


def check_references(wh: Warehouse, max_orphans: int) -> None:
    """Stop the load if a foreign key of the parsed flights has more than ``max_orphans`` rows without a parent."""
    lost = wh.read("star_references").where(F.col("orphan_rows") > max_orphans).collect()  # one row per foreign key at most
    if lost:
        raise ValidationError("flights without a parent row: " + ", ".join(f"{r['relation']} {r['orphan_rows']}" for r in lost))


def star_warehouse(spark: SparkSession, folder: str) -> str:
    import os

    key = hashlib.sha256(os.path.abspath(folder).encode()).hexdigest()[:16]
    return f"{shared_work_dir(spark)}/aeroledger/star-{key}"


def load_star_schema(
    spark: SparkSession, folder: str, warehouse: str | None = None, only: str | None = None, max_orphans: int | None = None
) -> Warehouse:
    """Build, or resume, the star tables from the raw tables in ``folder``: all, or the stage ``only`` and what it reads.

    The foreign keys of the parsed flights are reported before the flights are
    loaded; with ``max_orphans`` a key with more orphan rows stops the load there.
    """
    shared_work_dir(spark)
    wh = Warehouse(spark, warehouse or star_warehouse(spark, folder))
    fns = _stage_fns(spark, folder, wh)
    done = wh.markers()

    @cache
    def files_of(table: str) -> str:
        return input_fingerprint(spark, table_path(folder, table))

    @cache
    def up_to_date(stage: str) -> str:
        """Build the stage if its table is missing or old; returns its fingerprint."""
        if stage == "star_flights":
            up_to_date("star_references")
            if max_orphans is not None:
                check_references(wh, max_orphans)
        version, tables, stages = STAR_STAGES[stage]
        parts = repr((stage, version, [files_of(t) for t in tables], [up_to_date(s) for s in stages]))
        fingerprint = hashlib.sha256(parts.encode()).hexdigest()
        if done.get(stage) != fingerprint:
            if stage in done:
                wh.unmark(stage)
            fns[stage]()
            wh.mark(stage, fingerprint)
        return fingerprint

    for stage in [only] if only else STAR_STAGES:
        up_to_date(stage)
    return wh


def _write_by_file(df: DataFrame, path: str) -> None:
    """Write a folder for each file, in place of what a stopped load left there."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(path)


def _folder_of(file_name: str) -> str:
    return hashlib.sha256(file_name.encode()).hexdigest()[:16]


def _prepare_files(lines: DataFrame, names: list[str], target: str, next_id: int) -> list[int]:
    """Parse the lines of these files, and write their rows and their quarantine, each in a folder of the file.

    Ids follow the order of the files. Returns the number of rows of each.
    """
    place = F.array_position(F.lit(names), F.col("file_name")).cast("int")
    folder = F.element_at(F.lit([_folder_of(name) for name in names]), F.col("place")).alias("file")
    with passing_tables(lines.sparkSession):
        parsed = stored(parse_reporting_lines(lines.where(F.col("file_name").isin(names))).withColumn("place", place))
        _write_by_file(quarantined_lines(parsed).withColumn("place", place).select(folder, "file_name", "line_number", "reason"), f"{target}/quarantine")
        flights = assign_dense_ids(usable_rows(parsed, carry=("place",)), [F.col("place"), *star_id_order()], "flight_id")
        flights = flights.withColumn("flight_id", (F.col("flight_id") + F.lit(next_id - 1)).cast("bigint"))
        _write_by_file(flights.select(folder, *STAR_FLIGHT_COLUMNS), f"{target}/rows")
        counts = {r["place"]: r["count"] for r in flights.groupBy("place").count().collect()}
    return [counts.get(i, 0) for i in range(1, len(names) + 1)]


def load_star_flights_incremental(
    spark: SparkSession, lines: DataFrame, target: str, max_files: int | None = None
) -> DataFrame:
    """Append reporting files to ``target`` one by one, in file name order.

    Files that have arrived are parsed together, some dozens at a time, as each run
    of a job has fixed costs. Each file's rows go to their own folder, replaced on
    every attempt, and the file is then recorded in a ledger with its first id and
    row count: from then on it is loaded. A restart reprocesses exactly the files missing from the ledger (replacing
    any partial output), so no file appears twice or partly. Ids continue
    from the ledger, so a file's ids never change and every id of an earlier
    file is below every id of a later one. ``max_files`` stops after that many
    files, as an interrupted run would. Returns the loaded table.
    """
    shared_work_dir(spark)
    target = target.rstrip("/")
    try:
        ledger = spark.read.parquet(f"{target}/{LEDGER}").collect()
    except AnalysisException:
        ledger = []
    done = {r["file_name"] for r in ledger}
    next_id = max((r["first_id"] + r["rows"] for r in ledger), default=1)
    # The list of file names is one row per monthly file.
    files = [r["file_name"] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    files = [name for name in files if name not in done][:max_files]
    for group in batched(files, FILES_AT_ONCE):
        for name, n in zip(group, _prepare_files(lines, list(group), target, next_id)):
            entry = [(name, f"{target}/rows/file={_folder_of(name)}", next_id, n)]
            spark.createDataFrame(entry, "file_name string, path string, first_id long, rows long").coalesce(1).write.mode("append").parquet(f"{target}/{LEDGER}")
            next_id += n
    return read_incremental(spark, target)


def read_incremental(spark: SparkSession, target: str) -> DataFrame:
    """Rows of every file recorded in the ledger (partial batches are ignored)."""
    ledger = spark.read.parquet(f"{target.rstrip('/')}/{LEDGER}").collect()
    paths = [r["path"] for r in ledger if r["rows"]]
    if not paths:
        schema = ", ".join(["flight_id bigint"] + [f"{d} {'boolean' if k == 'flag' else k}" for _, d, k in STAR_FIELDS])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*paths).select(*STAR_FLIGHT_COLUMNS)
