"""The on-time refresh: raw rows -> staging -> flights -> commercial subset ->
fare sales -> economics -> dashboard views.

Each stage writes its table under ``warehouse`` (replacing earlier output) and
then records a small completion marker holding a fingerprint of all that its
rows depend on: the input files, and the version and the parameters of this
stage and those before it. A later run skips each stage whose marker matches,
so a run stopped at any point resumes at the first unfinished stage, and a
rerun on unchanged input rebuilds nothing; a new parameter rebuilds the stage
that uses it and everything after it. Because draws depend only on
(seed, flight_id), a rebuilt stage reproduces the same rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aeroledger import schemas as S
from aeroledger.operators import quality as Q
from aeroledger.operators.commercial import DEFAULT_RULES, SubsetRules, commercial_subset
from aeroledger.operators.economics import DEFAULT_COST_MODEL, CostModel, flight_economics
from aeroledger.operators.fares import DEFAULT_MODEL, FareModel, fare_sales
from aeroledger.operators.flights import build_flights
from aeroledger.operators.reports import DASHBOARD_VIEWS, publish_dashboard_views
from aeroledger.operators.staging import clean_ontime_rows
from aeroledger.session import shared_work_dir
from aeroledger.sources.stored import passing_tables
from aeroledger.sources.tables import input_fingerprint, materialize

STAGES = ("flights_staging", "flights", "commercial_flights", "flight_fare_sales", "flight_economics")
# Raise a stage's version when its code gives other rows, so that tables stored by older code are rebuilt.
STAGE_VERSIONS = {"flights_staging": 1, "flights": 1, "commercial_flights": 1, "flight_fare_sales": 1, "flight_economics": 1}


class ValidationError(RuntimeError):
    """A stage's output broke an invariant, so later stages must not run."""


@dataclass(frozen=True)
class RefreshSettings:
    fare_model: FareModel = DEFAULT_MODEL
    subset_rules: SubsetRules = DEFAULT_RULES
    cost_model: CostModel = DEFAULT_COST_MODEL
    validate: bool = True
    extra: dict = field(default_factory=dict)

    def fingerprints(self, inputs: str) -> dict[str, str]:
        """What each stage's table must be marked with to count as current."""
        own = {"commercial_flights": self.subset_rules, "flight_fare_sales": self.fare_model, "flight_economics": self.cost_model}
        found, before = {}, inputs
        for stage in STAGES:
            # Validation is part of the fingerprint: a stage finished without its
            # reports never stands in for one that has them.
            parts = repr((before, stage, STAGE_VERSIONS[stage], own.get(stage), self.validate))
            found[stage] = before = hashlib.sha256(parts.encode()).hexdigest()
        return found


class Warehouse:
    """Table locations and stage markers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Tables written as part of a bigger folder, and tables kept in versions.
    LOCATIONS = {"star_lines": "star_load/parsed", "star_flights": "star_load/rows", "star_quarantine": "star_load/quarantine"}
    VERSIONED = ("airports", "aircraft")

    def read(self, table: str) -> DataFrame:
        if table in self.VERSIONED:
            from aeroledger.sources.tables import VersionedTable

            return VersionedTable(self.spark, self.path(table)).read()
        df = self.spark.read.parquet(self.path(self.LOCATIONS.get(table, table)))
        if table in ("flights", "commercial_flights"):
            return df.select(*S.FLIGHTS_COLUMNS)
        return df

    def marker(self, stage: str) -> str | None:
        return self.markers().get(stage)

    def markers(self) -> dict[str, str]:
        """Every stage's completion fingerprint, read in one small job."""
        try:
            rows = (
                self.spark.read.schema("fingerprint string")
                .json(f"{self.root}/_stages/*")
                .select("fingerprint", F.input_file_name().alias("f"))
                .collect()
            )
        except AnalysisException:
            return {}
        return {r["f"].rstrip("/").rsplit("/", 2)[-2]: r["fingerprint"] for r in rows}

    def mark(self, stage: str, fingerprint: str) -> None:
        self.spark.createDataFrame([(fingerprint,)], "fingerprint string").coalesce(1).write.mode("overwrite").json(
            f"{self.root}/_stages/{stage}"
        )

    def unmark(self, stage: str) -> None:
        """Take back a stage's marker before its table is replaced, so a stopped rebuild never passes for a finished one."""
        self.mark(stage, "being built")

    def save_report(self, name: str, df: DataFrame) -> None:
        df.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_reports/{name}")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValidationError(message)


def _stage_builders(spark: SparkSession, raw: DataFrame, wh: Warehouse, settings: RefreshSettings):
    def staging():
        materialize(clean_ontime_rows(raw), wh.path("flights_staging"))

    def flights():
        # The id assignment range-partitions by flight date, so each task
        # writes only a few (year, month) folders.
        with passing_tables(spark):
            materialize(
                build_flights(wh.read("flights_staging")),
                wh.path("flights"),
                partition_by=["flight_year", "flight_month"],
            )

    def commercial():
        materialize(
            commercial_subset(wh.read("flights"), settings.subset_rules),
            wh.path("commercial_flights"),
            sort_by=["carrier_code", "route"],
        )

    def sales():
        materialize(fare_sales(wh.read("commercial_flights"), settings.fare_model), wh.path("flight_fare_sales"))

    def economics():
        materialize(
            flight_economics(wh.read("commercial_flights"), wh.read("flight_fare_sales"), settings.cost_model),
            wh.path("flight_economics"),
            sort_by=["carrier_code", "route"],
        )

    return dict(zip(STAGES, (staging, flights, commercial, sales, economics)))


def _validate(stage: str, wh: Warehouse) -> None:
    """Write the stage's validation reports and stop on broken invariants.

    The one-row checks of a stage are evaluated together in one scan of its
    table and stored as one row (``_reports/<stage>_checks``).
    """
    spark = wh.spark
    if stage == "flights_staging":
        st = wh.read("flights_staging")
        row = Q.one_pass(st, {name: build() for name, build in Q.STAGING_CHECKS.items()})
        wh.save_report("staging_checks", row)
    elif stage == "flights":
        fl = wh.read("flights")
        wh.save_report("flights_checks", Q.flights_checks(fl))
        checks = spark.read.parquet(f"{wh.root}/_reports/flights_checks")
        p = Q.from_pass(checks, "flights_profile").first()
        staged = Q.from_pass(spark.read.parquet(f"{wh.root}/_reports/staging_checks"), "staging_profile").first()
        _require(staged["total_rows"] == p["total_flights"], "flights lost or gained rows against staging")
        if p["total_flights"]:
            _require(
                p["distinct_flight_ids"] == p["total_flights"] and p["minimum_flight_id"] == 1
                and p["maximum_flight_id"] == p["total_flights"],
                "flight_id is not a dense 1..N key",
            )
    elif stage == "commercial_flights":
        cf = wh.read("commercial_flights")
        wh.save_report("subset_profile", Q.subset_profile(cf))
        wh.save_report("subset_month_coverage", Q.subset_month_coverage(cf))
    elif stage == "flight_fare_sales":
        s = wh.read("flight_fare_sales")
        wh.save_report("fare_sales_profile", Q.fare_sales_profile(s))
        wh.save_report("fare_sales_by_class", Q.fare_sales_by_class(s))
        wh.save_report("fare_sales_constraints", Q.fare_sales_constraints(s))
        wh.save_report("orphan_fare_sales", Q.orphan_fare_sales(s, wh.read("commercial_flights")))
        c = wh.spark.read.parquet(f"{wh.root}/_reports/fare_sales_constraints").first()
        o = wh.spark.read.parquet(f"{wh.root}/_reports/orphan_fare_sales").first()
        _require(c["duplicate_keys"] == 0 and c["invalid_fare_classes"] == 0, "fare sales break their key or class rule")
        _require(o["unmatched_flights"] == 0, "fare sales reference unknown flights")
    elif stage == "flight_economics":
        e = wh.read("flight_economics")
        wh.save_report("economics_checks", Q.economics_checks(e))
        wh.save_report("economics_totals", Q.economics_totals(e))


def refresh_flight_analytics(
    spark: SparkSession,
    raw_path: str,
    warehouse: str,
    settings: RefreshSettings = RefreshSettings(),
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run (or resume) every stage and publish the dashboard views.

    ``raw_path`` holds the merged on-time rows as Parquet text columns.
    ``stop_after`` ends the run after the named stage, as an interrupted run
    would. Returns one row of stage sizes after a complete run, else None.
    """
    from aeroledger.schemas import ONTIME_RAW_SCHEMA

    shared_work_dir(spark)  # the id assignment stores its sorted rows there
    raw = spark.read.schema(ONTIME_RAW_SCHEMA).parquet(raw_path)
    wh = Warehouse(spark, warehouse)
    fingerprints = settings.fingerprints(input_fingerprint(spark, raw_path))
    builders = _stage_builders(spark, raw, wh, settings)
    upstream_rebuilt = False
    done = wh.markers()
    for stage in STAGES:
        if upstream_rebuilt or done.get(stage) != fingerprints[stage]:
            if stage in done:
                wh.unmark(stage)
            builders[stage]()
            if settings.validate:
                _validate(stage, wh)
            wh.mark(stage, fingerprints[stage])
            upstream_rebuilt = True
        if stage == stop_after:
            return None
    views = publish_dashboard_views(wh.read("flight_economics"), wh.read("flight_fare_sales"))
    published = views.filter(F.col("view_name").isin(*DASHBOARD_VIEWS)).count()
    return stage_sizes(wh, published_views=published, from_reports=settings.validate)


def _counts_from_reports(wh: Warehouse) -> dict[str, int] | None:
    """Stage row counts taken from the stored validation rows, when present."""
    try:
        read = wh.spark.read.parquet
        st = Q.from_pass(read(f"{wh.root}/_reports/staging_checks"), "staging_profile").first()["total_rows"]
        fl = Q.from_pass(read(f"{wh.root}/_reports/flights_checks"), "flights_profile").first()["total_flights"]
        sub = read(f"{wh.root}/_reports/subset_profile").first()["total_flights"]
        sales = read(f"{wh.root}/_reports/fare_sales_profile").first()["total_sales_records"]
        econ = read(f"{wh.root}/_reports/economics_checks").first()["total_flights"]
    except AnalysisException:
        return None
    return dict(zip(STAGES, (st, fl, sub, sales, econ)))


def stage_sizes(wh: Warehouse, published_views: int, from_reports: bool = True) -> DataFrame:
    """One row of stage sizes. With ``from_reports`` the validation rows of
    this run supply the counts; otherwise each table is counted."""
    counts = (_counts_from_reports(wh) if from_reports else None) or {t: wh.read(t).count() for t in STAGES}
    return wh.spark.createDataFrame(
        [
            (
                counts["flights_staging"],
                counts["flights"],
                counts["commercial_flights"],
                counts["flight_fare_sales"],
                counts["flight_economics"],
                int(published_views),
            )
        ],
        "staging_rows bigint, flight_rows bigint, commercial_flights bigint, fare_sales_rows bigint, "
        "economics_rows bigint, published_views int",
    )
