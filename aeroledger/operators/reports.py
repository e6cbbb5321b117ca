"""Business reports and dashboard views over flight economics and fare sales.

Every report is one grouped aggregate. Spark aggregates partially on each task
before the shuffle, so a report costs one small exchange of (groups x tasks)
rows whatever the size of the economics table, and a hot group (one busy
carrier, one month) never lands on a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.functions import measures as M
from aeroledger.operators.economics import DEFAULT_COST_MODEL, delay_surcharge, with_delay_band, with_distance_band

ROUTE = ["route", "origin_airport", "destination_airport"]
CORE = [
    "total_flights",
    "total_passengers",
    "total_revenue",
    "total_operating_cost",
    "total_profit",
    "profit_margin_pct",
    "weighted_load_factor_pct",
]
DELAY = ["average_arrival_delay", "arrival_delay_rate_pct"]


def summarize(df: DataFrame, by: list[str], measures: dict[str, Column]) -> DataFrame:
    """Grouped (or, with no keys, global) measures in the given column order."""
    aggs = [c.alias(n) for n, c in measures.items()]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def _route_measures(of: M.RowMeasures = M.OF_ROWS) -> dict[str, Column]:
    return {**M.core_measures(of), **M.delay_measures(of)}


def _pick(measures: dict[str, Column], names: list[str]) -> dict[str, Column]:
    return {n: measures[n] for n in names}


def executive_kpis(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Network headline totals; always exactly one row."""
    return summarize(e, [], _route_measures(of))


def route_performance_summary(e: DataFrame, min_flights: int = 0) -> DataFrame:
    """Per route CORE + DELAY measures, keeping routes with enough flights."""
    return summarize(e, ROUTE, _route_measures()).filter(F.col("total_flights") >= F.lit(min_flights))


def most_profitable_routes(e: DataFrame, min_flights: int = 1000, k: int = 20) -> DataFrame:
    """The ``k`` routes with the highest total profit among routes with at least ``min_flights`` flights."""
    return (
        route_performance_summary(e, min_flights)
        .orderBy(F.col("total_profit").desc_nulls_first(), F.col("route").asc_nulls_last())
        .limit(k)
    )


def least_profitable_routes(e: DataFrame, min_flights: int = 1000, k: int = 20) -> DataFrame:
    """The ``k`` routes with the lowest total profit among routes with at least ``min_flights`` flights."""
    return (
        route_performance_summary(e, min_flights)
        .orderBy(F.col("total_profit").asc_nulls_last(), F.col("route").asc_nulls_last())
        .limit(k)
    )


def carrier_performance(e: DataFrame) -> DataFrame:
    """Per carrier: totals, margin, load factor, mean per-flight revenue per passenger and arrival delay, most profitable first."""
    m = {
        **M.core_measures(),
        "average_revenue_per_passenger": M.mean(F.col("revenue_per_passenger")),
        **M.delay_measures(),
    }
    return summarize(e, ["carrier_code"], m).orderBy(F.col("total_profit").desc_nulls_first(), "carrier_code")


def _month_name(month: Column) -> Column:
    return F.date_format(F.make_date(F.lit(2024), month, F.lit(1)), "MMMM")


def monthly_performance(e: DataFrame) -> DataFrame:
    """Per month (year is not a key), month name right-padded to 9 characters."""
    out = summarize(e, ["flight_month"], _route_measures())
    return out.select(
        "flight_month", F.rpad(_month_name(F.col("flight_month")), 9, " ").alias("month_name"), *CORE, *DELAY
    ).orderBy(F.col("flight_month").asc_nulls_last())


def delay_financial_effect(e: DataFrame) -> DataFrame:
    """Per arrival-delay band: flights, mean delay, mean cost and profit, revenue, profit and margin, in band order."""
    m = {
        "total_flights": M.count_rows(),
        "average_arrival_delay": M.mean(F.col("arrival_delay")),
        "average_operating_cost": M.mean(F.col("estimated_operating_cost")),
        "average_profit_per_flight": M.mean(F.col("estimated_profit")),
        "total_revenue": M.money_sum(F.col("ticket_revenue")),
        "total_profit": M.money_sum(F.col("estimated_profit")),
        "profit_margin_pct": M.core_measures()["profit_margin_pct"],
    }
    out = summarize(with_delay_band(e), ["delay_order", "delay_category"], m)
    return out.orderBy("delay_order").drop("delay_order")


def day_of_week_performance(e: DataFrame) -> DataFrame:
    """Per weekday (Sunday = 0): totals, margin, load factor and arrival delay."""
    names = [n for n in CORE if n != "total_operating_cost"] + DELAY
    out = summarize(e, ["day_of_week_number", "day_of_week_name"], _pick(_route_measures(), names))
    return out.orderBy(F.col("day_of_week_number").asc_nulls_last())


def unreliable_high_revenue_routes(
    e: DataFrame, min_flights: int = 1000, min_rate: float = 0.20, k: int = 20
) -> DataFrame:
    """Busy routes late at least ``min_rate`` of the time (unrounded), by revenue."""
    m = {
        **_pick(M.core_measures(), ["total_flights", "total_revenue", "total_profit", "profit_margin_pct"]),
        **M.delay_measures(),
        "__late": F.count_if(F.coalesce(F.col("is_arrival_delayed_15"), F.lit(False))),
    }
    rate_ok = F.col("__late").cast("decimal(20,0)") >= F.lit(str(min_rate)).cast("decimal(10,4)") * F.col("total_flights")
    return (
        summarize(e, ROUTE, m)
        .filter((F.col("total_flights") >= F.lit(min_flights)) & rate_ok)
        .orderBy(F.col("total_revenue").desc_nulls_first(), F.col("route").asc_nulls_last())
        .limit(k)
        .drop("__late")
    )


def _class_measures() -> dict[str, Column]:
    return {
        "total_passengers": F.sum("passengers").cast("bigint"),
        "total_seat_capacity": F.sum("seat_capacity").cast("bigint"),
        "total_revenue": M.money_sum(F.col("ticket_revenue")),
        "weighted_average_fare": M.ratio(F.sum("ticket_revenue"), F.sum("passengers"), out=M.MEAN),
        "fare_class_load_factor_pct": M.ratio(F.sum("passengers"), F.sum("seat_capacity"), times=100, out=M.PCT),
    }


def share_of_total(df: DataFrame, value: str, out_name: str) -> DataFrame:
    """``value`` as a percentage of its total over all rows of an aggregated table.

    Only used on already-grouped tables with a handful of rows (one per fare
    or ticket class), so the un-partitioned window is cheap.
    """
    total = F.sum(value).over(Window.partitionBy())
    return df.withColumn(out_name, M.ratio(F.col(value), total, times=100, out=M.PCT))


def fare_class_performance(s: DataFrame) -> DataFrame:
    """Per fare class: passengers, revenue, weighted fare, load factor against whole-aircraft seats and revenue share."""
    out = share_of_total(summarize(s, ["fare_class"], _class_measures()), "total_revenue", "revenue_share_pct")
    return out.select(
        "fare_class",
        "total_passengers",
        "total_revenue",
        "weighted_average_fare",
        "fare_class_load_factor_pct",
        "revenue_share_pct",
    ).orderBy(F.col("total_revenue").desc_nulls_first(), "fare_class")


def _rasm(of: M.RowMeasures = M.OF_ROWS) -> Column:
    return M.ratio(F.sum("ticket_revenue"), of.seat_miles(), scale=4, out=M.RATE4)


def route_revenue_efficiency(e: DataFrame, min_flights: int = 1000, k: int = 20) -> DataFrame:
    """Busy routes ranked by revenue per available seat mile (rounded to 4 places), with load factor and margin."""
    m = {
        "total_flights": M.count_rows(),
        "total_revenue": M.money_sum(F.col("ticket_revenue")),
        "route_rasm": _rasm(),
        "weighted_load_factor_pct": M.core_measures()["weighted_load_factor_pct"],
        "profit_margin_pct": M.core_measures()["profit_margin_pct"],
    }
    return (
        summarize(e, ROUTE, m)
        .filter(F.col("total_flights") >= F.lit(min_flights))
        .orderBy(F.col("route_rasm").desc_nulls_first(), F.col("route").asc_nulls_last())
        .limit(k)
    )


# Dashboard views: unordered and unlimited. Each also takes partial sums, with measures that merge them.


def _banded(e: DataFrame, order: str, with_band) -> DataFrame:
    return e if order in e.columns else with_band(e)


def vw_executive_summary(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: network headline totals (one row)."""
    return executive_kpis(e, of)


def vw_carrier_performance(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: per-carrier totals with the passenger-weighted revenue per passenger."""
    m = {
        **M.core_measures(of),
        "weighted_revenue_per_passenger": M.ratio(F.sum("ticket_revenue"), F.sum("passengers"), out=M.MEAN),
        **M.delay_measures(of),
    }
    return summarize(e, ["carrier_code"], m)


def vw_monthly_performance(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: per-month totals with the plain month name."""
    out = summarize(e, ["flight_month"], _route_measures(of))
    return out.select("flight_month", _month_name(F.col("flight_month")).alias("month_name"), *CORE, *DELAY)


def vw_route_performance(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: every commercial route with volumes, money, margin, load factor, RASM, distance and delays."""
    core = M.core_measures(of)
    m = {
        **_pick(core, ["total_flights", "total_passengers"]),
        "total_seat_capacity": F.sum("seat_capacity").cast("bigint"),
        **_pick(core, ["total_revenue", "total_operating_cost", "total_profit", "profit_margin_pct", "weighted_load_factor_pct"]),
        "weighted_revenue_per_passenger": M.ratio(F.sum("ticket_revenue"), F.sum("passengers"), out=M.MEAN),
        "route_rasm": _rasm(of),
        "average_distance": of.mean("distance"),
        "average_arrival_delay": of.mean("arrival_delay"),
        "average_departure_delay": of.mean("departure_delay"),
        "arrival_delay_rate_pct": of.share_pct("is_arrival_delayed_15"),
        "departure_delay_rate_pct": of.share_pct("is_departure_delayed_15"),
    }
    return summarize(e, ROUTE, m)


def vw_delay_impact(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: volumes, means and totals per arrival-delay band, with the band order."""
    core = M.core_measures(of)
    m = {
        "total_flights": of.rows(),
        "total_passengers": core["total_passengers"],
        "average_arrival_delay": of.mean("arrival_delay"),
        "average_revenue_per_flight": of.mean("ticket_revenue"),
        "average_operating_cost": of.mean("estimated_operating_cost"),
        "average_profit_per_flight": of.mean("estimated_profit"),
        **_pick(core, ["total_revenue", "total_operating_cost", "total_profit", "profit_margin_pct"]),
    }
    return summarize(_banded(e, "delay_order", with_delay_band), ["delay_order", "delay_category"], m)


def vw_fare_class_performance(s: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: per fare class passengers, seats, revenue, weighted fare, load factor and shares."""
    out = summarize(s, ["fare_class"], _class_measures())
    out = share_of_total(out, "total_passengers", "passenger_share_pct")
    out = share_of_total(out, "total_revenue", "revenue_share_pct")
    return out.select(
        "fare_class",
        "total_passengers",
        "total_seat_capacity",
        "total_revenue",
        "weighted_average_fare",
        "fare_class_load_factor_pct",
        "passenger_share_pct",
        "revenue_share_pct",
    )


def vw_day_of_week_performance(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: per-weekday totals, margin, load factor and arrival delay."""
    return summarize(e, ["day_of_week_number", "day_of_week_name"], _route_measures(of))


def vw_distance_band_performance(e: DataFrame, of: M.RowMeasures = M.OF_ROWS) -> DataFrame:
    """Dashboard view: volumes, money, margin and load factor per distance band."""
    core = M.core_measures(of)
    m = {
        "total_flights": of.rows(),
        "total_passengers": core["total_passengers"],
        "average_revenue_per_flight": of.mean("ticket_revenue"),
        "average_operating_cost": of.mean("estimated_operating_cost"),
        "average_profit_per_flight": of.mean("estimated_profit"),
        **_pick(core, ["total_revenue", "total_profit", "profit_margin_pct", "weighted_load_factor_pct"]),
    }
    return summarize(_banded(e, "distance_order", with_distance_band), ["distance_order", "distance_band"], m)


# View name -> builder and the table it reads ("economics" or "sales").
DASHBOARD_VIEWS = {
    "vw_executive_summary": (vw_executive_summary, "economics"),
    "vw_carrier_performance": (vw_carrier_performance, "economics"),
    "vw_monthly_performance": (vw_monthly_performance, "economics"),
    "vw_route_performance": (vw_route_performance, "economics"),
    "vw_delay_impact": (vw_delay_impact, "economics"),
    "vw_fare_class_performance": (vw_fare_class_performance, "sales"),
    "vw_day_of_week_performance": (vw_day_of_week_performance, "economics"),
    "vw_distance_band_performance": (vw_distance_band_performance, "economics"),
}


def publish_dashboard_views(economics: DataFrame, sales: DataFrame) -> DataFrame:
    """Register the eight dashboard views as temp views and list their names."""
    spark = economics.sparkSession
    sources = {"economics": economics, "sales": sales}
    for name, (build, source) in DASHBOARD_VIEWS.items():
        build(sources[source]).createOrReplaceTempView(name)
    names = sorted(t.name for t in spark.catalog.listTables() if t.name.startswith("vw_") and t.isTemporary)
    return spark.createDataFrame([(n,) for n in names], "view_name string")


# Further route and carrier questions over the economics table.


def highest_margin_routes(e: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` routes with the highest profit margin (no minimum volume; NULL margins last)."""
    return (
        vw_route_performance(e)
        .select(*ROUTE, "total_flights", "total_revenue", "total_profit", "profit_margin_pct")
        .orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("route").asc_nulls_last())
        .limit(k)
    )


def cost_per_seat_by_carrier(e: DataFrame) -> DataFrame:
    """Per carrier: modelled operating cost, seats offered and cost per seat."""
    return summarize(
        e,
        ["carrier_code"],
        {
            "total_operating_cost": M.money_sum(F.col("estimated_operating_cost")),
            "total_seat_capacity": F.sum("seat_capacity").cast("bigint"),
            "cost_per_seat": M.ratio(F.sum("estimated_operating_cost"), F.sum("seat_capacity"), out=M.MEAN),
        },
    )


def capacity_expansion_candidates(e: DataFrame) -> DataFrame:
    """Profitable routes whose unrounded load factor beats the network's.

    The network figure is a one-row global aggregate joined on a constant key,
    so the join is a broadcast of a single row.
    """
    network = e.agg(
        F.sum("passengers").alias("__np"), F.sum("seat_capacity").alias("__ns")
    ).withColumn("__k", F.lit(1))
    routes = summarize(
        e,
        ROUTE,
        {
            "total_flights": M.count_rows(),
            "total_profit": M.money_sum(F.col("estimated_profit")),
            "weighted_load_factor_pct": M.core_measures()["weighted_load_factor_pct"],
            "__rp": F.sum("passengers"),
            "__rs": F.sum("seat_capacity"),
        },
    ).withColumn("__k", F.lit(1))
    joined = routes.join(F.broadcast(network), "__k")
    beats = (F.col("__rp").cast("decimal(38,0)") * F.col("__ns")) > (F.col("__np").cast("decimal(38,0)") * F.col("__rs"))
    return joined.filter((F.col("total_profit") > 0) & (F.col("__rs") > 0) & (F.col("__ns") > 0) & beats).select(
        *ROUTE,
        "total_flights",
        "total_profit",
        "weighted_load_factor_pct",
        M.ratio(F.col("__np"), F.col("__ns"), times=100, out=M.PCT).alias("network_load_factor_pct"),
    )


def delay_improvement_priorities(e: DataFrame) -> DataFrame:
    """Routes ranked by the total modelled delay surcharge (rank leaves gaps).

    The ranking window runs over one row per route after the aggregate.
    """
    s = delay_surcharge(F.col("arrival_delay"), DEFAULT_COST_MODEL)
    out = summarize(
        e,
        ROUTE,
        {
            "total_flights": M.count_rows(),
            "delayed_flights": F.count_if(s != 0),
            "total_delay_surcharge": F.sum(s).cast(M.MONEY),
        },
    )
    return out.withColumn(
        "priority_rank", F.rank().over(Window.orderBy(F.col("total_delay_surcharge").desc())).cast("int")
    )


def route_delay_cost_by_month(e: DataFrame) -> DataFrame:
    """Per commercial route and month: flights, delayed flights (non-zero
    surcharge), total delay surcharge and its share of the route's operating
    cost, to show in which months delay costs concentrate."""
    s = delay_surcharge(F.col("arrival_delay"), DEFAULT_COST_MODEL)
    return summarize(
        e,
        [*ROUTE, "flight_month"],
        {
            "total_flights": M.count_rows(),
            "delayed_flights": F.count_if(s != 0),
            "total_delay_surcharge": F.sum(s).cast(M.MONEY),
            "delay_cost_share_pct": M.ratio(F.sum(s), F.sum("estimated_operating_cost"), times=100, out=M.PCT),
        },
    )
