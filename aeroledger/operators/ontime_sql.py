"""Reference SQL (DuckDB dialect) for the on-time jobs, used to test them.

Each constant is a complete query over the raw table ``ontime_rows`` that
states independently what the matching Spark job returns: cleaning, flight
ids, the commercial subset, the seeded fare model (the same MD5-based draws),
economics and every report. Ratios are rounded half away from zero in exact
integer arithmetic, so they do not depend on either engine's decimal rules.
"""

from __future__ import annotations


def _dbl(x: float) -> str:
    return f"CAST('{x!r}' AS DOUBLE)"


def _nz(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN {s} IN ('', 'NA') THEN NULL ELSE {s} END)"


def _whole_int(c: str) -> str:
    d = f"TRY_CAST({_nz(c)} AS DECIMAL(38,6))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def _dec(c: str) -> str:
    return f"TRY_CAST({_nz(c)} AS DECIMAL(10,2))"


def _flag(c: str) -> str:
    return f"coalesce(abs(TRY_CAST({_nz(c)} AS DECIMAL(38,6))) >= 1, false)"


def rdiv(num: str, den: str, scale: int = 2, num_scale: int = 2, den_scale: int = 2, times: int = 1) -> str:
    """``num * times / den`` rounded half away from zero to ``scale`` places, exactly."""
    n = f"CAST(({num}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({den}) * {10 ** den_scale} AS HUGEINT)"
    top = f"({n} * {10 ** (den_scale + scale) * times})"
    bottom = f"({d} * {10 ** num_scale})"
    q = f"(sign({top}) * sign({bottom}) * ((2 * abs({top}) + abs({bottom})) // (2 * abs({bottom}))))"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return f"(CASE WHEN ({den}) = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * CAST('{unit}' AS DECIMAL(18,{scale})) END)"


def _u(purpose: str, i: int, key: str = "flight_id", seed: int = 42) -> str:
    start = 1 + 13 * (i % 2)
    digest = f"md5('{seed}|{purpose}#{i // 2}|' || CAST({key} AS VARCHAR))"
    return f"((CAST(('0x' || substr({digest}, {start}, 13)) AS BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"


def _normal(u1: str, u2: str) -> str:
    return f"(sqrt(CAST('-2.0' AS DOUBLE) * ln({u1})) * cos({_dbl(6.283185307179586)} * {u2}))"


_RAW = [
    ("FL_DATE", "flight_date"),
    ("OP_UNIQUE_CARRIER", "carrier_code"),
    ("TAIL_NUM", "tail_number"),
    ("OP_CARRIER_FL_NUM", "flight_number"),
    ("ORIGIN_AIRPORT_ID", "origin_airport_id"),
    ("ORIGIN", "origin_airport"),
    ("DEST_AIRPORT_ID", "destination_airport_id"),
    ("DEST", "destination_airport"),
    ("CRS_DEP_TIME", "scheduled_departure_time"),
    ("DEP_TIME", "actual_departure_time"),
    ("DEP_DELAY", "departure_delay"),
    ("DEP_DELAY_NEW", "departure_delay_nonnegative"),
    ("CRS_ARR_TIME", "scheduled_arrival_time"),
    ("ARR_TIME", "actual_arrival_time"),
    ("ARR_DELAY", "arrival_delay"),
    ("ARR_DELAY_NEW", "arrival_delay_nonnegative"),
    ("CANCELLED", "cancelled"),
    ("CANCELLATION_CODE", "cancellation_code"),
    ("DIVERTED", "diverted"),
    ("CRS_ELAPSED_TIME", "scheduled_elapsed_time"),
    ("ACTUAL_ELAPSED_TIME", "actual_elapsed_time"),
    ("AIR_TIME", "air_time"),
    ("DISTANCE", "distance"),
]
_TEXT = {"carrier_code", "tail_number", "origin_airport", "destination_airport", "cancellation_code"}
_INT = {
    "flight_number",
    "origin_airport_id",
    "destination_airport_id",
    "scheduled_departure_time",
    "actual_departure_time",
    "scheduled_arrival_time",
    "actual_arrival_time",
}
_FLAG = {"cancelled", "diverted"}


def _typed(raw: str, name: str) -> str:
    if name == "flight_date":
        fmts = "['%Y-%m-%d', '%Y-%m-%d %I:%M:%S %p', '%m/%d/%Y', '%m/%d/%Y %I:%M:%S %p']"
        return f"CAST(try_strptime({_nz(raw)}, {fmts}) AS DATE)"
    if name in _TEXT:
        return _nz(raw)
    if name in _INT:
        return _whole_int(raw)
    if name in _FLAG:
        return _flag(raw)
    return _dec(raw)


_STAGING_NAMES = [n for _, n in _RAW]
_SORT_KEY = [
    "flight_date",
    "carrier_code",
    "flight_number",
    "origin_airport",
    "destination_airport",
    "scheduled_departure_time",
]
_STAGING_ALL = _STAGING_NAMES + ["route", "departure_hour", "is_arrival_delayed_15", "is_departure_delayed_15"]
_ID_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _SORT_KEY + [c for c in _STAGING_ALL if c not in _SORT_KEY])

_CLASSES = [("Economy", 0, 1.00, 11000), ("Premium Economy", 1, 1.65, 18000), ("Business", 2, 2.90, 32000)]


def _class_select(name: str, i: int, mult: float, floor_cents: int) -> str:
    noise = f"({_dbl(0.9)} + {_dbl(1.12 - 0.9)} * {_u('class_noise', i)})"
    raw = f"(base * {_dbl(mult)} * {noise})"
    cents = f"(CASE WHEN {raw} IS NOT NULL THEN greatest(floor({raw} * {_dbl(100.0)} + {_dbl(0.5)}), {floor_cents}) END)"
    return (
        f"SELECT flight_id, '{name}' AS fare_class, seats AS seat_capacity, pax_{i} AS passengers, "
        f"CAST(CAST({cents} AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS average_fare, "
        f"CAST(CAST({cents} * pax_{i} AS DECIMAL(18,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(14,2)) AS ticket_revenue "
        f"FROM fare_base"
    )


def _seats() -> str:
    u = _u("capacity", 0)
    d = "CAST(distance AS DOUBLE)"
    return (
        f"CAST(CASE WHEN {d} < 600.0 THEN 76 + floor({u} * 75) "
        f"WHEN {d} < 1500.0 THEN 140 + floor({u} * 61) "
        f"WHEN {d} IS NOT NULL THEN 180 + floor({u} * 111) ELSE 0 END AS INTEGER)"
    )


def _load() -> str:
    z = _normal(_u("load", 0), _u("load", 1))
    peak = "(CASE WHEN month(flight_date) IN (3, 6, 7, 8, 11, 12) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"
    weekend = "(CASE WHEN isodow(flight_date) IN (5, 6, 7) THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)"
    raw = f"({_dbl(0.76)} + {_dbl(0.06)} * {peak} + {_dbl(0.03)} * {weekend} + {_dbl(0.07)} * {z})"
    return f"least(greatest({raw}, {_dbl(0.48)}), {_dbl(0.98)})"


def _base() -> str:
    z = _normal(_u("base_fare", 0), _u("base_fare", 1))
    d = "CAST(distance AS DOUBLE)"
    return f"(CASE WHEN {d} IS NOT NULL THEN greatest({_dbl(165.0)} + {d} * {_dbl(0.055)} + {_dbl(18.0)} * {z}, {_dbl(120.0)}) END)"


def _surcharge(c: str = "arrival_delay") -> str:
    return (
        f"(CASE WHEN {c} >= 180 THEN 15000 WHEN {c} >= 120 THEN 9000 WHEN {c} >= 60 THEN 4500 "
        f"WHEN {c} >= 15 THEN 1500 ELSE 0 END)"
    )


STAGING_CTE = (
    "staging AS (SELECT "
    + ", ".join(f"{_typed(r, n)} AS {n}" for r, n in _RAW)
    + " FROM ontime_rows), staged AS (SELECT *, origin_airport || '-' || destination_airport AS route, "
    "CAST(floor(scheduled_departure_time / 100) AS INTEGER) AS departure_hour, "
    "coalesce(arrival_delay >= 15, false) AS is_arrival_delayed_15, "
    "coalesce(departure_delay >= 15, false) AS is_departure_delayed_15 FROM staging)"
)

FLIGHTS_CTE = (
    STAGING_CTE
    + f", flights AS (SELECT CAST(row_number() OVER (ORDER BY {_ID_ORDER}) AS BIGINT) AS flight_id, *, "
    "CAST(year(flight_date) AS INTEGER) AS flight_year, CAST(month(flight_date) AS INTEGER) AS flight_month, "
    "CAST(dayofweek(flight_date) AS INTEGER) AS day_of_week_number, dayname(flight_date) AS day_of_week_name "
    "FROM staged)"
)

COMMERCIAL_CTE = (
    FLIGHTS_CTE
    + ", completed AS (SELECT * FROM flights WHERE carrier_code IN ('AA', 'DL', 'UA') "
    "AND flight_date >= DATE '2024-01-01' AND flight_date < DATE '2025-01-01' "
    "AND cancelled IS FALSE AND diverted IS FALSE), "
    "top AS (SELECT origin_airport, destination_airport, count(*) AS annual_flights FROM completed "
    "GROUP BY ALL ORDER BY annual_flights DESC, origin_airport ASC NULLS LAST, destination_airport ASC NULLS LAST "
    "LIMIT 130), "
    "commercial AS (SELECT c.* FROM completed c WHERE EXISTS (SELECT 1 FROM top t "
    "WHERE t.origin_airport = c.origin_airport AND t.destination_airport = c.destination_airport))"
)

SALES_CTE = (
    COMMERCIAL_CTE
    + f", fare_base0 AS (SELECT flight_id, flight_date, distance, {_seats()} AS seats, {_base()} AS base FROM commercial), "
    f"fare_base1 AS (SELECT *, CAST(floor(seats * {_load()}) AS INTEGER) AS pax FROM fare_base0), "
    f"fare_base AS (SELECT *, CAST(floor({_dbl(0.12)} * pax) AS INTEGER) AS pax_1, "
    f"CAST(floor({_dbl(0.06)} * pax) AS INTEGER) AS pax_2, "
    f"pax - CAST(floor({_dbl(0.12)} * pax) AS INTEGER) - CAST(floor({_dbl(0.06)} * pax) AS INTEGER) AS pax_0 FROM fare_base1), "
    "sales AS ("
    + " UNION ALL ".join(_class_select(n, i, m, f) for n, i, m, f in _CLASSES)
    + ")"
)

ECONOMICS_CTE = (
    SALES_CTE
    + ", sales_sum AS (SELECT flight_id, max(seat_capacity) AS seat_capacity, CAST(sum(passengers) AS BIGINT) AS passengers, "
    "CAST(sum(ticket_revenue) AS DECIMAL(14,2)) AS ticket_revenue FROM sales GROUP BY flight_id), "
    "econ0 AS (SELECT c.flight_id, flight_date, flight_year, flight_month, day_of_week_number, day_of_week_name, "
    "carrier_code, flight_number, origin_airport, destination_airport, route, distance, departure_delay, arrival_delay, "
    "is_departure_delayed_15, is_arrival_delayed_15, s.seat_capacity, s.passengers, s.ticket_revenue, "
    f"CAST({rdiv('s.ticket_revenue', 's.passengers', 2, 2, 0)} AS DECIMAL(14,2)) AS revenue_per_passenger, "
    f"CAST(12000 + 15 * distance + 22 * s.passengers + {_surcharge()} AS DECIMAL(14,2)) AS estimated_operating_cost "
    "FROM commercial c JOIN sales_sum s ON c.flight_id = s.flight_id), "
    "economics AS (SELECT * EXCLUDE (estimated_operating_cost), "
    f"CAST({rdiv('passengers', 'seat_capacity', 4, 0, 0)} AS DECIMAL(10,4)) AS load_factor, "
    "estimated_operating_cost, "
    "CAST(ticket_revenue - estimated_operating_cost AS DECIMAL(14,2)) AS estimated_profit, "
    f"CAST({rdiv('ticket_revenue - estimated_operating_cost', 'ticket_revenue', 4)} AS DECIMAL(10,4)) AS profit_margin, "
    f"CAST({rdiv('ticket_revenue', 'distance', 4)} AS DECIMAL(12,4)) AS revenue_per_mile, "
    f"CAST({rdiv('ticket_revenue', 'seat_capacity * distance', 4)} AS DECIMAL(12,4)) AS revenue_per_available_seat_mile "
    "FROM econ0)"
)


def _money(c: str) -> str:
    return f"CAST(sum({c}) AS DECIMAL(20,2))"


def _pct(num: str, den: str, ns: int = 2, ds: int = 2) -> str:
    return f"CAST({rdiv(num, den, 2, ns, ds, times=100)} AS DECIMAL(10,2))"


def _mean(c: str, scale: int = 2) -> str:
    return f"CAST({rdiv(f'sum({c})', f'count({c})', 2, scale, 0)} AS DECIMAL(14,2))"


_M = {
    "total_flights": "count(*)",
    "total_passengers": "CAST(sum(passengers) AS BIGINT)",
    "total_seat_capacity": "CAST(sum(seat_capacity) AS BIGINT)",
    "total_revenue": _money("ticket_revenue"),
    "total_operating_cost": _money("estimated_operating_cost"),
    "total_profit": _money("estimated_profit"),
    "profit_margin_pct": _pct("sum(estimated_profit)", "sum(ticket_revenue)"),
    "weighted_load_factor_pct": _pct("sum(passengers)", "sum(seat_capacity)", 0, 0),
    "average_arrival_delay": _mean("arrival_delay"),
    "average_departure_delay": _mean("departure_delay"),
    "arrival_delay_rate_pct": _pct("count_if(is_arrival_delayed_15)", "count(*)", 0, 0),
    "departure_delay_rate_pct": _pct("count_if(is_departure_delayed_15)", "count(*)", 0, 0),
    "average_revenue_per_passenger": _mean("revenue_per_passenger"),
    "weighted_revenue_per_passenger": f"CAST({rdiv('sum(ticket_revenue)', 'sum(passengers)', 2, 2, 0)} AS DECIMAL(14,2))",
    "route_rasm": f"CAST({rdiv('sum(ticket_revenue)', 'sum(seat_capacity * distance)', 4)} AS DECIMAL(12,4))",
    "average_distance": _mean("distance"),
    "average_revenue_per_flight": _mean("ticket_revenue"),
    "average_operating_cost": _mean("estimated_operating_cost"),
    "average_profit_per_flight": _mean("estimated_profit"),
}
_CORE = [
    "total_flights",
    "total_passengers",
    "total_revenue",
    "total_operating_cost",
    "total_profit",
    "profit_margin_pct",
    "weighted_load_factor_pct",
]
_DELAY = ["average_arrival_delay", "arrival_delay_rate_pct"]
_ROUTE = "route, origin_airport, destination_airport"


def _sel(names: list[str]) -> str:
    return ", ".join(f"{_M[n]} AS {n}" for n in names)


_DELAY_BANDED = (
    ", banded AS (SELECT *, CASE WHEN arrival_delay IS NULL THEN 6 WHEN arrival_delay >= 180 THEN 5 "
    "WHEN arrival_delay >= 120 THEN 4 WHEN arrival_delay >= 60 THEN 3 WHEN arrival_delay >= 15 THEN 2 ELSE 1 END AS delay_order, "
    "CASE WHEN arrival_delay IS NULL THEN 'Unknown' WHEN arrival_delay >= 180 THEN '180+ minutes' "
    "WHEN arrival_delay >= 120 THEN '120-179 minutes' WHEN arrival_delay >= 60 THEN '60-119 minutes' "
    "WHEN arrival_delay >= 15 THEN '15-59 minutes' ELSE 'On time or under 15 minutes' END AS delay_category FROM economics)"
)
_DISTANCE_BANDED = (
    ", banded AS (SELECT *, CASE WHEN distance IS NULL OR distance >= 2500 THEN 6 WHEN distance >= 1500 THEN 5 "
    "WHEN distance >= 1000 THEN 4 WHEN distance >= 600 THEN 3 WHEN distance >= 300 THEN 2 ELSE 1 END AS distance_order, "
    "CASE WHEN distance IS NULL OR distance >= 2500 THEN '2,500+ miles' WHEN distance >= 1500 THEN '1,500-2,499 miles' "
    "WHEN distance >= 1000 THEN '1,000-1,499 miles' WHEN distance >= 600 THEN '600-999 miles' "
    "WHEN distance >= 300 THEN '300-599 miles' ELSE 'Under 300 miles' END AS distance_band FROM economics)"
)

_STAGING_COLS = ", ".join(_STAGING_ALL)
_FLIGHT_COLS = "flight_id, " + _STAGING_COLS + ", flight_year, flight_month, day_of_week_number, day_of_week_name"

CLEAN_ONTIME_STAGING_SQL = f"WITH {STAGING_CTE} SELECT {_STAGING_COLS} FROM staged"
BUILD_FLIGHTS_TABLE_SQL = f"WITH {FLIGHTS_CTE} SELECT {_FLIGHT_COLS} FROM flights"
COMMERCIAL_FLIGHT_SUBSET_SQL = f"WITH {COMMERCIAL_CTE} SELECT {_FLIGHT_COLS} FROM commercial"
TOP_ROUTES_SQL = (
    f"WITH {COMMERCIAL_CTE} SELECT CAST(row_number() OVER (ORDER BY annual_flights DESC, origin_airport ASC NULLS LAST, "
    "destination_airport ASC NULLS LAST) AS INTEGER) AS route_rank, origin_airport, destination_airport, annual_flights FROM top"
)
GENERATE_FARE_SALES_SQL = f"WITH {SALES_CTE} SELECT * FROM sales"
BUILD_FLIGHT_ECONOMICS_SQL = f"WITH {ECONOMICS_CTE} SELECT * FROM economics"

STAGING_PROFILE_SQL = (
    f"WITH {STAGING_CTE} SELECT count(*) AS total_rows, min(flight_date) AS first_flight_date, "
    "max(flight_date) AS last_flight_date, count(DISTINCT carrier_code) AS total_carriers, "
    "count(DISTINCT route) AS total_routes FROM staged"
)
STAGING_NULL_COUNTS_SQL = (
    f"WITH {STAGING_CTE} SELECT count_if(flight_date IS NULL) AS missing_flight_dates, "
    "count_if(carrier_code IS NULL) AS missing_carriers, count_if(origin_airport IS NULL) AS missing_origins, "
    "count_if(destination_airport IS NULL) AS missing_destinations, "
    "count_if(flight_number IS NULL) AS missing_flight_numbers FROM staged"
)
STAGING_RANGE_CHECKS_SQL = (
    f"WITH {STAGING_CTE} SELECT count_if(distance < 0) AS negative_distance_records, "
    "count_if(scheduled_elapsed_time < 0) AS negative_scheduled_elapsed_records, "
    "count_if(actual_elapsed_time < 0) AS negative_actual_elapsed_records, "
    "count_if(air_time < 0) AS negative_air_time_records, "
    "count_if(departure_hour < 0 OR departure_hour > 23) AS invalid_departure_hours FROM staged"
)
STAGING_DELAY_CONSISTENCY_SQL = (
    f"WITH {STAGING_CTE} SELECT count_if(departure_delay_nonnegative < 0) AS invalid_nonnegative_departure_delays, "
    "count_if(arrival_delay_nonnegative < 0) AS invalid_nonnegative_arrival_delays, "
    "count_if(is_departure_delayed_15 AND departure_delay < 15) AS inconsistent_departure_delay_flags, "
    "count_if(is_arrival_delayed_15 AND arrival_delay < 15) AS inconsistent_arrival_delay_flags FROM staged"
)
COLUMN_CONTRACT_CHECK_SQL = f"WITH {STAGING_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {n} AS max_length, count_if(length({c}) > {n}) AS violations FROM staged"
    for c, n in [
        ("carrier_code", 10),
        ("tail_number", 20),
        ("origin_airport", 10),
        ("destination_airport", 10),
        ("cancellation_code", 5),
        ("route", 25),
    ]
)
FLIGHT_KEY_UNIQUENESS_SQL = (
    f"WITH {STAGING_CTE} SELECT {', '.join(_SORT_KEY)}, count(*) AS row_count, "
    + "(" + " OR ".join(f"{k} IS NULL" for k in _SORT_KEY) + ") AS has_null FROM staged "
    f"GROUP BY {', '.join(_SORT_KEY)} HAVING count(*) > 1 OR bool_or(" + " OR ".join(f"{k} IS NULL" for k in _SORT_KEY) + ")"
)
FLIGHTS_PROFILE_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT count(*) AS total_flights, count(DISTINCT flight_id) AS distinct_flight_ids, "
    "min(flight_id) AS minimum_flight_id, max(flight_id) AS maximum_flight_id, "
    "min(flight_date) AS first_flight_date, max(flight_date) AS last_flight_date FROM flights"
)
STAGING_FINAL_RECONCILIATION_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT (SELECT count(*) FROM staged) AS staging_rows, (SELECT count(*) FROM flights) AS final_rows, "
    "(SELECT count(*) FROM staged) - (SELECT count(*) FROM flights) AS row_count_difference"
)
FLIGHTS_NULL_COUNTS_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT count_if(flight_id IS NULL) AS missing_flight_ids, "
    "count_if(flight_date IS NULL) AS missing_flight_dates, count_if(carrier_code IS NULL) AS missing_carriers, "
    "count_if(origin_airport IS NULL) AS missing_origins, count_if(destination_airport IS NULL) AS missing_destinations, "
    "count_if(route IS NULL) AS missing_routes FROM flights"
)
CALENDAR_CONSISTENCY_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT count_if(flight_year <> year(flight_date)) AS invalid_flight_years, "
    "count_if(flight_month <> month(flight_date)) AS invalid_flight_months, "
    "count_if(day_of_week_number <> dayofweek(flight_date)) AS invalid_day_of_week_numbers, "
    "count_if(day_of_week_number < 0 OR day_of_week_number > 6) AS out_of_range_day_numbers, "
    "count_if(flight_month < 1 OR flight_month > 12) AS out_of_range_months FROM flights"
)
ROUTE_CONSISTENCY_SQL = (
    f"WITH {FLIGHTS_CTE} SELECT count_if(route IS DISTINCT FROM origin_airport || '-' || destination_airport) "
    "AS inconsistent_routes FROM flights"
)
SUBSET_PROFILE_SQL = (
    f"WITH {COMMERCIAL_CTE} SELECT count(*) AS total_flights, count(DISTINCT route) AS total_routes, "
    "count(DISTINCT carrier_code) AS total_carriers, min(flight_date) AS first_date, max(flight_date) AS last_date "
    "FROM commercial"
)
SUBSET_MONTH_COVERAGE_SQL = (
    f"WITH {COMMERCIAL_CTE} SELECT flight_month, count(*) AS commercial_flights FROM commercial GROUP BY 1 ORDER BY 1"
)
FARE_SALES_PROFILE_SQL = (
    f"WITH {SALES_CTE} SELECT count(*) AS total_sales_records, count(DISTINCT flight_id) AS distinct_flights, "
    "count(DISTINCT fare_class) AS fare_classes FROM sales"
)
FARE_SALES_CONSTRAINTS_SQL = (
    f"WITH {SALES_CTE} SELECT count_if(fare_class NOT IN ('Economy', 'Premium Economy', 'Business')) AS invalid_fare_classes, "
    "count_if(seat_capacity < 0 OR passengers < 0 OR average_fare < 0 OR ticket_revenue < 0) AS negative_amounts, "
    "count_if(passengers > seat_capacity) AS passengers_over_capacity, "
    "count_if(passengers > seat_capacity OR passengers < 0 OR seat_capacity < 0) AS invalid_capacity_records, "
    "count_if(flight_id IS NULL OR fare_class IS NULL OR seat_capacity IS NULL OR passengers IS NULL "
    "OR average_fare IS NULL OR ticket_revenue IS NULL) AS null_records, "
    "(SELECT count(*) FROM (SELECT flight_id, fare_class FROM sales GROUP BY ALL HAVING count(*) > 1)) AS duplicate_keys "
    "FROM sales"
)
ORPHAN_FARE_SALES_SQL = (
    f"WITH {SALES_CTE} SELECT count(*) AS unmatched_flights FROM sales s "
    "WHERE NOT EXISTS (SELECT 1 FROM commercial c WHERE c.flight_id = s.flight_id)"
)
FARE_SALES_BY_CLASS_SQL = (
    f"WITH {SALES_CTE} SELECT fare_class, CAST(sum(passengers) AS BIGINT) AS passengers, {_money('ticket_revenue')} AS revenue, "
    f"CAST({rdiv('sum(ticket_revenue)', 'sum(passengers)', 2, 2, 0)} AS DECIMAL(14,2)) AS weighted_average_fare "
    "FROM sales GROUP BY fare_class ORDER BY fare_class"
)
SALES_RUN_SUMMARY_SQL = (
    f"WITH {SALES_CTE} SELECT fare_class, CAST(sum(passengers) AS BIGINT) AS passengers, "
    f"{_money('ticket_revenue')} AS ticket_revenue, {_mean('average_fare')} AS average_fare FROM sales GROUP BY fare_class"
)
ECONOMICS_CHECKS_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT count(*) AS total_flights, count(DISTINCT flight_id) AS distinct_flight_ids, "
    "count_if(ticket_revenue IS NULL OR estimated_operating_cost IS NULL OR estimated_profit IS NULL OR load_factor IS NULL) "
    "AS null_economics_records, count_if(load_factor < 0 OR load_factor > 1) AS invalid_load_factor_records, "
    "count(DISTINCT route) AS total_routes FROM economics"
)
ECONOMICS_TOTALS_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT {_money('ticket_revenue')} AS total_revenue, {_money('estimated_operating_cost')} AS total_cost, "
    f"{_money('estimated_profit')} AS total_profit, {_pct('sum(estimated_profit)', 'sum(ticket_revenue)')} AS overall_profit_margin_pct, "
    f"{_pct('sum(load_factor)', 'count(load_factor)', 4, 0)} AS average_load_factor_pct FROM economics"
)

EXECUTIVE_KPIS_SQL = f"WITH {ECONOMICS_CTE} SELECT {_sel(_CORE + _DELAY)} FROM economics"
VW_EXECUTIVE_SUMMARY_SQL = EXECUTIVE_KPIS_SQL


def _routes_top(order: str, names: list[str], having: str = "count(*) >= 1000", k: int = 20) -> str:
    return (
        f"WITH {ECONOMICS_CTE} SELECT {_ROUTE}, {_sel(names)} FROM economics GROUP BY {_ROUTE} "
        f"HAVING {having} ORDER BY {order} LIMIT {k}"
    )


MOST_PROFITABLE_ROUTES_SQL = _routes_top("total_profit DESC NULLS FIRST, route ASC NULLS LAST", _CORE + _DELAY)
LEAST_PROFITABLE_ROUTES_SQL = _routes_top("total_profit ASC NULLS LAST, route ASC NULLS LAST", _CORE + _DELAY)
UNRELIABLE_HIGH_REVENUE_ROUTES_SQL = _routes_top(
    "total_revenue DESC NULLS FIRST, route ASC NULLS LAST",
    ["total_flights", "total_revenue", "total_profit", "profit_margin_pct"] + _DELAY,
    having="count(*) >= 1000 AND count_if(is_arrival_delayed_15) * 100 >= 20 * count(*)",
)
ROUTE_REVENUE_EFFICIENCY_SQL = _routes_top(
    "route_rasm DESC NULLS FIRST, route ASC NULLS LAST",
    ["total_flights", "total_revenue", "route_rasm", "weighted_load_factor_pct", "profit_margin_pct"],
)
CARRIER_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT carrier_code, {_sel(_CORE + ['average_revenue_per_passenger'] + _DELAY)} "
    "FROM economics GROUP BY carrier_code ORDER BY total_profit DESC NULLS FIRST, carrier_code"
)
VW_CARRIER_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT carrier_code, {_sel(_CORE + ['weighted_revenue_per_passenger'] + _DELAY)} "
    "FROM economics GROUP BY carrier_code"
)
MONTHLY_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT flight_month, rpad(monthname(make_date(2024, flight_month, 1)), 9, ' ') AS month_name, "
    f"{_sel(_CORE + _DELAY)} FROM economics GROUP BY flight_month ORDER BY flight_month"
)
VW_MONTHLY_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT flight_month, monthname(make_date(2024, flight_month, 1)) AS month_name, "
    f"{_sel(_CORE + _DELAY)} FROM economics GROUP BY flight_month"
)
DELAY_FINANCIAL_EFFECT_SQL = (
    f"WITH {ECONOMICS_CTE}{_DELAY_BANDED} SELECT delay_category, "
    + _sel(
        [
            "total_flights",
            "average_arrival_delay",
            "average_operating_cost",
            "average_profit_per_flight",
            "total_revenue",
            "total_profit",
            "profit_margin_pct",
        ]
    )
    + " FROM banded GROUP BY delay_order, delay_category ORDER BY delay_order"
)
VW_DELAY_IMPACT_SQL = (
    f"WITH {ECONOMICS_CTE}{_DELAY_BANDED} SELECT delay_order, delay_category, "
    + _sel(
        [
            "total_flights",
            "total_passengers",
            "average_arrival_delay",
            "average_revenue_per_flight",
            "average_operating_cost",
            "average_profit_per_flight",
            "total_revenue",
            "total_operating_cost",
            "total_profit",
            "profit_margin_pct",
        ]
    )
    + " FROM banded GROUP BY delay_order, delay_category"
)
DAY_OF_WEEK_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT day_of_week_number, day_of_week_name, "
    f"{_sel([n for n in _CORE if n != 'total_operating_cost'] + _DELAY)} FROM economics "
    "GROUP BY day_of_week_number, day_of_week_name ORDER BY day_of_week_number"
)
VW_DAY_OF_WEEK_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT day_of_week_number, day_of_week_name, {_sel(_CORE + _DELAY)} FROM economics "
    "GROUP BY day_of_week_number, day_of_week_name"
)
_CLASS = (
    "CAST(sum(passengers) AS BIGINT) AS total_passengers, CAST(sum(seat_capacity) AS BIGINT) AS total_seat_capacity, "
    f"{_money('ticket_revenue')} AS total_revenue, "
    f"CAST({rdiv('sum(ticket_revenue)', 'sum(passengers)', 2, 2, 0)} AS DECIMAL(14,2)) AS weighted_average_fare, "
    f"{_pct('sum(passengers)', 'sum(seat_capacity)', 0, 0)} AS fare_class_load_factor_pct"
)
FARE_CLASS_PERFORMANCE_SQL = (
    f"WITH {SALES_CTE}, g AS (SELECT fare_class, {_CLASS} FROM sales GROUP BY fare_class) "
    "SELECT fare_class, total_passengers, total_revenue, weighted_average_fare, fare_class_load_factor_pct, "
    f"{_pct('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_share_pct FROM g "
    "ORDER BY total_revenue DESC NULLS FIRST, fare_class"
)
VW_FARE_CLASS_PERFORMANCE_SQL = (
    f"WITH {SALES_CTE}, g AS (SELECT fare_class, {_CLASS} FROM sales GROUP BY fare_class) "
    "SELECT fare_class, total_passengers, total_seat_capacity, total_revenue, weighted_average_fare, "
    f"fare_class_load_factor_pct, {_pct('total_passengers', 'sum(total_passengers) OVER ()', 0, 0)} AS passenger_share_pct, "
    f"{_pct('total_revenue', 'sum(total_revenue) OVER ()')} AS revenue_share_pct FROM g"
)
VW_ROUTE_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT {_ROUTE}, "
    + _sel(
        [
            "total_flights",
            "total_passengers",
            "total_seat_capacity",
            "total_revenue",
            "total_operating_cost",
            "total_profit",
            "profit_margin_pct",
            "weighted_load_factor_pct",
            "weighted_revenue_per_passenger",
            "route_rasm",
            "average_distance",
            "average_arrival_delay",
            "average_departure_delay",
            "arrival_delay_rate_pct",
            "departure_delay_rate_pct",
        ]
    )
    + f" FROM economics GROUP BY {_ROUTE}"
)
VW_DISTANCE_BAND_PERFORMANCE_SQL = (
    f"WITH {ECONOMICS_CTE}{_DISTANCE_BANDED} SELECT distance_order, distance_band, "
    + _sel(
        [
            "total_flights",
            "total_passengers",
            "average_revenue_per_flight",
            "average_operating_cost",
            "average_profit_per_flight",
            "total_revenue",
            "total_profit",
            "profit_margin_pct",
            "weighted_load_factor_pct",
        ]
    )
    + " FROM banded GROUP BY distance_order, distance_band"
)
HIGHEST_MARGIN_ROUTES_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT {_ROUTE}, {_sel(['total_flights', 'total_revenue', 'total_profit', 'profit_margin_pct'])} "
    f"FROM economics GROUP BY {_ROUTE} ORDER BY profit_margin_pct DESC NULLS LAST, route ASC NULLS LAST LIMIT 20"
)
COST_PER_SEAT_BY_CARRIER_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT carrier_code, {_money('estimated_operating_cost')} AS total_operating_cost, "
    "CAST(sum(seat_capacity) AS BIGINT) AS total_seat_capacity, "
    f"CAST({rdiv('sum(estimated_operating_cost)', 'sum(seat_capacity)', 2, 2, 0)} AS DECIMAL(14,2)) AS cost_per_seat "
    "FROM economics GROUP BY carrier_code"
)
CAPACITY_EXPANSION_CANDIDATES_SQL = (
    f"WITH {ECONOMICS_CTE}, n AS (SELECT sum(passengers) AS np, sum(seat_capacity) AS ns FROM economics), "
    f"r AS (SELECT {_ROUTE}, {_sel(['total_flights', 'total_profit', 'weighted_load_factor_pct'])}, "
    "sum(passengers) AS rp, sum(seat_capacity) AS rs FROM economics GROUP BY ALL) "
    f"SELECT {_ROUTE}, total_flights, total_profit, weighted_load_factor_pct, "
    f"{_pct('n.np', 'n.ns', 0, 0)} AS network_load_factor_pct FROM r, n "
    "WHERE total_profit > 0 AND rs > 0 AND ns > 0 AND CAST(rp AS HUGEINT) * ns > CAST(np AS HUGEINT) * rs"
)
DELAY_IMPROVEMENT_PRIORITIES_SQL = (
    f"WITH {ECONOMICS_CTE}, g AS (SELECT {_ROUTE}, count(*) AS total_flights, count_if({_surcharge()} <> 0) AS delayed_flights, "
    f"CAST(sum({_surcharge()}) AS DECIMAL(20,2)) AS total_delay_surcharge FROM economics GROUP BY ALL) "
    "SELECT *, CAST(rank() OVER (ORDER BY total_delay_surcharge DESC) AS INTEGER) AS priority_rank FROM g"
)
REFRESH_FLIGHT_ANALYTICS_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT (SELECT count(*) FROM staged) AS staging_rows, (SELECT count(*) FROM flights) AS flight_rows, "
    "(SELECT count(*) FROM commercial) AS commercial_flights, (SELECT count(*) FROM sales) AS fare_sales_rows, "
    "(SELECT count(*) FROM economics) AS economics_rows, CAST(8 AS INTEGER) AS published_views"
)
PUBLISH_DASHBOARD_VIEWS_SQL = (
    "SELECT view_name FROM (VALUES ('vw_carrier_performance'), ('vw_day_of_week_performance'), ('vw_delay_impact'), "
    "('vw_distance_band_performance'), ('vw_executive_summary'), ('vw_fare_class_performance'), ('vw_monthly_performance'), "
    "('vw_route_performance')) v(view_name) ORDER BY view_name"
)
STREAM_CLEAN_ONTIME_SQL = CLEAN_ONTIME_STAGING_SQL
STREAM_DAILY_AIRPORT_DELAYS_SQL = (
    f"WITH {STAGING_CTE} SELECT origin_airport, flight_date, count(*) AS flights, count_if(cancelled) AS cancelled_flights, "
    f"count_if(is_arrival_delayed_15) AS late_arrivals, {_mean('arrival_delay')} AS average_arrival_delay FROM staged "
    "WHERE origin_airport IS NOT NULL AND flight_date IS NOT NULL GROUP BY origin_airport, flight_date"
)
ROUTE_DELAY_COST_BY_MONTH_SQL = (
    f"WITH {ECONOMICS_CTE} SELECT {_ROUTE}, flight_month, count(*) AS total_flights, "
    f"count_if({_surcharge()} <> 0) AS delayed_flights, CAST(sum({_surcharge()}) AS DECIMAL(20,2)) AS total_delay_surcharge, "
    f"{_pct(f'sum({_surcharge()})', 'sum(estimated_operating_cost)', 0, 2)} AS delay_cost_share_pct "
    f"FROM economics GROUP BY {_ROUTE}, flight_month"
)
# Breadth-first search: each round extends only the newest pairs and skips
# pairs reached in an earlier round.
AIRPORT_REACHABILITY_SQL = (
    f"WITH RECURSIVE {STAGING_CTE}, e AS (SELECT DISTINCT origin_airport AS src, destination_airport AS dst FROM staged "
    "WHERE NOT cancelled AND origin_airport IS NOT NULL AND destination_airport IS NOT NULL AND origin_airport <> destination_airport), "
    "r(from_airport, to_airport, min_legs) USING KEY (from_airport, to_airport) AS ("
    "SELECT src, dst, 1 FROM e UNION "
    "SELECT r.from_airport, e.dst, min(r.min_legs + 1) FROM r JOIN e ON r.to_airport = e.src "
    "WHERE r.from_airport <> e.dst AND NOT EXISTS (SELECT 1 FROM recurring.r k WHERE k.from_airport = r.from_airport "
    "AND k.to_airport = e.dst) GROUP BY r.from_airport, e.dst) "
    "SELECT from_airport, to_airport, CAST(min_legs AS INTEGER) AS min_legs FROM r"
)

LOAD_CLEAN_FLIGHTS_CSV_SQL = f"""
SELECT * FROM ({CLEAN_ONTIME_STAGING_SQL})
WHERE coalesce(length(carrier_code), 0) <= 10 AND coalesce(length(tail_number), 0) <= 20 AND coalesce(length(origin_airport), 0) <= 10
  AND coalesce(length(destination_airport), 0) <= 10 AND coalesce(length(cancellation_code), 0) <= 5 AND coalesce(length(route), 0) <= 25
"""

STREAM_AIRCRAFT_POSITIONS_SQL = f"""
SELECT tail_number, flight_date, scheduled_departure_time, destination_airport AS airport, diverted
FROM ({CLEAN_ONTIME_STAGING_SQL})
WHERE NOT cancelled AND tail_number IS NOT NULL AND flight_date IS NOT NULL AND scheduled_departure_time IS NOT NULL
  AND destination_airport IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tail_number ORDER BY flight_date DESC, scheduled_departure_time DESC, destination_airport DESC, diverted
) = 1
"""
