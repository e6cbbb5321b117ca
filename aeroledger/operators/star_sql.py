"""Reference SQL (DuckDB dialect) for the star-schema jobs, used to test them.

Each constant is a complete query over the raw tables ``reporting_lines``,
``airport_codes``, ``tail_registry`` and ``travelers`` that states
independently what the matching Spark job returns, seeded draws included.
"""

from __future__ import annotations

from aeroledger.operators.ontime_sql import _dbl, rdiv

_FIELDS = [
    ("flightdate", "flight_date", "date"),
    ("reporting_airline", "reporting_airline", "string"),
    ("flight_number_reporting_airline", "flight_number", "string"),
    ("tail_number", "tail_number", "string"),
    ("origin", "origin", "string"),
    ("dest", "dest", "string"),
    ("crsdeptime", "crs_dep_time", "SMALLINT"),
    ("deptime", "dep_time", "SMALLINT"),
    ("depdelayminutes", "dep_delay_minutes", "DECIMAL(6,1)"),
    ("crsarrtime", "crs_arr_time", "SMALLINT"),
    ("arrtime", "arr_time", "SMALLINT"),
    ("arrdelayminutes", "arr_delay_minutes", "DECIMAL(6,1)"),
    ("cancelled", "cancelled", "flag"),
    ("cancellationcode", "cancellation_code", "string"),
    ("diverted", "diverted", "flag"),
    ("distance", "distance", "DECIMAL(8,1)"),
    ("airtime", "air_time", "DECIMAL(6,1)"),
    ("crselapsedtime", "crs_elapsed_time", "DECIMAL(6,1)"),
    ("actualelapsedtime", "actual_elapsed_time", "DECIMAL(6,1)"),
]
_REQUIRED = {"flight_date", "reporting_airline", "origin", "dest"}
_SORT = ["flight_date", "reporting_airline", "flight_number", "origin", "dest", "crs_dep_time"]
_NAMES = [d for _, d, _ in _FIELDS]


def _typed(v: str, kind: str) -> str:
    if kind == "date":
        return f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)"
    if kind == "string":
        return v
    if kind == "flag":
        return f"coalesce(TRY_CAST({v} AS DECIMAL(12,2)) = 1, false)"
    return f"TRY_CAST({v} AS {kind})"


def _ok(v: str, kind: str) -> str:
    if kind == "string":
        return "true"
    probe = f"TRY_CAST({v} AS DECIMAL(12,2))" if kind == "flag" else _typed(v, kind)
    return f"({v} IS NULL OR {probe} IS NOT NULL)"


def _problem() -> str:
    whens = []
    for _, d, k in _FIELDS:
        v = f"r_{d}"
        if d in _REQUIRED:
            whens.append(f"WHEN {v} IS NULL THEN 'missing {d}'")
        whens.append(f"WHEN NOT {_ok(v, k)} THEN 'bad {d}'")
    return "CASE " + " ".join(whens) + " END"


def _u(purpose: str, i: int, keys: list[str], seed: int = 42) -> str:
    start = 1 + 13 * (i % 2)
    text = f"'{seed}|{purpose}#{i // 2}'" + "".join(f" || '|' || CAST({k} AS VARCHAR)" for k in keys)
    return f"((CAST(('0x' || substr(md5({text}), {start}, 13)) AS BIGINT)::DOUBLE + 0.5) / 4503599627370496.0)"


def _cum(values):
    out, t = [], 0.0
    for v in values:
        t += v
        out.append(t)
    return out


_HEADER_NAMES = "list_transform(string_split(line, ','), lambda h: lower(regexp_replace(h, '^\\s+|\\s+$|\"', '', 'g')))"
_FIELDS_EXPR = (
    "list_transform(regexp_extract_all(',' || line, ',(\"[^\"]*\"|[^,]*)', 1), lambda f: regexp_replace(f, '^\"|\"$', '', 'g'))"
)

PARSED_CTE = (
    f"hdr AS (SELECT file_name, {_HEADER_NAMES} AS names FROM reporting_lines WHERE line_number = 1), "
    "pos AS (SELECT file_name, "
    + ", ".join(f"coalesce(list_position(names, '{s}'), 0) AS p_{d}" for s, d, _ in _FIELDS)
    + " FROM hdr), "
    f"split AS (SELECT l.file_name, l.line_number, {_FIELDS_EXPR} AS fields, p.* EXCLUDE (file_name) "
    "FROM reporting_lines l JOIN pos p ON l.file_name = p.file_name WHERE l.line_number > 1), "
    "raw AS (SELECT file_name, line_number, "
    + ", ".join(
        f"CASE WHEN trim(CASE WHEN p_{d} > 0 THEN fields[p_{d}] END) <> '' THEN fields[p_{d}] END AS r_{d}" for _, d, _ in _FIELDS
    )
    + " FROM split), "
    "parsed AS (SELECT file_name, line_number, "
    + ", ".join(f"{_typed('r_' + d, k)} AS {d}" for _, d, k in _FIELDS)
    + f", {_problem()} AS problem FROM raw)"
)

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _SORT + [c for c in _NAMES if c not in _SORT])
STAR_CTE = (
    PARSED_CTE
    + f", star AS (SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS BIGINT) AS flight_id, {', '.join(_NAMES)} "
    "FROM parsed WHERE problem IS NULL)"
)

AIRPORTS_CTE = (
    "airports AS (SELECT code AS airport_code, name AS airport_name, city, subd AS state, "
    "CAST(round(CAST(lat AS DECIMAL(20,10)), 6) AS DECIMAL(9,6)) AS latitude, "
    "CAST(round(CAST(lon AS DECIMAL(20,10)), 6) AS DECIMAL(9,6)) AS longitude FROM airport_codes WHERE country = 'US')"
)

_TAIL_SEATS = (
    "CASE WHEN mean_d < 500.0 THEN [50, 70, 76][CAST(floor(u * 3) AS INTEGER) + 1] "
    "WHEN mean_d < 1500.0 THEN [140, 150, 160, 176][CAST(floor(u * 4) AS INTEGER) + 1] "
    "ELSE [180, 220, 250][CAST(floor(u * 3) AS INTEGER) + 1] END"
)
AIRCRAFT_CTE = (
    "tails AS (SELECT tail_number, count(*) AS flights, avg(CAST(distance AS DOUBLE)) AS average_distance "
    "FROM star WHERE tail_number IS NOT NULL GROUP BY tail_number), "
    f"aircraft AS (SELECT tail_number, NULL::VARCHAR AS manufacturer, NULL::VARCHAR AS model, "
    f"CAST({_TAIL_SEATS} AS INTEGER) AS seat_capacity, NULL::INTEGER AS year_manufactured "
    f"FROM (SELECT *, coalesce(average_distance, 0.0) AS mean_d, {_u('aircraft_seats', 0, ['tail_number'])} AS u FROM tails))"
)

FLEET_CTE = (
    "fleet AS (SELECT s.flight_id, s.tail_number, r.tail_number IS NOT NULL AS registered, "
    "CAST(coalesce(r.seat_capacity, 150) AS INTEGER) AS seat_capacity "
    "FROM star s LEFT JOIN tail_registry r ON s.tail_number = r.tail_number)"
)

_TIERS = [("Basic", 0.65), ("Silver", 0.22), ("Gold", 0.09), ("Platinum", 0.04)]
_tier_bounds = _cum([w for _, w in _TIERS])
_TIER_PICK = (
    "CASE "
    + " ".join(f"WHEN u_tier < {_dbl(b)} THEN '{t}'" for (t, _), b in zip(_TIERS[:-1], _tier_bounds[:-1]))
    + f" ELSE '{_TIERS[-1][0]}' END"
)
_STRIP = "nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"
CUSTOMERS_CTE = (
    "people AS (SELECT DISTINCT customer_id, "
    + _STRIP.format(c="first_name")
    + " AS first_name, "
    + _STRIP.format(c="last_name")
    + " AS last_name FROM travelers), "
    "customers AS (SELECT customer_id, first_name, last_name, "
    "lower(first_name) || '.' || lower(last_name) || CAST(customer_id AS VARCHAR) || '@example.com' AS email, "
    "CAST(DATE '2015-01-01' + CAST(floor(u_day * 3653) AS INTEGER) AS DATE) AS signup_date, "
    f"{_TIER_PICK} AS loyalty_tier FROM (SELECT *, {_u('customer', 0, ['customer_id'])} AS u_tier, "
    f"{_u('customer', 1, ['customer_id'])} AS u_day FROM people))"
)

_W10 = [("Basic", 10), ("Silver", 18), ("Gold", 30), ("Platinum", 50)]
_CLASS_ODDS = {
    "Basic": (0.88, 0.10, 0.02),
    "Silver": (0.75, 0.20, 0.05),
    "Gold": (0.55, 0.30, 0.15),
    "Platinum": (0.30, 0.35, 0.35),
}


def _class_pick() -> str:
    parts = []
    for t, odds in _CLASS_ODDS.items():
        c1, c2, _ = _cum(list(odds))
        parts.append(f"WHEN loyalty_tier = '{t}' THEN CASE WHEN u_class < {_dbl(c1)} THEN 1 WHEN u_class < {_dbl(c2)} THEN 2 ELSE 3 END")
    return "CASE " + " ".join(parts) + " END"


_OCC = "list_sort([" + ", ".join(_u("occupancy", i, ["s.flight_id"]) for i in range(9)) + "])[8]"
# Booking draws: two digests per booking, cut as in the Spark job.
def _chunk(d: int, start: int, width: int) -> str:
    return f"CAST(('0x' || substr(dg{d}, {start}, {width})) AS BIGINT)"


def _unit(x: str, bits: int) -> str:
    return f"((({x})::DOUBLE + 0.5) / {float(2**bits)!r})"


def _fields(x: str, widths: list[int]) -> list[str]:
    out, used = [], 0
    for w in widths:
        out.append(_unit(f"(({x} >> {52 - used - w}) & {(1 << w) - 1})", w))
        used += w
    return out


_BS = [
    _unit(_chunk(0, 1, 13), 52),
    _unit(_chunk(0, 14, 13), 52),
    _unit(_chunk(0, 27, 6), 24),
] + _fields(_chunk(1, 1, 13), [13, 13, 13, 13]) + _fields(_chunk(1, 14, 13), [13, 13, 13])
# Order: tier, position, price, class, then six lead-time uniforms.
_LEAD = "list_sort([" + ", ".join(_BS[4:]) + "])[2]"
_TIER_IDX = "CASE " + " ".join(f"WHEN loyalty_tier = '{t}' THEN {i}" for i, (t, _) in enumerate(_TIERS)) + " END"

BOOKINGS_CTE = (
    "tier_n AS (SELECT "
    + ", ".join(f"count_if(loyalty_tier = '{t}') AS n{i}" for i, (t, _) in enumerate(_TIERS))
    + " FROM customers), "
    "tier_w AS (SELECT *, "
    + ", ".join(
        f"CAST({' + '.join(f'n{j} * {_W10[j][1]}' for j in range(i + 1))} AS DOUBLE) AS b{i}" for i in range(4)
    )
    + " FROM tier_n), "
    "stride AS (SELECT CAST(pow(10, CAST(floor(log10(max(seat_capacity))) AS INTEGER) + 1) AS BIGINT) AS k FROM fleet), "
    "per_flight AS (SELECT s.flight_id, s.flight_date, s.distance, "
    f"CAST(floor(f.seat_capacity * {_OCC}) AS INTEGER) AS n "
    "FROM star s JOIN fleet f ON s.flight_id = f.flight_id WHERE NOT s.cancelled), "
    "seats0 AS (SELECT flight_id, flight_date, distance, unnest(range(1, n + 1)) AS seat FROM per_flight WHERE n > 0), "
    "seats AS (SELECT *, md5('42|booking#0|' || CAST(flight_id AS VARCHAR) || '|' || CAST(seat AS VARCHAR)) AS dg0, "
    "md5('42|booking#1|' || CAST(flight_id AS VARCHAR) || '|' || CAST(seat AS VARCHAR)) AS dg1 FROM seats0), "
    "drawn0 AS (SELECT s.*, "
    f"floor({_BS[0]} * CAST(b3 AS DOUBLE)) AS r, "
    f"{_BS[1]} AS u_pos, "
    f"{_BS[3]} AS u_class, "
    f"{_BS[2]} AS u_price, {_LEAD} AS lead, tier_w.* FROM seats s, tier_w), "
    "drawn AS (SELECT *, CASE WHEN r < b0 THEN 0 WHEN r < b1 THEN 1 WHEN r < b2 THEN 2 ELSE 3 END AS tier FROM drawn0), "
    "drawn2 AS (SELECT *, CAST(floor(u_pos * [n0, n1, n2, n3][tier + 1]) AS BIGINT) AS pos FROM drawn), "
    f"ranked AS (SELECT customer_id, loyalty_tier, {_TIER_IDX} AS tier, "
    "row_number() OVER (PARTITION BY loyalty_tier ORDER BY customer_id) - 1 AS pos FROM customers), "
    "booked AS (SELECT d.*, c.customer_id, c.loyalty_tier FROM drawn2 d JOIN ranked c ON d.tier = c.tier AND d.pos = c.pos), "
    f"booked2 AS (SELECT *, {_class_pick()} AS class_id FROM booked), "
    "bookings AS (SELECT CAST(flight_id * (SELECT k FROM stride) + seat AS BIGINT) AS booking_id, flight_id, customer_id, "
    "CAST(class_id AS SMALLINT) AS class_id, "
    "CAST(CAST(floor(greatest("
    f"{_dbl(0.13)} * coalesce(CAST(distance AS DOUBLE), 0.0) * "
    f"(CASE WHEN class_id = 1 THEN {_dbl(1.0)} WHEN class_id = 2 THEN {_dbl(1.45)} ELSE {_dbl(2.6)} END) * "
    f"({_dbl(0.85)} + {_dbl(1.15 - 0.85)} * u_price), {_dbl(35.0)}) * {_dbl(100.0)} + {_dbl(0.5)}) AS DECIMAL(18,0)) "
    "* CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(8,2)) AS ticket_price, "
    f"CAST(flight_date - CAST(floor(lead * 330) + 1 AS INTEGER) AS DATE) AS booking_date FROM booked2)"
)

ALL_CTE = f"{STAR_CTE}, {AIRPORTS_CTE}, {AIRCRAFT_CTE}, {FLEET_CTE}, {CUSTOMERS_CTE}, {BOOKINGS_CTE}"
_STAR_COLS = "flight_id, " + ", ".join(_NAMES)


def _money(c: str) -> str:
    return f"CAST(sum({c}) AS DECIMAL(20,2))"


def _mean(c: str, scale: int) -> str:
    return f"CAST({rdiv(f'sum({c})', f'count({c})', 2, scale, 0)} AS DECIMAL(14,2))"


def _pct(n: str, d: str, ns: int = 0, ds: int = 0) -> str:
    return f"CAST({rdiv(n, d, 2, ns, ds, times=100)} AS DECIMAL(10,2))"


LOAD_STAR_FLIGHTS_SQL = f"WITH {STAR_CTE} SELECT {_STAR_COLS} FROM star"
LOAD_AIRPORTS_SQL = f"WITH {AIRPORTS_CTE} SELECT * FROM airports"
DERIVE_AIRCRAFT_SQL = f"WITH {STAR_CTE}, {AIRCRAFT_CTE} SELECT * FROM aircraft"
TAIL_DISTANCE_SQL = f"WITH {STAR_CTE}, {AIRCRAFT_CTE} SELECT * FROM tails"
FLEET_SEAT_CAPACITY_SQL = f"WITH {STAR_CTE}, {FLEET_CTE} SELECT * FROM fleet"
ENRICH_CUSTOMERS_SQL = f"WITH {CUSTOMERS_CTE} SELECT * FROM customers"
TIER_DISTRIBUTION_SQL = (
    f"WITH {CUSTOMERS_CTE}, t(o, loyalty_tier) AS (VALUES "
    + ", ".join(f"({i}, '{t}')" for i, (t, _) in enumerate(_TIERS))
    + ") SELECT t.loyalty_tier, CAST(count(c.customer_id) AS BIGINT) AS customers FROM t "
    "LEFT JOIN customers c ON c.loyalty_tier = t.loyalty_tier GROUP BY t.o, t.loyalty_tier ORDER BY t.o"
)
GENERATE_BOOKINGS_SQL = f"WITH {ALL_CTE} SELECT booking_id, flight_id, customer_id, class_id, ticket_price, booking_date FROM bookings"
INSPECT_MONTHLY_FILES_SQL = (
    "WITH f AS (SELECT file_name, max(CASE WHEN line_number = 1 THEN line END) AS header, "
    "count_if(line_number > 1) AS data_lines, bool_or(line_number = 1) AS has_header FROM reporting_lines GROUP BY file_name) "
    "SELECT file_name, CASE WHEN has_header THEN list_transform(string_split(header, ','), lambda h: regexp_replace(h, '^\"|\"$', '', 'g')) END AS columns, "
    "CAST(CASE WHEN has_header THEN len(string_split(header, ',')) END AS INTEGER) AS column_count, "
    "CAST(data_lines AS BIGINT) AS data_lines, CASE WHEN has_header THEN 'ok' ELSE 'no header' END AS status FROM f"
)
HEADER_DRIFT_REPORT_SQL = (
    f"WITH inv AS ({INSPECT_MONTHLY_FILES_SQL}), b AS (SELECT file_name AS baseline_file, columns AS bc FROM inv "
    "ORDER BY file_name LIMIT 1) SELECT file_name, baseline_file, "
    "(NOT coalesce(columns = bc, false)) AND file_name <> baseline_file AS has_drift FROM inv, b"
)
_BF = "bookings b JOIN star s ON b.flight_id = s.flight_id"
REVENUE_BY_ROUTE_SQL = (
    f"WITH {ALL_CTE} SELECT origin, dest, {_money('ticket_price')} AS total_revenue, count(DISTINCT booking_id) AS bookings "
    f"FROM {_BF} GROUP BY origin, dest"
)
TICKET_PRICE_BY_ROUTE_SQL = (
    f"WITH {ALL_CTE} SELECT origin, dest, count(*) AS bookings, "
    f"CAST({rdiv('sum(ticket_price)', 'count(*)', 2, 2, 0)} AS DECIMAL(14,2)) AS average_ticket_price FROM {_BF} GROUP BY origin, dest"
)
REVENUE_BY_MONTH_SQL = (
    f"WITH {ALL_CTE} SELECT CAST(year(s.flight_date) AS INTEGER) AS flight_year, CAST(month(s.flight_date) AS INTEGER) AS flight_month, "
    f"{_money('ticket_price')} AS total_revenue, count(*) AS bookings FROM {_BF} GROUP BY 1, 2"
)
REVENUE_BY_AIRPORT_SQL = (
    f"WITH {ALL_CTE}, g AS (SELECT origin, {_money('ticket_price')} AS total_revenue, count(*) AS bookings FROM {_BF} GROUP BY origin) "
    "SELECT g.origin, a.airport_name, g.total_revenue, g.bookings FROM g LEFT JOIN airports a ON a.airport_code = g.origin"
)
DELAY_BY_AIRPORT_SQL = (
    f"WITH {STAR_CTE} SELECT origin, count(*) AS flights, count(dep_delay_minutes) AS delay_reports, "
    f"{_mean('dep_delay_minutes', 1)} AS average_departure_delay FROM star GROUP BY origin"
)
DELAY_BY_AIRLINE_SQL = (
    f"WITH {STAR_CTE} SELECT reporting_airline, count(*) AS flights, count(arr_delay_minutes) AS delay_reports, "
    f"{_mean('arr_delay_minutes', 1)} AS average_arrival_delay FROM star GROUP BY reporting_airline"
)
WORST_DELAY_ROUTES_SQL = (
    f"WITH {STAR_CTE}, g AS (SELECT origin, dest, count(arr_delay_minutes) AS arrivals, "
    "count_if(arr_delay_minutes >= 15) AS late_arrivals FROM star GROUP BY origin, dest) "
    f"SELECT origin, dest, arrivals, late_arrivals, {_pct('late_arrivals', 'arrivals')} AS late_arrival_rate_pct FROM g "
    "WHERE arrivals >= 100 ORDER BY CAST(late_arrivals AS DECIMAL(38,18)) / arrivals DESC, origin ASC NULLS LAST, dest ASC NULLS LAST LIMIT 20"
)
MONTHLY_OPS_TREND_SQL = (
    f"WITH {STAR_CTE}, g AS (SELECT CAST(year(flight_date) AS INTEGER) AS flight_year, CAST(month(flight_date) AS INTEGER) AS flight_month, "
    "count(*) AS flights, count_if(cancelled) AS cancelled_flights, "
    f"{_mean('arr_delay_minutes', 1)} AS average_arrival_delay FROM star GROUP BY 1, 2) "
    f"SELECT flight_year, flight_month, flights, cancelled_flights, {_pct('cancelled_flights', 'flights')} AS cancellation_rate_pct, "
    "average_arrival_delay, CAST(average_arrival_delay - lag(average_arrival_delay) OVER (ORDER BY flight_year, flight_month) "
    "AS DECIMAL(14,2)) AS delay_change FROM g ORDER BY flight_year, flight_month"
)
CANCELLATION_HOTSPOTS_SQL = (
    f"WITH {STAR_CTE} SELECT origin, count(*) AS flights, count_if(cancelled) AS cancelled_flights, "
    f"{_pct('count_if(cancelled)', 'count(*)')} AS cancellation_rate_pct, "
    + ", ".join(f"count_if(cancelled AND cancellation_code = '{x}') AS code_{x.lower()}" for x in "ABCD")
    + " FROM star GROUP BY origin"
)
AIRCRAFT_UTILIZATION_SQL = (
    f"WITH {STAR_CTE}, g AS (SELECT tail_number, count(*) AS flights, count(DISTINCT flight_date) AS active_days, "
    "sum(air_time) AS air FROM star WHERE tail_number IS NOT NULL GROUP BY tail_number) "
    f"SELECT tail_number, flights, active_days, CAST({rdiv('air', '60', 2, 1, 0)} AS DECIMAL(14,2)) AS air_hours, "
    f"CAST({rdiv('air', '60 * active_days', 2, 1, 0)} AS DECIMAL(14,2)) AS air_hours_per_active_day FROM g"
)
FLIGHTS_PER_AIRCRAFT_SQL = (
    f"WITH {STAR_CTE} SELECT tail_number, count(*) AS flights, count_if(NOT cancelled AND NOT diverted) AS completed_flights "
    "FROM star WHERE tail_number IS NOT NULL GROUP BY tail_number"
)
_SURCHARGE = (
    "(CASE WHEN arr_delay_minutes >= 180 THEN 15000 WHEN arr_delay_minutes >= 120 THEN 9000 "
    "WHEN arr_delay_minutes >= 60 THEN 4500 WHEN arr_delay_minutes >= 15 THEN 1500 ELSE 0 END)"
)
PROFIT_BY_AIRCRAFT_TYPE_SQL = (
    f"WITH {ALL_CTE}, pf AS (SELECT flight_id, sum(ticket_price) AS rev, count(*) AS pax FROM bookings GROUP BY flight_id), "
    f"t AS (SELECT a.model, a.seat_capacity, pf.rev, CAST(12000 + 15 * s.distance + 22 * pf.pax + {_SURCHARGE} AS DECIMAL(16,2)) AS cost "
    "FROM pf JOIN star s ON pf.flight_id = s.flight_id LEFT JOIN aircraft a ON a.tail_number = s.tail_number), "
    "t2 AS (SELECT *, rev - cost AS profit FROM t) "
    f"SELECT model, seat_capacity, count(*) AS flights, {_money('rev')} AS total_revenue, {_money('cost')} AS total_operating_cost, "
    f"{_money('profit')} AS total_profit, {_mean('profit', 2)} AS average_profit_per_flight FROM t2 GROUP BY model, seat_capacity"
)
CUSTOMER_LIFETIME_VALUE_SQL = (
    f"WITH {ALL_CTE}, g AS (SELECT customer_id, count(*) AS n, sum(ticket_price) AS spend, min(booking_date) AS f, "
    "max(booking_date) AS l FROM bookings GROUP BY customer_id) "
    "SELECT c.customer_id, c.loyalty_tier, CAST(coalesce(g.n, 0) AS BIGINT) AS bookings, "
    "CAST(coalesce(g.spend, 0) AS DECIMAL(20,2)) AS total_spend, g.f AS first_booking_date, g.l AS last_booking_date "
    "FROM customers c LEFT JOIN g ON c.customer_id = g.customer_id"
)
REPEAT_CUSTOMERS_SQL = (
    f"WITH {ALL_CTE} SELECT customer_id, count(DISTINCT flight_id) AS distinct_flights, count(*) AS bookings, "
    f"{_money('ticket_price')} AS total_spend FROM bookings GROUP BY customer_id HAVING count(DISTINCT flight_id) >= 2"
)
CUSTOMERS_HIT_BY_DELAYS_SQL = (
    f"WITH {ALL_CTE} SELECT c.customer_id, c.email, c.loyalty_tier, count(*) AS hit_bookings, count(DISTINCT b.flight_id) AS hit_flights, "
    f"{_money('b.ticket_price')} AS amount_paid, max(s.arr_delay_minutes) AS worst_delay_minutes, max(s.flight_date) AS last_flight_date "
    f"FROM {_BF} JOIN customers c ON c.customer_id = b.customer_id WHERE s.arr_delay_minutes >= 180 GROUP BY ALL"
)
LOYALTY_TIER_SPENDING_SQL = (
    f"WITH {ALL_CTE}, sp AS (SELECT customer_id, sum(ticket_price) AS s FROM bookings GROUP BY customer_id), "
    "pt AS (SELECT c.loyalty_tier, count(*) AS n, coalesce(sum(sp.s), 0) AS t FROM customers c "
    "LEFT JOIN sp ON sp.customer_id = c.customer_id GROUP BY c.loyalty_tier), "
    "tl(o, loyalty_tier) AS (VALUES "
    + ", ".join(f"({i}, '{t}')" for i, (t, _) in enumerate(_TIERS))
    + ") SELECT tl.loyalty_tier, CAST(coalesce(pt.n, 0) AS BIGINT) AS customers, "
    "CAST(coalesce(pt.t, 0) AS DECIMAL(20,2)) AS total_spend, "
    f"CAST({rdiv('coalesce(pt.t, 0)', 'coalesce(pt.n, 0)', 2, 2, 0)} AS DECIMAL(14,2)) AS spend_per_customer "
    "FROM tl LEFT JOIN pt ON pt.loyalty_tier = tl.loyalty_tier ORDER BY tl.o"
)
REVENUE_BY_TICKET_CLASS_SQL = (
    f"WITH {ALL_CTE}, cls(class_id, class_name) AS (VALUES (1, 'Economy'), (2, 'Premium Economy'), (3, 'Business')), "
    f"g AS (SELECT class_id, count(*) AS bookings, {_money('ticket_price')} AS total_revenue FROM bookings GROUP BY class_id) "
    "SELECT CAST(g.class_id AS SMALLINT) AS class_id, cls.class_name, g.bookings, g.total_revenue, "
    f"{_pct('g.total_revenue', 'sum(g.total_revenue) OVER ()', 2, 2)} AS revenue_share_pct "
    "FROM g LEFT JOIN cls ON cls.class_id = g.class_id"
)
UNDERPERFORMING_AIRPORTS_SQL = (
    f"WITH {STAR_CTE}, per AS (SELECT origin, year(flight_date) AS y, month(flight_date) AS m, "
    "count_if(arr_delay_minutes >= 15) AS late, count(arr_delay_minutes) AS arr FROM star GROUP BY ALL), "
    "net AS (SELECT y, m, sum(late) AS nl, sum(arr) AS na FROM per GROUP BY ALL), "
    "sc AS (SELECT origin, count_if(arr > 0 AND na > 0 AND CAST(late AS HUGEINT) * na > CAST(nl AS HUGEINT) * arr) AS months_above_network, "
    "sum(late) AS tl, sum(arr) AS ta FROM per JOIN net USING (y, m) GROUP BY origin) "
    f"SELECT origin, months_above_network, {_pct('tl', 'ta')} AS arrival_delay_rate_pct, "
    "CAST(dense_rank() OVER (ORDER BY months_above_network DESC) AS INTEGER) AS delay_rank FROM sc"
)
STAR_REFERENTIAL_CHECKS_SQL = (
    f"WITH {STAR_CTE}, {AIRPORTS_CTE}, "
    "o AS (SELECT origin AS k FROM star WHERE origin IS NOT NULL AND origin NOT IN (SELECT airport_code FROM airports)), "
    "d AS (SELECT dest AS k FROM star WHERE dest IS NOT NULL AND dest NOT IN (SELECT airport_code FROM airports)), "
    "t AS (SELECT tail_number AS k FROM star WHERE tail_number IS NOT NULL AND tail_number NOT IN (SELECT tail_number FROM tail_registry)) "
    "SELECT 'origin' AS relation, count(*) AS orphan_rows, count(DISTINCT k) AS orphan_values FROM o UNION ALL "
    "SELECT 'dest', count(*), count(DISTINCT k) FROM d UNION ALL SELECT 'tail_number', count(*), count(DISTINCT k) FROM t"
)
# Files load one at a time in name order; a file's ids follow all ids of the
# files before it, ranked inside the file like the full load.
LOAD_STAR_FLIGHTS_INCREMENTAL_SQL = (
    f"WITH {PARSED_CTE}, good AS (SELECT * FROM parsed WHERE problem IS NULL), "
    "per_file AS (SELECT file_name, count(*) AS n FROM good GROUP BY file_name), "
    "offsets AS (SELECT file_name, coalesce(sum(n) OVER (ORDER BY file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) "
    "AS off FROM per_file) "
    f"SELECT CAST(o.off + row_number() OVER (PARTITION BY g.file_name ORDER BY {_ORDER}) AS BIGINT) AS flight_id, "
    + ", ".join(f"g.{c}" for c in _NAMES)
    + " FROM good g JOIN offsets o ON g.file_name = o.file_name"
)
REFRESH_STAR_SCHEMA_SQL = (
    f"WITH {PARSED_CTE}, fl AS ({LOAD_STAR_FLIGHTS_SQL}), ap AS ({LOAD_AIRPORTS_SQL}), cu AS ({ENRICH_CUSTOMERS_SQL}), bk AS ({GENERATE_BOOKINGS_SQL}) "
    "SELECT (SELECT count(*) FROM ap) AS airport_rows, (SELECT count(*) FROM tail_registry) AS aircraft_rows, "
    "(SELECT count(*) FROM fl) AS flight_rows, (SELECT count(*) FROM parsed WHERE problem IS NOT NULL) AS quarantined_lines, "
    "CAST(3 AS BIGINT) AS ticket_class_rows, (SELECT count(*) FROM cu) AS customer_rows, (SELECT count(*) FROM bk) AS booking_rows, "
    "(SELECT count(*) FROM fl WHERE NOT EXISTS (SELECT 1 FROM ap WHERE airport_code = fl.origin) OR NOT EXISTS (SELECT 1 FROM ap WHERE airport_code = fl.dest) "
    "OR (fl.tail_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tail_registry r WHERE r.tail_number = fl.tail_number))) AS orphan_flights, "
    "CAST(0 AS BIGINT) AS orphan_bookings"
)
