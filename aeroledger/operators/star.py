"""Star-schema tables around the reporting flights: airports, aircraft,
ticket classes, customers and bookings.

The booking model (occupancy per flight, customers picked with replacement
by loyalty tier, class odds by tier, distance pricing and booking lead time)
runs on seeded draws. Flights are dealt out to the tasks before their bookings
are made, and customers are looked up by their place in the order of tiers, so
the work per booking is constant and bookings are never shuffled while the
customers' ids fit into a broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroledger.functions import draws
from aeroledger.functions.text import strip_text
from aeroledger.operators.keys import assign_dense_ids
from aeroledger.sources.stored import broadcast_if_small

SEED = 42

# Ticket classes: (class_id, class_name, price multiplier).
TICKET_CLASSES = [(1, "Economy", "1.00"), (2, "Premium Economy", "1.45"), (3, "Business", "2.60")]

# Loyalty tiers in order with their share of customers.
LOYALTY_TIERS = [("Basic", 0.65), ("Silver", 0.22), ("Gold", 0.09), ("Platinum", 0.04)]

# How much more likely a customer of each tier is to book a given seat, in
# tenths (Basic 1.0, Silver 1.8, Gold 3.0, Platinum 5.0), kept whole so the
# weighted pick compares integers.
TIER_BOOKING_WEIGHT_TENTHS = {"Basic": 10, "Silver": 18, "Gold": 30, "Platinum": 50}

# Ticket class odds (class 1, 2, 3) by loyalty tier.
CLASS_ODDS_BY_TIER = {
    "Basic": (0.88, 0.10, 0.02),
    "Silver": (0.75, 0.20, 0.05),
    "Gold": (0.55, 0.30, 0.15),
    "Platinum": (0.30, 0.35, 0.35),
}

# Seat counts an aircraft may get, by the mean distance of its flights:
# (mean distance below, choices); the last band takes everything else.
AIRCRAFT_SEAT_BANDS = [(500.0, (50, 70, 76)), (1500.0, (140, 150, 160, 176)), (None, (180, 220, 250))]

DEFAULT_SEATS = 150

BOOKINGS_PER_TASK = 1_000_000
BOOKINGS_AT_ONCE = 50_000  # drawn together
ID_BLOCK = 1024  # customer ids looked up together
SENT_KEYS = 6_000_000  # of a parent table, sent to all tasks
EMAIL_DOMAIN = "example.com"
SIGNUP_START = dt.date(2015, 1, 1)
SIGNUP_END = dt.date(2024, 12, 31)


@dataclass(frozen=True)
class BookingModel:
    seed: int = SEED
    occupancy_beta: tuple[int, int] = (8, 2)
    lead_beta: tuple[int, int] = (2, 5)
    lead_days: int = 330
    price_per_mile: float = 0.13
    noise_low: float = 0.85
    noise_high: float = 1.15
    minimum_price: float = 35.0


DEFAULT_BOOKING_MODEL = BookingModel()


def ticket_classes(spark: SparkSession) -> DataFrame:
    """The three fixed ticket classes."""
    return spark.createDataFrame(
        [(i, n, m) for i, n, m in TICKET_CLASSES], "class_id short, class_name string, price_multiplier string"
    ).select("class_id", "class_name", F.col("price_multiplier").cast("decimal(4,2)"))


def insert_if_absent(target: DataFrame | None, rows: DataFrame, keys: list[str], order: str | None = None) -> DataFrame:
    """Rows of ``target``, plus each new key of ``rows`` once (existing rows win).

    Repeated keys in ``rows`` keep the row that comes first by ``order``.
    """
    if order is not None:
        first = F.min_by(F.struct(*[c for c in rows.columns if c not in keys]), F.col(order))
        rows = rows.groupBy(*keys).agg(first.alias("__r")).select(*keys, "__r.*").drop(order)
    else:
        rows = rows.dropDuplicates(keys)
    if target is None:
        return rows
    new = rows.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(new.select(*target.columns))


def left_join_nonnull_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` where rows with a NULL key skip the join.

    A NULL key never matches, but in a shuffled join all NULL-key rows would
    hash to one partition; a feed where a third of the rows lack the key
    would then put that third on a single task. Those rows are passed
    around the join instead, with the right side's columns NULL.
    """
    matched = left.filter(F.col(key).isNotNull()).join(right, key, "left")
    missing = left.filter(F.col(key).isNull())
    return matched.unionByName(missing, allowMissingColumns=True)


def airports_from_codes(codes: DataFrame, country: str = "US") -> DataFrame:
    """Airports of one country (exact match) in the airports table layout."""
    return (
        codes.filter(F.col("country") == F.lit(country))
        .withColumn("__order", F.monotonically_increasing_id())
        .select(
            F.col("code").alias("airport_code"),
            F.col("name").alias("airport_name"),
            "city",
            F.col("subd").alias("state"),
            F.round(F.col("lat").cast("decimal(20,10)"), 6).cast("decimal(9,6)").alias("latitude"),
            F.round(F.col("lon").cast("decimal(20,10)"), 6).cast("decimal(9,6)").alias("longitude"),
            "__order",
        )
    )


def load_airports(codes: DataFrame, existing: DataFrame | None = None, country: str = "US") -> DataFrame:
    return insert_if_absent(existing, airports_from_codes(codes, country), ["airport_code"], order="__order")


def tail_distance(flights: DataFrame) -> DataFrame:
    """Flights and mean distance (NULLs skipped) per non-NULL tail number."""
    return (
        flights.filter(F.col("tail_number").isNotNull())
        .groupBy("tail_number")
        .agg(F.count(F.lit(1)).alias("flights"), F.avg(F.col("distance").cast("double")).alias("average_distance"))
    )


def derive_aircraft(flights: DataFrame, existing: DataFrame | None = None, seed: int = SEED) -> DataFrame:
    """One aircraft per flown tail, seats drawn from the band of its mean distance."""
    per_tail = tail_distance(flights).withColumn("__mean", F.coalesce(F.col("average_distance"), F.lit(0.0)))
    u = draws.uniform(seed, "aircraft_seats", [F.col("tail_number")])
    seats = None
    for upper, choices in AIRCRAFT_SEAT_BANDS:
        pick = F.element_at(F.array(*[F.lit(c) for c in choices]), (F.floor(u * F.lit(len(choices))) + 1).cast("int"))
        if upper is None:
            seats = seats.otherwise(pick)
        else:
            cond = F.col("__mean") < F.lit(upper)
            seats = F.when(cond, pick) if seats is None else seats.when(cond, pick)
    derived = per_tail.select(
        "tail_number",
        F.lit(None).cast("string").alias("manufacturer"),
        F.lit(None).cast("string").alias("model"),
        seats.cast("int").alias("seat_capacity"),
        F.lit(None).cast("int").alias("year_manufactured"),
    )
    return insert_if_absent(existing, derived, ["tail_number"])


def fleet_seat_capacity(flights: DataFrame, registry: DataFrame, default: int = DEFAULT_SEATS) -> DataFrame:
    """Each flight's seats from the registry (exact tail match), else ``default``.

    The registry is dimension-sized; adaptive execution broadcasts it when
    it is small and keeps a shuffled join when it is not.
    """
    reg = registry.select(F.col("tail_number").alias("tail_number"), F.col("seat_capacity").alias("__seats"), F.lit(True).alias("__hit"))
    joined = left_join_nonnull_key(flights.select("flight_id", "tail_number"), reg, "tail_number")
    return joined.select(
        "flight_id",
        "tail_number",
        F.coalesce(F.col("__hit"), F.lit(False)).alias("registered"),
        F.coalesce(F.col("__seats"), F.lit(default)).cast("int").alias("seat_capacity"),
    )


def enrich_customers(travelers: DataFrame, seed: int = SEED, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Customers with a loyalty tier, a signup date and an email from their names."""
    people = travelers.dropDuplicates(["customer_id"]).select(
        "customer_id",
        F.nullif(strip_text(F.col("first_name")), F.lit("")).alias("first_name"),
        F.nullif(strip_text(F.col("last_name")), F.lit("")).alias("last_name"),
    )
    key = [F.col("customer_id")]
    u_tier, u_day = draws.uniforms(seed, "customer", key, 2)
    span = (SIGNUP_END - SIGNUP_START).days + 1
    email = F.concat(
        F.lower("first_name"), F.lit("."), F.lower("last_name"), F.col("customer_id").cast("string"), F.lit("@" + domain)
    )
    return people.select(
        "customer_id",
        "first_name",
        "last_name",
        email.alias("email"),
        F.date_add(F.lit(SIGNUP_START), F.floor(u_day * F.lit(span)).cast("int")).alias("signup_date"),
        draws.pick_weighted(u_tier, LOYALTY_TIERS).alias("loyalty_tier"),
    )


def tier_distribution(customers: DataFrame) -> DataFrame:
    """Customers per tier, all four tiers listed in order even when empty."""
    spark = customers.sparkSession
    tiers = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(LOYALTY_TIERS)], "__o int, loyalty_tier string")
    counts = customers.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("customers"))
    return (
        tiers.join(counts, "loyalty_tier", "left")
        .select("loyalty_tier", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "__o")
        .orderBy("__o")
        .drop("__o")
    )


def _tier_order() -> Column:
    expr = None
    for i, (t, _) in enumerate(LOYALTY_TIERS):
        expr = F.when(F.col("loyalty_tier") == t, F.lit(i)) if expr is None else expr.when(F.col("loyalty_tier") == t, F.lit(i))
    return expr


def _cumulative(values: list[float]) -> list[float]:
    out, total = [], 0.0
    for v in values:
        total += v
        out.append(total)
    return out


def booking_id_stride(max_seats: int) -> int:
    """Smallest power of ten above every possible booking count of one flight."""
    stride = 10
    while stride <= max_seats:
        stride *= 10
    return stride


def _id_blocks(numbered: DataFrame) -> DataFrame:
    """Customer ids in the order of ``__g``, ``ID_BLOCK`` to a row.

    That takes little more than eight bytes per customer, so millions of them can be
    broadcast; beyond that the join shuffles.
    """
    place = F.col("__g") - 1
    blocks = numbered.groupBy(F.floor(place / ID_BLOCK).alias("__block")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("__g", "customer_id"))), lambda c: c["customer_id"]).alias("__ids")
    )
    return broadcast_if_small(blocks)


def booking_draws(model: BookingModel, tier_counts: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that makes ``__n`` bookings of each flight, with their random values.

    Those come from two digests per booking, the same as ``draws`` would take. Digest 0:
    52 bits for the tier pick, 52 for the place in the tier, the last 24 for the price
    noise. Digest 1: two chunks of 52 bits in fields of 13, the class pick and the
    uniforms whose second smallest is the Beta(2, 5) lead time.
    """
    weights = [n * TIER_BOOKING_WEIGHT_TENTHS[t] for n, (t, _) in zip(tier_counts, LOYALTY_TIERS)]
    bounds, counts = np.cumsum(weights), np.array(tier_counts)
    starts = np.cumsum(counts) - counts
    fields = model.lead_beta[0] + model.lead_beta[1] - 1

    def digests(purpose: str, flights: list[int], seats: list[int]) -> np.ndarray:
        """Two unsigned 64-bit numbers for every booking."""
        found = []
        for flight, n in zip(flights, seats):
            start = md5(f"{model.seed}|{purpose}|{flight}|".encode(), usedforsecurity=False)
            for seat in seat_names[:n]:
                digest = start.copy()
                digest.update(seat)
                found.append(digest.digest())
        return np.frombuffer(b"".join(found), ">u8").astype(np.uint64).reshape(-1, 2)

    def unit(bits: np.ndarray, size: int) -> np.ndarray:
        return (bits.astype(np.float64) + 0.5) / float(1 << size)

    seat_names: list[bytes] = []

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["__n"].to_numpy()
            ends = np.cumsum(n, dtype=np.int64)
            first = 0
            while first < len(n):
                last = max(first + 1, int(np.searchsorted(ends, ends[first] - n[first] + BOOKINGS_AT_ONCE, side="right")))
                some, rows = n[first:last], batch.slice(first, last - first)
                seat_names.extend(str(i + 1).encode() for i in range(len(seat_names), int(some.max())))
                flights, seats = rows["flight_id"].to_pylist(), some.tolist()
                (a, b), (c, d) = digests("booking#0", flights, seats).T, digests("booking#1", flights, seats).T
                tier_pick, place_pick = a >> 12, (a & 0xFFF) << 40 | b >> 24
                chunks = c >> 12, (c & 0xFFF) << 40 | d >> 24
                parts = [unit(chunks[i // 4] >> (39 - 13 * (i % 4)) & 0x1FFF, 13) for i in range(1 + fields)]
                tier = np.searchsorted(bounds, np.floor(unit(tier_pick, 52) * float(bounds[-1])), side="right").clip(max=len(bounds) - 1)
                place = starts[tier] + np.floor(unit(place_pick, 52) * counts[tier]).astype(np.int64)
                which = np.repeat(np.arange(len(some)), some)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(rows[c].take(pa.array(which)) for c in ("flight_id", "flight_date", "distance")),
                        pa.array((np.arange(len(which)) - np.repeat(np.cumsum(some) - some, some) + 1).astype(np.int32)),
                        pa.array(tier.astype(np.int32)),
                        pa.array(place),
                        pa.array(parts[0]),
                        pa.array(unit(b & 0xFFFFFF, 24)),
                        pa.array(np.sort(parts[1:], axis=0)[model.lead_beta[0] - 1]),
                    ],
                    ["flight_id", "flight_date", "distance", "__seat", "__tier", "__place", "__u_class", "__u_price", "__lead"],
                )
                first = last

    return draw


def generate_bookings(
    flights: DataFrame,
    fleet: DataFrame,
    customers: DataFrame,
    model: BookingModel = DEFAULT_BOOKING_MODEL,
) -> DataFrame:
    """Individual bookings for every non-cancelled flight.

    ``booking_id`` = flight_id x stride + seat number, with the stride a power
    of ten above the largest seat count, so ids are unique without any global
    numbering step.
    """
    spark = flights.sparkSession
    # Four rows: customers per tier. Their counts set the weighted pick.
    tier_counts = {r["loyalty_tier"]: r["n"] for r in customers.groupBy("loyalty_tier").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not tier_counts:
        raise ValueError("no customers to assign bookings to")
    max_seats, all_seats = (n or 0 for n in fleet.agg(F.max("seat_capacity"), F.sum("seat_capacity")).first())
    stride = booking_id_stride(int(max_seats))

    a, b = model.occupancy_beta
    occ = draws.beta_integer(draws.uniforms(model.seed, "occupancy", [F.col("flight_id")], a + b - 1), a)
    per_flight = (
        flights.filter(~F.col("cancelled"))
        .select("flight_id", "flight_date", "distance")
        .join(fleet.select("flight_id", "seat_capacity"), "flight_id")
        .withColumn("__n", F.floor(F.col("seat_capacity") * occ).cast("int"))
        .filter(F.col("__n") > 0)
    )
    # Flights are few and small beside their bookings: dealt out first, all tasks make about equally many.
    tasks = max(spark.sparkContext.defaultParallelism, int(all_seats // BOOKINGS_PER_TASK) + 1)
    drawn = per_flight.repartition(tasks, "flight_id").mapInArrow(
        booking_draws(model, [tier_counts.get(t, 0) for t, _ in LOYALTY_TIERS]),
        f"flight_id long, flight_date date, distance {per_flight.schema['distance'].dataType.simpleString()}, __seat int, __tier int, "
        "__place long, __u_class double, __u_price double, __lead double",
    )
    numbered = assign_dense_ids(
        customers.select("customer_id", "loyalty_tier").withColumn("__tier", _tier_order()),
        [F.col("__tier").asc(), F.col("customer_id").asc()],
        "__g",
    )
    with_customer = drawn.join(_id_blocks(numbered), F.floor(F.col("__place") / ID_BLOCK) == F.col("__block")).select(
        "*",
        F.element_at("__ids", (F.col("__place") % ID_BLOCK + 1).cast("int")).alias("customer_id"),
        F.element_at(F.lit([t for t, _ in LOYALTY_TIERS]), F.col("__tier") + 1).alias("loyalty_tier"),
    )

    cls = None
    for t, odds in CLASS_ODDS_BY_TIER.items():
        c1, c2, _ = _cumulative(list(odds))
        pick = F.when(F.col("__u_class") < F.lit(c1), F.lit(1)).when(F.col("__u_class") < F.lit(c2), F.lit(2)).otherwise(F.lit(3))
        cls = F.when(F.col("loyalty_tier") == t, pick) if cls is None else cls.when(F.col("loyalty_tier") == t, pick)
    mult = F.when(F.col("class_id") == 1, F.lit(1.00)).when(F.col("class_id") == 2, F.lit(1.45)).otherwise(F.lit(2.60))
    noise = draws.uniform_between(F.col("__u_price"), model.noise_low, model.noise_high)
    raw_price = F.lit(model.price_per_mile) * F.coalesce(F.col("distance").cast("double"), F.lit(0.0)) * mult * noise
    cents = F.floor(F.greatest(raw_price, F.lit(model.minimum_price)) * F.lit(100.0) + F.lit(0.5))
    lead_days = (F.floor(F.col("__lead") * F.lit(model.lead_days)) + 1).cast("int")
    return with_customer.withColumn("class_id", cls.cast("short")).select(
        (F.col("flight_id") * F.lit(stride) + F.col("__seat")).cast("bigint").alias("booking_id"),
        "flight_id",
        "customer_id",
        "class_id",
        (cents.cast("decimal(12,0)") / F.lit(100)).cast("decimal(8,2)").alias("ticket_price"),
        F.date_sub(F.col("flight_date"), lead_days).alias("booking_date"),
    )


def orphan_flights(flights: DataFrame, airports: DataFrame, registry: DataFrame) -> DataFrame:
    """Flights with an airport that is not in ``airports``, or a tail number that is not in ``registry``."""

    def known(parent: DataFrame, key: str, name: str) -> DataFrame:
        return parent.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct().withColumn(f"{name}_known", F.lit(True))

    out = left_join_nonnull_key(flights, known(registry, "tail_number", "tail_number"), "tail_number")
    for airport in ("origin", "dest"):
        out = out.join(known(airports, "airport_code", airport), airport, "left")
    lost = F.col("origin_known").isNull() | F.col("dest_known").isNull() | (F.col("tail_number").isNotNull() & F.col("tail_number_known").isNull())
    return out.where(lost).select(flights.columns)


def lost_keys(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` in ``rows``, each once, that ``parent`` doesn't have; NULL is one of them.

    Up to ``SENT_KEYS`` keys of the parent are sent to the rows, which then stay where they
    are. Beyond that only the distinct values travel. Those of customers save little: in
    each task, most customers have a booking.
    """
    known = parent.select(key)
    if known.count() <= SENT_KEYS:
        return rows.select(key).join(F.broadcast(known), key, "left_anti").distinct()
    return rows.select(key).distinct().join(known, key, "left_anti")


def orphan_booking_count(bookings: DataFrame, flights: DataFrame, customers: DataFrame, classes: DataFrame) -> int:
    """Bookings without their flight, customer or ticket class, each counted once.

    Keys are compared with the parents first; bookings are joined with the lost ones, if there are any.
    """
    held = bookings.select("flight_id", "customer_id", "class_id")
    some_lost = False
    for parent, key in ((classes, "class_id"), (flights, "flight_id"), (customers, "customer_id")):
        lost = lost_keys(bookings, parent, key).select(F.col(key).alias("__lost"))
        if not lost.isEmpty():
            some_lost = True
            held = held.join(broadcast_if_small(lost), F.col(key).eqNullSafe(F.col("__lost")), "left_anti")
    return bookings.count() - held.count() if some_lost else 0
