"""Schedules and fair delays against searches and fits written for the tests, on made-up flights."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from aeroledger.operators.fair_delays import EFFECTS, carrier_delay_adjusted
from aeroledger.operators.fleet_size import minimum_fleet_size

FLIGHT = (
    "carrier_code string, flight_date date, origin_airport string, destination_airport string, scheduled_departure_time int, scheduled_arrival_time int, "
    "tail_number string, scheduled_elapsed_time decimal(10,2), cancelled boolean, diverted boolean"
)
DAY = dt.date(2024, 5, 1)


def flight(origin, destination, leaves, lands, carrier="AA", day=DAY, tail=None, minutes=60, cancelled=False):
    return carrier, day, origin, destination, leaves, lands, tail, Decimal(minutes), cancelled, False


def clock(hhmm: int) -> int:
    return hhmm // 100 * 60 + hhmm % 100


def fewest_aircraft(flights: list[tuple]) -> int:
    """Flights less the most that can follow another one, by augmenting paths."""
    lands = [clock(f[5]) + (1440 if f[5] < f[4] else 0) for f in flights]
    after = [[j for j, g in enumerate(flights) if g[2] == f[3] and clock(g[4]) >= lands[i] + 30] for i, f in enumerate(flights)]
    before: dict[int, int] = {}

    def extend(i: int, seen: set[int]) -> bool:
        for j in after[i]:
            if j not in seen:
                seen.add(j)
                if j not in before or extend(before[j], seen):
                    before[j] = i
                    return True
        return False

    return len(flights) - sum(extend(i, set()) for i in range(len(flights)))


def test_fleet_size_matches_a_search(spark):
    draw = random.Random(5)
    days = {DAY + dt.timedelta(days=n): set() for n in range(40)}
    for day, flights in days.items():
        for _ in range(draw.randint(1, 25)):
            times = [draw.randrange(24) * 100 + draw.choice([0, 15, 30, 45]) for _ in range(2)]
            flights.add(flight(draw.choice("ABC"), draw.choice("ABC"), *times, day=day, tail=draw.choice(["N1", "N2", None])))
    rows = [f for flights in days.values() for f in flights]
    found = {r["flight_date"]: r for r in minimum_fleet_size(spark.createDataFrame(rows + rows[:9], FLIGHT)).collect()}
    assert {d: (r["flights"], r["aircraft_needed"], r["aircraft_assigned"]) for d, r in found.items()} == {
        d: (len(f), fewest_aircraft(list(f)), len({x[6] for x in f} - {None})) for d, f in days.items()
    }


def test_turnaround_takes_half_an_hour(spark):
    for leaves, needed in ((930, 1), (929, 2)):
        rows = spark.createDataFrame([flight("A", "B", 800, 900), flight("B", "C", leaves, 1100)], FLIGHT)
        assert minimum_fleet_size(rows).first()["aircraft_needed"] == needed


DELAY = "carrier_code string, origin_airport string, destination_airport string, departure_hour int, flight_date date, arrival_delay decimal(10,2), cancelled boolean, diverted boolean"


@pytest.mark.parametrize("apart", [False, True])
def test_adjusted_delays_match_a_direct_fit(spark, apart):
    """With ``apart``, two carriers share no airport, hour or month with the others, so many sets of effects fit equally well."""
    draw = random.Random(8)
    rows = []
    for _ in range(400):
        c = draw.randrange(5)
        island = apart and c > 2
        airports = "XYZ" if island else "ABCD"
        month = draw.randint(7, 9) if island else draw.randint(1, 4)
        hour = draw.randint(12, 15) if island else draw.randint(5, 9)
        rows.append((f"C{c}", draw.choice(airports), draw.choice(airports), hour, dt.date(2024, month, 3), Decimal(draw.randint(-3000, 9000) + 700 * c) / 100, False, False))
    rows.append(rows[0])
    levels = {}
    keys = [[(e, v) for e, v in zip(EFFECTS, [*r[:4], r[4].month])] for r in rows]
    for k in (k for ks in keys for k in ks):
        levels.setdefault(k, len(levels))
    design = np.zeros((len(rows), len(levels)))
    for i, ks in enumerate(keys):
        design[i, [levels[k] for k in ks]] = 1
    delays = np.array([float(r[5]) for r in rows])
    effects = np.linalg.lstsq(design, delays, rcond=1e-10)[0]
    own = np.array([effects[levels["carrier_code", r[0]]] for r in rows])
    expected = {r[0]: e - own.mean() + delays.mean() for r, e in zip(rows, own)}
    found = carrier_delay_adjusted(spark.createDataFrame(rows, DELAY)).collect()
    assert {r["carrier_code"]: r["adjusted_arrival_delay"] for r in found} == pytest.approx(expected, abs=1e-6)
    assert sum(r["flights"] for r in found) == len(rows)
    assert sum(r["flights"] * r["adjusted_arrival_delay"] for r in found) == pytest.approx(delays.sum())


def test_adjusted_delays_without_flights(spark):
    assert carrier_delay_adjusted(spark.createDataFrame([], DELAY)).collect() == []
