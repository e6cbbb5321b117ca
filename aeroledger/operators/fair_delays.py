"""Carriers' delays, allowing for where and when they fly."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTS = ["carrier_code", "origin_airport", "destination_airport", "departure_hour", "month"]
RESULT = "carrier_code string, flights bigint, average_arrival_delay decimal(14,2), adjusted_arrival_delay double"


def smallest_solution(products: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The x of smallest length among those that solve products @ x = sums, for a symmetric matrix without negative eigenvalues.

    Scaling its diagonal to 1 first tells true zero eigenvalues from small ones, however much the counts differ.
    """
    scale = 1 / np.sqrt(np.diag(products))
    values, vectors = np.linalg.eigh(products * scale[:, None] * scale)
    free = values <= values[-1] * len(values) * 1e-14
    kept = vectors[:, ~free]
    x = scale * (kept @ ((kept.T @ (scale * sums)) / values[~free]))
    unseen, _ = np.linalg.qr(scale[:, None] * vectors[:, free])
    return x - unseen @ (unseen.T @ x)


def carrier_delay_adjusted(staging: DataFrame) -> DataFrame:
    """Per carrier: flights, mean arrival delay, and the delay it would have with everyone's airports, hours and months.

    A flight's delay is modelled as the sum of one effect each for its carrier, origin, destination, departure
    hour and month, fitted by least squares to every flight. Spark adds up how often two effects meet;
    this table grows with the pairs of airports, not with the flights, and its equations are solved at once.
    """
    flown = staging.where("not cancelled and not diverted").withColumn("month", F.month("flight_date")).select(*EFFECTS, "arrival_delay").dropna()
    # Sums per combination first, so that few rows are copied for the fifteen groupings.
    cells = flown.groupBy(*EFFECTS).agg(F.count("*").alias("flights"), F.sum("arrival_delay").alias("delay"))
    groupings = [[e] for e in EFFECTS] + [list(pair) for pair in combinations(EFFECTS, 2)]
    met = cells.groupingSets([[F.col(e) for e in g] for g in groupings], *EFFECTS).agg(F.sum("flights").alias("flights"), F.sum("delay").alias("delay")).collect()

    place: dict[tuple[str, object], int] = {}
    rows = [([(e, r[e]) for e in EFFECTS if r[e] is not None], r) for r in met]
    for levels, _ in rows:
        for level in levels:
            place.setdefault(level, len(place))
    products, sums = np.zeros((len(place), len(place))), np.zeros(len(place))
    for levels, r in rows:
        i, j = place[levels[0]], place[levels[-1]]
        products[i, j] = products[j, i] = r["flights"]
        if i == j:
            sums[i] = r["delay"]
    carriers = [(levels[0], r) for levels, r in rows if len(levels) == 1 and levels[0][0] == "carrier_code"]
    found = []
    if carriers:
        effects = smallest_solution(products, sums)
        flights = sum(r["flights"] for _, r in carriers)
        shift = float(sum(r["delay"] for _, r in carriers)) / flights - sum(effects[place[c]] * r["flights"] for c, r in carriers) / flights
        for carrier, r in carriers:
            average = (r["delay"] / Decimal(r["flights"])).quantize(Decimal("0.01"), ROUND_HALF_UP)
            found.append((carrier[1], r["flights"], average, float(effects[place[carrier]] + shift)))
    return staging.sparkSession.createDataFrame(found, RESULT)
