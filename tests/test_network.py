"""Sketch accuracy, reachability against a brute-force search, and model quality."""

from __future__ import annotations

import math
import os
from collections import deque

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from aeroledger.operators import network as N
from aeroledger.plans import ontime_jobs as J


def test_percentiles_lie_within_rank_tolerance(spark, data_dir):
    staging = J.staging(spark, os.path.join(data_dir, "sf0.01"))
    got = {r.carrier_code: r for r in N.approx_delay_percentiles(staging).collect()}
    values = {}
    for r in staging.filter("arrival_delay IS NOT NULL AND carrier_code IS NOT NULL").select("carrier_code", "arrival_delay").collect():
        values.setdefault(r.carrier_code, []).append(r.arrival_delay)
    for carrier, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[carrier]
        assert row.flights == n
        for q, v in [(0.5, row.p50_arrival_delay), (0.9, row.p90_arrival_delay), (0.99, row.p99_arrival_delay)]:
            # Delays repeat, so a value covers a range of ranks; that range
            # must reach the target rank within the tolerance.
            below = sum(1 for x in vs if x < v)
            at_most = sum(1 for x in vs if x <= v)
            target, tol = math.ceil(q * n), 0.01 * n
            assert v in vs
            assert below + 1 - tol <= target <= at_most + tol


def test_distinct_tail_estimates(spark, data_dir):
    staging = J.staging(spark, os.path.join(data_dir, "sf0.01"))
    est = {r.origin_airport: (r.departures, r.approx_tails) for r in N.approx_distinct_tails_by_airport(staging).collect()}
    exact = {
        r.origin_airport: (r.d, r.t)
        for r in staging.filter("origin_airport IS NOT NULL")
        .groupBy("origin_airport")
        .agg(F.count("*").alias("d"), F.count_distinct("tail_number").alias("t"))
        .collect()
    }
    assert est.keys() == exact.keys()
    within5 = 0
    for k, (d, t) in exact.items():
        assert est[k][0] == d
        err = abs(est[k][1] - t) / max(t, 1)
        assert err <= 0.10
        within5 += err <= 0.05
    assert within5 >= 0.95 * len(exact)


def test_reachability_matches_breadth_first_search(spark):
    # A small made-up network with a cycle, a dead end, a self-loop and a cancelled-only route.
    rows = [("A", "B", False), ("B", "C", False), ("C", "A", False), ("C", "D", False), ("D", "D", False), ("E", "A", True), (None, "A", False)]
    staging = spark.createDataFrame(rows, "origin_airport string, destination_airport string, cancelled boolean")
    got = {(r.from_airport, r.to_airport): r.min_legs for r in N.airport_reachability(staging).collect()}
    adj = {}
    for o, d, c in rows:
        if o and d and not c and o != d:
            adj.setdefault(o, set()).add(d)
    expected = {}
    for start in adj:
        seen, todo = {start: 0}, deque([start])
        while todo:
            x = todo.popleft()
            for y in adj.get(x, ()):
                if y not in seen:
                    seen[y] = seen[x] + 1
                    todo.append(y)
        expected.update({(start, t): n for t, n in seen.items() if t != start})
    assert got == expected


def test_delay_risk_model_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    scored = J.delay_risk_model(spark, folder)
    labels = J.flights(spark, folder).select("flight_id", F.col("is_arrival_delayed_15").cast("double").alias("label"))
    joined = scored.join(labels, "flight_id").cache()
    assert joined.count() == scored.count() >= 10000
    auc = BinaryClassificationEvaluator(rawPredictionCol="delay_probability", labelCol="label").evaluate(joined)
    mean_p, share = joined.agg(F.avg("delay_probability"), F.avg("label")).first()
    assert auc >= 0.60
    assert abs(mean_p - share) <= 0.03
    assert joined.filter((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0
