"""Periodic runs against a plain search. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from aeroledger.llm.repetitions import periodic_runs


def runs_in(words: list[str]) -> list[tuple[int, int, int]]:
    """start, length and smallest period of every run, by trying all periods."""
    found: dict = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def texts() -> list[str | None]:
    random.seed(6)
    rows: list[str | None] = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "b a a a a a a a b", "a b " * 4 + "a", "x " + "a a a b " * 9 + "a a"]
    for _ in range(400):
        letters = "abcdefghij"[: random.randint(1, 10)]
        words = []
        for _ in range(random.randint(1, 4)):
            words += random.choices(letters, k=random.randint(0, 20))
            words += (random.choices(letters, k=random.randint(1, 30)) * random.randint(2, 9))[: random.randint(1, 200)]
        rows.append("".join(w + random.choice([" ", "\n", "  "]) for w in words))
    return rows


def test_runs(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id int, text string, runs string").repartition(4)
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    some = 0
    for i, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs, r = runs_in(words), found[i]
        assert [tuple(x) for x in r["runs"]] == runs and r["n_words"] == len(words), text
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        assert re.findall(r"[^\x20\x09-\x0D]+", r["text"]) == [w for k, w in enumerate(words) if k not in gone]
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert r["strongest"] == best
        assert runs or r["text"] == (text or "")
        some += len(runs) > 1
    assert some > 50


def test_a_long_text(spark):
    """More than a slice of text, with a run of long period next to one of period 1."""
    random.seed(7)
    base = [f"w{random.randint(0, 10**6)}" for _ in range(60_000)]
    words = ["start"] + base * 5 + base[:100] + ["end"] + ["x"] * 50_000
    (row,) = periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).collect()
    assert [tuple(x) for x in row["runs"]] == [(1, 300_100, 60_000), (300_102, 50_000, 1)]
    assert row["text"].split() == ["start", *base, "end", "x"]


@pytest.mark.parametrize("rows", [[], [(None, None), (None, "a " * 9), (3, "a " * 9), (3, "a " * 9)]])
def test_odd_tables(spark, rows):
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, found.select("doc_id", F.size("runs")).collect())) == sorted(f"Row(doc_id={i}, size(runs)={int(bool(t))})" for i, t in rows)
