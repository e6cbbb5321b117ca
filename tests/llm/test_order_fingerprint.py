"""Fingerprints against a plain version, and how they react to edits. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import xxhash
from pyspark.sql import functions as F

from aeroledger.llm.order_fingerprint import fingerprint, likeness


def chained(*values) -> int:
    """Spark's xxhash64 over several values, as a signed number."""
    seed = 42
    for v, size in values:
        seed = xxhash.xxh64(v if size is None else v.to_bytes(size, "little", signed=True), seed=seed).intdigest()
    return seed - (1 << 64) if seed >> 63 else seed


def expected(text: str | None) -> list[int]:
    words, seen, bins = re.findall(r"[^\x20\x09-\x0D]+", text or ""), Counter(), defaultdict(list)
    for i in range(max(1, len(words) - 4) if words else 0):
        run = chained(*((w.encode(), None) for w in words[i : i + 5])) >> 28
        numbered = chained((run, 8), (seen[run], 4)) >> 28
        seen[run] += 1
        bins[(numbered >> 30) % 64].append((numbered, i))
    found = []
    for b in sorted(bins):
        lowest = sorted(sorted(bins[b])[:2], key=lambda x: x[1])
        found.append(b << 16 | chained(*((h, 8) for h, _ in lowest)) & 0xFFFF)
    return found


def test_fingerprints(spark):
    random.seed(4)
    words = [a + b for a in "tokalisurémo" for b in "nabedifo"]
    texts = [None, "", " \n", "one", "a b c d e", "a b c d e f", "a b " * 300, "x\ty\nz " * 4]
    texts += [" ".join(random.choices(words[: random.randint(1, 96)], k=random.randint(1, 900))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", fingerprint("text").alias("found")).collect()}
    assert found == {i: expected(t) for i, t in enumerate(texts)}


def test_likeness_follows_the_edits(spark):
    w = [f"word{i}" for i in range(1000)]
    pairs = {
        "same": (w, w),
        "one word": (w, w[:500] + ["new"] + w[501:]),
        "a tenth": (w, w[:900] + [f"new{i}" for i in range(100)]),
        "halves swapped": (w, w[500:] + w[:500]),
        "other": (w, [f"new{i}" for i in range(1000)]),
        "repeated": (w[:100], w[:100] * 2),
        "one empty": (w, []),
        "both empty": ([], []),
    }
    docs = spark.createDataFrame([(k, " ".join(a), " ".join(b)) for k, (a, b) in pairs.items()], "name string, one string, other string")
    found = {r["name"]: r["near"] for r in docs.select("name", likeness(fingerprint("one"), fingerprint("other")).alias("near")).collect()}
    assert found["same"] == found["both empty"] == 1 and found["other"] == found["one empty"] == 0
    assert found["same"] >= found["one word"] > 0.9 > found["a tenth"] > 0.6
    assert 0.3 < found["halves swapped"] < 0.7  # the same runs, but half of all pairs change their order
    assert found["repeated"] < 0.5


def test_empty_table(spark):
    assert spark.createDataFrame([], "text string").select(fingerprint("text")).where(F.lit(True)).count() == 0
