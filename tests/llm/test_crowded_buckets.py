"""Near duplicates among many texts that are nearly, but not quite, similar enough."""

from __future__ import annotations

from itertools import combinations

from aeroledger.llm import near_dedup
from aeroledger.llm.near_dedup import NearDuplicates, near_duplicates


def smallest_reachable(texts: dict[int, str], words: int = 4) -> dict[int, int]:
    """Compare all pairs, and hang the larger root on the smaller one."""
    sets = {i: {tuple(t.split()[k : k + words]) for k in range(len(t.split()) - words + 1)} for i, t in texts.items()}
    root = {i: i for i in texts}

    def top(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: top(i) for i in texts}


def test_links_in_crowded_buckets_and_long_chains(spark, monkeypatch):
    """A template that 400 texts fill in differently, in pairs that belong together, and a chain of 700 texts."""
    monkeypatch.setattr(near_dedup, "BLOCK", 30)
    shared = [f"shared{i}" for i in range(85)]
    texts = {}
    for i in range(400):
        own = [f"own{i % 200}x{k}" for k in range(15)]
        texts[i * 7 % 400] = " ".join(shared + own[:12] + [f"last{i}x{k}" for k in range(3)])
    # Texts that follow each other share 57 of 67 shingles.
    for i in range(700):
        texts[1000 + i * 3 % 700] = " ".join(f"link{k}" for k in range(i * 5, i * 5 + 65))
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs, NearDuplicates(words=4)).collect()}
    expected = smallest_reachable(texts)
    assert found == expected
    assert len({expected[i] for i in range(400)}) == 200 and {expected[i] for i in range(1000, 1700)} == {1000}


def test_buckets_with_the_same_members_are_compared_once(spark):
    rows = [(1, 5, 5), (1, 6, 5), (1, 9, 9), (2, 5, 5), (2, 6, 5), (2, 9, 9), (3, 5, 5), (3, 6, 5), (4, 6, 5), (4, 9, 9)]
    placed = spark.createDataFrame(rows, "bucket long, id long, component long")
    assert sorted(map(tuple, near_dedup.open_buckets(placed).collect())) == [(1, 5), (4, 9)]
