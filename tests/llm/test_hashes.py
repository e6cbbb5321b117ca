"""Hashes of words and windows, on texts that break weak rolling hashes. All texts are made up for the tests."""

from __future__ import annotations

import numpy as np

from aeroledger.llm.arrays import BASE, PRIME, hash_bytes, mix, window_hashes
from aeroledger.llm.bpe import BytePairCodec
from aeroledger.llm.near_dedup import NearDuplicates, near_duplicates
from aeroledger.llm.repeats import without_repeats
from aeroledger.llm.token_store import library_tokens, read_tokens, write_tokens

# Thue-Morse words: any polynomial hash modulo a power of two takes the two for equal.
SIGNS = "".join("ab"[i.bit_count() % 2] for i in range(1024))
TWINS = (SIGNS, SIGNS.translate(str.maketrans("ab", "ba")))


def test_windows_hash_as_polynomials():
    values = np.random.default_rng(1).integers(0, 2**64 - 1, 400, dtype=np.uint64)
    for size in (1, 2, 5, 25, 50, 399, 400):
        expected = []
        for i in range(len(values) - size + 1):
            h = 0
            for v in values[i : i + size].tolist():
                h = (h * BASE + v) % int(PRIME)
            expected.append(h)
        assert (window_hashes(values, size, block=64) == mix(np.array(expected, np.uint64))).all()
    assert not len(window_hashes(values, 401))


def test_hashes_differ_by_content_and_length_only():
    data = np.frombuffer(b"ab\0abc" + b"x" * 200 + b"abc" + b"x" * 100, np.uint8)
    starts, lengths = np.array([0, 0, 3, 3, 206, 6, 7, 6, 209]), np.array([2, 3, 2, 3, 3, 100, 100, 101, 100])
    found = hash_bytes(data, starts, lengths).tolist()
    assert found[0] == found[2] != found[1] and found[3] == found[4] and found[5] == found[6] == found[8] != found[7]


def test_twins_are_told_apart(spark, vocabulary, scratch):
    fill = [" ".join(f"{name}{i}" for i in range(49)) for name in "xy"]
    texts = [*TWINS, *(f"{word} {fill[0]}" for word in TWINS), *(f"{fill[1]} {word}" for word in TWINS)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    codec = BytePairCodec(spark, vocabulary)
    assert {r["text"]: r["back"] for r in docs.withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).collect()} == {t: t for t in texts}
    write_tokens(docs, library_tokens(spark, vocabulary, end_id=0), f"{scratch}/tokens")
    assert [r["text"] for r in read_tokens(spark, f"{scratch}/tokens").withColumn("text", codec.decode("ids")).orderBy("doc_id").collect()] == [f"{t}!" for t in texts]
    assert all(r["doc_id"] == r["component_id"] for r in near_duplicates(docs.where("doc_id < 2"), NearDuplicates(words=4)).collect())
    assert all(r["n_removed"] == 0 for r in without_repeats(docs).collect())
