"""Near-duplicate groups by circulant MinHash and exact Jaccard similarity.

A document is the set of its word shingles. One permutation scatters the
shingles over a circle, a second one, shifted by one place for each coordinate,
ranks them there; the lowest ranks are the signature. Documents that agree in a
band of coordinates become candidates, and only full sets decide on a link.

Copies with equal sets are one class from the start, so they are never paired.
In a bucket each class is first compared with the bucket's smallest id, which
joins most of them. Members of a bucket that are still in different components
after that are compared in blocks, so no link that could join two components is missed.

Rows without an id are left out. Where an id repeats, each row has a result of
its own, and a link of one of them counts for the id. A null or empty text has no
shingles and no links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.arrays import list_array, mix, text_slices
from aeroledger.llm.components import components
from aeroledger.llm.storage import broadcast_if_small, kept, passing_tables, stored
from aeroledger.llm.words import hash_words, lower_ascii, shingle_hashes

CIRCLE = 1 << 17
BLOCK, BLOCK_SHINGLES = 1000, 4_000_000  # about how much of a bucket one task compares with as much of it

SAME = ["size", "digest_a", "digest_b"]  # equal for equal sets


@dataclass(frozen=True)
class NearDuplicates:
    """Two documents are linked if percent * union <= 100 * intersection of their shingle sets.

    40 bands of 6 coordinates miss a pair at a similarity of 0.8 about five times in a million.
    """

    words: int = 5
    percent: int = 80
    bands: int = 40
    rows: int = 6


@lru_cache(maxsize=1)
def circle_ranks() -> np.ndarray:
    """A permutation of the circle, twice in a row, so that a shift is a view."""
    ranks = np.argsort(mix(np.arange(CIRCLE, dtype=np.uint64), 7)).astype(np.int32)
    return np.concatenate([ranks, ranks])


def shingles(data: np.ndarray, places: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text in a row, and how many each has."""
    hashes, counts = hash_words(lower_ascii(data), places)
    found, text = shingle_hashes(hashes, counts, words)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], np.bincount(text[new], minlength=len(counts))


def sketch(hashes: np.ndarray, counts: np.ndarray, rule: NearDuplicates) -> tuple[np.ndarray, np.ndarray]:
    """Two digests of every set that has shingles, and its band keys."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    if not len(starts):
        return np.zeros((0, 2), np.uint64), np.zeros((0, rule.bands), np.uint64)
    digests = np.stack([np.add.reduceat(mix(hashes, salt), starts) for salt in (1, 2)], 1)
    places = (mix(hashes, 3) >> np.uint64(64 - CIRCLE.bit_length() + 1)).view(np.int64)
    ranks = circle_ranks()
    keys = np.zeros((len(starts), rule.bands), np.uint64)
    for band in range(rule.bands):
        key = np.full(len(starts), band, np.uint64)
        for shift in range(band * rule.rows, (band + 1) * rule.rows):
            lowest = np.minimum.reduceat(ranks[shift : shift + CIRCLE][places], starts)
            key = mix(key + lowest.astype(np.uint64), 4)
        keys[:, band] = key
    return digests, keys


def sketches(docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """doc_id, size, digest_a, digest_b and bands of each row's shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, places in text_slices(batch.column("text")):
                hashes, counts = shingles(data, places, rule.words)
                digests, keys = sketch(hashes, counts, rule)
                both = np.zeros((len(counts), 2), np.uint64)
                both[counts > 0] = digests
                columns = [batch.column("doc_id").slice(first, last - first), pa.array(counts), *(pa.array(both[:, i].view(np.int64)) for i in (0, 1))]
                columns.append(list_array(keys.reshape(-1), np.where(counts > 0, rule.bands, 0)))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "digest_a", "digest_b", "bands"])

    return docs.mapInArrow(run, "doc_id long, size long, digest_a long, digest_b long, bands array<long>")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """id and shingle hashes of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, places in text_slices(batch.column("text")):
                ids = batch.column("doc_id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, list_array(*shingles(data, places, words))], names=["id", "shingles"])

    return docs.mapInArrow(run, "id long, shingles array<long>")


def linked(pairs: DataFrame, docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Those pairs (a, b) whose full shingle sets are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = stored(shingle_sets(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi"), rule.words))
    left, right = (sets.select(F.col("id").alias(n), F.col("shingles").alias(f"set_{n}")) for n in ("a", "b"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * both >= rule.percent * (F.size("set_a") + F.size("set_b") - both)
    return pairs.join(left, "a").join(right, "b").where(similar).select("a", "b")


def open_buckets(placed: DataFrame) -> DataFrame:
    """bucket and main (its largest component) of buckets with members of several components.

    Of buckets with the same members, only the first is left.
    """
    salted = [F.xxhash64("id", F.lit(salt)) for salt in (1, 2)]
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), *[F.bit_xor(h).alias(f"digest_{i}") for i, h in enumerate(salted)])
    members = [F.sum("n").alias("n"), *[F.bit_xor(d).alias(d) for d in ("digest_0", "digest_1")]]
    buckets = parts.groupBy("bucket").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("parts"), *members)
    first = F.min(F.struct("bucket", "main")).alias("first")
    return buckets.where("parts > 1").groupBy("n", "digest_0", "digest_1").agg(first).select("first.*")


def links_across(placed: DataFrame, docs: DataFrame, rule: NearDuplicates) -> DataFrame:
    """Links (a, b) between different components in one bucket, from distinct rows (bucket, id, component).

    Documents outside a bucket's largest component seek links among all of its
    members. Both sides are dealt into blocks, and one task compares two blocks.
    """
    buckets = stored(open_buckets(placed))
    open_ones = stored(placed.join(broadcast_if_small(buckets), "bucket"))
    wanted = stored(open_ones.select(F.col("id").alias("doc_id")).distinct())
    sets = stored(shingle_sets(docs.join(broadcast_if_small(wanted), "doc_id", "left_semi"), rule.words))
    sizes = open_ones.join(sets.select("id", F.size("shingles").alias("size")), "id")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("size") / BLOCK_SHINGLES)).cast("int")
    blocks = stored(sizes.groupBy("bucket").agg(blocks.alias("blocks")))
    rows = open_ones.join(broadcast_if_small(blocks), "bucket").join(sets, "id").withColumn("own", F.pmod(F.hash("id"), "blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    kept = ["bucket", "id", "component", "shingles"]
    seekers = rows.where("component != main").select(*kept, F.lit(True).alias("seeks"), F.col("own").alias("row"), every.alias("column"))
    others = rows.select(*kept, F.lit(False).alias("seeks"), F.col("own").alias("column"), every.alias("row"))

    def compare(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        seeks = block.column("seeks").to_numpy()
        sought = block.filter(pa.array(~seeks))
        ids, component = sought.column("id").to_numpy(), sought.column("component").to_numpy()
        sizes = np.array([len(x) for x in sought.column("shingles")], np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if len(ids):
            known, which = np.unique(np.concatenate([x.values.to_numpy() for x in sought.column("shingles")]), return_inverse=True)
            starts = np.cumsum(sizes) - sizes
            for row in block.filter(pa.array(seeks)).select(["id", "component", "shingles"]).to_batches():
                for i, own, hashes in zip(row.column("id").to_pylist(), row.column("component").to_pylist(), row.column("shingles")):
                    held = np.isin(known, hashes.values.to_numpy())
                    both = np.add.reduceat(held[which].astype(np.int32), starts)
                    near = (100 * both >= rule.percent * (sizes + len(hashes) - both)) & (component != own)
                    found.append((np.full(near.sum(), i), ids[near]))
        return pa.table({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    return seekers.unionByName(others).groupBy("bucket", "row", "column").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, rule: NearDuplicates = NearDuplicates(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links lead to) of every document."""
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    with passing_tables(docs.sparkSession):
        found, classes = _grouped(docs, rule)
    result = found.join(classes, SAME, "left")
    return result.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def _grouped(docs: DataFrame, rule: NearDuplicates) -> tuple[DataFrame, DataFrame]:
    """Each row's id, set size and digests; and the component of every combination of these."""
    found = stored(sketches(docs, rule))
    classes = found.where("size > 0").groupBy(*SAME).agg(F.min("doc_id").alias("id"))
    classes = stored(classes)
    banded = found.join(broadcast_if_small(classes.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
    members = banded.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"), "size")
    buckets = members.groupBy("bucket").agg(F.min("id").alias("lead"), F.max("id").alias("last"), F.min_by("size", "id").alias("lead_size"))
    buckets = stored(buckets.where("lead < last").drop("last"))
    members = stored(members.join(buckets, "bucket"))

    def close(size: str, other: str) -> F.Column:
        return 100 * F.least(size, other) >= rule.percent * F.greatest(size, other)

    first = stored(members.where((F.col("id") != F.col("lead")) & close("size", "lead_size")).select(F.col("id").alias("a"), F.col("lead").alias("b")).distinct())
    links = stored(linked(first, docs, rule))
    joined = components(links)

    # Every member has been compared with its bucket's smallest id, so only the others can have more links.
    others = members.where("id != lead").select("bucket", "id").distinct()
    placed = stored(others.join(joined, "id", "left").withColumn("component", F.coalesce("component", "id")))
    more = links_across(placed, docs, rule)
    joined = components(stored(links.unionByName(more)))

    group = F.coalesce("component", "id")
    classes = classes.join(joined, "id", "left").withColumn("component_id", group)
    return kept(found.drop("bands")), kept(classes.select(*SAME, "component_id"))
