"""Which documents contain passages of a benchmark, found by winnowing.

A passage is ``WINDOW`` consecutive words of an item. Both sides keep, of every
passage, the lowest hash among its runs of ``GRAM`` words; equal passages keep
equal hashes, so no shared passage is missed. Documents that share such a
fingerprint with the benchmark are then compared passage by passage, which
extends each hit to all the words it covers.

An item with fewer words is one passage of its own; it is found through its
longest word. Null texts have no words. Rows without an id are left out, and
rows of equal id count as one document. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.storage import broadcast_if_small, stored
from aeroledger.llm.text_columns import count_terms, let, terms

WINDOW, GRAM = 13, 8


def beside(values: Column, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """join(value, the value step places on) for every value that has one."""

    def joined(v: Column) -> Column:
        count = F.greatest(F.size(v) - step, F.lit(0))
        return F.zip_with(F.slice(v, F.lit(1), count), F.slice(v, F.lit(step + 1), count), join)

    return let(values, joined)


def grams(hashes: Column, size: int) -> Column:
    """Hash of every run of size words, built from runs of twice the length each time."""
    done = 1
    while done < size:
        step = min(done, size - done)
        hashes = beside(hashes, step, lambda a, b: F.xxhash64(a, b))
        done += step
    return hashes


def lowest(values: Column, size: int) -> Column:
    done = 1
    while done < size:
        step = min(done, size - done)
        values = beside(values, step, lambda a, b: F.least(a, b))
        done += step
    return values


def word_hashes(text: Column) -> Column:
    return F.transform(terms(text), lambda w: F.xxhash64(w))


def fingerprints(hashes: Column) -> Column:
    return F.array_distinct(lowest(grams(hashes, GRAM), WINDOW - GRAM + 1))


def runs_of(size: int) -> Column:
    """first word, length and passage (hash) of every run of size words."""
    return F.transform(grams(F.col("hashes"), size), lambda h, i: F.struct(i.alias("first"), F.lit(size).alias("length"), h.alias("passage")))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, n_words, n_hit (words inside passages of the benchmark) and items (their ids) of documents (doc_id, text)."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    items = benchmark.select("item_id", terms(F.col("text")).alias("words")).where("item_id is not null and size(words) > 0")
    items = stored(items.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))))
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(WINDOW))).distinct().collect()]  # at most WINDOW values
    short = any(n < WINDOW for n in sizes)

    longest = F.element_at(F.sort_array(F.transform("words", lambda w: F.struct(F.length(w), F.xxhash64(w).alias("hash")))), -1)["hash"]
    keys = F.when(F.size("words") < WINDOW, F.array(longest)).otherwise(fingerprints(F.col("hashes")))
    known = stored(items.select(F.explode(keys).alias("fingerprint")).distinct())
    passages = reduce(
        DataFrame.unionByName,
        [
            items.where(F.least(F.size("words"), F.lit(WINDOW)) == n).select("item_id", F.lit(n).alias("length"), F.explode(grams(F.col("hashes"), n)).alias("passage"))
            for n in sizes
        ]
        or [items.select("item_id", F.lit(0).alias("length"), F.lit(0).cast("long").alias("passage"))],
    )
    passages = stored(passages.distinct())

    hashed = docs.select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    keys = fingerprints(F.col("hashes"))
    if short:
        keys = F.concat(keys, F.array_distinct("hashes"))
    suspects = hashed.select("doc_id", F.explode(keys).alias("fingerprint"))
    suspects = stored(suspects.join(broadcast_if_small(known), "fingerprint", "left_semi").select("doc_id").distinct())

    hashed = docs.join(broadcast_if_small(suspects), "doc_id", "left_semi").select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    runs = F.concat(*[runs_of(n) for n in sizes or [WINDOW]])
    found = hashed.select("doc_id", F.inline(runs)).join(broadcast_if_small(passages), ["length", "passage"])
    found = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first", "length"))).alias("spans"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["first"] + s["length"]).alias("end"),
            (done["words"] + F.greatest(F.lit(0), s["first"] + s["length"] - F.greatest(done["end"], s["first"]))).alias("words"),
        ),
    )["words"]
    found = stored(found.select("doc_id", covered.alias("n_hit"), "items"))
    counted = docs.select("doc_id", count_terms(F.col("text")).alias("n_words"))
    return counted.join(broadcast_if_small(found), "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
