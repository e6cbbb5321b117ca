"""Removal of passages that earlier documents hold too.

Every run of ``window`` words has a Rabin-Karp hash, and Spark counts the
documents of each hash. A word goes if it lies in a window that also starts in a
document with a smaller id; adjoining windows merge into one interval.

Most windows occur once. To leave them out of the shuffle, each window is first
filed under the lowest hash of the shorter runs inside it. Equal windows lie
under equal hashes, so only windows under a hash that several documents have
need counting. Neighbouring windows mostly share theirs, which makes these
entries few.

Rows without an id are left out. Where an id repeats, windows that its rows share
don't count as repeated, but what is removed from one is removed from all. A null
text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aeroledger.llm.arrays import ragged, text_slices, window_hashes
from aeroledger.llm.storage import broadcast_if_small, kept, passing_tables, stored
from aeroledger.llm.words import hash_words, word_ranges, without_words

WORDS = 50


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each size values in a row."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_files(hashes: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, number of windows and file hash of every run of windows filed alike."""
    none = np.zeros(0, np.int64)
    if len(hashes) < window:
        return none, none, none, none
    inner = (window + 1) // 2
    least = sliding_minimum(window_hashes(hashes, inner), window - inner + 1)
    text = np.repeat(np.arange(len(counts)), counts)
    first = (np.cumsum(counts) - counts)[text]
    at = np.flatnonzero(text[: len(least)] == text[window - 1 :])
    if not len(at):
        return none, none, none, none
    new = np.ones(len(at), bool)
    new[1:] = (least[at[1:]] != least[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    begins = np.flatnonzero(new)
    lengths = np.diff(np.append(begins, len(at)))
    at = at[begins]
    return text[at], at - first[at], lengths, least[at].view(np.int64)


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """doc_id and starts (first words of its windows that a document with a smaller id has too)."""

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, last, data, places in text_slices(batch.column("text")):
                text, start, length, key = window_files(*hash_words(data, places), window)
                ids = batch.column("doc_id").slice(row, last - row).take(pa.array(text))
                columns = [pa.array(key), ids, pa.array(start.astype(np.int32)), pa.array(length.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["file", "doc_id", "start", "length"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("runs")
            for row, last, data, places in text_slices(batch.column("text")):
                hashes, counts = hash_words(data, places)
                own = runs.slice(row, last - row)
                text = np.repeat(np.arange(len(counts)), own.value_lengths().to_numpy())
                start, length = (own.flatten().field(k).to_numpy() for k in (0, 1))
                start = ragged(start, length).astype(np.int64)
                text = np.repeat(text, length)
                ok = start + window <= counts[text]  # rows that repeat an id may be shorter
                text, start = text[ok], start[ok]
                key = window_hashes(hashes, window)[(np.cumsum(counts) - counts)[text] + start].view(np.int64)
                ids = batch.column("doc_id").slice(row, last - row).take(pa.array(text))
                columns = [pa.array(key), ids, pa.array(start.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["window", "doc_id", "start"])

    filed = stored(docs.mapInArrow(files, "file long, doc_id long, start int, length int"))
    shared = filed.groupBy("file").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    runs = filed.join(broadcast_if_small(stored(shared.select("file"))), "file", "left_semi")
    runs = stored(runs.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("runs")))
    hashed = docs.join(broadcast_if_small(runs), "doc_id").select("doc_id", "text", "runs")
    hashed = stored(hashed.mapInArrow(windows, "window long, doc_id long, start int"))
    seen = hashed.groupBy("window").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    # As a table of its own, the counts don't tie the join to their partitions, so Spark can split frequent windows.
    later = hashed.join(stored(seen.select("window", "low")), "window").where("doc_id > low")
    return later.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))


def removal_intervals(starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last word, exclusive, of the stretches that windows at these starts cover."""
    starts = np.sort(starts)
    new = np.ones(len(starts), bool)
    new[1:] = starts[1:] > starts[:-1] + window
    return starts[new], starts[np.append(new[1:], True)] + window


def repeated_passages(docs: DataFrame, window: int = WORDS) -> DataFrame:
    """doc_id and removed (merged intervals of word numbers, end exclusive) of the documents (doc_id, text) that repeat earlier ones."""

    @F.arrow_udf("array<struct<first: int, last: int>>")
    def merged(starts: pa.Array) -> pa.Array:
        return pa.array([[{"first": int(a), "last": int(z)} for a, z in zip(*removal_intervals(s.values.to_numpy(), window))] for s in starts])

    with passing_tables(docs.sparkSession):
        return kept(repeated_windows(docs, window).select("doc_id", merged("starts").alias("removed")))


@F.arrow_udf(StringType())
def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """Texts without the words in these intervals; null where there is no interval."""
    out: list[str | None] = []
    for row, last, data, places in text_slices(texts):
        starts, _, counts = word_ranges(data, places)
        spans = removed.slice(row, last - row)
        found = without_words(data, places, starts, covered(spans, counts))
        out += [text if own else None for text, own in zip(found, spans.is_valid().to_pylist())]
    return pa.array(out, pa.string())


def covered(spans: pa.Array, counts: np.ndarray) -> np.ndarray:
    """For every word of all texts, whether it lies in one of its text's intervals."""
    first, gone = np.cumsum(counts) - counts, np.zeros(int(counts.sum()), bool)
    for i, own in enumerate(spans):
        for span in own.as_py() or ():
            gone[first[i] + span["first"] : first[i] + min(span["last"], counts[i])] = True
    return gone


def without_repeats(docs: DataFrame, window: int = WORDS, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed, removed (merged intervals of word numbers, end exclusive) and text without them.

    A word goes together with the white space behind it; all else stays as it was.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    removed = repeated_passages(docs, window)

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, last, data, places in text_slices(batch.column("text")):
                starts, _, counts = word_ranges(data, places)
                spans = batch.column("removed").slice(row, last - row)
                gone = covered(spans, counts)
                texts = without_words(data, places, starts, gone)
                text_of = np.repeat(np.arange(len(counts)), counts)
                lost = np.bincount(text_of[gone], minlength=len(counts))
                ids = batch.column("doc_id").slice(row, last - row)
                columns = [ids, pa.array(counts), pa.array(lost), spans, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "removed", "text"])

    schema = "doc_id long, n_words long, n_removed long, removed array<struct<first: int, last: int>>, text string"
    return docs.join(broadcast_if_small(removed), "doc_id", "left").mapInArrow(cut_all, schema)
