"""Periodic runs: stretches of a text in which the same words come back over and over.

A run has a smallest period q: words that lie q apart are equal, over at least four
periods and six words, and no word next to it goes on the same way. Log lines,
tables of contents and stuck generators leave such runs behind.

Every word of a run occurs at least four times in it. Words that are rarer in their
text can't belong to one, so they split it. What lies between is split again by the
words that are rare there, until nothing changes; most texts fall apart entirely.
The segments that survive are scanned at the lags at which whole blocks of words
come back, which are found for blocks of 1, 2, 4, 8, ... words. A block that is longer
than the period but not twice as long comes back after exactly one period.

Each text is worked on by itself: rows aren't compared, and repeated rows have a
result each. A null text counts as an empty one, without words and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroledger.llm.arrays import ragged, text_slices
from aeroledger.llm.words import hash_words, word_ranges, without_words

PERIODS, LEAST = 4, 6  # how many periods and words a run has at least


def numbered(*keys: np.ndarray) -> np.ndarray:
    """The same number for equal combinations of keys, which are numbers from 0."""
    found = keys[0]
    for key in keys[1:]:
        found = pd.factorize(found * (int(key.max(initial=0)) + 1) + key)[0]
    return found


def surviving_segments(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words that may be in a run, and the segment of each; segments are stretches of neighbours."""
    place = np.arange(len(words))
    segment = text
    while len(place):
        which = numbered(segment, words[place])
        often = np.bincount(which)[which] >= PERIODS
        kept, before = place[often], segment[often]
        edge = np.ones(len(kept), bool)
        edge[1:] = (kept[1:] != kept[:-1] + 1) | (before[1:] != before[:-1])
        now = np.cumsum(edge) - 1
        long = np.bincount(now)[now] >= LEAST if len(now) else edge
        if often.all() and long.all():
            return place, now
        place, segment = kept[long], numbered(now[long])
    return place, place


def lags(words: np.ndarray, segment: np.ndarray) -> np.ndarray:
    """Rows (segment, lag) without repeats: every lag at which a run of a segment may come back."""
    sizes = np.bincount(segment)
    ends = np.cumsum(sizes)[segment]
    place, block, width = np.arange(len(words)), numbered(segment, words), 1
    found = [np.zeros((0, 2), np.int64)]
    while len(place):
        # block holds numbers of the blocks of width words that start at each place.
        order = np.argsort(block, kind="stable")
        again = np.flatnonzero(block[order[1:]] == block[order[:-1]])
        lag = np.zeros(len(place), np.int64)
        lag[order[again]] = place[order[again + 1]] - place[order[again]]
        fits = (lag > width // 2) & (lag <= width)
        edge = np.ones(len(place) + 1, bool)
        edge[1:-1] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1) | (segment[place[1:]] != segment[place[:-1]])
        starts = np.flatnonzero(edge)
        lengths, starts = np.diff(starts), starts[:-1]
        steady = starts[fits[starts] & (lengths > lag[starts])]
        found.append(np.unique(np.stack([segment[place[steady]], lag[steady]], 1), axis=0))
        # Twice as wide: only where four periods of the next lags fit into the segment.
        width *= 2
        numbers = np.full(len(words), -1)
        numbers[place] = block
        place = place[(place + width <= ends[place]) & (sizes[segment[place]] >= PERIODS * (width // 2 + 1))]
        block = numbered(numbers[place], numbers[place + width // 2])
    return np.concatenate(found)


def runs_of(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    words holds numbers of the words of all texts in a row, counts how many each text has.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    place, segment = surviving_segments(words, text)
    if not len(place):
        return np.zeros((0, 4), np.int64)
    kept, first = words[place], np.append(0, np.cumsum(np.bincount(segment)))
    found: dict[tuple[int, int], int] = {}
    for own, lag in lags(kept, segment).tolist():
        stretch = kept[first[own] : first[own + 1]]
        equal = np.concatenate([[False], stretch[lag:] == stretch[:-lag], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2)
        for a, z in edges[edges[:, 1] - edges[:, 0] >= max(LEAST, PERIODS * lag) - lag].tolist():
            run = (int(place[first[own] + a]), z - a + lag)
            found[run] = min(lag, found.get(run, lag))  # a multiple of the period finds the same stretch
    runs = np.array([(start, length, period) for (start, length), period in found.items()], np.int64).reshape(-1, 3)
    owner = text[runs[:, 0]]
    runs[:, 0] -= (np.cumsum(counts) - counts)[owner]
    runs = np.column_stack([owner, runs])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], owner))]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, runs (start, length and period), strongest and text without repetitions of each row.

    runs are in order of start and period. strongest is the one with most periods (then
    the first, then the one with the smallest period). The text keeps the first
    period of each run; a word goes together with the white space behind it.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    run = "struct<start: long, length: long, period: long>"
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, runs array<{run}>, strongest {run}, text string"

    def structs(rows: np.ndarray, mask: np.ndarray | None = None) -> pa.StructArray:
        missing = None if mask is None else pa.array(mask)
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in (1, 2, 3)], names=["start", "length", "period"], mask=missing)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, last, data, places in text_slices(batch.column("text")):
                hashes, counts = hash_words(data, places)
                runs = runs_of(pd.factorize(hashes)[0], counts)
                owner, start, length, period = runs.T
                own = np.bincount(owner, minlength=len(counts))
                best = runs[np.lexsort((period, start, -length / period, owner))]
                best = best[np.unique(best[:, 0], return_index=True)[1]]
                strongest = np.zeros((len(counts), 4), np.int64)
                strongest[best[:, 0]] = best
                gone = np.zeros(len(hashes), bool)
                gone[ragged((np.cumsum(counts) - counts)[owner] + start + period, length - period)] = True
                texts = without_words(data, places, word_ranges(data, places)[0], gone)
                columns = [
                    batch.column("doc_id").slice(row, last - row),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(own)).astype(np.int32)), structs(runs)),
                    structs(strongest, own == 0),
                    pa.array(texts, pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "runs", "strongest", "text"])

    return docs.mapInArrow(find, schema)
