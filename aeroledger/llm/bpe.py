"""Byte-level BPE encoding and decoding of whole texts.

Each distinct piece of text is one column of a contiguous array that holds its
parts, next to the merge rank of every adjacent pair. Every pass scans the columns
for their lowest rank, deletes that boundary and refreshes the ranks beside it,
until no pair can merge. Pieces longer than ``SHORT`` bytes merge through a heap,
as scanning them again and again would take quadratic time.

Token ids are columns of type binary: little-endian unsigned 32-bit integers.
A null text counts as an empty one.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aeroledger.llm.arrays import ragged, text_slices
from aeroledger.llm.pieces import split

SHORT = 32
ENCODED_BYTES = 1_000_000  # of text at once; the arrays that split it take many times as much
SPREAD = np.uint64(0x9E3779B97F4A7C15)
NONE = np.int32(2**25)  # above every rank, and small enough to share 32 bits with a place in a row


@lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: printable ones for themselves, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """Merge ranks and token bytes of a vocabulary file with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        # Pairs whose slots clash go to the next, smaller table; a few tables hold all.
        self.tables: list[tuple[np.uint64, np.ndarray, np.ndarray]] = []
        rank, bits = np.arange(len(keys), dtype=np.int32), max(4, len(keys).bit_length() + 2)
        while len(keys):
            slot = (keys.astype(np.uint64) * SPREAD) >> np.uint64(64 - bits)
            _, first = np.unique(slot, return_index=True)
            held, ranks = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE, np.int32)
            held[slot[first]], ranks[slot[first]] = keys[first], rank[first]
            self.tables.append((np.uint64(64 - bits), held, ranks))
            keys, rank, bits = np.delete(keys, first), np.delete(rank, first), max(4, bits - 2)
        spelled = {i: bytes(letters[c] for c in t) for t, i in ids.items()}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        words = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.token_lengths = np.array([len(w) for w in words], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(words), np.uint8)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each adjacent pair of parts, or NONE."""
        key = left.astype(np.int64) << 32 | right
        spread = key.view(np.uint64) * SPREAD
        found = np.full(len(key), NONE, np.int32)
        for shift, held, ranks in self.tables:
            slot = (spread >> shift).view(np.int64)
            np.minimum(found, np.where(held[slot] == key, ranks[slot], NONE), out=found)
        return found

    def merge_rows(self, parts: np.ndarray) -> np.ndarray:
        """Merge the parts in every column (-1 behind its end) as far as they go."""
        done, place = np.full_like(parts, -1), np.arange(parts.shape[1])
        rank = np.full(parts.shape, NONE, np.int32)
        there = parts[1:] >= 0
        rank[:-1][there] = self.ranks(parts[:-1][there], parts[1:][there])
        rows = np.arange(len(parts), dtype=np.int32)[:, None]
        while len(place):
            least = (rank * SHORT + rows).min(0)  # the lowest rank, and of equal ones the leftmost
            at, least, piece = least % SHORT, least // SHORT, np.arange(len(place))
            more = least < NONE
            if 4 * more.sum() < 3 * len(more):
                done[:, place[~more]] = parts[:, ~more]
                place, parts, rank = place[more], parts[:, more], rank[:, more]
                continue
            piece, at = piece[more], at[more]
            behind = np.full(len(place), len(parts), np.int64)
            behind[piece] = at + 1
            for i in range(int(at.min(initial=len(parts))) + 1, len(parts) - 1):  # close the gap that the boundary leaves
                moved = behind <= i
                parts[i], rank[i] = np.where(moved, parts[i + 1], parts[i]), np.where(moved, rank[i + 1], rank[i])
            parts[-1, piece], rank[-1, piece] = -1, NONE
            parts[at, piece] = self.merged[least[more]]
            for left in (at - 1, at):  # the pairs that end and start with the merged part
                ok = (left >= 0) & (left + 1 < len(parts))
                k, i = piece[ok], left[ok]
                right = parts[i + 1, k]
                rank[i, k] = np.where(right >= 0, self.ranks(parts[i, k], right), NONE)
        return done

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same merges for one long piece, in n log n time."""
        size = len(parts)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        ranks = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(ranks) if r < NONE]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            if i >= 0 and after[i] < size:
                r = int(self.ranks(np.array([parts[i]]), np.array([parts[after[i]]]))[0])
                if r < NONE:
                    heapq.heappush(heap, (r, i, parts[i], parts[after[i]]))

        while heap:
            r, i, a, b = heapq.heappop(heap)
            if parts[i] != a or after[i] >= size or parts[after[i]] != b:
                continue  # one of the two has merged meanwhile
            gone = after[i]
            parts[i], parts[gone] = int(self.merged[r]), -1
            after[i] = after[gone]
            if after[i] < size:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has."""
        spelled = [p.encode() for p in pieces]
        lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
        flat = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        starts, counts = np.cumsum(lengths) - lengths, lengths.copy()
        found: list[tuple[np.ndarray, np.ndarray]] = []  # pieces, their rows of parts
        low = 0
        for width in (4, 8, 16, SHORT):
            some = np.flatnonzero((lengths > low) & (lengths <= width))
            low = width
            if len(some):
                rows = np.full((len(some), width), -1, np.int32)
                rows[np.arange(width) < lengths[some, None]] = flat[ragged(starts[some], lengths[some])]
                rows = self.merge_rows(np.ascontiguousarray(rows.T)).T
                counts[some] = (rows >= 0).sum(1)
                found.append((some, rows))
        long = {int(i): self.merge_long(flat[starts[i] : starts[i] + lengths[i]].tolist()) for i in np.flatnonzero(lengths > SHORT)}
        for i, ids in long.items():
            counts[i] = len(ids)
        out, places = np.zeros(int(counts.sum()), np.int32), np.cumsum(counts) - counts
        for some, rows in found:
            out[ragged(places[some], counts[some])] = rows[rows >= 0]
        for i, ids in long.items():
            out[places[i] : places[i] + len(ids)] = ids
        return out, counts

    def text_of(self, ids: np.ndarray) -> str:
        """The text that token ids stand for; bytes that are no valid UTF-8 become U+FFFD."""
        data = self.token_bytes[ragged(self.token_starts[ids], self.token_lengths[ids])]
        return data.tobytes().decode("utf-8", "replace")


class PieceCache:
    """Remembers the ids of up to ``limit`` pieces, as words come back again and again."""

    def __init__(self, encode_pieces: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 500_000):
        self.encode_pieces, self.limit, self.known = encode_pieces, limit, {}

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, pieces
        ids, counts = self.encode_pieces(new)
        data, ends = ids.astype(np.int32).tobytes(), 4 * np.cumsum(counts)
        self.known.update(zip(new, (data[a:b] for a, b in zip((ends - 4 * counts).tolist(), ends.tolist()))))
        found = [self.known[p] for p in pieces]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


def segments_of(texts: list[str], special: dict[str, int]) -> tuple[list[str], list[int]]:
    """Cut texts at special tokens: the stretches between, and after each the token's id, or -1 at the end of a text."""
    stretches: list[str] = []
    after: list[int] = []
    # Of tokens that start at the same place, the longest counts.
    names = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
    for text in texts:
        done = 0
        for found in names.finditer(text):
            stretches.append(text[done : found.start()])
            after.append(special[found[0]])
            done = found.end()
        stretches.append(text[done:])
        after.append(-1)
    return stretches, after


def encode_texts(texts: list[str], special: dict[str, int], encode_pieces) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, and how many each text has."""
    if not texts:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    stretches, after = segments_of(texts, special)
    found = split(stretches)
    ids, counts = encode_pieces(found.distinct)
    after = np.array(after, np.int32)
    # Special tokens follow the distinct pieces as pieces of one id each; the end of a text has none.
    ids = np.concatenate([ids, after[after >= 0]])
    counts = np.concatenate([counts, np.ones((after >= 0).sum(), np.int64), [0]])
    which = found.which
    which[found.stops] = np.where(after >= 0, len(found.distinct) + np.cumsum(after >= 0) - 1, len(counts) - 1)
    starts, lengths = np.cumsum(counts) - counts, counts[which]
    ends = np.cumsum(lengths)[found.stops[after < 0]]
    return ids[ragged(starts[which], lengths)], np.diff(ends, prepend=0)


def encoded_slices(words: Vocabulary, texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """(texts, their ids in a row, how many each has) of some texts after the others."""
    if not hasattr(words, "cache"):
        words.cache = PieceCache(words.encode_pieces, 200_000)
    for first, last, _, _ in text_slices(texts, ENCODED_BYTES):
        rows = texts.slice(first, last - first).fill_null("").to_pylist()
        yield rows, *encode_texts(rows, words.special, words.cache)


def ids_array(ids: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
    """The token ids of each text as a binary value."""
    ends = np.cumsum(np.concatenate([[0], *counts]), dtype=np.int64)
    data = np.concatenate([np.zeros(0, "<u4"), *ids], dtype="<u4", casting="unsafe")
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(data)])


class BytePairCodec:
    """Column functions for one vocabulary, which travels to the executors once."""

    def __init__(self, spark: SparkSession, path: str):
        self.shared: Broadcast = spark.sparkContext.broadcast(Vocabulary(path))

    def encode(self, text: Column | str) -> Column:
        shared = self.shared

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            found = list(encoded_slices(shared.value, texts))
            return ids_array([ids for _, ids, _ in found], [counts for _, _, counts in found])

        return encode(text)

    def encode_exactly(self, text: Column | str) -> Column:
        """A struct of the token ids, and of exact: whether they decode to the text again.

        That takes one encoding, whereas Spark would encode again to decode the ids of ``encode``,
        and decoded texts aren't sent back.
        """
        shared = self.shared

        @F.arrow_udf("ids binary, exact boolean")
        def encode_exactly(texts: pa.Array) -> pa.Array:
            words, all_ids, all_counts, exact = shared.value, [], [], []
            for rows, ids, counts in encoded_slices(words, texts):
                ends = np.cumsum(counts)
                exact += [words.text_of(ids[a:b]) == row for row, a, b in zip(rows, (ends - counts).tolist(), ends.tolist())]
                all_ids.append(ids)
                all_counts.append(counts)
            return pa.StructArray.from_arrays([ids_array(all_ids, all_counts), pa.array(exact, pa.bool_())], ["ids", "exact"])

        return encode_exactly(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes that are no valid UTF-8 become U+FFFD; null ids give null."""
        shared = self.shared

        @F.arrow_udf("string")
        def decode(column: pa.Array) -> pa.Array:
            words, out = shared.value, []
            for ids in column:
                if not ids.is_valid:
                    out.append(None)
                    continue
                out.append(words.text_of(np.frombuffer(ids.as_buffer(), "<u4")))
            return pa.array(out, pa.string())

        return decode(ids)
