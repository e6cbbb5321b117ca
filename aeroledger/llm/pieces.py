"""Vectorized pre-splitting for byte-level BPE vocabularies.

The split is that of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Merges never cross a piece, so every distinct piece of a slice is encoded once.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd

from aeroledger.llm.arrays import hash_bytes, ragged

OTHER, LETTER, NUMBER, SPACE, STOP = range(5)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    import regex

    table = np.zeros(0x110000, np.uint8)
    for first, last in ((0, 0xD800), (0xE000, 0x110000)):  # between them lie surrogates, which no text holds
        chars = "".join(map(chr, range(first, last)))
        for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\p{White_Space}+", SPACE)):
            for m in regex.finditer(pattern, chars):
                table[first + m.start() : first + m.end()] = kind
    return table


@dataclass
class Pieces:
    distinct: list[str]  # distinct pieces, in order of appearance
    which: np.ndarray  # for every piece of the slice its place in distinct, or -1 at the end of a segment
    stops: np.ndarray  # places in which where a segment ends


def _starts(codes: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """True where a piece starts; every stop is a piece of its own."""
    kind = character_classes()[codes]
    kind[stops] = STOP
    space, blank = kind == SPACE, (codes == 32) & (kind == SPACE)
    start = np.ones(len(codes), bool)
    start[1:] = kind[1:] != kind[:-1]
    joined = np.zeros(len(codes), bool)  # a blank belongs to the word after it
    joined[1:] = blank[:-1] & ~space[1:] & (kind[1:] != STOP)
    start &= ~joined
    start[:-1] |= space[:-1] & ~space[1:] & (kind[1:] != STOP)  # the last white space before a word stands alone
    start[1:] |= kind[:-1] == STOP
    quote = np.flatnonzero((codes == 39) & start & (kind == OTHER))
    if len(quote):
        after = np.concatenate([codes, np.zeros(3, codes.dtype)])
        kinds = np.concatenate([kind, np.full(3, STOP, np.uint8)])
        a, b = after[quote + 1], np.where(kinds[quote + 1] == STOP, 0, after[quote + 2])
        a, b = np.where(kinds[quote + 1] == STOP, 0, a), np.where(kinds[quote + 2] == STOP, 0, b)
        one = np.isin(a, [ord(c) for c in "stmd"])
        two = ((a == ord("r")) | (a == ord("v"))) & (b == ord("e")) | (a == ord("l")) & (b == ord("l"))
        hit = one | two
        start[quote[hit] + 1] = False
        start[quote[hit] + np.where(one, 2, 3)[hit]] = True
    return start


def equal_pieces(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for every piece, the same for equal ones only, and how many numbers there are."""
    which, keys = pd.factorize(hash_bytes(codes.view(np.uint8), 4 * starts, 4 * lengths))
    first = np.zeros(len(keys), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    model = first[which]
    same = (lengths == lengths[model]).all() and (codes == codes[ragged(starts[model], lengths)]).all()
    if not same:  # two pieces share a hash
        which, keys = pd.factorize(np.array([codes[a : a + n].tobytes() for a, n in zip(starts.tolist(), lengths.tolist())], object))
    return which, len(keys)


def split(segments: list[str]) -> Pieces:
    joined = "\n".join(segments) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    stops = np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)) + 1) - 1
    at = np.flatnonzero(_starts(codes, stops))
    lengths = np.diff(np.append(at, len(codes)))
    which, count = equal_pieces(codes, at, lengths)
    ends = np.searchsorted(at, stops)
    which[ends] = -1
    first = np.full(count, -1, np.int64)
    real = which >= 0
    first[which[real][::-1]] = np.flatnonzero(real)[::-1]
    used = first >= 0  # the key of the stops may stand for no piece
    renumbered = np.append(np.cumsum(used) - 1, -1)
    distinct = [joined[a : a + n] for a, n in zip(at[first[used]].tolist(), lengths[first[used]].tolist())]
    return Pieces(distinct, renumbered[which], ends)
