"""NumPy helpers for the Arrow batches that Spark hands to Python workers.

A batch is worked on in slices of a few megabytes, so memory stays bounded
however many rows a batch has; only a single text longer than a slice needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
PRIME = np.uint64((1 << 61) - 1)
BASE = 0x1E3779B97F4A7C15  # below PRIME


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = x + np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, long: int = 64) -> np.ndarray:
    """A hash of data[start : start + length] for every start: eight bytes at a time, or BLAKE2b beyond ``long`` bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    found = lengths.astype(np.uint64)
    short = lengths <= long
    at, left, which = (starts, lengths, None) if short.all() else (starts[short], lengths[short], np.flatnonzero(short))
    while len(at):
        unused = np.uint64(64) - np.uint64(8) * np.minimum(left, 8).astype(np.uint64)
        chunk = np.where(left > 0, chunks[at] << unused, np.uint64(0))
        if which is None:
            found = mix(found * np.uint64(0x9E3779B97F4A7C15) ^ chunk)
        else:
            found[which] = mix(found[which] * np.uint64(0x9E3779B97F4A7C15) ^ chunk)
        more = np.flatnonzero(left > 8)
        at, left, which = at[more] + 8, left[more] - 8, more if which is None else which[more]
    for i in np.flatnonzero(~short).tolist():
        digest = blake2b(data[starts[i] : starts[i] + lengths[i]], digest_size=8).digest()
        found[i] = int.from_bytes(digest, "little")
    return found


def _shifted(x: np.ndarray, factor: int, more: np.ndarray) -> np.ndarray:
    """x * factor + more modulo PRIME, from halves of 30 and 31 bits; up to 7 above PRIME may be left."""
    low, high = np.uint64(factor & 0x7FFFFFFF), np.uint64(factor >> 31)
    x_low, x_high = x & np.uint64(0x7FFFFFFF), x >> np.uint64(31)
    middle = x_high * low
    middle += x_low * high
    x_high *= high << np.uint64(1)
    x_low *= low
    x_low += x_high
    x_low += middle >> np.uint64(30)
    middle &= np.uint64(0x3FFFFFFF)
    middle <<= np.uint64(31)
    x_low += middle
    x_low += more
    top = x_low >> np.uint64(61)
    x_low &= PRIME
    x_low += top
    return x_low


def window_hashes(values: np.ndarray, size: int, block: int = 1 << 14) -> np.ndarray:
    """Rabin-Karp hash, modulo a prime, of every size values in a row.

    Hashes of windows twice as long come from two neighbours, so no sum runs beyond a window.
    Work goes on in blocks that fit into a processor's cache.
    """
    out = np.zeros(max(0, len(values) - size + 1), np.uint64)
    for start in range(0, len(out), block):
        part = values[start : start + block + size - 1]
        count, width, done, found = len(part) - size + 1, 1, 0, None
        part = (part & PRIME) + (part >> np.uint64(61))
        while True:
            factor = pow(BASE, width, int(PRIME))
            if size & width:
                behind = part[done : done + count]
                found = behind if found is None else _shifted(found, factor, behind)
                done += width
            if done == size:
                break
            part = _shifted(part[:-width], factor, part[width:])
            width *= 2
        out[start : start + count] = mix(np.where(found >= PRIME, found - PRIME, found))
    return out


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... for every range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, last row + 1, UTF-8 bytes, row offsets into them) of each slice of about ``size`` bytes; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    places = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(places, places[row] + size, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, last, data[places[row] : places[last]], places[row : last + 1] - places[row]
        row = last


def binary_array(pieces: list[bytes]) -> pa.Array:
    return pa.array(pieces, pa.binary())


def list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One list of 64-bit integers for each count."""
    ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.uint64).view(np.int64)))
