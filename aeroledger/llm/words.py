"""Hashes of white-space separated words and of word shingles, taken from UTF-8 bytes without making strings."""

from __future__ import annotations

import numpy as np

from aeroledger.llm.arrays import hash_bytes, mix, ragged, window_hashes


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case."""
    return data + np.uint8(32) * ((data >= 65) & (data <= 90))


def word_ranges(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and length of every word, and the number of words of every text.

    Words are runs of anything but blank, tab, line feed, vertical tab, form feed and carriage return.
    """
    inside = ~((data == 32) | (data - np.uint8(9) <= 4))
    edge = np.zeros(len(data) + 1, bool)
    edge[places] = True  # a word ends with its text
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends - starts, np.diff(np.searchsorted(starts, places))


def hash_words(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and how many each text has."""
    starts, lengths, counts = word_ranges(data, places)
    return hash_bytes(data, starts, lengths), counts


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of so many words, and its text; a text with fewer words is one shingle."""
    text = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    whole = window_hashes(hashes, words)
    inside = text[: len(whole)] == text[words - 1 :][: len(whole)]
    found, texts = [whole[inside]], [text[: len(whole)][inside]]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        runs = hashes[first[short, None] + np.arange(n)].reshape(-1)
        found.append(mix(window_hashes(runs, n)[::n], n))
        texts.append(short)
    return np.concatenate(found), np.concatenate(texts)


def without_words(data: np.ndarray, places: np.ndarray, starts: np.ndarray, gone: np.ndarray) -> list[str]:
    """All texts without the words that are gone and the white space behind those; starts has every word's first byte."""
    text = np.searchsorted(places, starts, side="right") - 1
    behind = np.minimum(np.append(starts[1:], len(data)), places[1:][text])  # where the next word or the next text starts
    keep = np.ones(len(data), bool)
    keep[ragged(starts[gone], (behind - starts)[gone])] = False
    bounds = np.append(0, np.cumsum(keep))[places]
    left = data[keep].tobytes()
    return [left[a:z].decode() for a, z in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
