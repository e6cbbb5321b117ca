"""Fingerprints of documents that notice moved, added and lost passages: Order MinHash.

Every run of ``words`` words of a text is numbered by how often it occurred before,
so repetitions count. A hash of run and number deals them into bins. The ones with
the lowest hashes of a bin are put back into the order of the text, and a digest of
them in that order is one entry of the fingerprint. Texts in which the same passages
stand in another order therefore differ, as they do in edit distance.

A fingerprint is an array of up to ``bins`` integers, in ascending order of bins:
bin << 16 | digest. Bins without a run have no entry, which happens in short texts.
A text of fewer words is one run, and a null or empty one has an empty fingerprint.
Only Spark expressions are used; every text is worked on by itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroledger.llm.text_columns import blank_words, let

# A run is one long: 36 bits of its hash, then its place in the text.
PLACE_BITS = 28


def _placed(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place.cast("long"))


def _hash_of(run: Column) -> Column:
    return F.shiftright(run, PLACE_BITS)


def _numbered(runs: Column) -> Column:
    """Sorted runs with hashes that also depend on how many equal ones stand before them."""
    new = F.transform(runs, lambda r, i: F.when((i > 0) & (_hash_of(F.get(runs, i - 1)) == _hash_of(r)), F.lit(-1)).otherwise(i))

    def groups(starts: Column) -> Column:
        def group(start: Column, i: Column) -> Column:
            count = F.coalesce(F.get(starts, i + 1), F.size(runs)) - start
            return F.transform(F.slice(runs, start + 1, count), lambda r, n: _placed(F.xxhash64(_hash_of(r), n), r.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))))

        return F.flatten(F.transform(starts, group))

    return let(F.array_remove(new, -1), groups)


def fingerprint(text: Column | str, words: int = 5, bins: int = 64) -> Column:
    """The fingerprint of a text, from the two lowest runs in each of ``bins`` bins (a power of two)."""
    text = F.col(text) if isinstance(text, str) else text
    shift = 64 - (bins.bit_length() - 1)

    def runs(found: Column) -> Column:
        last = F.greatest(F.size(found) - words, F.lit(0))
        every = F.transform(F.sequence(F.lit(0), last), lambda i: _placed(F.xxhash64(F.slice(found, i + 1, words)), i))
        return F.when(F.size(found) > 0, every).otherwise(F.array().cast("array<long>"))

    def bin_of(run: Column) -> Column:
        return F.shiftrightunsigned(run, shift)

    def digests(lowest: Column) -> Column:
        def digest(run: Column, i: Column) -> Column:
            second = F.get(lowest, i + 1)
            place = F.lit((1 << PLACE_BITS) - 1)
            first_leads = run.bitwiseAND(place) < second.bitwiseAND(place)
            pair = F.when(first_leads, F.xxhash64(_hash_of(run), _hash_of(second))).otherwise(F.xxhash64(_hash_of(second), _hash_of(run)))
            value = F.when(bin_of(run) == bin_of(second), pair).otherwise(F.xxhash64(_hash_of(run)))
            starts = (i == 0) | (bin_of(F.get(lowest, i - 1)) != bin_of(run))
            entry = F.shiftleft(bin_of(run), 16).bitwiseOR(value.bitwiseAND(F.lit(0xFFFF)))
            return F.when(starts, entry.cast("int")).otherwise(F.lit(-1))

        return F.sort_array(F.array_remove(F.transform(lowest, digest), -1))

    def two_of_each_bin(found: Column) -> Column:
        return F.filter(found, lambda r, i: (i < 2) | (bin_of(F.get(found, i - 2)) != bin_of(r)))

    numbered = let(F.sort_array(let(blank_words(text), runs)), _numbered)
    return let(let(F.sort_array(numbered), two_of_each_bin), digests)


def likeness(one: Column | str, other: Column | str) -> Column:
    """The share of equal entries among the bins that one of two fingerprints has (0 to 1); two empty ones are alike."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    filled = F.size(F.array_union(*(F.transform(c, lambda e: F.shiftright(e, 16)) for c in (one, other))))
    return F.when(filled == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(one, other)) / filled)
