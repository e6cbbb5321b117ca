"""Column expressions over whole texts. A null text counts as an empty one."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters and digits once A to Z are in lower case, and everything beyond ASCII.
NO_TERM = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The same in texts that may still have A to Z.
TERM_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
NO_TERM_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARACTERS = " \t\n\x0b\f\r"


def lower_ascii(text: Column) -> Column:
    """A to Z in lower case; other letters stay as they are."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def terms(text: Column) -> Column:
    """The words of letters, digits and characters beyond ASCII, in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), NO_TERM), "")


def count_terms(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), NO_TERM_ANY_CASE), "")).cast("long")


def blank_words(text: Column) -> Column:
    """The words between white space, unchanged."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def count_characters(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def let(value: Column, body) -> Column:
    """body(value), with value computed once per row however often body uses it."""
    return F.transform(F.array(value), body)[0]


def running_sums(values: Column, chunk: int = 256) -> Column:
    """The sum of each value of an array of longs and all before it.

    Sums run over chunks and then over these, as an array that grows by one value at a time is copied each time.
    """
    none = F.array().cast("array<long>")

    def sums(array: Column) -> Column:
        return F.aggregate(array, none, lambda done, v: F.concat(done, F.array(v + F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)))))

    def joined(chunks: Column) -> Column:
        before = sums(F.transform(chunks, lambda c: F.element_at(c, -1)))
        return let(before, lambda b: F.flatten(F.transform(chunks, lambda c, i: F.transform(c, lambda v: v + F.coalesce(F.get(b, i - 1), F.lit(0))))))

    def chunked(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / chunk).cast("int"))
        chunks = F.transform(starts, lambda i: sums(F.slice(array, i * chunk + 1, chunk)))
        return F.when(F.size(array) > 0, let(chunks, joined)).otherwise(none)

    return let(values, chunked)
