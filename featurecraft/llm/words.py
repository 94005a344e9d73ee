"""Words and word shingles as Spark column expressions.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. No other character, however blank it looks, separates words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Array of the words of ``text`` in order; empty for NULL and for blank texts."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def window_starts(word_array: Column, width: int, short: bool = False) -> Column:
    """Zero-based start of every window of ``width`` words.

    A shorter array has no window, or with ``short`` the one window that holds all its words.
    """
    n = F.size(word_array)
    starts = F.when(n >= width, F.sequence(F.lit(0), n - width))
    if short:
        starts = starts.when(n > 0, F.array(F.lit(0)))
    return starts.otherwise(F.array().cast("array<int>"))


def shingle_text(word_array: Column, start: Column, width: int) -> Column:
    """The ``width`` words from ``start``, or those there are, joined by single spaces."""
    return F.concat_ws(" ", *[F.get(word_array, start + i) for i in range(width)])


def shingle_hash(word_array: Column, start: Column, width: int) -> Column:
    """64-bit hash of the ``width`` words from ``start``, or of those there are. Unequal shingles may share it."""
    return F.xxhash64(*[F.get(word_array, start + i) for i in range(width)])
