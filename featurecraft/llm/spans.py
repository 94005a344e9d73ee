"""Spans of text: what a search found, as ``kind, start, end`` in code points, ``end`` exclusive."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, and at one start in the order of ``kinds``."""
    place = F.array(*[F.lit(k) for k in kinds])
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(
        F.element_at(place, s["place"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def clear_of(spans: Sequence[tuple[str, int, int]]) -> Callable[[int, int], bool]:
    """A test whether a range touches none of the spans, which are in order of their start."""
    starts, reached = [start for _, start, _ in spans], list(accumulate((end for *_, end in spans), max))

    def clear(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return not before or reached[before - 1] <= start

    return clear


def redacted(text: Column, spans: Column, mark: Callable[[str, str], str]) -> Column:
    """``text`` with ``mark(kind, old text)`` in place of each span. Of overlapping spans the first counts."""

    @F.arrow_udf("string")
    def replaced(texts: pa.Array, found: pa.Array) -> pa.Array:
        done = []
        for text, spans in zip(texts.to_pylist(), found.to_pylist()):
            pieces, end = [], 0
            for span in spans if text is not None else ():
                if span["start"] >= end:
                    pieces += [text[end:span["start"]], mark(span["kind"], text[span["start"]:span["end"]])]
                    end = span["end"]
            done.append(None if text is None else "".join([*pieces, text[end:]]))
        return pa.array(done, pa.string())

    touched = F.size(spans) > 0  # other texts stay where they are
    return F.when(touched, replaced(F.when(touched, text), spans)).otherwise(text)
