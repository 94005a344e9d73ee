"""Find personal data, and the words that give it away.

Patterns find email addresses, IP addresses, card numbers and phone numbers. Removing them may not be
enough: a word that the corpus uses almost only together with one such value still points at it. So
for every value all words of the documents that hold it are counted, however far from it they stand.
With N documents, n(e) of them with value e, n(t) with word t and n(e, t) with both, the word reveals the share

    log(N n(e, t) / (n(e) n(t))) / log(N / n(e))

of the value's information: 0 if the two are unrelated, 1 if the word occurs only with the value.
Words above a threshold become spans of their own, to be generalised or, near 1, removed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecraft.llm.spans import SPANS, in_order, redacted
from featurecraft.llm.storage import stored
from featurecraft.llm.words import words

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "generalise", "remove")

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_NOT_DIGIT = re.compile(r"[^0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @: a search for the name first would be slow on long runs of letters."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(free, at + 1))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Email addresses, IP addresses, card numbers and phone numbers, by start and then kind."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], PATTERN_KINDS.index(s[0])))


def _clear_words(text: str, spans: list[tuple[str, int, int]]) -> Iterator[dict]:
    """Words outside all spans with their places. What a span leaves of a word counts as a word."""
    at = 0
    for _, start, end in [*spans, ("", len(text), len(text))]:
        for found in _WORD.finditer(text, at, start):
            core = found[0].strip(string.punctuation)
            if len(core) > 2:
                a = text.index(core, found.start())
                yield {"term": core.lower(), "start": a, "end": a + len(core)}
        at = max(at, end)


def _near(text: str, spans: list[tuple[str, int, int]]) -> Iterator[str]:
    """The value of every span; all words of the text are near it."""
    for kind, start, end in spans:
        yield f"{kind}:{text[start:end].lower()}"


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_TERM = pa.struct([("term", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans and different values of every text, and the text itself where it has any."""
    for batch in batches:
        spans, values, texts = [], [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = pattern_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            values.append(sorted(set(_near(text, found))))
            texts.append(text if found else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(_SPAN)), pa.array(values, pa.list_(pa.string())), pa.array(texts, pa.string())],
            names=["doc_id", "spans", "values", "text"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [list(_clear_words(text, [(s["kind"], s["start"], s["end"]) for s in spans]))
                 for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.list_(_TERM))], names=["row", "terms"])


def disclosing_terms(documents: DataFrame, values: DataFrame, terms: DataFrame, total: int, least_contexts: int, threshold: float,
                     text: str = "text") -> DataFrame:
    """``value, term, disclosure`` for terms that reveal ``threshold`` of a value's information or more.

    ``values(row, value, digest, with_value)`` tells which of the ``total`` rows hold a value, and
    ``terms(row, term)`` their words. A term must stand with the value in ``least_contexts`` different texts,
    so that copies of one text prove nothing.
    """
    pairs = (values.join(terms.select("row", "term").distinct(), "row")
             .groupBy("value", "with_value", "term", "digest").agg(F.count("*").alias("n"))
             .groupBy("value", "with_value", "term").agg(F.count("*").alias("contexts"), F.sum("n").alias("together"))
             .where(F.col("contexts") >= least_contexts))
    pairs = stored(pairs, "value_terms")
    bare = F.transform(words(F.col(text)), lambda w: F.lower(F.btrim(w, F.lit(string.punctuation))))
    # every word is counted before the join, so that frequent ones reach it once and not once a document
    with_term = (documents.select(F.explode(F.array_distinct(bare)).alias("term"))
                 .groupBy("term").agg(F.count("*").alias("with_term")))
    shared = F.log(F.lit(float(total)) * F.col("together") / (F.col("with_value") * F.col("with_term")))
    return (pairs.join(with_term, "term")
            .select("value", "term", (shared / F.log(F.lit(float(total)) / F.col("with_value"))).alias("disclosure"))
            .where(F.col("disclosure") >= threshold))


def find_personal_data(documents: DataFrame, threshold: float = 0.7, remove_from: float = 0.95, least_contexts: int = 5,
                       doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, spans`` of every document: personal data, and words that disclose it, wherever in its document they stand.

    Disclosing words are of kind ``generalise``, or ``remove`` from a disclosure of ``remove_from``.
    One row comes back per input row; a NULL text has no spans.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = stored(docs.mapInArrow(_search, f"doc_id long, spans {SPANS}, values array<string>, text string")
                   .withColumn("row", F.monotonically_increasing_id()), "personal_data")
    each = found.select("row", F.xxhash64("text").alias("digest"), F.explode("values").alias("value"))
    # a value in fewer texts has no disclosing words, so that only the words of the others are read
    often = (each.groupBy("value", "digest").agg(F.count("*").alias("n"))
             .groupBy("value").agg(F.count("*").alias("texts"), F.sum("n").alias("with_value")).where(F.col("texts") >= least_contexts))
    values = stored(each.join(often.drop("texts"), "value"), "frequent_values")
    placed = stored(found.join(values.select("row").distinct(), "row", "left_semi").select("row", "text", "spans")
                    .mapInArrow(_terms, "row long, terms array<struct<term:string,start:int,end:int>>")
                    .select("row", F.inline("terms")), "placed_terms")
    terms = disclosing_terms(docs, values, placed, found.count(), least_contexts, threshold)
    kind = F.when(F.col("disclosure") >= remove_from, "remove").otherwise("generalise")
    told = values.join(terms, "value").groupBy("row", "term").agg(F.max(kind).alias("kind"))
    more = (placed.join(told, ["row", "term"])
            .groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("more")))
    more = stored(more, "disclosing_spans")
    return (found.select("doc_id", "row", "spans").join(more, "row", "left")
            .select("doc_id", F.when(F.col("more").isNull(), F.col("spans")).otherwise(
                in_order(F.concat("spans", "more"), KINDS)).alias("spans")))


def sanitized(text: Column, spans: Column) -> Column:
    """``text`` without its personal data: values leave their kind in brackets, words that disclose
    one become ``[number]`` or ``[word]``, and those to be removed vanish."""

    def mark(kind: str, old: str) -> str:
        if kind == "remove":
            return ""
        if kind == "generalise":
            return "[number]" if old[0] in string.digits else "[word]"
        return f"[{kind}]"

    return redacted(text, spans, mark)
