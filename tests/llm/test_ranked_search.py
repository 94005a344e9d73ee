"""Ranked search equals scoring every document for every item term by term."""

import math
import re
from collections import Counter

import pytest

from featurecraft.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain(documents, items, best):
    """``item_id, rank, doc_id, score`` by the formula, pair by pair."""
    held = [(i, counted(t)) for i, t in documents]
    total, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    frequency = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in {r for r in items if r[1] is not None}:
        scored = []
        for doc, c in held:
            m = 25 + 75 * c.total() * total // max(1, length)
            score = sum(k * math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, k in counted(text).items() if t in c)
            if score > 0:
                scored.append((-score, doc is not None, doc or 0))
        rows += [(item, rank, d if known else None, -s) for rank, (s, known, d) in enumerate(sorted(scored)[:best], 1)]
    return rows


def same(found, want):
    def key(row):
        return [(v is not None, v or 0) for v in row]
    assert sorted([tuple(r) for r in found.collect()], key=key) == sorted(want, key=key)


ITEMS = [(1, "one two THREE"), (2, "élan, the ß end"), (3, None), (4, ""), (5, "nothing like it"), (None, "one"), (1, "one two THREE"), (1, "two")]


@pytest.mark.parametrize("per_pass", [3, 256])
def test_equals_plain_scoring(spark, rows, documents, per_pass):
    words = sorted({w for _, t, *_ in rows for w in (t or "").split()[:60]})
    # items that share many terms, some of them repeated
    items = ITEMS + [(100 + k, " ".join(words[:200 + k] + words[5 * k:5 * k + 20] * 2)) for k in range(8)]
    table = spark.createDataFrame([(i, t, "own") for i, t in items], "item_id long, text string, doc_id string")
    same(ranked_search.rank_documents(documents, table, best=7, queries_per_pass=per_pass), plain([r[:2] for r in rows], items, 7))


def test_empty_tables(spark, documents, nothing):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert ranked_search.rank_documents(nothing, items).isEmpty()
    assert ranked_search.rank_documents(documents, items.limit(0)).isEmpty()


def test_sharing_saves_additions_and_keeps_every_term():
    queries = [Counter({t: 1 for t in range(k, k + 20)}) | Counter({50: 2}) for k in range(6)]
    frequency = {t: 90 for t in range(60)}
    sharing = ranked_search.share(queries, frequency, 100)
    assert sharing.feeds and len(sharing.own) < sum(map(len, queries))
    held = [Counter() for _ in range(sharing.nodes)]
    for node, term, times in sharing.own.tolist():
        held[node][term] += times
    for shared, fed in sharing.feeds:
        held[fed] += held[shared]
    assert held[:6] == queries
