"""Word-pair losses against a plain count over all texts."""

import math
from collections import Counter

import pytest

from featurecraft.llm import word_model


def plain_losses(rows, chosen):
    """Losses of every text from counters, leaving out the text's own words."""
    texts = [(i, (t or "").lower().split()) for i, t in rows]
    result = []
    for k, (i, words) in enumerate(texts):
        losses = []
        for corpus in ([j for j, (d, _) in enumerate(texts) if d in chosen], range(len(texts))):
            others = [texts[j][1] for j in corpus if j != k]
            pairs = Counter(p for w in others for p in zip(["", *w], w))
            firsts, seconds = Counter(), Counter()
            for (a, b), n in pairs.items():
                firsts[a] += n
                seconds[b] += n
            total = sum(seconds.values()) + word_model.VOCABULARY
            losses.append([-math.log2((pairs[a, b] + word_model.PRIOR * (seconds[b] + 1) / total) / (firsts[a] + word_model.PRIOR))
                           for a, b in zip(["", *words], words)])
        result.append((i, len(words), *[sum(x) / len(x) if x else None for x in losses]))
    return result


@pytest.mark.parametrize("block_words, shard_pairs", [(word_model.BLOCK_WORDS, word_model.SHARD_PAIRS), (300, 500)])
def test_losses_equal_plain_counts(spark, rows, monkeypatch, block_words, shard_pairs):
    monkeypatch.setattr(word_model, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(word_model, "SHARD_PAIRS", shard_pairs)
    own = [(r[0], r[1]) for r in rows if r[0] != 206] + [(None, "one one one two"), (207, "one " * 500)]
    chosen = [i for i in range(0, 300, 3)]
    docs = spark.createDataFrame(own, "doc_id long, text string").repartition(3)
    found = word_model.compare(docs, spark.createDataFrame([(i,) for i in chosen + [None, 3]], "id long")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2] or 0)
    expected = sorted(plain_losses(own, set(chosen)), key=key)
    assert len(found) == len(expected)
    for got, wanted in zip(sorted(map(tuple, found), key=key), expected):
        assert got[:2] == wanted[:2]
        assert got[2:] == pytest.approx(wanted[2:], abs=1e-4) if wanted[1] else got[2:] == (None, None)
