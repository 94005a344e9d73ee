"""Quality rules against plain counting, and the laws of the shards."""

import re
from collections import Counter

from pyspark.sql import functions as F

from featurecraft.llm import quality_rules, shards

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    w = WORD.findall(text)
    windows = list(zip(w, w[1:], w[2:]))
    often = Counter(windows)
    covered = {i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), text.count("!"), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measurements_equal_plain_counting(spark, documents):
    odd = ["a b c a b c", "a b c d a b c", "x x x x", "a b\na b\n\n \na b", "# | a!! <b>", "a b c b c a b", "  a b", "a b c x a b c y b c x"]
    texts = documents.select("text").unionByName(spark.createDataFrame([(t,) for t in odd], "text string"))
    for r in quality_rules.rule_ledger(texts).collect():
        assert measured(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_exclamations, r.n_lines, r.n_dup_lines, r.n_repeat_words)


def test_policies_and_ablation_read_the_failure_bits(documents, nothing):
    ledger = quality_rules.rule_ledger(documents).select("text", "n_words", "n_repeat_words", "failures").cache()
    policy = quality_rules.POLICIES["base"]
    bad = [(r.n_words < 50, 100 * r.n_repeat_words > 50 * r.n_words) for r in ledger.collect()]
    assert ledger.where(~quality_rules.passes(policy)).count() == sum(a or b for a, b in bad)
    found = {r["rule"]: (r.failed, r.failed_alone) for r in quality_rules.ablation(ledger, policy).collect()}
    assert found == {"few_words": (sum(a for a, _ in bad), sum(a and not b for a, b in bad)),
                     "repeated_words": (sum(b for _, b in bad), sum(b and not a for a, b in bad))}
    kept = quality_rules.keep_passing(documents)
    assert kept.columns == documents.columns and kept.where("n_words = 'own'").count() == kept.count() > 0
    assert quality_rules.keep_passing(nothing).count() == 0


def test_shards_are_equal_and_keep_the_mixture(documents, nothing):
    n, total = 5, documents.count()
    placed = shards.interleave(documents, n).cache()
    sizes = placed.groupBy("shard").agg(F.count("*").alias("n"), F.min("slot").alias("low"), F.max("slot").alias("high"),
                                        F.count_distinct("slot").alias("slots")).collect()
    assert len(sizes) == n and all(r.low == 0 and r.high == r.n - 1 and r.slots == r.n for r in sizes)
    assert {r.n for r in sizes} <= {total // n, total // n + 1}
    share = placed.where("source = 'big'").count() / n
    assert all(abs(r["count"] - share) <= 2 for r in placed.where("source = 'big'").groupBy("shard").count().collect())
    again = shards.interleave(documents.repartition(7), n)
    assert placed.exceptAll(again).count() == 0
    assert shards.interleave(nothing, n).count() == 0
