"""Quality rules kept as a ledger: measure once, store failure bits, decide later.

``rule_ledger`` evaluates every rule once per document and stores the measurements together with one
bit per failed rule. A policy is a versioned list of rules that reject a document; applying another
policy, or asking what one rule removes on its own, reads only the ledger, never the texts.

Everything is a DataFrame expression over single rows, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecraft.llm.words import shingle_hash, shingle_text, window_starts, words

#: Failure test of each rule over the measurements. A rule's bit is its position in this mapping, so
#: new rules go at the end.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "exclamations": "2 * n_exclamations > n_words",
}

#: Policy versions: the rules whose failure rejects a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_POSITION_BITS = 31
_POSITION = (1 << _POSITION_BITS) - 1


def _repeat_candidates(w: Column) -> Column:
    """Window starts whose hash prefix occurs twice or more: all repeated windows, rarely others.

    Prefix and start share one long, so that one sort of plain numbers brings equal windows together.
    """
    keyed = F.transform(
        window_starts(w, 3),
        lambda i: shingle_hash(w, i, 3).bitwiseAND(F.lit(~_POSITION)).bitwiseOR(i.cast("long")),
    )
    return F.sort_array(keyed)


def _with_equal_neighbour(ordered: Column, key) -> Column:
    """Entries of an ordered array whose key equals that of the entry before or after them."""
    return F.filter(
        ordered,
        lambda x, j: (key(x) == key(F.get(ordered, j - 1))) | (key(x) == key(F.get(ordered, j + 1))),
    )


def _covered(starts: Column, width: int) -> Column:
    """Number of words that lie in the windows of ``width`` words beginning at the ordered ``starts``."""
    steps = F.transform(starts, lambda s, j: F.least(F.lit(width), F.coalesce(F.get(starts, j + 1) - s, F.lit(width))))
    return F.aggregate(steps, F.lit(0), lambda total, step: total + step)


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read, all of type long.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of ``#*$%&|<>``),
    ``n_exclamations``, ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    line) and ``n_repeat_words`` (words inside three-word windows that the text holds twice or more).
    A NULL text has zero of everything.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    staged = documents.select("*", words(F.col(text)).alias("__words"), lines.alias("__lines"))
    staged = staged.withColumn("__keys", _repeat_candidates(F.col("__words")))
    staged = staged.withColumn("__starts", F.transform(
        _with_equal_neighbour(F.col("__keys"), lambda k: F.shiftright(k, _POSITION_BITS)),
        lambda k: k.bitwiseAND(F.lit(_POSITION)).cast("int")))
    # the windows themselves are compared only where their hashes say that some may be equal
    w = F.col("__words")
    staged = staged.withColumn("__windows", F.when(F.size("__starts") > 0, F.sort_array(F.transform(
        "__starts", lambda s: F.struct(shingle_text(w, s, 3).alias("window"), s.alias("start"))))))
    staged = staged.withColumn("__repeats", F.when(F.size("__starts") > 0, F.sort_array(F.transform(
        _with_equal_neighbour(F.col("__windows"), lambda x: x["window"]), lambda x: x["start"]))))
    n_lines = F.size("__lines")
    return staged.select(
        *documents.columns,
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(value, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length(value) - F.length(F.replace(value, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        n_lines.cast("long").alias("n_lines"),
        (n_lines - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.size("__starts") > 0, _covered(F.col("__repeats"), 3)), F.lit(0)).cast("long")
        .alias("n_repeat_words"),
    )


def rule_ledger(documents: DataFrame, text: str = "text", rules: Mapping[str, str] = RULES) -> DataFrame:
    """Measurements of every document and ``failures``: bit ``i`` is set if rule ``i`` fails.

    Columns of ``documents`` named like a measurement or ``failures`` are replaced. One row comes
    back per input row, also for NULL texts, repeated rows and repeated ids.
    """
    taken = {"n_words", "word_chars", "n_symbols", "n_exclamations", "n_lines", "n_dup_lines",
             "n_repeat_words", "failures"} - {text}
    measured = measure(documents.drop(*taken), text)
    bits = [F.when(F.expr(test), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, test in enumerate(rules.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures)


def policy_mask(policy: Iterable[str], rules: Mapping[str, str] = RULES) -> int:
    """The bits of the rules that a policy names."""
    order = list(rules)
    return sum(1 << order.index(name) for name in set(policy))


def passes(policy: Iterable[str], rules: Mapping[str, str] = RULES) -> Column:
    """True where none of the policy's rules failed, from ``failures`` alone."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy, rules)).cast("long")) == 0


def keep_passing(documents: DataFrame, policy: Iterable[str] = POLICIES["v1"], text: str = "text") -> DataFrame:
    """The documents that pass a policy, with all their columns as they were."""
    own = documents.select(F.struct("*").alias("__own"), F.col(text).alias("text"))
    # the row number keeps the optimizer from moving the filter below the measurements, where it would
    # evaluate them once per mention
    ledger = rule_ledger(own).withColumn("__row", F.monotonically_increasing_id())
    return ledger.where(passes(policy) & (F.col("__row") >= 0)).select("__own.*")


def ablation(ledger: DataFrame, policy: Iterable[str], rules: Mapping[str, str] = RULES) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that only this rule rejects.

    Reads the failure bits alone. Rows are first counted per bit pattern, of which there are few.
    """
    policy = list(policy)
    mask = policy_mask(policy, rules)
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    table = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(policy_mask([name], rules)).cast("long").alias("bit"))
        for name in policy])).alias("r")
    return (patterns.select("bits", "count", table)
            .groupBy("r.rule").agg(
                F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
                F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("failed_alone")))
