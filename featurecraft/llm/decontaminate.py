"""Find test items of a benchmark inside documents by MinHash containment search.

A test item is short and a document may be thousands of times longer, so their resemblance says
nothing; what counts is the share of the item's word shingles that the document holds. Items are
partitioned by size, and each keeps a MinHash sketch: its shingles with the smallest hashes. The
sketch length of a partition is chosen so that a document with the wanted containment always holds a
known number of sketch entries. Probing the documents' shingles against the sketches therefore loses
no match; exact containment over the shingles themselves then confirms each candidate.

Only DataFrame operations are used. Documents are not shuffled: their shingles meet the sketches in
place, and only hits move on.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecraft.llm.storage import stored
from featurecraft.llm.words import shingle_hash, shingle_text, window_starts, words

#: Sketch entries (a hash, an item id and two counts each) that one pass over the documents broadcasts.
SKETCH_ENTRIES_PER_PASS = 1_000_000


def _distinct_shingles(w: Column, width: int, form=shingle_hash, shorter: Sequence[int] = ()) -> Column:
    """Distinct shingles of a word array, as hashes or, with ``form=shingle_text``, as text.

    With ``shorter``, shingles of these numbers of words are among them.
    """

    def of(n: int, short: bool = False) -> Column:
        return F.transform(window_starts(w, n, short), lambda i: form(w, i, n))

    return F.array_distinct(F.concat(of(width, short=True), *[of(n) for n in shorter]) if shorter else of(width, short=True))


def item_sketches(items: DataFrame, width: int = 5, percent: int = 80, item_id: str = "item_id",
                  text: str = "text") -> DataFrame:
    """One row per item and sketch entry: ``item_id, n_words, size_class, needed, hash``.

    ``size_class`` halves and doubles with the number of distinct shingles. An item of n shingles may
    lack ``m = n - ceil(n * percent / 100)`` of them in a matching document, so a sketch of k entries
    has at least ``needed = k - m`` there. k is twice the largest m of the class, plus one.
    """
    sized = (items.select(F.col(item_id).alias("item_id"), words(F.lower(text)).alias("w"))
             .select("item_id", F.size("w").alias("n_words"), F.sort_array(_distinct_shingles(F.col("w"), width)).alias("hashes"))
             .withColumn("n", F.size("hashes")).where("n > 0")
             .withColumn("size_class", F.floor(F.log2(F.col("n"))).cast("int")))
    lacking = F.floor(F.col("n") * (100 - percent) / 100).cast("int")
    most_lacking = F.floor((F.pow(F.lit(2), F.col("size_class") + 1) - 1) * (100 - percent) / 100).cast("int")
    length = F.least(F.col("n"), 2 * most_lacking + 1)
    return sized.select("item_id", "n_words", "size_class", (length - lacking).alias("needed"),
                        F.explode(F.slice("hashes", 1, length)).alias("hash"))


def find_contained(documents: DataFrame, items: DataFrame, width: int = 5, percent: int = 80,
                   doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
                   entries_per_pass: int = SKETCH_ENTRIES_PER_PASS, least_words: int = 3) -> DataFrame:
    """Pairs of a document and a test item of which it holds ``percent`` of the shingles or more.

    Returns ``doc_id, item_id, n_shingles`` (distinct shingles of the item), ``n_shared`` and
    ``containment``. Shingles are ``width`` words in lower case. An item with fewer words is one shingle,
    and documents are searched for shingles of that length too. Items under ``least_words`` words occur in
    ordinary text; they match only texts that consist of them. NULL and blank texts match nothing. Documents or items that share an id give one row, with the highest containment. More
    items than one broadcast may hold are searched in further passes over the documents.
    """
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    items = items.select(F.col(item_id).alias("item_id"), F.col(text).alias("text"))
    sketches = stored(item_sketches(items, width, percent), "sketches")
    passes = max(1, -(-sketches.count() // entries_per_pass))

    short = sketches.where((F.col("n_words") >= least_words) & (F.col("n_words") < width)).select("n_words").distinct()
    short = sorted(r[0] for r in short.collect())  # fewer than ``width`` lengths

    shingles = (docs.select("doc_id", words(F.lower("text")).alias("w"))
                .select("doc_id", F.explode(_distinct_shingles(F.col("w"), width, shorter=short)).alias("hash")))
    hits = reduce(DataFrame.unionByName, [
        shingles.join(F.broadcast(sketches.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)), "hash")
        for k in range(passes)])
    candidates = stored(hits.groupBy("doc_id", "item_id").agg(F.count("*").alias("n"), F.min("needed").alias("needed"))
                        .where("n >= needed").select(F.col("doc_id").alias("asked_id"), "item_id"), "candidates")

    wanted = items.select(F.col("item_id").alias("wanted_id"), words(F.lower("text")).alias("item_words"))
    pairs = (docs.join(candidates, F.col("doc_id").eqNullSafe(F.col("asked_id")))
             .join(wanted, F.col("item_id").eqNullSafe(F.col("wanted_id")))
             .select("doc_id", "item_id", "item_words", words(F.lower("text")).alias("doc_words"))
             .select("doc_id", "item_id", _distinct_shingles(F.col("item_words"), width, shingle_text).alias("wanted"),
                     _distinct_shingles(F.col("doc_words"), width, shingle_text, short).alias("held"))
             .select("doc_id", "item_id", F.size("wanted").alias("n_shingles"),
                     F.size(F.array_intersect("wanted", "held")).alias("n_shared")))
    best = F.max(F.struct((F.col("n_shared") / F.col("n_shingles")).alias("containment"), "n_shingles", "n_shared"))
    # filtered after the aggregate: before it, the optimizer would repeat the shingling inside the filter
    return (pairs.groupBy("doc_id", "item_id").agg(best.alias("best"))
            .where(F.col("best.n_shared") * 100 >= F.col("best.n_shingles") * percent)
            .select("doc_id", "item_id", "best.n_shingles", "best.n_shared", "best.containment"))
