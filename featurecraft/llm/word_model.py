"""Word-pair models of two corpora, counted over all texts and looked up in shards.

The words of both corpora share one vocabulary, which has a bounded size; what the models know about
pairs of words grows with the corpus and is never held in one place. Texts are encoded as word numbers
and gathered in blocks. Every block sends its distinct pairs, each once, to the shard that the pair's
hash names. Shards add up the counts of all blocks and answer each block with the sums, in the order
in which it asked. However frequent a pair is, a shard receives it once a block.

A pair's probability mixes its share among the pairs with the same first word with the second word's
own share, which weighs as much as ``PRIOR`` occurrences of the first word. A document's own words are
left out of the counts that score it, so that no text vouches for itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from featurecraft.llm.storage import stored

#: Numbers of words, including those for the beginning of a text and for all words not listed.
VOCABULARY = 1 << 16
#: Longer words are never listed, which bounds the size of the vocabulary.
LONGEST_WORD = 64
#: Words that a block gathers, and pairs that a shard receives, about.
BLOCK_WORDS, SHARD_PAIRS = 1_000_000, 4_000_000
PRIOR = 50.0
_BEGIN, _OTHER = 0, 1
_WORDS_HELD = 1_000_000


class Totals(NamedTuple):
    """Occurrences of every word, and of every word as the first of a pair."""

    words: np.ndarray
    firsts: np.ndarray


def fit_vocabulary(texts: DataFrame) -> dict[str, int]:
    """Numbers of the most frequent words over all rows of the one column of ``texts``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            kept = [(w, n) for w, n in seen.items() if len(w) <= LONGEST_WORD]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                              names=["word", "n"])

        seen = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update((text.as_py() or "").lower().split())
                if len(seen) > _WORDS_HELD:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    frequent = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - 2).toArrow().column("word").to_pylist()
    return {word: i for i, word in enumerate(frequent, 2)}


def _encoded(documents: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``doc_id, words``: the numbers of a text's words, two bytes each."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            words = [np.array([number(w, _OTHER) for w in (t.as_py() or "").lower().split()], np.uint16).tobytes()
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())], names=["doc_id", "words"])

    return documents.mapInArrow(rows, StructType([documents.schema["doc_id"], StructField("words", BinaryType())]))


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows ``doc_id, words, chosen`` gathered in blocks: ``block, doc_ids, chosen, lengths, words``."""
    schema = StructType([
        StructField("block", LongType()), StructField("doc_ids", ArrayType(rows.schema["doc_id"].dataType)),
        StructField("chosen", ArrayType(BooleanType())), StructField("lengths", ArrayType(IntegerType())),
        StructField("words", BinaryType())])

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            ids, words, chosen = zip(*held)
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.array([ids], pa.list_(id_type)), pa.array([chosen], pa.list_(pa.bool_())),
                 pa.array([[len(w) // 2 for w in words]], pa.list_(pa.int32())), pa.array([b"".join(words)])],
                names=schema.names)

        number, held, size, id_type = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                held.append(row)
                size += len(row[1]) // 2 + 10  # a text without words takes room too
                if size >= BLOCK_WORDS:
                    yield block()
                    number, held, size = number + 1, [], 0
        if held:
            yield block()

    return rows.mapInArrow(gathered, schema)


class _Block(NamedTuple):
    """A block's texts one after the other: pairs of words, the text of each, and whether it is chosen."""

    pairs: np.ndarray
    text: np.ndarray
    chosen: np.ndarray

    @classmethod
    def read(cls, chosen: pa.Scalar, lengths: pa.Scalar, words: pa.Scalar) -> _Block:
        lengths = lengths.values.to_numpy()
        second = np.frombuffer(words.as_py(), np.uint16).astype(np.uint32)
        first = np.roll(second, 1)
        first[(np.cumsum(lengths) - lengths)[lengths > 0]] = _BEGIN
        text = np.repeat(np.arange(len(lengths)), lengths)
        return cls(first << 16 | second, text, chosen.values.to_numpy(zero_copy_only=False)[text])


def _totals(blocks: DataFrame) -> tuple[Totals, Totals]:
    """Totals of all texts and of the chosen ones: a row per word of the vocabulary."""
    names = ["words", "firsts", "chosen_words", "chosen_firsts"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, VOCABULARY), np.int64)
        for batch in batches:
            for row in zip(*batch.columns):
                block = _Block.read(*row)
                for i, pairs in enumerate((block.pairs, block.pairs[block.chosen])):
                    sums[2 * i] += np.bincount(pairs & 0xFFFF, minlength=VOCABULARY)
                    sums[2 * i + 1] += np.bincount(pairs >> 16, minlength=VOCABULARY)
        seen = np.flatnonzero(sums[:2].any(0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[:, seen])], names=["word", *names])

    rows = (blocks.select("chosen", "lengths", "words").mapInArrow(counted, "word long, " + ", ".join(f"{n} long" for n in names))
            .groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    sums = np.zeros((4, VOCABULARY), np.int64)
    sums[:, rows["word"].to_numpy()] = [rows[n].to_numpy() for n in names]
    return Totals(*sums[:2]), Totals(*sums[2:])


def _by_shard(pairs: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of distinct pairs by shard, and where in it each shard begins and the last one ends."""
    shard = (pairs * np.uint32(2654435761)).astype(np.uint64) * np.uint64(shards) >> np.uint64(32)
    return np.argsort(shard, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(shard.astype(np.int64), minlength=shards))])


def _pair_counts(blocks: DataFrame, shards: int) -> DataFrame:
    """``block, counts``: per shard, how often all texts and the chosen ones hold the block's pairs."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *row in zip(*batch.columns):
                block = _Block.read(*row)
                pairs, place, n = np.unique(block.pairs, return_inverse=True, return_counts=True)
                chosen = np.bincount(place[block.chosen], minlength=len(pairs))
                order, ends = _by_shard(pairs, shards)
                parts = [(k, order[a:b]) for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
                columns = [pa.array([v[p].astype(t).tobytes() for _, p in parts], pa.binary())
                           for v, t in ((pairs, np.uint32), (n, np.uint32), (chosen, np.uint32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k for k, _ in parts], pa.int32()), pa.array([number.as_py()] * len(parts), pa.int64()), *columns],
                    names=["shard", "block", "pairs", "n", "chosen"])

    def added(table: pa.Table) -> pa.Table:
        joined = lambda name: np.frombuffer(b"".join(table[name].to_pylist()), np.uint32)
        _, place = np.unique(joined("pairs"), return_inverse=True)
        sums = [np.bincount(place, joined(name)).astype(np.float32)[place] for name in ("n", "chosen")]
        ends = np.cumsum([len(p.as_py()) // 4 for p in table["pairs"]])[:-1]
        answers = [[part.tobytes() for part in np.split(s, ends)] for s in sums]
        return pa.table({"shard": table["shard"], "block": table["block"], "n": pa.array(answers[0], pa.binary()),
                         "chosen": pa.array(answers[1], pa.binary())})

    answers = (blocks.select("block", "chosen", "lengths", "words")
               .mapInArrow(asked, "shard int, block long, pairs binary, n binary, chosen binary")
               .groupBy("shard").applyInArrow(added, "shard int, block long, n binary, chosen binary"))
    return answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shard", "n", "chosen"))).alias("counts"))


def _within(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """How often the key at each place occurs in the same text."""
    _, place, n = np.unique(text.astype(np.uint64) << np.uint64(32) | keys, return_inverse=True, return_counts=True)
    return n[place]


def _losses(pairs: np.ndarray, counts: np.ndarray, own: tuple[np.ndarray, ...], totals: Totals) -> np.ndarray:
    """Bits that the second word of each pair costs after the first, without the text's ``own`` counts."""
    first, second = pairs >> 16, pairs & 0xFFFF
    of_pair, of_first, of_second, length = own
    alone = (totals.words[second] - of_second + 1) / (totals.words.sum() - length + VOCABULARY)
    return -np.log2((np.maximum(counts - of_pair, 0) + PRIOR * alone) / (totals.firsts[first] - of_first + PRIOR))


def compare(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, chosen_loss, overall_loss`` of every row of ``documents(doc_id, text)``.

    Losses are mean bits a word under a model of the texts whose ids are in the one column of
    ``chosen``, and under one of all texts. A NULL or blank text has no tokens and NULL losses.
    """
    encoded = _encoded(documents, fit_vocabulary(documents.select("text")))
    # by a sort at every size: a list of ids that is broadcast while it is small would not stay so
    ids = chosen.toDF("__chosen").distinct().hint("merge")
    marked = encoded.join(ids, F.col("doc_id") == F.col("__chosen"), "left").select(
        "doc_id", "words", F.col("__chosen").isNotNull().alias("chosen"))
    blocks = stored(_blocks(marked), "word_blocks")
    overall, of_chosen = _totals(blocks)
    shards = max(1, -(-int(overall.words.sum()) // SHARD_PAIRS))
    shared = documents.sparkSession.sparkContext.broadcast((overall, of_chosen))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overall, of_chosen = shared.value
        for batch in batches:
            for doc_ids, *row, counts in zip(*batch.columns):
                block = _Block.read(*row)
                n = np.bincount(block.text, minlength=len(doc_ids.values))
                pairs, place = np.unique(block.pairs, return_inverse=True)
                order, _ = _by_shard(pairs, shards)
                own = (_within(block.text, block.pairs), _within(block.text, block.pairs >> 16),
                       _within(block.text, block.pairs & 0xFFFF), n[block.text])
                means = []
                for name, totals, held in (("chosen", of_chosen, block.chosen), ("n", overall, True)):
                    found = np.empty(len(pairs), np.float32)
                    found[order] = np.frombuffer(b"".join(c[name] for c in counts.as_py() or []), np.float32)
                    losses = _losses(block.pairs, found[place], tuple(o * held for o in own), totals)
                    means.append(np.bincount(block.text, losses, len(n)) / np.maximum(n, 1))
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(n, pa.int64()), *[pa.array(m, pa.float64(), mask=n == 0) for m in means]],
                    names=["doc_id", "n_tokens", "chosen_loss", "overall_loss"])

    return (blocks.join(_pair_counts(blocks, shards), "block", "left").select("doc_ids", "chosen", "lengths", "words", "counts")
            .mapInArrow(scored, StructType([
                documents.schema["doc_id"], *StructType.fromDDL("n_tokens long, chosen_loss double, overall_loss double")])))
