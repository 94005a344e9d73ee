"""Rank all documents for each of many query texts, with the terms that queries share added up once.

A document's score for a query is a sum over the query's terms, and queries share many of them. So the
queries are mined for term sets that several hold. Each shared set becomes a node that feeds the queries
and sets it was taken from. For a document every node's partial sum is formed once, then the sums flow
along this graph to the queries.

Documents are read once for the query terms they hold. Scores are whole numbers, so they do not depend on
the order of adding.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurecraft.llm.storage import stored

#: Queries that one pass over the documents answers.
QUERIES_PER_PASS = 256
#: Partial sums that a task holds at once.
_CELLS = 1 << 22

#: Bytes of UTF-8 text with everything that separates terms as a space, and A-Z in small letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, ASCII letters in lower case."""
    return text.encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass(frozen=True)
class Sharing:
    """The graph of partial sums. Nodes are numbered so that the first are the queries.

    ``own`` lists (node, term, times) in order of the terms. ``feeds`` lists (shared node, node that it
    feeds), such that all sums a node receives come before those it passes on.
    """

    nodes: int
    own: np.ndarray
    feeds: list[tuple[int, int]]


def share(queries: list[Counter], frequency: dict[int, int], documents: int) -> Sharing:
    """Mine the queries' terms for shared sets while one saves additions.

    ``queries`` count their term numbers. A set that two nodes share saves as many additions as there are
    documents for its terms together, and costs one addition a document for the node it adds.
    """
    entries = sorted({e for q in queries for e in q.items()})
    place = {e: i for i, e in enumerate(entries)}
    held = np.zeros((len(queries), len(entries)), bool)
    for row, query in zip(held, queries):
        row[[place[e] for e in query.items()]] = True
    weight = np.array([frequency.get(term, 0) for term, _ in entries], np.float64)
    saved = (held * weight) @ held.T.astype(np.float64)
    np.fill_diagonal(saved, 0)
    feeds = []
    while saved.size and saved.max() > documents:
        pair = list(np.unravel_index(saved.argmax(), saved.shape))
        common = held[pair[0]] & held[pair[1]]
        # every other node that holds the whole set takes it too
        takers = np.flatnonzero((held[:, common]).all(1))
        feeds += [(len(held), int(t)) for t in takers]
        held[takers] &= ~common
        held = np.vstack([held, common])
        saved = np.pad(saved, (0, 1))
        changed = np.append(takers, len(held) - 1)
        saved[changed] = (held[changed] * weight) @ held.T.astype(np.float64)
        saved[:, changed] = saved[changed].T
        np.fill_diagonal(saved, 0)
    own = np.array([(node, *entries[e]) for e, node in np.argwhere(held.T)], np.int64).reshape(-1, 3)
    # a node gets its sums from nodes made after it, so passing on starts at the last
    return Sharing(len(held), own, sorted(feeds, reverse=True))


def _postings(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: number of all terms, and the vocabulary's terms with their counts."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            totals, ends, numbers, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms(text.as_py() or "")
                held = Counter(words)
                hits = held.keys() & number.keys()
                totals.append(len(words))
                numbers += [number[t] for t in hits]
                counts += [held[t] for t in hits]
                ends.append(len(numbers))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(counts, pa.int32()))],
                names=["doc_id", "n", "terms", "counts"])

    return documents.mapInArrow(found, "doc_id long, n long, terms array<int>, counts array<int>")


def _scores(sharing: Sharing, queries: int, rows: np.ndarray, numbers: np.ndarray, gains: np.ndarray, n_rows: int) -> np.ndarray:
    """Scores by query and row, from the gains of the terms that the rows hold."""
    nodes, listed, times = sharing.own.T
    first, last = np.searchsorted(listed, numbers), np.searchsorted(listed, numbers, "right")
    uses = last - first
    at = np.arange(uses.sum()) + np.repeat(first - (np.cumsum(uses) - uses), uses)
    sums = np.zeros(sharing.nodes * n_rows, np.int64)
    np.add.at(sums, nodes[at] * n_rows + np.repeat(rows, uses), times[at] * np.repeat(gains, uses))
    sums = sums.reshape(sharing.nodes, n_rows)
    for shared, fed in sharing.feeds:
        sums[fed] += sums[shared]
    return sums[:queries]


def _leading(query: np.ndarray, known: np.ndarray, doc: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` highest scores of each query, equal ones by document id."""
    order = np.lexsort((doc, known, -score, query))
    rank = np.arange(len(order)) - np.searchsorted(query[order], query[order])
    return order[rank < best]


def _best_documents(postings: DataFrame, sharing: Sharing, queries: int, weights: np.ndarray, n_docs: int,
                    n_terms: int, best: int) -> DataFrame:
    """``query, doc_id, score``: the leading documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast((sharing, weights))
    step = max(1, _CELLS // max(1, sharing.nodes))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sharing, weights = shared.value
        leaders = [np.empty(0, np.int64)] * 4
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                known = part.column(0).is_valid().to_numpy(zero_copy_only=False).astype(np.int64)
                doc = part.column(0).fill_null(0).to_numpy()
                numbers, counts = (part.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                rows = np.repeat(np.arange(len(doc)), np.diff(part.column(2).offsets.to_numpy()))
                length = 100 - 75 + 75 * part.column(1).to_numpy() * n_docs // n_terms
                gains = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 8 * length[rows]))
                scores = _scores(sharing, queries, rows, numbers, gains, len(doc))
                least = np.partition(scores, max(0, len(doc) - best), axis=1)[:, max(0, len(doc) - best)]
                query, row = np.nonzero((scores > 0) & (scores >= least[:, None]))
                leaders = [np.concatenate(p) for p in zip(leaders, (query, known[row], doc[row], scores[query, row]))]
                lead = _leading(*leaders, best)
                leaders = [column[lead] for column in leaders]
        query, known, doc, score = leaders
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(doc, mask=known == 0), pa.array(score)], names=["query", "doc_id", "score"])

    return postings.mapInArrow(ranked, "query int, doc_id long, score long")


def _answer(documents: DataFrame, queries: list[tuple[int | None, str]], best: int) -> DataFrame:
    """The leading documents for a bounded list of queries."""
    spark = documents.sparkSession
    counted = [Counter(terms(text)) for _, text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted({t for c in counted for t in c}))}
    postings = stored(_postings(documents, vocabulary), "postings")
    totals = postings.agg(F.count_if(F.col("n") > 0).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holding = postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # a row per query term
    frequency = {r["term"]: r["count"] for r in holding}
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * frequency.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], np.int64)
    sharing = share([Counter({vocabulary[t]: k for t, k in c.items()}) for c in counted], frequency, totals["docs"])
    found = _best_documents(postings, sharing, len(queries), weights, totals["docs"], max(1, totals["terms"]), best)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], "query int, item_id long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= best)
            .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))


def rank_documents(documents: DataFrame, items: DataFrame, best: int = 10, doc_id: str = "doc_id", item_id: str = "item_id",
                   text: str = "text", queries_per_pass: int = QUERIES_PER_PASS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents with a score above 0 for each item.

    A term that ``df`` of ``N`` documents hold weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))`` and gains
    ``w * (10^9 tf div (1000 tf + 8 m))`` in a document that holds it ``tf`` times, where ``m`` is 25 plus 75
    times the document's length over the mean length. Terms that an item repeats count as often.

    NULL texts have no terms, so they neither rank nor find anything. Equal scores rank by ascending id,
    rows without one first. Repeated documents each keep their rank. Equal item rows count once; items that
    share an id but not a text are ranked apart. Items are few: about ``queries_per_pass`` of them at a time
    are searched in one pass over the documents.
    """
    docs = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    asked = stored(items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
                   .where(F.col("text").isNotNull()).distinct(), "items")
    passes = max(1, -(-asked.count() // queries_per_pass))
    one = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return reduce(DataFrame.unionByName, [
        _answer(docs, [tuple(r) for r in asked.where(one == k).orderBy("item_id", "text").collect()], best)
        for k in range(passes)])
