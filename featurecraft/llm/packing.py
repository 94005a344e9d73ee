"""Pack documents into training sequences of a fixed length, in order, with the cheapest cuts.

Documents stay in table order and follow each other without gaps. Where one sequence ends and the
next begins is chosen by dynamic programming: a cut between documents is free, one after a sentence
costs a little, one inside a sentence costs much, and every unused place of a sequence costs one. Over
the possible cuts the best start of a sequence is the minimum of a sliding window, which a monotone
queue yields in constant time per cut.

Every task packs the documents of its own partition; nothing is shuffled. A task holds some megabytes
of text and the unfinished sequence of the batch before.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecraft.llm.encoding import Encoder, portions

#: Cost of a cut, in unused places of a sequence.
AFTER_SENTENCE, INSIDE_SENTENCE = 16, 256
#: Ids between possible cuts inside a sentence that is longer than this.
STEP = 64
#: Bytes of text that are encoded at a time; encoding takes some 30 times as much memory.
ENCODED = 2 << 20

_SCHEMA = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def choose_cuts(positions: list[int], penalties: list[int], size: int) -> list[int]:
    """Ends of the sequences with the least padding plus penalties, as ascending positions.

    ``positions`` begins with 0, ends with the number of ids and never leaves a gap over ``size``.
    The cost of filling up to a cut plus its position is what the queue keeps: adding a sequence
    raises it by ``size`` and the cut's penalty, wherever the sequence began.
    """
    back = [0] * len(positions)
    queue = deque([(0, 0)])
    for j in range(1, len(positions)):
        least = positions[j] - size
        while positions[queue[0][1]] < least:
            queue.popleft()
        cost, back[j] = queue[0]
        cost += size + penalties[j]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, j))
    cuts, j = [], len(positions) - 1
    while j > 0:
        cuts.append(positions[j])
        j = back[j]
    return cuts[::-1]


def possible_cuts(sentence_ends: np.ndarray, document_ends: np.ndarray, total: int) -> tuple[list[int], list[int]]:
    """Positions and penalties of all cuts: after documents, after sentences, and in long sentences."""
    positions = np.unique(np.concatenate([[0], sentence_ends, document_ends, [total]]))
    gaps = np.diff(positions)
    inside = [np.arange(positions[i] + STEP, positions[i + 1], STEP) for i in np.flatnonzero(gaps > STEP)]
    positions = np.unique(np.concatenate([positions, *inside]))
    penalties = np.full(len(positions), INSIDE_SENTENCE)
    penalties[np.isin(positions, sentence_ends)] = AFTER_SENTENCE
    penalties[np.isin(positions, document_ends)] = 0
    return positions.tolist(), penalties.tolist()


class _Packer:
    """Packs the batches of one partition. ``rest`` is the unfinished last sequence."""

    def __init__(self, size: int, ends_sentence: np.ndarray, first_sequence: int):
        self.size, self.ends_sentence, self.sequence = size, ends_sentence, first_sequence
        self.ids = np.empty(0, np.int32)
        # of each document in ids: row id, ids before this stretch, length of the stretch, all its ids
        self.doc_id, self.doc_null = np.empty(0, np.int64), np.empty(0, bool)
        self.start, self.length, self.total = (np.empty(0, np.int64) for _ in range(3))

    def add(self, doc_id: np.ndarray, doc_null: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.ids = np.concatenate([self.ids, ids])
        self.doc_id, self.doc_null = np.concatenate([self.doc_id, doc_id]), np.concatenate([self.doc_null, doc_null])
        self.start = np.concatenate([self.start, np.zeros(len(lengths), np.int64)])
        self.length, self.total = np.concatenate([self.length, lengths]), np.concatenate([self.total, lengths])

    def take(self, last: bool) -> pa.RecordBatch | None:
        """Pieces of all finished sequences; with ``last`` also of the one that is not full."""
        ends = np.cumsum(self.length)
        cuts = np.array(choose_cuts(*possible_cuts(
            np.flatnonzero(self.ends_sentence[self.ids]) + 1, ends, len(self.ids)), self.size), np.int64)
        if not last:
            cuts = cuts[:-1]
        if not len(cuts):
            return None
        bounds = np.unique(np.concatenate([[0], ends[ends < cuts[-1]], cuts]))
        begin, document = bounds[:-1], np.searchsorted(ends, bounds[:-1], side="right")
        sequence = np.searchsorted(cuts, begin, side="right")
        data = np.ascontiguousarray(self.ids[: cuts[-1]], "<i4")
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(begin), [None, pa.py_buffer(bounds * 4), pa.py_buffer(data)]).cast(pa.binary())
        out = pa.RecordBatch.from_arrays([
            pa.array(self.doc_id[document], mask=self.doc_null[document]),
            pa.array(self.start[document] + begin - (ends - self.length)[document]), pieces,
            pa.array(self.total[document]), pa.array(self.sequence + sequence),
            pa.array(begin - np.concatenate([[0], cuts])[sequence])],
            names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])
        self.sequence += len(cuts)
        used = int(cuts[-1])
        first = int(np.searchsorted(ends, used, side="right"))
        if first < len(ends):
            done = used - int(ends[first] - self.length[first])
            self.start[first] += done
            self.length[first] -= done
        self.ids = self.ids[used:]
        for name in ("doc_id", "doc_null", "start", "length", "total"):
            setattr(self, name, getattr(self, name)[first:])
        return out


def pack(documents: DataFrame, model: str, end_id: int, size: int = 4096, doc_id: str = "doc_id",
         text: str = "text") -> DataFrame:
    """Pieces of documents, each with its place in a sequence of at most ``size`` ids.

    Returns ``doc_id, start`` (ids of the document before the piece), ``ids`` (32-bit little-endian),
    ``doc_tokens`` (all ids of the document), ``sequence_id`` and ``offset``. ``model`` is the content
    of a tokenizer file; ``end_id`` closes each document, so a NULL or empty text is that one id.
    Repeated rows are packed as often as they occur. Sequence ids are unique but not consecutive.
    """

    shared = documents.sparkSession.sparkContext.broadcast(Encoder(model, end_id))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value
        vocabulary = encode.tokenizer.get_vocab()
        ends_sentence = np.zeros(max(*vocabulary.values(), end_id) + 1, bool)
        ends_sentence[[i for token, i in vocabulary.items() if token.removesuffix("</w>").endswith((".", "!", "?", "。"))]] = True
        packer = _Packer(size, ends_sentence, TaskContext.get().partitionId() << 40)
        for batch in portions(batches, column=1):
            for part in portions([batch], column=1, size=ENCODED):
                row_id = part.column(0)
                packer.add(row_id.fill_null(0).to_numpy(), row_id.is_null().to_numpy(zero_copy_only=False), *encode(part.column(1)))
            if (out := packer.take(last=False)) is not None:
                yield out
        if len(packer.ids):
            yield packer.take(last=True)

    return documents.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(packed, _SCHEMA)
