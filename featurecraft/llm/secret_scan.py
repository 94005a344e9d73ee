"""Find credentials in text, by patterns and by a small character network.

Patterns find assignments to names like ``password``, access keys and long hexadecimal strings. Other
credentials have no fixed form, but look unlike prose. A convolutional network reads every long run of
key characters together with the characters around it. It starts from a few labelled candidates of every
kind and is then trained on all of them, in shards whose weights are averaged. Its outputs are calibrated to
probabilities on all held-out candidates, and the threshold is the highest that still finds the wanted share
of held-out credentials.

Patterns supply the labels, so the network must not learn the patterns themselves: what a pattern goes
by, such as ``token =``, is cut out of the examples, and every confirmed value also appears with random
keys of other forms in its place. Candidates that look like keys but match no pattern are of unknown kind and teach nothing.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from featurecraft.llm.spans import clear_of, redacted
from featurecraft.llm.storage import stored

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "network")
SPAN_TYPE = ArrayType(StructType([
    StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_RUN = re.compile("[A-Za-z0-9+/_.=-]{12,}")
_DIGIT = re.compile("[0-9]")
#: Small letters, capitals and digits in quick turns, as random keys have them.
_MIXED = re.compile("(?:[a-z]{1,4}(?![a-z])|[A-Z]{1,4}(?![A-Z])|[0-9]{1,4}(?![0-9])){5}")
_KEY_CHARACTERS = (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/_-")

#: Characters of a window: some before the candidate, the candidate, and some after it.
BEFORE, INSIDE, AFTER = 16, 48, 6
_WIDTH, _CODES, _DEPTH, _FILTERS = 5, 128, 8, 24
#: Labelled candidates that the network starts from, before it is trained on all.
LABELLED = 8_000
#: How often each kind of candidate is in a batch when the network is trained on all: the rarer ones recur.
_IN_BATCH = {"credential": 48, "digits": 16, "capitals": 16, "words": 112}


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Assignments, access keys and hexadecimal strings, by start and then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8] if "=" in text or ":" in text else []
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], PATTERN_KINDS.index(s[0])))


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 12 or more key characters."""
    return [m.span() for m in _RUN.finditer(text)]


def window(text: str, start: int, end: int) -> str:
    """A candidate between marks with its surroundings, always of the same length."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + "\1" + text[start:min(end, start + INSIDE)].ljust(INSIDE, "\0")
            + "\2" + text[end:end + AFTER].ljust(AFTER, "\0"))


def windows_over(text: str, start: int, end: int) -> list[str]:
    """Windows that cover a whole candidate, each half over the one before it."""
    if end - start <= INSIDE:
        return [window(text, start, end)]
    return [window(text, a, a + INSIDE) for a in (*range(start, end - INSIDE, INSIDE // 2), end - INSIDE)]


def examples(text: str) -> Iterator[tuple[str, int]]:
    """Windows over what patterns confirm, with label 1, and over harmless candidates, with label 0."""
    sure, reached = pattern_spans(text), 0
    for kind, start, end in sure:
        if start < reached:  # part of the one before, whose wording would stand in front of it
            continue
        reached = end
        value = _ASSIGN.match(text, start).start(2) if kind == "assign" else start + 4 * (kind == "access")
        before, after = text[max(0, start - BEFORE):start], text[end:end + AFTER + 1]
        if value > start and text[value - 1] in "\"'":
            after = after.removeprefix(text[value - 1])
        rng = random.Random(text[value:end])
        others = ["".join(rng.choices(characters, k=rng.randint(16, INSIDE))) for characters in _KEY_CHARACTERS]
        for key in (text[value:end], *others):
            for own in windows_over(before + key + after, len(before), len(before) + len(key)):
                yield own, 1
    clear = clear_of(sure)
    for start, end in candidates(text):
        if clear(start, end) and not _MIXED.search(text, start, end):
            for own in windows_over(text, start, end):
                yield own, 0


class Network(NamedTuple):
    """Character embedding, convolution, maximum over places, and a calibrated logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    calibration: np.ndarray = np.array([1.0, 0.0])
    threshold: float = 1.0

    def _places(self, codes: np.ndarray) -> np.ndarray:
        seen = self.embedding[codes]
        return np.concatenate([seen[:, i:codes.shape[1] - _WIDTH + 1 + i] for i in range(_WIDTH)], axis=2)

    def raw(self, codes: np.ndarray) -> np.ndarray:
        pooled = np.maximum((self._places(codes) @ self.filters + self.bias).max(axis=1), 0)
        return pooled @ self.output[:-1] + self.output[-1]

    def probability(self, windows: list[str]) -> np.ndarray:
        parts = [self.raw(encode(windows[i:i + 1024])) for i in range(0, len(windows), 1024)]
        return _logistic(self.calibration[0] * np.concatenate(parts) + self.calibration[1]) if parts else np.empty(0)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def encode(windows: list[str]) -> np.ndarray:
    points = np.frombuffer("".join(windows).encode("utf-32-le", "replace"), np.uint32).reshape(len(windows), -1)
    return np.where(points < _CODES, points, 3).astype(np.int64)


def _trained(weights: list[np.ndarray], batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 0.005) -> Network:
    """Fit all weights by Adam on the logistic loss of batches of codes, labels and what each row weighs."""
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step, (own, truth, importance) in enumerate(batches, 1):
        net = Network(*weights)
        places = net._places(own)
        active = places @ net.filters + net.bias
        best = active.argmax(axis=1)
        row = np.arange(len(own))[:, None]
        top = active[row, best, np.arange(_FILTERS)]
        pooled = np.maximum(top, 0)
        error = _logistic(pooled @ net.output[:-1] + net.output[-1]) - truth
        error = (error * importance).astype(np.float32)
        back = error[:, None] * net.output[:-1] * (top > 0)  # of each filter, at its best place
        chosen = places[row, best]  # rows x filters x inputs
        to_places = back[:, :, None] * net.filters.T[None]
        embedding = np.zeros_like(net.embedding)
        for k in range(_WIDTH):
            np.add.at(embedding, own[row, best + k], to_places[:, :, k * _DEPTH:(k + 1) * _DEPTH])
        gradients = [embedding, np.einsum("nf,nfi->if", back, chosen), back.sum(0),
                     np.append(pooled.T @ error, error.sum()).astype(np.float32)]
        for w, g, m, v in zip(weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return Network(*weights)


def _calibrated(net: Network, raw: np.ndarray, known: np.ndarray, counts: np.ndarray, recall: float) -> Network:
    """``net`` with calibration and threshold from held-out outputs, their labels and how often each occurs."""
    # logistic calibration towards slightly softened labels, by Newton steps
    credentials, harmless = (counts * known).sum(), (counts * (1 - known)).sum()
    soft = np.where(known == 1, (credentials + 1) / (credentials + 2), 1 / (harmless + 2))
    design, at = np.stack([raw, np.ones_like(raw)], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = _logistic(design @ at)
        hessian = (design * (counts * p * (1 - p))[:, None]).T @ design + 1e-6 * np.eye(2)
        at = at + np.clip(np.linalg.solve(hessian, design.T @ (counts * (soft - p))), -1, 1)
    p, often = _logistic(design @ at)[known == 1], counts[known == 1]
    order = np.argsort(p)
    lowest = np.searchsorted(np.cumsum(often[order]), int((1 - recall) * credentials), side="right")
    return net._replace(calibration=at, threshold=float(p[order][lowest]))


def fit(windows: list[str], labels: list[int], recall: float = 0.98, rounds: int = 6, seed: int = 0) -> Network | None:
    """Train on three quarters of the rows, calibrate and choose the threshold on the rest.

    Fewer rows than ``LABELLED`` are read in more ``rounds``, so that training takes as many steps.
    None without at least 20 rows of either kind: then only patterns count.
    """
    truth = np.array(labels, np.float32)
    if min(truth.sum(), (1 - truth).sum()) < 20:
        return None
    held = np.zeros(len(truth), bool)
    for kind in (0, 1):  # the same share of both kinds
        held[np.flatnonzero(truth == kind)[::4]] = True
    codes = encode(windows)
    own, known = codes[~held], truth[~held]
    rng, share = np.random.default_rng(seed), known.mean()
    weights = [rng.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.5, (_CODES, _DEPTH)), (0.15, (_WIDTH * _DEPTH, _FILTERS)), (0.01, _FILTERS), (0.2, _FILTERS + 1))]

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _ in range(max(rounds, rounds * LABELLED // len(truth))):
            order = rng.permutation(len(known))
            for i in range(0, len(order), 128):
                at = order[i:i + 128]
                yield own[at], known[at], np.where(known[at] == 1, 0.5 / share, 0.5 / (1 - share)) / len(at)  # both kinds weigh the same

    net = _trained(weights, batches())
    return _calibrated(net, net.raw(codes[held]).astype(np.float64), truth[held], np.ones(held.sum()), recall)


def labelled_candidates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``kind, place, window`` of the distinct ``examples`` in all documents; ``place`` is a hash of the window.

    Kinds are credentials and harmless candidates with digits, in capitals and of other letters, mostly long words.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = set()
            for text in batch.column(0):
                for own, label in examples(text.as_py() or ""):
                    inside = own[BEFORE:-AFTER]
                    kind = "credential" if label else "digits" if _DIGIT.search(inside) else "capitals" if inside.isupper() else "words"
                    rows.add((kind, zlib.crc32(own.encode("utf-8", "replace")), own))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.string()))],
                                             names=["kind", "place", "window"])

    return stored(documents.select(text).mapInArrow(labelled, "kind string, place long, window string").distinct(), "labelled_candidates")


def _first(rows: DataFrame, limit: int) -> list[tuple[str, int]]:
    """At most ``limit`` windows with labels, by place: half of them credentials, the others in equal parts of the other kinds."""
    sizes = {kind: limit // 2 if kind == "credential" else limit // 6 for kind in _IN_BATCH}
    parts = [rows.where(F.col("kind") == kind).orderBy("place", "window").limit(size) for kind, size in sizes.items()]
    chosen = reduce(DataFrame.unionByName, parts).select("kind", "window").toArrow().to_pylist()
    return sorted(((r["window"], int(r["kind"] == "credential")) for r in chosen), key=lambda r: r[::-1])


def _pass(net: Network, rows: pa.Table) -> Network:
    """``net`` after a pass over a shard, in which every row is in at least one batch."""
    rows = rows.sort_by([("place", "ascending"), ("window", "ascending")])
    windows, kinds = rows["window"].to_pylist(), np.array(rows["kind"].to_pylist())
    places = {kind: at for kind in _IN_BATCH if len(at := np.flatnonzero(kinds == kind))}
    steps = max(-(-len(at) // _IN_BATCH[kind]) for kind, at in places.items())
    drawn = {kind: np.resize(at, (steps, _IN_BATCH[kind])) for kind, at in places.items()}
    truth = np.concatenate([np.full(_IN_BATCH[kind], kind == "credential", np.float32) for kind in places])
    importance = np.concatenate([np.full(_IN_BATCH[kind], (1 / 2 if kind == "credential" else 1 / 6) / _IN_BATCH[kind]) for kind in places])
    batches = ((encode([windows[i] for kind in places for i in drawn[kind][step]]), truth, importance) for step in range(steps))
    return _trained([w.copy() for w in net[:4]], batches, rate=0.001)


def _refined(net: Network, rows: DataFrame, count: int, recall: float = 0.98, passes: int = 1, rows_per_shard: int = 20_000) -> Network:
    """``net`` trained on all of ``labelled_candidates`` but a quarter, on which it is calibrated.

    In a pass each shard trains a copy on its rows, and the copies are averaged.
    """
    shard = F.pmod(F.xxhash64("window"), F.lit(-(-count // rows_per_shard)))
    for _ in range(passes):

        def trained(own: pa.Table) -> pa.Table:
            return pa.table({"weights": pa.array([np.concatenate([w.ravel() for w in _pass(net, own)[:4]])], pa.list_(pa.float32()))})

        copies = rows.where("place % 4 > 0").groupBy(shard).applyInArrow(trained, "weights array<float>")
        means = copies.select(F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(F.avg("weight").alias("weight"))
        flat = np.array([r["weight"] for r in sorted(means.collect())], np.float32)
        ends = np.cumsum([w.size for w in net[:4]])
        net = Network(*[part.reshape(w.shape) for part, w in zip(np.split(flat, ends[:-1]), net[:4])])

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows = batch.column(1).to_pylist()
            for i in range(0, len(windows), 1024):
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:i + 1024], pa.array(net.raw(encode(windows[i:i + 1024])), pa.float64())],
                                                 names=["known", "raw"])

    held = rows.where("place % 4 = 0").select((F.col("kind") == "credential").cast("double").alias("known"), "window")
    # hundredths, rounded down, keep the table small however many rows there are
    steps = held.mapInArrow(outputs, "known double, raw double").groupBy("known", F.floor(F.col("raw") * 100).alias("step")).count().collect()
    known, raw, counts = np.array(sorted(map(tuple, steps)), np.float64).T
    return _calibrated(net, raw / 100, known, counts, recall)

def find_secrets(documents: DataFrame, network: Network | None, text: str = "text", into: str = "spans") -> DataFrame:
    """Add the column ``into`` to every document: pattern findings, and candidates that the network confirms.

    A column of that name is replaced. Candidates that touch a pattern's finding are part of it. One row comes back per input row; a NULL
    text has no spans. Every task reads whole texts; nothing is shuffled.
    """
    documents = documents.drop(into)
    at = documents.columns.index(text)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, open_, windows = [], [], []
            for i, text in enumerate(batch.column(at)):
                text = text.as_py() or ""
                found.append(pattern_spans(text))
                clear = clear_of(found[-1])
                for a, b in candidates(text) if network else ():
                    if clear(a, b):
                        open_.append((i, a, b, len(windows)))
                        windows += windows_over(text, a, b)
            if open_:
                highest = np.maximum.reduceat(network.probability(windows), [first for *_, first in open_])
                for (i, a, b, _), p in zip(open_, highest):
                    if p >= network.threshold:
                        found[i].append(("network", a, b))
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in sorted(x, key=lambda s: (s[1], KINDS.index(s[0])))] for x in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(kind))],
                                             names=[*batch.schema.names, into])

    return documents.mapInArrow(searched, StructType([*documents.schema, StructField(into, SPAN_TYPE)]))


def without_secrets(text: Column, spans: Column) -> Column:
    """``text`` with ``[secret]`` in place of every finding."""
    return redacted(text, spans, lambda kind, old: "[secret]")


def train(documents: DataFrame, limit: int = LABELLED, text: str = "text") -> Network | None:
    """A network fitted on all ``labelled_candidates`` of the documents.

    It starts from at most ``limit`` of them. None with too few credentials or harmless candidates to ``fit``.
    """
    rows = labelled_candidates(documents, text)
    count, first = rows.count(), _first(rows, limit)
    if len(first) == count:
        return fit(*zip(*first)) if first else None
    start = fit(*zip(*_first(rows.where("place % 4 > 0"), limit)))
    return start and _refined(start, rows, count)
