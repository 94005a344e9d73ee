"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has a bit set where more than half of the text's shingle hashes have it, so near copies
differ in few bits. To find all pairs within some bits without comparing everything, a vantage-point
tree deals the distinct fingerprints into shards: each node holds a vantage fingerprint and a radius,
and a fingerprint lies inside or outside that ball. By the triangle inequality two fingerprints within
``r`` bits on different sides are both within ``radius + r`` of the vantage point. Fingerprints just
outside are therefore also sent inside; then each pair shares a shard, and all other branches can be
left out. Shards split further in the same way in memory until comparing all members is cheap.

The tree is fitted on a sample of less than a hundredth, which only affects how even the shards are. Within a shard,
linked fingerprints are merged into groups at once and reported as links to one member, so the output
grows with the number of fingerprints and not with the pairs among near copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurecraft.llm.components import connected_components
from featurecraft.llm.storage import stored

#: Fingerprints that one shard should hold, before those sent in from outside.
PER_SHARD = 8192
#: Fingerprints that the driver reads to fit the tree: so many for each shard, and at least so many.
SAMPLE_PER_SHARD, LEAST_SAMPLE = 64, 65_536


def fingerprint(text: str | None, width: int = 3) -> int:
    """64-bit SimHash of a text's ``width``-word shingles, repeats included; 0 for a text without words.

    A-Z count as lower case. A text with fewer words is one shingle. Hashes are XXH64 with seed 42.
    """
    words = (text or "").encode().lower().split()
    shingles = zip(*(words[i:] for i in range(width))) if len(words) >= width else [words] if words else []
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(np.uint64)[0])


def fingerprints(documents: DataFrame, width: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``text_hash`` and the ``fingerprint`` of every whole text, as a signed long."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), width) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    return documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text)).mapInArrow(
        of, "doc_id long, text_hash long, fingerprint long")


def fit_tree(sample: np.ndarray, depth: int) -> list | None:
    """Nested ``[vantage, radius, inside, outside]`` that halves the sample ``depth`` times; None is a shard."""
    if depth == 0 or len(sample) < 32:
        return None
    distance = np.bitwise_count(sample ^ sample[0])
    radius = int(np.median(distance))
    inside = distance <= radius
    if inside.all():
        return None
    return [int(sample[0]), radius, fit_tree(sample[inside], depth - 1), fit_tree(sample[~inside], depth - 1)]


def route(tree: list | None, values: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(shard, indexes of its members)`` so that any two values within ``bits`` share a shard."""
    todo = [(1, tree, np.arange(len(values)))]
    while todo:
        shard, node, members = todo.pop()
        if node is None:
            yield shard, members
            continue
        vantage, radius, inside, outside = node
        distance = np.bitwise_count(values[members] ^ np.uint64(vantage))
        todo.append((2 * shard, inside, members[distance <= radius + bits]))
        todo.append((2 * shard + 1, outside, members[distance > radius]))


def _merge(labels: np.ndarray, near: np.ndarray) -> None:
    """Give all members that share a label with one of ``near`` the same label."""
    found = np.unique(labels[near])
    if len(found) > 1:
        labels[np.isin(labels, found)] = found[0]


def group_near(values: np.ndarray, bits: int, leaf: int = 1024) -> np.ndarray:
    """Group number of each distinct value, where values within ``bits`` of each other are linked."""
    labels, todo = np.arange(len(values)), [np.arange(len(values))]
    while todo:
        members = todo.pop()
        if len(members) > leaf:
            distance = np.bitwise_count(values[members] ^ values[members[len(members) // 2]])
            radius = np.median(distance)
            parts = [members[distance <= radius + bits], members[distance > radius]]
            if max(map(len, parts)) < 0.9 * len(members):
                todo += parts
                continue
        own = values[members]  # small, or so dense that no ball divides it
        for i in range(len(members)):
            near = np.flatnonzero(np.bitwise_count(own[i + 1:] ^ own[i]) <= bits)
            if len(near):
                _merge(labels, np.append(members[i + 1 + near], members[i]))
    return labels


def near_links(values: DataFrame, bits: int) -> DataFrame:
    """Links ``a, b`` between distinct ``fingerprint`` values that join all that are within ``bits``.

    Every group found in a shard is a star around one member; groups of different shards meet in the
    members they share.
    """
    count = values.count()
    depth = max(0, math.ceil(math.log2(max(count, 1) / PER_SHARD)))
    size = max(LEAST_SAMPLE, SAMPLE_PER_SHARD << depth)
    sample = values.orderBy(F.xxhash64("fingerprint")).limit(size).toArrow().column(0).to_numpy() if depth else np.empty(0)
    tree = fit_tree(sample.astype(np.int64).view(np.uint64), depth)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy()
            for shard, members in route(tree, own.view(np.uint64), bits):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(members), shard)), pa.array(own[members])],
                                                 names=["shard", "fingerprint"])

    def linked(table: pa.Table) -> pa.Table:
        own = table.column("fingerprint").to_numpy()
        labels = group_near(own.view(np.uint64), bits)
        _, first, group = np.unique(labels, return_index=True, return_inverse=True)
        star = own[first][group]
        return pa.table({"a": own[star != own], "b": star[star != own]})

    # a task per shard: the shards are small, but comparing their members is not
    return (values.select("fingerprint").mapInArrow(dealt, "shard long, fingerprint long")
            .repartition(1 << depth, "shard").groupBy("shard").applyInArrow(linked, "a long, b long"))


def near_duplicates(documents: DataFrame, width: int = 3, bits: int = 3, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, text_hash, fingerprint, component, component_id`` of every document.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and ``component_id`` is
    the smallest id that can be reached over links, ``component`` the smallest fingerprint. Texts without words share fingerprint 0. One row
    comes back per input row; rows without an id take part but never name a component.
    """
    docs = stored(fingerprints(documents, width, doc_id, text), "fingerprints")
    values = stored(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "values")
    groups = connected_components(near_links(values, bits))
    known = stored(values.join(groups, values["fingerprint"] == groups["node"], "left")
                   .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")), "groups")
    names = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = stored(known.join(names, "component").select("fingerprint", "component", "component_id"), "names")
    return docs.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(documents: DataFrame, width: int = 3, bits: int = 3, doc_id: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest id stays.

    Rows without an id stay only where no row of their group has one. Of repeated rows one stays.
    """
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = stored(near_duplicates(documents, width, bits, doc_id, text).groupBy("component").agg(first)
                    .select(F.col("first.doc_id").alias("__id"), F.col("first.text_hash").alias("__hash")), "kept")
    same = Window.partitionBy("__id", "__hash").orderBy(F.xxhash64(*documents.columns))
    return (documents.withColumn("__text_hash", F.xxhash64(text))
            .join(chosen, F.col(doc_id).eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")))
            .withColumn("__copy", F.row_number().over(same)).where("__copy = 1").select(*documents.columns))
