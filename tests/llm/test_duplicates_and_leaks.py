"""Near duplicates and benchmark leaks against comparing everything with everything."""

import numpy as np
from pyspark.sql import functions as F

from featurecraft.llm import components, decontaminate, simhash


def grouped(values, bits):
    label = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if int(values[i] ^ values[j]).bit_count() <= bits and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def same_groups(a, b):
    return len(set(zip(a, b))) == len(set(a)) == len(set(b))


def test_near_duplicates(rows, documents, nothing):
    got = simhash.near_duplicates(documents).collect()
    assert len(got) == len(rows)
    prints = [r.fingerprint & (1 << 64) - 1 for r in got]
    assert sorted(prints) == sorted(simhash.fingerprint(r[1]) for r in rows)
    label = grouped(prints, 3)
    assert same_groups(label, [r.component for r in got])
    for r, own in zip(got, label):
        assert r.component_id == min((x.doc_id for x, other in zip(got, label) if other == own and x.doc_id is not None), default=None)
    kept = simhash.keep_one_of_each(documents)
    assert kept.count() == len(set(label)) and kept.columns == documents.columns
    assert simhash.keep_one_of_each(nothing).count() == 0


def test_fingerprint_by_definition():
    import xxhash
    words = "A b C a b c d".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    assert simhash.fingerprint("A b  C\na b c d") == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash.fingerprint(None) == simhash.fingerprint(" ") == 0


def test_tree_and_shards_lose_no_link():
    """Dense groups, chains and strangers: any two near values share a shard, and groups are exact."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 30, 2), dtype=np.uint64)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips[:, :, 0] ^ flips[:, :, 1]).ravel()]))
    tree = simhash.fit_tree(values[::3], 4)
    shards = [set(members.tolist()) for _, members in simhash.route(tree, values, 3)]
    assert len(shards) > 4
    near = np.argwhere(np.bitwise_count(values[:, None] ^ values[None]) <= 3)
    assert all(any(a in s and b in s for s in shards) for a, b in near.tolist())
    want = grouped([int(v) for v in values], 3)
    assert same_groups(want, simhash.group_near(values, 3, leaf=64).tolist())


def test_components_of_a_long_chain(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    both = chain.unionByName(spark.createDataFrame([(101, 100), (102, 100)], "a long, b long"))
    got = {r.node: r.component for r in components.connected_components(both).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100}


def test_contained_items(spark, rows, documents, nothing):
    long_text = next(r[1] for r in rows if r[0] == 206).split()
    own = rows[10][1].split()
    items = spark.createDataFrame([
        (1, " ".join(long_text[9000:9040]).upper()),  # whole, in another case
        (2, " ".join(long_text[100:138] + ["new"] * 2)),  # 34 of 36 shingles
        (3, " ".join(own[:20] + ["other"] * 20)),  # less than half
        (4, "one"), (5, None), (6, " "), (None, " ".join(own[20:50])), (7, "one two three"),
        (8, " ".join(long_text[20_000:20_003])), (9, " ".join(long_text[5:9])), (10, " ".join(long_text[7:9]))], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_contained(documents, items).collect()}
    assert got == {(206, 1), (206, 2), (203, 4), (10, None), (206, 8), (206, 9), (9, 9)}  # document 9 begins like the long one
    split = decontaminate.find_contained(documents, items, entries_per_pass=10)
    assert {(r.doc_id, r.item_id) for r in split.collect()} == got
    assert decontaminate.find_contained(nothing, items).count() == decontaminate.find_contained(documents, items.limit(0)).count() == 0
