"""Golden values worked out by hand or published with the original solutions, and small
hand-built inputs for the quirks of each operator (ties, NULLs, unseen keys, empty groups)."""

from __future__ import annotations

import hashlib
import math
import random
from pyspark.sql import Window
from pyspark.sql import functions as F
from featurecraft.functions.numeric import binary_log_loss
from featurecraft.operators import  grouping, metrics, prefix


def test_log_loss_goldens(spark):
    df = spark.createDataFrame([(0.5, 1), (0.01, 0), (0.01, 1)], "p double, y int")
    got = [r[0] for r in df.select(binary_log_loss(F.col("p"), F.col("y"))).collect()]
    for g, want in zip(got, [0.69314718056, 0.0100503358535, 4.60517018599]):
        assert math.isclose(g, want, rel_tol=1e-9)
    df2 = spark.createDataFrame([(0.0, 1), (1.0, 1), (1.0, 0)], "p double, y int")
    got2 = [r[0] for r in df2.select(binary_log_loss(F.col("p"), F.col("y"), eps=None, nudge=1e-11)).collect()]
    assert math.isclose(got2[0], 25.328436, rel_tol=1e-6)
    assert math.isclose(got2[1], 1e-11, rel_tol=1e-3)
    assert math.isclose(got2[2], 25.328436, rel_tol=1e-6)


def test_rows_of_a_frequent_value_are_spread(spark):
    rows = [(i, "hot" if i % 2 else None if i % 50 == 0 else f"k{i % 1000}", i % 7) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, k string, v int").repartition(8, "id")
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        out = grouping.attach_distinct(df, "k", {"n": "v"})
        got = out.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    values = {}
    for _, k, v in rows:
        values.setdefault(k, set()).add(v)
    assert sorted((r.id, r.n) for r in got) == [(i, k and len(values[k])) for i, k, _ in rows]
    for k in ("hot", None):
        tasks = [r.task for r in got if r.k == k]
        assert max(tasks.count(t) for t in set(tasks)) < len(tasks) / 4


def test_running_totals_equal_single_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice("xyz"), rng.randint(0, 30), i, rng.randint(0, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, s int, t int, v int").repartition(5)
    got = prefix.running_totals(df, ["s", "t"], {"cum": F.col("v")}, ["g"], rows_per_range=7)
    w = Window.partitionBy("g").orderBy("s", "t").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("v").over(w))
    assert sorted(got.collect()) == sorted(want.collect())
    got_desc = prefix.running_totals(df, ["s", "t"], {"cum": F.col("v")}, ["g"], descending=True,
                                     inclusive=False, rows_per_range=5)
    w2 = Window.partitionBy("g").orderBy(F.col("s").desc(), F.col("t").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    want2 = df.withColumn("cum", F.coalesce(F.sum("v").over(w2), F.lit(0)))
    assert sorted(got_desc.collect()) == sorted(want2.collect())


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    q = prefix.exact_quantiles(df, "x", [0.0, 0.25, 0.5, 1.0]).first()
    assert (q.n, q.q_0, q.q_1, q.q_2, q.q_3) == (4, 1.0, 1.75, 2.5, 4.0)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([("m", 0.9, 1), ("m", 0.5, 1), ("m", 0.5, 0), ("m", 0.1, 0)], "g string, s double, y int")
    r = metrics.auc(df, ["g"], "s", "y").first()
    assert math.isclose(r.auc, (1 + 1 + 1 + 0.5) / 4)


def test_gini_perfect_order_is_one(spark):
    df = spark.createDataFrame([("m", float(i), int(i >= 5), str(i)) for i in range(10)], "g string, s double, y int, id string")
    assert math.isclose(metrics.normalized_gini(df, ["g"], "s", "y", "id").first().gini, 1.0)


def test_mdl_cut_splits_separable_classes_and_stops_on_noise(spark):
    from featurecraft.plans.credit import mdl_cut_points

    # made-up class histograms: one cleanly separable column, one with identical class mixes
    rows = [("sep", float(v), 10, 0) for v in range(10)] + [("sep", float(v), 0, 10) for v in range(10, 20)]
    rows += [("noise", float(v), 5, 5) for v in range(20)]
    hist = spark.createDataFrame(rows, "column string, value double, n0 long, n1 long")
    cuts = {(r.column, r.cut) for r in mdl_cut_points(hist).collect()}
    assert cuts == {("sep", 9.0)}
