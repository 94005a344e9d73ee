"""Gradient steps of the streaming click model, against a plain loop."""

import math

from featurecraft.sources.tables import IMPRESSION_FIELDS
from featurecraft.streaming import online_logistic


def test_steps_equal_a_plain_loop_and_take_few_jobs(spark):
    data = [(i % 3 % 2, *[f"{(i * k) % 4}" for k in range(len(IMPRESSION_FIELDS))]) for i in range(40)]
    rows = spark.createDataFrame(data, ", ".join(["click int", *[f"{c} string" for c in IMPRESSION_FIELDS]]))
    tokens = online_logistic.token_rows(rows).persist()
    held = [(r.y, r.buckets) for r in tokens.collect()]
    start = spark.createDataFrame([(-1, 0.5), (7, 2.0)], online_logistic.WEIGHTS)
    context = spark.sparkContext
    context.setJobGroup("gradient steps", "")
    after = online_logistic.gradient_steps(tokens, start, 5, 0.5, 0.01)
    jobs = len(context.statusTracker().getJobIdsForGroup("gradient steps"))
    context.setLocalProperty("spark.jobGroup.id", None)
    w = {-1: 0.5, 7: 2.0}
    for _ in range(5):
        slope = {}
        for y, buckets in held:
            p = 1 / (1 + math.exp(-sum(w.get(b, 0.0) for b in buckets)))
            for b in buckets:
                slope[b] = slope.get(b, 0.0) + (p - y) / len(held)
        w = {b: w.get(b, 0.0) - 0.5 * (slope.get(b, 0.0) + 0.01 * w.get(b, 0.0)) for b in w.keys() | slope.keys()}
    found = {r.bucket: r.w for r in after.collect()}
    assert found.keys() == w.keys() and all(abs(found[b] - w[b]) < 1e-12 for b in w)
    assert jobs <= 5 * 3 + 4
