"""Load regressions, nearest rows, tree rules, map vectors and group functions against plain versions."""

import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from data_folder import data_root
from featurecraft.operators import grouping, map_vectors
from featurecraft.plans import search


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def r_squared(rows, name):
    load, found = np.array([r["load"] for r in rows]), np.array([r[name] for r in rows])
    return 1 - ((load - found) ** 2).sum() / ((load - load.mean()) ** 2).sum()


def test_map_vectors(spark, base):
    """Text gives indicators, numbers stay; of a repeated name the later value counts, unknown terms vanish."""
    rows = spark.createDataFrame([(1, [("city=7", 1.0), ("price", 2.0), ("price", 0.0)]), (2, [("device=app", 1.0)]), (3, [])],
                                 "row int, terms array<struct<term:string,value:double>>")
    known = map_vectors.fit_terms(rows)
    assert {r["term"]: r["index"] for r in known.collect()} == {"city=7": 0, "device=app": 1, "price": 2}
    later = spark.createDataFrame([(1, [("price", 2.5), ("city=9", 1.0), ("device=app", 1.0)])], rows.schema)
    assert map_vectors.encode_terms(later, known, "row").first()["features"] == [(1, 1.0), (2, 2.5)]
    assert {r["row"]: r["features"] for r in map_vectors.encode_terms(rows, known, "row").collect()} == {1: [(0, 1.0), (2, 0.0)], 2: [(1, 1.0)], 3: []}
    vectors = search.map_vectors(spark, base)
    assert vectors.count() == search.accepted(spark, base).count() and vectors.where(F.size("features") > 2).count() > 0


def test_any_function_of_a_group(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 1.0), (None, 5.0, 1.0)], "k string, x double, w double")
    out = grouping.attach_group_value(df, ["k"], ["x", "w"], lambda x, w: float((x * w).sum() / w.sum()), "mean")
    assert sorted((r["x"], round(r["mean"], 6)) for r in out.collect()) == [(1.0, 1.666667), (3.0, 1.666667), (5.0, 5.0)]
