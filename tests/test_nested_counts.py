"""Counts of keys that are part of other keys."""

from featurecraft.operators import grouping


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_of_nested_keys_move_the_rows_once(spark):
    rows = [(i, u, h) for i, (u, h) in enumerate([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, None), ("b", None)])]
    df = spark.createDataFrame(rows, "id int, u string, h int")
    out = grouping.attach_counts(df, {"n": ["u"], "nh": ["u", "h"]})
    assert plan(out).count("Join") == 1 and out.columns == ["id", "u", "h", "n", "nh"]
    assert [(r.n, r.nh) for r in out.orderBy("id").collect()] == [(3, 2), (3, 2), (3, 1), (2, 1), (2, 1), (1, 1)]
    some = grouping.attach_counts(df, {"n": ["u"]}, of=df.where("id > 1")).orderBy("id").collect()
    assert [r.n for r in some] == [1, 1, 1, 2, 2, 1]
