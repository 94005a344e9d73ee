"""Field-aware lines are made from hashes that are computed once."""

from pyspark.sql import functions as F

from featurecraft.plans import clicks


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_field_aware_rows_compute_the_hashes_once(spark, tmp_path, monkeypatch):
    made = []
    whole = clicks.hashed_fields
    monkeypatch.setattr(clicks, "hashed_fields", lambda *a: made.append(whole(*a)) or made[-1])
    text = {c: "v" for c in clicks.HASHED_COLUMNS if c not in ("click", "hour")}
    rows = spark.createDataFrame([("1", 1, "26020200"), ("2", None, "26021200")], "id string, click int, hour string")
    rows.select("*", *[F.lit(v).alias(c) for c, v in text.items()]).write.parquet(str(tmp_path / "impressions.parquet"))
    out = clicks.field_aware_rows(spark, str(tmp_path), str(tmp_path / "lines"))
    assert len(made) == 1 and "Join" not in plan(out)
    assert {r.line.split()[1] for r in out.collect()} == {"1", "0"} and out.where(F.size(F.split("line", " ")) != 17).count() == 0
