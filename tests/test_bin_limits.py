"""Equal-width bins of long tables."""

from pyspark.sql import functions as F

from featurecraft.plans import credit


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_the_limits_of_bins_travel_and_not_the_rows(spark):
    long = spark.createDataFrame([("a", 0.0), ("a", 10.0), ("b", 1.0), ("b", None)], "g string, x double")
    out = credit._equal_width_bins(long, ["g"], "x", 2)
    assert "BuildRight" in plan(out)
    assert sorted(out.select("g", F.coalesce("bin", F.lit(-1))).collect()) == [("a", 0), ("a", 2), ("b", -1), ("b", 0)]
