"""Features in one row per loan equal the long ones."""

import os

from pyspark.sql import functions as F

from data_folder import data_root
from featurecraft.plans import credit


def test_wide_features_equal_the_long_ones(spark):
    base = os.path.join(data_root(), "odd")
    pairs = credit.pair_features(spark, base).select("idx", F.concat("x_col", F.lit("_over_"), "y_col").alias("name"), "ratio")
    codes = credit.one_hot(spark, base).select("idx", F.concat("column", F.lit("_"), "level").alias("name"), "indicator")
    for long, wide in [(pairs, credit.pair_features(spark, base, wide=True)), (codes, credit.one_hot(spark, base, wide=True))]:
        names = wide.columns[1:]
        assert names == sorted(r.name for r in long.select("name").distinct().collect())
        again = wide.unpivot(["idx"], [F.col(f"`{n}`") for n in names], "name", "value")
        assert again.exceptAll(long).isEmpty() and long.exceptAll(again).isEmpty()
