"""Small tables with results worked out by hand."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F
from featurecraft.operators import prefix
from featurecraft.plans import credit, grid

FOLDER = "sf0.001"


@pytest.fixture(scope="module")
def impressions_in_parts(spark, tmp_path_factory):
    """The impression log as a folder of several files."""
    folder = str(tmp_path_factory.mktemp("tables"))
    source = os.path.join(os.environ["TEST_DATA_DIR"], FOLDER, "impressions.parquet")
    spark.read.parquet(source).repartitionByRange(3, "hour").write.parquet(folder + "/impressions.parquet")
    return folder


def test_running_totals_over_groups_of_different_range(spark):
    """Every range holds its share of the rows although one group's values are a million times larger."""
    df = spark.range(4000).select((F.col("id") % 2).alias("g"), (F.col("id") * F.pow(F.lit(10.0), F.col("id") % 2 * 6)).alias("x"))
    out = prefix.running_totals(df, ["x"], {"n": F.lit(1)}, ["g"], rows_per_range=400)
    assert out.groupBy("g").agg(F.max("n"), F.count_distinct("n")).orderBy("g").collect() == [(0, 2000, 2000), (1, 2000, 2000)]
    rows = out.orderBy("g", "x").collect()
    assert [r["n"] for r in rows] == [*range(1, 2001)] * 2


def test_province_mean_counts_a_city_of_two_provinces_in_both(spark, tmp_path):
    spark.createDataFrame([("A", "P", "primary", 10.0, 0.0), ("B", "P", "primary", 20.0, 0.0), ("A", "Q", "secondary", 99.0, 0.0)],
                          "city string, province string, book string, lat double, lon double").write.parquet(str(tmp_path / "gazetteer.parquet"))
    spark.createDataFrame([(1, "unknown", "P"), (2, "unknown", "Q"), (3, "B", "Q")],
                          "idx long, user_info_2 string, user_info_7 string").write.parquet(str(tmp_path / "loans.parquet"))
    got = {r["idx"]: (r["lat"], r["source"]) for r in credit.city_geocode(spark, str(tmp_path)).collect()}
    assert got == {1: (15.0, "province"), 2: (10.0, "province"), 3: (20.0, "primary")}


def test_weather_keeps_hours_that_the_session_zone_skips(spark, tmp_path):
    columns = ["station", "timeest", *grid.WEATHER_NUMBERS, *grid.WEATHER_TEXT]
    row = {c: "1" for c in columns}
    spark.createDataFrame([row | {"dateutc": "2025-03-09 02:30:00"}, row | {"dateutc": "DateUTC"}]).write.parquet(str(tmp_path / "weather.parquet"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["obs_time"] for r in grid.weather_clean(spark, str(tmp_path)).collect()] == [datetime.datetime(2025, 3, 8, 21, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_reciprocals_of_very_large_scores_are_zero(spark, tmp_path):
    scores = {c: 800.0 for c in credit.THIRD_PARTY}
    spark.createDataFrame([{"idx": 1} | scores]).write.parquet(str(tmp_path / "loans.parquet"))
    row = credit.nonlinear_features(spark, str(tmp_path)).first()
    assert row["sinh"] is None and row["inv_sinh"] == 0.0 and row["inv_cosh"] == 0.0
