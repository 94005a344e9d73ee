"""Grid-load jobs: weather cleaning, nearest-weather and lag features, calendar fields, resampling,
reindexing, histograms and forecast accuracy.

Timestamps are zone-less wall-clock times. Load readings sharing (zone id, ts) are merged to the
mean of their distinct loads before anything else, so revised readings count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecraft.functions.timefmt import calendar_fields, day_type
from featurecraft.operators.metrics import regression_metrics
from featurecraft.operators.prefix import exact_quantiles
from featurecraft.operators.timejoin import nearest_time_join, value_at_offsets
from featurecraft.session import fresh_path
from featurecraft.sources.tables import read_table

HOLIDAYS = ["2025-01-01", "2025-01-20", "2025-02-17"]  # listed public holidays of the load period
DST_SWITCH_UTC = "2025-03-09 07:00:00"  # UTC instant when local time moves from UTC-5 to UTC-4
GRID_START = "2025-01-01 00:00:00"
GRID_END = "2025-03-31 23:00:00"
RESAMPLE_ORIGIN = "2025-01-01"
TEST_START = "2025-03-01 00:00:00"
WEATHER_NUMBERS = {
    "temperaturef": "temperature_f", "dewpointf": "dewpoint_f", "humidity": "humidity",
    "sealevelpressurein": "pressure_in", "visibilitymph": "visibility_mph", "windspeedkmh": "wind_speed_kmh",
    "gustspeedmph": "gust_mph", "precipitationmm": "precip_mm", "winddirdegrees": "wind_degrees",
}
WEATHER_TEXT = {"winddirection": "wind_direction", "events": "events", "conditions": "conditions"}


def merged_load(spark: SparkSession, base: str, on_the_hour: bool = False) -> DataFrame:
    """(ptid, name, ts, load): readings with a load, merged per (ptid, ts) to the mean of distinct loads."""
    df = read_table(spark, base, "grid_load", ["ts", "name", "ptid", "load"]).where(F.col("load").isNotNull())
    if on_the_hour:
        df = df.where((F.minute("ts") == 0) & (F.second("ts") == 0))
    distinct = df.select("ptid", "ts", "name", "load").distinct()
    return distinct.groupBy("ptid", "ts").agg(F.first("name").alias("name"), F.avg("load").alias("load"))


def _weather_number(col: str) -> Column:
    raw = F.trim(F.col(col))
    num = raw.try_cast("double")
    return F.when(raw.isin("-", "N/A", "") | (num == -9999), F.lit(None).cast("double")).otherwise(num)


def weather_clean(spark: SparkSession, base: str) -> DataFrame:
    """Typed weather observations in local wall time, one per (station, observation time)."""
    w = read_table(spark, base, "weather")
    # without a zone: an hour that the session's time zone skips is still a reading
    is_time = F.col("dateutc").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$")
    w = w.withColumn("__utc", F.when(is_time, F.col("dateutc").try_cast("timestamp_ntz"))).where(F.col("__utc").isNotNull()).distinct()
    cols = {}
    for src, dst in WEATHER_NUMBERS.items():
        if src == "windspeedkmh":
            cols[dst] = F.when(F.trim(F.col(src)) == "Calm", F.lit(0.0)).otherwise(_weather_number(src))
        else:
            cols[dst] = _weather_number(src)
    for src, dst in WEATHER_TEXT.items():
        t = F.trim(F.col(src))
        cols[dst] = F.when(t == "", F.lit(None).cast("string")).otherwise(t)
    shift = F.when(F.col("__utc") < F.lit(DST_SWITCH_UTC).cast("timestamp_ntz"), F.expr("INTERVAL 5 HOURS")) \
        .otherwise(F.expr("INTERVAL 4 HOURS"))
    typed = w.select("station", "__utc", (F.col("__utc") - shift).alias("obs_time"),
                     *[e.alias(n) for n, e in cols.items()])
    order = [F.col("temperature_f").asc_nulls_last(), F.col("humidity").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ["dewpoint_f", "pressure_in", "visibility_mph", "wind_direction",
                                            "wind_speed_kmh", "gust_mph", "precip_mm", "events", "conditions",
                                            "wind_degrees"]]
    pick = Window.partitionBy("station", "__utc").orderBy(*order)
    one = typed.withColumn("__r", F.row_number().over(pick)).where(F.col("__r") == 1)
    return one.select("station", "obs_time", "temperature_f", "dewpoint_f", "humidity", "pressure_in",
                      "visibility_mph", "wind_direction", "wind_speed_kmh", "gust_mph", "precip_mm", "events",
                      "conditions", "wind_degrees")


def _with_weather(loads: DataFrame, weather: DataFrame) -> DataFrame:
    return nearest_time_join(loads, weather.withColumnRenamed("obs_time", "weather_time"),
                             "name", "station", "ts", "weather_time")


def nearest_weather(spark: SparkSession, base: str) -> DataFrame:
    """Every merged load reading with its zone station's observation nearest in time."""
    out = _with_weather(merged_load(spark, base), weather_clean(spark, base))
    return out.select("ptid", "ts", "load", "weather_time", "temperature_f")


def lag_values(spark: SparkSession, base: str) -> DataFrame:
    """Each reading with the zone's load exactly 1, 24 and 48 hours earlier, and two differences."""
    df = merged_load(spark, base).select("ptid", "ts", "load")
    out = value_at_offsets(df, ["ptid"], "ts", "load",
                           {"load_1h": "1 HOURS", "load_24h": "24 HOURS", "load_48h": "48 HOURS"})
    return out.select("ptid", "ts", "load", "load_1h", "load_24h", "load_48h",
                      (F.col("load") - F.col("load_1h")).alias("diff_1h"),
                      (F.col("load") - F.col("load_24h")).alias("diff_24h"))


def daily_resample(spark: SparkSession, base: str) -> DataFrame:
    """Daily maxima and four-day medians (bins from the first day) of each zone's load."""
    df = merged_load(spark, base).withColumn("day", F.to_date("ts"))
    daily = df.groupBy("ptid", "day").agg(F.max("load").alias("value"), F.count(F.lit(1)).alias("readings"))
    daily = daily.select("ptid", F.lit("daily_max").alias("kind"), F.col("day").alias("period_start"), "value",
                         "readings")
    origin = F.lit(RESAMPLE_ORIGIN).cast("date")
    binned = df.withColumn("period_start", F.date_add(origin, (F.floor(F.datediff("day", origin) / 4) * 4).cast("int")))
    med = exact_quantiles(binned, "load", [0.5], ["ptid", "period_start"]).select(
        "ptid", F.lit("median_4d").alias("kind"), "period_start", F.col("q_0").alias("value"),
        F.col("n").alias("readings"))
    return daily.unionByName(med)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar fields and a workday flag for every distinct load timestamp."""
    ts = read_table(spark, base, "grid_load", ["ts"]).distinct()
    fields = calendar_fields(F.col("ts"))
    return ts.select("ts", *[v.cast("int").alias(k) for k, v in fields.items()],
                     day_type(F.col("ts"), HOLIDAYS).cast("int").alias("day_type"))


def hourly_grid(spark: SparkSession, base: str) -> DataFrame:
    """Each zone's on-the-hour load on a regular hourly grid, with gaps as NULL."""
    loads = merged_load(spark, base, on_the_hour=True).select("ptid", "ts", "load")
    zones = read_table(spark, base, "grid_load", ["ptid"]).distinct()
    grid = zones.select("ptid", F.explode(F.sequence(
        F.lit(GRID_START).cast("timestamp_ntz"), F.lit(GRID_END).cast("timestamp_ntz"),
        F.expr("INTERVAL 1 HOURS"))).alias("ts"))
    return grid.join(loads, ["ptid", "ts"], "left").withColumn("present", F.col("load").isNotNull())


def histogram(spark: SparkSession, base: str, width: float = 250.0, n_bins: int = 12) -> DataFrame:
    """Readings per zone in fixed-width bins from 0, the last bin closed; empty bins included."""
    df = merged_load(spark, base)
    top = width * n_bins
    inside = df.where((F.col("load") >= 0) & (F.col("load") <= top))
    b = F.least(F.floor(F.col("load") / width), F.lit(n_bins - 1)).cast("int")
    counts = inside.groupBy("ptid", b.alias("__bin")).agg(F.count(F.lit(1)).alias("rows"))
    zones = df.select("ptid").distinct().select("ptid", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("__bin"))
    return zones.join(counts, ["ptid", "__bin"], "left").select(
        "ptid", (F.col("__bin") * width).alias("bin_low"), ((F.col("__bin") + 1) * width).alias("bin_high"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def merged_forecast(spark: SparkSession, base: str) -> DataFrame:
    f = read_table(spark, base, "zone_forecast", ["ts", "zone", "forecast"]).distinct()
    return f.groupBy("zone", "ts").agg(F.avg("forecast").alias("forecast"))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """MSE, RMSE, MAE, MAPE and R squared of the rival forecast against on-the-hour load, per zone and overall."""
    actual = merged_load(spark, base, on_the_hour=True).select(F.col("name").alias("zone"), "ts", "load")
    pairs = actual.join(merged_forecast(spark, base), ["zone", "ts"], "inner")
    per_zone = regression_metrics(pairs, "forecast", "load", ["zone"])
    overall = regression_metrics(pairs.withColumn("zone", F.lit("all")), "forecast", "load", ["zone"])
    return per_zone.unionByName(overall)


def hourly_features(spark: SparkSession, base: str) -> DataFrame:
    """Hourly load per zone with nearest weather, calendar fields and exact 1, 24 and 48 hour lags."""
    hourly = merged_load(spark, base, on_the_hour=True)
    with_w = _with_weather(hourly, weather_clean(spark, base))
    lags = value_at_offsets(hourly.select("ptid", "ts", "load"), ["ptid"], "ts", "load",
                            {"t_m1": "1 HOURS", "t_m24": "24 HOURS", "t_m48": "48 HOURS"}).drop("load")
    df = with_w.join(lags, ["ptid", "ts"], "left")
    return df.select(
        "ptid", "ts", "load", "weather_time", "temperature_f", "humidity", "wind_speed_kmh",
        F.weekday("ts").cast("int").alias("dow"), F.dayofyear("ts").cast("int").alias("doy"),
        F.dayofmonth("ts").cast("int").alias("day"), F.month("ts").cast("int").alias("month"),
        F.hour("ts").cast("int").alias("hour"), "t_m1", "t_m24", "t_m48",
        (F.col("load") - F.col("t_m24")).alias("tdif"), "name",
    )


def training_set(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """``hourly_features``, written partitioned by zone to the new folder ``out`` and read from there.

    By default that is a folder in the session's output folder.
    """
    df = hourly_features(spark, base)
    out = out or fresh_path(spark, "load_training_set")
    df.write.partitionBy("name").parquet(out)
    return spark.read.schema(df.schema).parquet(out).drop("name")


def weekly_profile(spark: SparkSession, base: str) -> DataFrame:
    """Usual load per zone, weekday and hour before the test month, and how far the test month strays from it."""
    hours = merged_load(spark, base, on_the_hour=True).select(
        "ptid", F.weekday("ts").cast("int").alias("dow"), F.hour("ts").cast("int").alias("hour"), "load",
        (F.col("ts") < F.lit(TEST_START).cast("timestamp_ntz")).alias("is_train"))
    past, test = F.when(F.col("is_train"), F.col("load")), F.when(~F.col("is_train"), F.col("load"))
    sums = hours.groupBy("ptid", "dow", "hour").agg(
        F.count(past).alias("hours"), F.avg(past).alias("mean_load"), F.stddev_samp(past).alias("sd_load"), F.count(test).alias("test_hours"),
        F.avg(test).alias("__mean"), F.var_pop(test).alias("__var"))
    # the mean squared distance from a fixed point is the variance plus the squared distance of the mean
    return sums.withColumn("test_rmse", F.sqrt(F.col("__var") + F.pow(F.col("__mean") - F.col("mean_load"), 2))).drop("__mean", "__var")


def robust_deviation(spark: SparkSession, base: str) -> DataFrame:
    """How far each reading lies from its zone's median load at that weekday and hour, in median deviations."""
    place = ["ptid", "dow", "hour"]
    df = read_table(spark, base, "grid_load", ["ptid", "ts", "load"]).where(F.col("load").isNotNull() & ~F.isnan("load") & (F.abs("load") < float("inf")))
    df = df.distinct().select("*", F.weekday("ts").alias("dow"), F.hour("ts").alias("hour"))
    away = df.join(exact_quantiles(df, "load", [0.5], place).select(*place, F.col("q_0").alias("median")), place)
    away = away.withColumn("__away", F.abs(F.col("load") - F.col("median")))
    spread = exact_quantiles(away, "__away", [0.5], place).select(*place, F.col("q_0").alias("mad"))
    return away.join(spread, place).select("ptid", "ts", "load", "median", "mad",
                                           ((F.col("load") - F.col("median")) / F.nullif("mad", F.lit(0.0))).alias("deviation"))
