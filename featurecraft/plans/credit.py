"""Credit-risk jobs: loan cleaning and profiling, activity profiles from login and update logs,
rate, rank, pair and geography features, and feature screening.

Loans have one row per ``idx``; ``target`` is 1 (defaulted), 0 (repaid) or NULL (unlabelled).
Statistics are always fitted on labelled loans only, and every feature is joined back on the key.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecraft.functions.numeric import finite_or_null, safe_divide, sentinel_to_null
from featurecraft.operators import profiling
from featurecraft.operators.prefix import exact_quantiles, running_totals
from featurecraft.operators.sampling import stratified_folds
from featurecraft.session import cut_lineage, fresh_path
from featurecraft.sources.tables import dealt_by, read_table

THIRD_PARTY = [f"third_party_{i}" for i in range(1, 17)]
WEB_INFO = ["web_info_1", "web_info_2", "web_info_3"]
NUMERIC = ["social_info"] + THIRD_PARTY + WEB_INFO + ["channel_flag"]
CITY_COLUMNS = ["user_info_2", "user_info_4", "user_info_8", "user_info_20"]
TEXT_COLUMNS = ["user_info_2", "user_info_4", "user_info_7", "user_info_8", "user_info_19", "user_info_20",
                "education_info"]
GAIN_COLUMNS = ["user_info_2", "user_info_4", "user_info_7", "user_info_8", "user_info_19", "user_info_20",
                "education_info", "social_info", "web_info_1", "web_info_2", "web_info_3", "channel_flag"]
UNKNOWN_PLACE = "不详"  # the logs' word for an unknown place
CITY_SUFFIX = "市"  # city suffix
PROVINCE_SUFFIX = "省"  # province suffix


def loans(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "loans", columns)


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("target").isNotNull())


def missing_to_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """-1 and NaN become NULL (as doubles) in the given columns."""
    return df.withColumns({c: sentinel_to_null(F.col(c)) for c in cols})


def clean_place(col: Column, suffixes: str = CITY_SUFFIX + PROVINCE_SUFFIX) -> Column:
    """Trim, drop one trailing suffix; the unknown-place word and empty text become NULL."""
    s = F.regexp_replace(F.trim(col), f"[{suffixes}]$", "")
    return F.when((s == "") | (s == UNKNOWN_PLACE), F.lit(None).cast("string")).otherwise(s)


def entropy_from_counts(pos: Column, n: Column) -> Column:
    """Binary entropy in bits of a group with ``pos`` positives among ``n``."""
    p = pos / n
    q = F.lit(1.0) - p

    def term(x: Column) -> Column:
        return F.when(x > 0, -x * F.log2(x)).otherwise(F.lit(0.0))

    return term(p) + term(q)


def information_gain_long(long: DataFrame, group: list[str], value: str, label: str) -> DataFrame:
    """H(label) - sum (n_v / N) H(label | v) in bits per group, from long (group..., value, label) rows.

    Returns the gain and the number of distinct values (NULL counts as one value).
    """
    cells = long.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"), F.sum(F.col(label)).alias("__p"))
    cells = cells.withColumn("__h", entropy_from_counts(F.col("__p"), F.col("__n")))
    out = cells.groupBy(*group).agg(
        F.sum("__n").alias("__N"), F.sum("__p").alias("__P"),
        F.sum(F.col("__n") * F.col("__h")).alias("__cond"),
        F.count(F.lit(1)).alias("values"),
    )
    return out.select(
        *group,
        (entropy_from_counts(F.col("__P"), F.col("__N")) - F.col("__cond") / F.col("__N")).alias("gain"),
        "values",
    )


# ---------------------------------------------------------------------------------------------
# Loan table profiles and cleaning
# ---------------------------------------------------------------------------------------------

def city_agreement(spark: SparkSession, base: str) -> DataFrame:
    """0/1 flags telling whether a loan's city fields, and its province fields, agree."""
    df = loans(spark, base, ["idx"] + TEXT_COLUMNS)

    def flag(a: str, b: str) -> Column:
        x, y = clean_place(F.col(a)), clean_place(F.col(b))
        return F.when(x.isNull() | y.isNull(), F.lit(None)).when(x == y, F.lit(1)).otherwise(F.lit(0)).cast("int")

    contain = F.when(F.col("user_info_19").isNull() | F.col("user_info_7").isNull(), F.lit(None)).when(
        F.col("user_info_19").contains(F.col("user_info_7")), F.lit(1)).otherwise(F.lit(0)).cast("int")
    return df.select(
        "idx",
        flag("user_info_2", "user_info_4").alias("city_2_4"),
        flag("user_info_2", "user_info_8").alias("city_2_8"),
        flag("user_info_4", "user_info_8").alias("city_4_8"),
        flag("user_info_2", "user_info_20").alias("city_2_20"),
        flag("user_info_7", "user_info_19").alias("province_7_19"),
        contain.alias("contain_19_7"),
    )


def missing_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing count and rate per loan column (NULL, NaN and the -1 sentinel), worst first."""
    df = loans(spark, base)
    cols = [c for c in df.columns if c not in ("idx", "target")]
    sentinel_cols = ["social_info"] + THIRD_PARTY + WEB_INFO

    def missing(c: str) -> Column:
        x = F.col(c)
        if c in sentinel_cols:
            d = x.cast("double")
            return x.isNull() | F.isnan(d) | (d == -1)
        return x.isNull()

    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(F.when(missing(c), 1).otherwise(0)).alias(c) for c in cols],
    )
    long = counts.unpivot(["__rows"], cols, "column", "missing")
    long = long.select("column", F.col("missing").cast("long").alias("missing"),
                       (F.col("missing") / F.col("__rows")).alias("rate"))
    w = Window.orderBy(F.col("rate").desc(), F.col("column"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def missing_bands(spark: SparkSession, base: str) -> DataFrame:
    """Missing or negative cells per loan and its band 1-5 (upper edges 24, 34, 46, 51 inclusive)."""
    df = loans(spark, base)
    cols = [c for c in df.columns if c not in ("idx", "target")]
    terms = []
    for c in cols:
        x = F.col(c)
        if c in NUMERIC:
            d = x.cast("double")
            terms.append(F.when(x.isNull() | F.isnan(d) | (d < 0), 1).otherwise(0))
        else:
            terms.append(F.when(x.isNull(), 1).otherwise(0))
    n = sum(terms[1:], terms[0])
    band = F.when(n <= 24, 1).when(n <= 34, 2).when(n <= 46, 3).when(n <= 51, 4).otherwise(5)
    return df.select("idx", n.cast("int").alias("n_null"), band.cast("int").alias("band"))


def fit_impute(df: DataFrame, mean_cols: list[str], median_cols: list[str]) -> DataFrame:
    """Statistics table (column, value): means and exact medians of non-NULL values of ``df``."""
    means = df.agg(*[F.avg(c).alias(c) for c in mean_cols]).unpivot([], mean_cols, "column", "value")
    long = profiling.long_values(df, median_cols).withColumn("value", F.col("value").cast("double"))
    medians = exact_quantiles(long, "value", [0.5], ["column"]).select("column", F.col("q_0").alias("value"))
    return means.unionByName(medians)


def apply_impute(df: DataFrame, stats: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULL cells from the statistics table.

    The table holds one value per column, so it is read to the driver like any fitted model and
    applied as literals inside the projection.
    """
    fills = {r["column"]: r["value"] for r in stats.where(F.col("column").isin(cols)).collect()}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fills.get(c)).cast("double")) for c in cols})


def clean_impute(spark: SparkSession, base: str, stats_out: str | None = None) -> DataFrame:
    """Sentinels to NULL, then gaps filled with labelled-loan means (scores) and medians (web counts)."""
    cols = THIRD_PARTY + WEB_INFO
    df = missing_to_null(loans(spark, base, ["idx", "target"] + cols), cols)
    stats = fit_impute(labelled(df), THIRD_PARTY, WEB_INFO)
    stats_out = stats_out or fresh_path(spark, "loan_fill_values")
    stats.write.parquet(stats_out)
    stats = spark.read.parquet(stats_out)
    return apply_impute(df, stats, cols).select("idx", *cols)


def constant_columns(spark: SparkSession, base: str) -> DataFrame:
    """Numeric columns whose non-missing values on labelled loans are all equal (or absent)."""
    df = labelled(loans(spark, base, ["target"] + NUMERIC))
    long = profiling.long_values(df, NUMERIC).withColumn("value", F.col("value").cast("double"))
    long = long.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = long.groupBy("column").agg(F.count_distinct("value").alias("distinct_fit_values"))
    names = spark.createDataFrame([(c,) for c in NUMERIC], "column string")
    out = names.join(counts, "column", "left").select(
        "column", F.coalesce("distinct_fit_values", F.lit(0)).cast("long").alias("distinct_fit_values"))
    return out.withColumn("constant", F.col("distinct_fit_values") <= 1)


def describe(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact quartiles of each numeric column."""
    df = loans(spark, base, NUMERIC)
    long = profiling.long_values(df, NUMERIC).select("column", sentinel_to_null(F.col("value")).alias("value"))
    long = long.where(F.col("value").isNotNull())
    moments = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"), F.max("value").alias("max"),
    )
    quart = exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column"]).select(
        "column", F.col("q_0").alias("p25"), F.col("q_1").alias("p50"), F.col("q_2").alias("p75"))
    return moments.join(quart, "column").select(
        "column", "count", "mean",
        F.when(F.col("count") < 2, F.lit(None)).otherwise(F.col("stddev")).alias("stddev"),
        "min", "p25", "p50", "p75", "max")


def one_hot(spark: SparkSession, base: str, max_levels: int = 100, wide: bool = False) -> DataFrame:
    """Long-form indicators of the levels of text columns with fewer than ``max_levels`` levels.

    ``wide`` gives one row per loan instead, with a column ``<column>_<level>`` per level.
    """
    df = loans(spark, base, ["idx"] + TEXT_COLUMNS)
    long = profiling.long_values(df, TEXT_COLUMNS, keep=["idx"])
    levels = long.where(F.col("value").isNotNull()).select("column", F.col("value").alias("level")).distinct()
    kept = levels.groupBy("column").agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") < max_levels)
    levels = levels.join(kept.select("column"), "column", "left_semi")
    if wide:
        names = sorted((f"{r.column}_{r.level}", r.column, r.level) for r in levels.collect())
        return df.select("idx", *[F.when(F.col(c) == level, 1).otherwise(0).alias(name) for name, c, level in names])
    return long.join(levels, "column", "inner").select(
        "idx", "column", "level",
        F.when(F.col("value") == F.col("level"), 1).otherwise(0).cast("int").alias("indicator"),
    )


def fit_scaling(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column, mean, sd, min, max, max_abs) of non-missing values."""
    long = profiling.long_values(df, cols).select("column", F.col("value").cast("double").alias("x"))
    return long.where(F.col("x").isNotNull()).groupBy("column").agg(
        F.avg("x").alias("mean"), F.stddev_samp("x").alias("sd"), F.min("x").alias("min"),
        F.max("x").alias("max"), F.max(F.abs("x")).alias("max_abs"))


def scaling(spark: SparkSession, base: str, stats_out: str | None = None) -> DataFrame:
    """Standard, min-max and max-abs scaled third-party scores and an above-100 flag (long form)."""
    df = missing_to_null(loans(spark, base, ["idx", "target"] + THIRD_PARTY), THIRD_PARTY)
    stats = fit_scaling(labelled(df), THIRD_PARTY)
    stats_out = stats_out or fresh_path(spark, "loan_scales")
    stats.write.parquet(stats_out)
    stats = spark.read.parquet(stats_out)
    long = profiling.long_values(df, THIRD_PARTY, keep=["idx"]).select(
        "idx", "column", F.col("value").cast("double").alias("x"))
    j = long.join(F.broadcast(stats), "column", "left")
    x = F.col("x")
    return j.select(
        "idx", "column",
        safe_divide(x - F.col("mean"), F.col("sd")).alias("z"),
        F.when(x.isNull(), F.lit(None)).when(F.col("max") == F.col("min"), F.lit(0.0))
        .otherwise((x - F.col("min")) / (F.col("max") - F.col("min"))).alias("min_max"),
        safe_divide(x, F.col("max_abs")).alias("max_abs"),
        F.when(x.isNull(), F.lit(None)).when(x > 100, 1).otherwise(0).cast("int").alias("above_100"),
    )


def polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """Degree-two expansion [x1, x2, x3, x1x1, x1x2, x1x3, x2x2, x2x3, x3x3] of three scores."""
    cols = THIRD_PARTY[:3]
    df = missing_to_null(loans(spark, base, ["idx"] + cols), cols)
    x = [F.col(c) for c in cols]
    terms = x + [x[i] * x[j] for i in range(3) for j in range(i, 3)]
    any_null = x[0].isNull() | x[1].isNull() | x[2].isNull()
    return df.select("idx", F.when(any_null, F.lit(None)).otherwise(F.array(*terms)).alias("terms"))


def row_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Web activity counts scaled to unit L1 and unit L2 norm; a zero vector stays zero."""
    df = loans(spark, base, ["idx"] + WEB_INFO)
    v = [F.when(F.col(c) == -1, F.lit(0.0)).otherwise(F.col(c).cast("double")) for c in WEB_INFO]
    l1 = sum((F.abs(e) for e in v[1:]), F.abs(v[0]))
    l2 = F.sqrt(sum((e * e for e in v[1:]), v[0] * v[0]))

    def scale(e: Column, n: Column) -> Column:
        return F.when(n == 0, F.lit(0.0)).otherwise(e / n)

    return df.select("idx", F.array(*[scale(e, l1) for e in v]).alias("l1"),
                     F.array(*[scale(e, l2) for e in v]).alias("l2"))


# ---------------------------------------------------------------------------------------------
# Default-rate features
# ---------------------------------------------------------------------------------------------

def month_default_rate(spark: SparkSession, base: str) -> DataFrame:
    """Unsmoothed default rate of each loan's listing month."""
    df = loans(spark, base, ["idx", "target", "listing_info"]).withColumn(
        "month", F.date_format("listing_info", "yyyy-MM"))
    per = df.groupBy("month").agg(F.count("target").alias("labelled"), F.sum("target").alias("__d"))
    per = per.withColumn("month_rate", safe_divide(F.col("__d").cast("double"), F.col("labelled")))
    return df.join(F.broadcast(per), "month", "left").select("idx", "month", "labelled", "month_rate")


def rolling_default_rate(spark: SparkSession, base: str, widths=(1, 3, 5, 7, 9, 11)) -> DataFrame:
    """Default rate pooled over neighbouring observed listing days, for odd window widths.

    Observed days form a table of at most one row per calendar day, so the centred row windows
    run over that small table and the rates are joined back to the loans.
    """
    df = loans(spark, base, ["idx", "target", "listing_info"])
    days = labelled(df).groupBy("listing_info").agg(F.count(F.lit(1)).alias("__n"), F.sum("target").alias("__d"))
    cols = []
    for w in widths:
        half = (w - 1) // 2
        win = Window.orderBy("listing_info").rowsBetween(-half, half)
        cols.append((F.sum("__d").over(win) / F.sum("__n").over(win)).alias(f"rate_{w}"))
    rates = days.select("listing_info", *cols)
    return df.join(F.broadcast(rates), "listing_info", "left").select("idx", *[f"rate_{w}" for w in widths])


def rank_features(spark: SparkSession, base: str) -> DataFrame:
    """Global cumulative share, average rank and scaled rank of each third-party score (long form)."""
    df = missing_to_null(loans(spark, base, ["idx"] + THIRD_PARTY), THIRD_PARTY)
    long = profiling.long_values(df, THIRD_PARTY, keep=["idx"]).select(
        "idx", "column", F.col("value").cast("double").alias("x"))
    counts = long.where(F.col("x").isNotNull()).groupBy("column", "x").agg(F.count(F.lit(1)).alias("__c"))
    cum = running_totals(counts, ["x"], {"__le": F.col("__c")}, ["column"])
    totals = counts.groupBy("column").agg(F.sum("__c").alias("__N"))
    ranks = cum.join(totals, "column").select(
        "column", "x",
        (F.col("__le") / F.col("__N")).alias("cume_rank"),
        ((F.col("__le") - F.col("__c") + 1 + F.col("__le")) / 2.0).alias("avg_rank"),
        "__N",
    ).withColumn("scaled_rank", F.when(F.col("__N") == 1, F.lit(0.0)).otherwise(
        (F.col("avg_rank") - 1) / (F.col("__N") - 1)))
    return long.join(ranks, ["column", "x"], "left").select("idx", "column", "cume_rank", "avg_rank", "scaled_rank")


# ---------------------------------------------------------------------------------------------
# Pair and non-linear transforms
# ---------------------------------------------------------------------------------------------

def _pairs(cols: list[str]) -> list[tuple[str, str]]:
    return list(combinations(cols, 2))


def pair_long(df: DataFrame, cols: list[str], keep: list[str]) -> DataFrame:
    """(keep..., x_col, y_col, x, y) for every ordered pair of ``cols`` (x before y)."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(a).alias("x_col"), F.lit(b).alias("y_col"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in _pairs(cols)
    ]))
    return df.select(*keep, pairs.alias("p")).select(*keep, "p.*")


def pair_features(spark: SparkSession, base: str, wide: bool = False) -> DataFrame:
    """Ratio, log product, sum of squares and difference for every pair of the first eight scores.

    ``wide`` gives one row per loan instead, with the ratio of each pair in a column ``<x>_over_<y>``.
    """
    cols = THIRD_PARTY[:8]
    df = missing_to_null(loans(spark, base, ["idx"] + cols), cols)
    if wide:
        ratios = {f"{a}_over_{b}": safe_divide(F.col(a), F.col(b)) for a, b in _pairs(cols)}
        return df.select("idx", *[ratios[name].alias(name) for name in sorted(ratios)])
    long = pair_long(df, cols, ["idx"])
    x, y = F.col("x"), F.col("y")
    prod = x * y
    return long.select(
        "idx", "x_col", "y_col",
        safe_divide(x, y).alias("ratio"),
        F.when(prod > 0, F.log(prod)).alias("log_product"),
        (x * x + y * y).alias("square_sum"),
        (x - y).alias("difference"),
    )


def nonlinear_features(spark: SparkSession, base: str) -> DataFrame:
    """Sigmoid, hyperbolic, logarithmic and damped reciprocal transforms of each score (long form)."""
    df = missing_to_null(loans(spark, base, ["idx"] + THIRD_PARTY), THIRD_PARTY)
    long = profiling.long_values(df, THIRD_PARTY, keep=["idx"]).select(
        "idx", "column", F.col("value").cast("double").alias("x"))
    x = F.col("x")

    def fin(e: Column) -> Column:
        return finite_or_null(e)

    def inv(e: Column) -> Column:
        return fin(safe_divide(F.lit(1.0), e + F.lit(0.01)))  # 0 where e is infinite

    return long.select(
        "idx", "column",
        fin(F.lit(1.0) / (F.lit(1.0) + F.exp(-x))).alias("sigmoid"),
        fin(F.tanh(x)).alias("tanh"),
        F.when(x > -1, fin(F.log1p(x))).alias("log1p"),
        fin(F.sinh(x)).alias("sinh"),
        fin(F.cosh(x)).alias("cosh"),
        inv(F.tanh(x)).alias("inv_tanh"),
        inv(F.sinh(x)).alias("inv_sinh"),
        inv(F.cosh(x)).alias("inv_cosh"),
    )


# ---------------------------------------------------------------------------------------------
# Feature screening
# ---------------------------------------------------------------------------------------------

def information_gain(spark: SparkSession, base: str) -> DataFrame:
    """Information gain in bits of each categorical loan column about default; NULL is a value."""
    df = labelled(loans(spark, base, ["target"] + GAIN_COLUMNS))
    long = profiling.long_values(df, GAIN_COLUMNS, keep=["target"])
    return information_gain_long(long, ["column"], "value", "target").withColumn(
        "values", F.col("values").cast("long"))


def select_by_score(spark: SparkSession, base: str, threshold: float = 0.001) -> DataFrame:
    """Columns that the information-gain table admits (gain >= threshold)."""
    return information_gain(spark, base).select("column", "gain", (F.col("gain") >= threshold).alias("kept"))


def apply_selection(df: DataFrame, scores: DataFrame, keep: list[str]) -> DataFrame:
    """Keep ``keep`` and the admitted columns, in table order; only the tiny score table is collected."""
    admitted = {r["column"] for r in scores.where("kept").select("column").collect()}
    return df.select(*[c for c in df.columns if c in keep or c in admitted])


def _equal_width_bins(long: DataFrame, group: list[str], value: str, n_bins: int) -> DataFrame:
    """bin = trunc(value / ((max - min) / n_bins)) per group (0 when the width is 0; NULL stays NULL)."""
    ext = long.groupBy(*group).agg(F.min(value).alias("__lo"), F.max(value).alias("__hi"))
    j = long.join(F.broadcast(ext), group, "inner")  # a row per group; the planner may take the exploded rows for the smaller side
    width = (F.col("__hi") - F.col("__lo")) / n_bins
    b = F.when(F.col(value).isNull(), F.lit(None)).when(width == 0, F.lit(0)).otherwise(
        (F.col(value) / width).cast("long"))
    return j.withColumn("bin", b).drop("__lo", "__hi")


def purity_score(spark: SparkSession, base: str, n_bins: int = 20) -> DataFrame:
    """Inverse size-weighted Gini impurity of default over equal-width bins of each score."""
    df = missing_to_null(labelled(loans(spark, base, ["target"] + THIRD_PARTY)), THIRD_PARTY)
    long = profiling.long_values(df, THIRD_PARTY, keep=["target"]).select(
        "column", "target", F.col("value").cast("double").alias("x")).where(F.col("x").isNotNull())
    binned = _equal_width_bins(long, ["column"], "x", n_bins)
    cells = binned.groupBy("column", "bin").agg(F.count(F.lit(1)).alias("__n"), F.avg("target").alias("__p"))
    out = cells.groupBy("column").agg(
        F.sum("__n").alias("rows"),
        (F.sum(F.col("__n") * 2 * F.col("__p") * (1 - F.col("__p"))) / F.sum("__n")).alias("__imp"))
    return out.select("column", F.col("rows").cast("long"),
                      F.when(F.col("__imp") == 0, F.lit(None)).otherwise(1 / F.col("__imp")).alias("score"))


def pair_screening(spark: SparkSession, base: str, top: int = 10, n_bins: int = 20) -> DataFrame:
    """The ``top`` ratio pairs of the first eight scores by information gain of their binned values."""
    cols = THIRD_PARTY[:8]
    df = missing_to_null(labelled(loans(spark, base, ["target"] + cols)), cols)
    long = pair_long(df, cols, ["target"]).select("target", "x_col", "y_col",
                                                  safe_divide(F.col("x"), F.col("y")).alias("ratio"))
    binned = _equal_width_bins(long, ["x_col", "y_col"], "ratio", n_bins)
    gains = information_gain_long(binned, ["x_col", "y_col"], "bin", "target")
    w = Window.orderBy(F.col("gain").desc(), "x_col", "y_col")
    return gains.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        "rank", "x_col", "y_col", "gain")


def folds(spark: SparkSession, base: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five stratified folds of labelled loans from a seeded hash of the id."""
    df = labelled(loans(spark, base, ["idx", "target"]))
    return stratified_folds(df, "idx", ["target"], k, seed).select("idx", "fold")


# ---------------------------------------------------------------------------------------------
# Activity logs
# ---------------------------------------------------------------------------------------------

def valid_logins(spark: SparkSession, base: str) -> DataFrame:
    """Login events with exact repeats removed and impossible dates dropped."""
    df = read_table(spark, base, "login_log", ["idx", "listing_info", "log_code", "log_type", "log_date"])
    df = dealt_by(df, "idx").distinct()
    df = df.withColumn("date", F.to_date(F.try_to_timestamp(F.col("log_date"), F.lit("yyyy-MM-dd"))))
    return df.where(F.col("date").isNotNull())


def valid_updates(spark: SparkSession, base: str) -> DataFrame:
    """Profile updates with case-folded field names, parsed dates, and repeats removed after cleaning."""
    df = read_table(spark, base, "update_log", ["idx", "listing_info", "user_update_info", "update_date"])
    df = dealt_by(df, "idx").select(
        "idx",
        F.to_date(F.try_to_timestamp(F.col("listing_info"), F.lit("yyyy/MM/dd"))).alias("anchor"),
        F.lower(F.trim(F.col("user_update_info"))).alias("field"),
        F.to_date(F.try_to_timestamp(F.col("update_date"), F.lit("yyyy/MM/dd"))).alias("date"),
    )
    return df.where(F.col("date").isNotNull()).distinct()


def activity_profile(df: DataFrame, entity: str, date: str, anchor: str, extra: list[Column] | None = None) -> DataFrame:
    """Events, active days, span, span per active day and recency before the anchor, per entity."""
    out = df.groupBy(entity).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(date).alias("active_days"),
        F.datediff(F.max(date), F.min(date)).alias("span_days"),
        F.min(F.datediff(F.col(anchor), F.col(date))).alias("recency_days"),
        *(extra or []),
    )
    return out.withColumn("span_per_active_day", F.col("span_days") / F.col("active_days"))


def login_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-loan login activity: events, active days, span, span per active day and recency."""
    prof = activity_profile(valid_logins(spark, base), "idx", "date", "listing_info")
    return prof.select("idx", "events", "active_days", F.col("span_days").cast("int"), "span_per_active_day",
                       F.col("recency_days").cast("int"))


def update_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per-loan profile-update activity, with the number of distinct fields updated."""
    prof = activity_profile(valid_updates(spark, base), "idx", "date", "anchor",
                            [F.count_distinct("field").alias("distinct_fields")])
    return prof.select("idx", F.col("events").alias("updates"), "active_days", "distinct_fields",
                       F.col("span_days").cast("int"), "span_per_active_day", F.col("recency_days").cast("int"))


def profile_merge(spark: SparkSession, base: str) -> DataFrame:
    """Full outer join of the login and update profiles on the loan id."""
    lg = login_profile(spark, base).select(
        "idx", F.col("events").alias("login_events"), F.col("active_days").alias("login_active_days"),
        F.col("recency_days").alias("login_recency_days"), F.lit(True).alias("__l"))
    up = update_profile(spark, base).select(
        "idx", "updates", F.col("active_days").alias("update_active_days"),
        F.col("recency_days").alias("update_recency_days"), F.lit(True).alias("__u"))
    j = lg.join(up, "idx", "full")
    return j.select("idx", "login_events", "login_active_days", "login_recency_days", "updates",
                    "update_active_days", "update_recency_days",
                    F.coalesce("__l", F.lit(False)).alias("in_login"), F.coalesce("__u", F.lit(False)).alias("in_update"))


def _login_value_counts(spark: SparkSession, base: str) -> DataFrame:
    df = valid_logins(spark, base)
    long = df.select("idx", F.explode(F.array(
        F.struct(F.lit("log_code").alias("field"), F.col("log_code").alias("value")),
        F.struct(F.lit("log_type").alias("field"), F.col("log_type").alias("value")),
    )).alias("f")).select("idx", "f.field", "f.value")
    return long.groupBy("idx", "field", "value").agg(F.count(F.lit(1)).alias("count"))


def login_category_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Most and least frequent login code and type per loan; ties go to the smallest value."""
    c = _login_value_counts(spark, base)
    per = c.groupBy("idx", "field").agg(
        F.min(F.struct(-F.col("count"), F.col("value"))).alias("__most"),
        F.min(F.struct(F.col("count"), F.col("value"))).alias("__least"),
    )
    wide = per.groupBy("idx").agg(
        F.max(F.when(F.col("field") == "log_code", F.col("__most.value"))).alias("most_code"),
        F.max(F.when(F.col("field") == "log_code", F.col("__least.value"))).alias("least_code"),
        F.max(F.when(F.col("field") == "log_type", F.col("__most.value"))).alias("most_type"),
        F.max(F.when(F.col("field") == "log_type", F.col("__least.value"))).alias("least_type"),
    )
    return wide


def login_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Base-2 entropy of each loan's login codes and types, and the per-event summed variant."""
    c = _login_value_counts(spark, base)
    w = Window.partitionBy("idx", "field")
    c = c.withColumn("__N", F.sum("count").over(w)).withColumn("__p", F.col("count") / F.col("__N"))
    term = -F.col("__p") * F.log2("__p")
    per = c.groupBy("idx", "field").agg(F.sum(term).alias("__h"), F.sum(F.col("count") * term).alias("__he"))
    return per.groupBy("idx").agg(
        F.max(F.when(F.col("field") == "log_code", F.col("__h"))).alias("code_entropy"),
        F.max(F.when(F.col("field") == "log_code", F.col("__he"))).alias("code_entropy_per_event"),
        F.max(F.when(F.col("field") == "log_type", F.col("__h"))).alias("type_entropy"),
        F.max(F.when(F.col("field") == "log_type", F.col("__he"))).alias("type_entropy_per_event"),
    )


def login_category_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per-loan counts of each login code and type, plain and weighted by the value's global share."""
    c = _login_value_counts(spark, base)
    shares = c.groupBy("field", "value").agg(F.sum("count").alias("__v"))
    total = c.where(F.col("field") == "log_code").select(F.sum("count")).scalar()
    shares = shares.withColumn("__share", F.col("__v") / total)
    return c.join(F.broadcast(shares), ["field", "value"]).select(  # a row per code
        "idx", "field", "value", "count", (F.col("count") * F.col("__share")).alias("weighted"))


def dependency_violations(spark: SparkSession, base: str) -> DataFrame:
    """Loan ids whose log rows disagree on the anchor (listing) day, per source log."""
    lg = read_table(spark, base, "login_log", ["idx", "listing_info"]).select(
        F.lit("login_log").alias("source"), "idx", F.col("listing_info").alias("anchor"))
    up = read_table(spark, base, "update_log", ["idx", "listing_info"]).select(
        F.lit("update_log").alias("source"), "idx",
        F.to_date(F.try_to_timestamp(F.col("listing_info"), F.lit("yyyy/MM/dd"))).alias("anchor"))
    both = lg.unionByName(up).where(F.col("anchor").isNotNull())
    per = both.groupBy("source", "idx").agg(
        F.count_distinct("anchor").alias("anchors"), F.min("anchor").alias("first_anchor"),
        F.max("anchor").alias("last_anchor"))
    return per.where(F.col("anchors") > 1)


# ---------------------------------------------------------------------------------------------
# Geography
# ---------------------------------------------------------------------------------------------

def gazetteer_lookup(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(city table, province table): each cleaned city located from the primary book, else the
    secondary; each cleaned province located at the mean of its distinct cities."""
    g = read_table(spark, base, "gazetteer").where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    g = g.select(clean_place(F.col("city"), CITY_SUFFIX).alias("city"),
                 clean_place(F.col("province"), PROVINCE_SUFFIX).alias("province"),
                 "book", "lat", "lon").where(F.col("city").isNotNull())
    pick = Window.partitionBy("city").orderBy(F.when(F.col("book") == "primary", 0).otherwise(1), "province")
    cities = g.withColumn("__r", F.row_number().over(pick)).where(F.col("__r") == 1).select(
        "city", "province", "lat", "lon", F.col("book").alias("source"))
    # a city of two provinces counts for both
    provinces = g.select("province", "city").where(F.col("province").isNotNull()).distinct().join(
        cities.drop("province"), "city").groupBy("province").agg(
        F.avg("lat").alias("p_lat"), F.avg("lon").alias("p_lon"))
    return cities, provinces


def city_geocode(spark: SparkSession, base: str) -> DataFrame:
    """Coordinates of each loan's city: primary book, else secondary, else its province's mean."""
    df = loans(spark, base, ["idx", "user_info_2", "user_info_7"]).select(
        "idx", clean_place(F.col("user_info_2"), CITY_SUFFIX).alias("city"),
        clean_place(F.col("user_info_7"), PROVINCE_SUFFIX).alias("province"))
    cities, provinces = gazetteer_lookup(spark, base)
    # the gazetteer is a fixed list of a few hundred places, so both lookups are broadcast
    j = df.join(F.broadcast(cities.drop("province")), "city", "left").join(F.broadcast(provinces), "province", "left")
    found = F.col("lat").isNotNull()
    return j.select(
        "idx",
        F.when(found, F.col("lat")).otherwise(F.col("p_lat")).alias("lat"),
        F.when(found, F.col("lon")).otherwise(F.col("p_lon")).alias("lon"),
        F.when(found, F.col("source")).when(F.col("p_lat").isNotNull(), F.lit("province")).alias("source"),
    )


# ---------------------------------------------------------------------------------------------
# Supervised discretisation
# ---------------------------------------------------------------------------------------------

def _entropy2(n0: Column, n1: Column) -> Column:
    n = n0 + n1

    def term(x: Column) -> Column:
        p = x / n
        return F.when(x > 0, -p * F.log2(p)).otherwise(F.lit(0.0))

    return term(n0) + term(n1)


def _classes(n0: Column, n1: Column) -> Column:
    return (n0 > 0).cast("int") + (n1 > 0).cast("int")


def mdl_cut_points(hist: DataFrame) -> DataFrame:
    """Entropy-based cut points with the minimum description length stop (Fayyad and Irani, 1993).

    ``hist`` holds (column, value, n0, n1): class counts per distinct value. Each level cuts every
    current interval at its best boundary (values <= cut go left) and keeps the cut only if the gain
    passes the MDL bound; cumulative counts inside intervals come from the distributed running-total
    operator, so no interval is ever collected. Returns (column, cut) rows.
    """
    spark = hist.sparkSession
    cuts = spark.createDataFrame([], "column string, cut double")
    while True:
        # interval of a value = number of accepted cuts below it (cuts per column are few)
        below = hist.select("column", "value").join(cuts, "column").where(F.col("cut") < F.col("value")) \
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("iv"))
        h = hist.join(below, ["column", "value"], "left").withColumn("iv", F.coalesce("iv", F.lit(0)))
        cum = running_totals(h, ["value"], {"l0": F.col("n0"), "l1": F.col("n1")}, ["column", "iv"])
        tot = h.groupBy("column", "iv").agg(F.sum("n0").alias("t0"), F.sum("n1").alias("t1"),
                                           F.max("value").alias("__last"))
        c = cum.join(tot, ["column", "iv"]).where(F.col("value") < F.col("__last"))
        r0, r1 = F.col("t0") - F.col("l0"), F.col("t1") - F.col("l1")
        n = F.col("t0") + F.col("t1")
        nl, nr = F.col("l0") + F.col("l1"), r0 + r1
        ent_s = _entropy2(F.col("t0"), F.col("t1"))
        ent_l, ent_r = _entropy2(F.col("l0"), F.col("l1")), _entropy2(r0, r1)
        gain = ent_s - (nl / n) * ent_l - (nr / n) * ent_r
        k, k1, k2 = _classes(F.col("t0"), F.col("t1")), _classes(F.col("l0"), F.col("l1")), _classes(r0, r1)
        delta = F.log2(F.pow(F.lit(3.0), k) - 2) - (k * ent_s - k1 * ent_l - k2 * ent_r)
        bound = (F.log2(n - 1) + delta) / n
        scored = c.select("column", "iv", "value", gain.alias("gain"), bound.alias("bound"))
        best = scored.groupBy("column", "iv").agg(F.max_by(F.struct("value", "gain", "bound"), "gain").alias("b"))
        new = best.where(F.col("b.gain") > F.col("b.bound")).select("column", F.col("b.value").alias("cut"))
        new = new.join(cuts, ["column", "cut"], "left_anti")
        if new.isEmpty():
            return cuts
        cuts = cut_lineage(cuts.unionByName(new))


def supervised_bins(spark: SparkSession, base: str) -> DataFrame:
    """MDL entropy cut points of each numeric loan column about default, on labelled loans.

    Missing values (-1, NaN, NULL) are left out. One row per (column, cut), with the cut's index.
    """
    cols = ["social_info"] + THIRD_PARTY + WEB_INFO
    df = missing_to_null(labelled(loans(spark, base, ["target"] + cols)), cols)
    long = profiling.long_values(df, cols, keep=["target"]).select(
        "column", F.col("value").cast("double").alias("value"), "target").where(F.col("value").isNotNull())
    hist = long.groupBy("column", "value").agg(
        F.sum(F.when(F.col("target") == 0, 1).otherwise(0)).cast("long").alias("n0"),
        F.sum(F.when(F.col("target") == 1, 1).otherwise(0)).cast("long").alias("n1"))
    cuts = mdl_cut_points(hist)
    idx = Window.partitionBy("column").orderBy("cut")
    return cuts.select("column", F.row_number().over(idx).cast("int").alias("cut_index"), "cut")


CITY_FIELDS = ("user_info_2", "user_info_4", "user_info_8", "user_info_20")


def city_default_rate(spark: SparkSession, base: str, k: float = 10.0) -> DataFrame:
    """Smoothed default rate of each loan's city in each of its four city fields, fitted on labelled loans."""
    df = loans(spark, base, ["idx", "target", *CITY_FIELDS]).withColumns({c: clean_place(F.col(c), CITY_SUFFIX) for c in CITY_FIELDS})
    prior = labelled(df).agg(F.avg("target")).first()[0]
    pairs = labelled(df).select("target", F.posexplode(F.array(*CITY_FIELDS)).alias("field", "city")).where("city is not null")
    rates = pairs.groupBy("field", "city").agg(((F.sum("target") + k * F.lit(prior)) / (F.count("*") + k)).alias("rate"))
    for i, c in enumerate(CITY_FIELDS):
        name = "rate_" + c.rsplit("_", 1)[1]
        own = rates.where(F.col("field") == i).select(F.col("city").alias(c), F.col("rate").alias(name))
        df = df.join(own, c, "left").withColumn(name, F.when(F.col(c).isNotNull(), F.coalesce(name, F.lit(prior))))
    return df.select("idx", *["rate_" + c.rsplit("_", 1)[1] for c in CITY_FIELDS])
