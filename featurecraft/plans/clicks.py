"""Click-log jobs: profiles, count and history features, leak-free encodings, hashing and splits.

Every job takes the folder holding the tables and returns a DataFrame. The impression log is read
with one row per id (repeated deliveries are exact copies). Days are the first six characters of
the packed ``YYMMDDHH`` hour; days up to 260210 train, 260211 validates and 260212 is unlabelled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.functions.hashing import hash_bucket, md5_mod
from featurecraft.functions.timefmt import packed_hour_day, running_hour
from featurecraft.operators import encoding, grouping, profiling
from featurecraft.operators.identity import (
    UNKNOWN_DEVICE,
    WEB_TRAFFIC_APP,
    is_app,
    publisher_columns,
    resolved_user,
    segment,
)
from featurecraft.operators.prefix import running_totals
from featurecraft.session import cut_lineage, fresh_path
from featurecraft.operators.sampling import bernoulli_keep, poisson_copies, split_by_weights
from featurecraft.sources.tables import IMPRESSION_FIELDS, impressions
from featurecraft.sources.writers import export_lines, kept

FIRST_HOUR = "26020200"
VALIDATION_DAY = "260211"
TEST_DAY = "260212"
RATE_FIELDS = ["c1", "banner_pos", "site_category", "app_category", "device_type", "device_conn_type",
               "c15", "c16", "c18"]


def _with_day(df: DataFrame) -> DataFrame:
    return df.withColumn("day", packed_hour_day(F.col("hour")))


# ---------------------------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------------------------

def value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and share of every value of the 21 categorical columns and the hour."""
    cols = IMPRESSION_FIELDS + ["hour"]
    return profiling.value_counts(impressions(spark, base, cols), cols)


def field_cardinality(spark: SparkSession, base: str) -> DataFrame:
    """Distinct non-NULL values and NULL rows of each categorical column and the hour."""
    cols = IMPRESSION_FIELDS + ["hour"]
    return profiling.cardinality(impressions(spark, base, cols), cols)


def frequent_values(spark: SparkSession, base: str, support: float = 0.05) -> DataFrame:
    """Values filling at least ``support`` of the impressions in their column, with exact counts."""
    cols = IMPRESSION_FIELDS + ["hour"]
    return profiling.frequent_values(impressions(spark, base, cols), cols, support)


def rate_by_field(spark: SparkSession, base: str) -> DataFrame:
    """Clicks, non-clicks and click rate per value of the low-cardinality fields, per day and overall."""
    df = _with_day(impressions(spark, base, RATE_FIELDS + ["click", "hour"]))
    return profiling.rate_by(df, RATE_FIELDS, "click", period="day").select(
        "field", "value", "day", "positives", "negatives", "rate"
    )


def token_spectrum(spark: SparkSession, base: str) -> DataFrame:
    """Number of (field, value) features per power-of-two occurrence bucket, up to 1024."""
    return profiling.frequency_spectrum(impressions(spark, base, IMPRESSION_FIELDS), IMPRESSION_FIELDS)


def novelty_rate(spark: SparkSession, base: str) -> DataFrame:
    """Share of each column's distinct test-day values that no earlier impression holds."""
    df = impressions(spark, base, IMPRESSION_FIELDS + ["hour"])
    test = df.where(F.col("hour").startswith(TEST_DAY))
    earlier = df.where(~F.col("hour").startswith(TEST_DAY))
    return profiling.novelty_rate(test, earlier, IMPRESSION_FIELDS).select(
        "column", "test_values", "new_values", "novelty_rate"
    )


# ---------------------------------------------------------------------------------------------
# Count, group and history features
# ---------------------------------------------------------------------------------------------

COUNT_KEYS = {"device_id_count": ["device_id"], "device_ip_count": ["device_ip"], "user_count": ["user"], "user_hour_count": ["user", "hour"]}


def _count_features(df: DataFrame) -> DataFrame:
    return grouping.attach_counts(df.withColumn("user", resolved_user()), COUNT_KEYS)


def count_features(spark: SparkSession, base: str) -> DataFrame:
    """How often each impression's device id, device ip, resolved user and user-hour occur."""
    df = _count_features(impressions(spark, base, ["hour", "device_id", "device_ip", "device_model"]))
    return df.select(
        "id", "device_id_count", "device_ip_count", "user_count", "user_hour_count",
        F.least("device_id_count", F.lit(300)).cast("long").alias("device_id_count_capped"),
        F.least("device_ip_count", F.lit(300)).cast("long").alias("device_ip_count_capped"),
    )


def distinct_per_group(spark: SparkSession, base: str) -> DataFrame:
    """Distinct apps and distinct devices seen on each impression's device ip."""
    df = impressions(spark, base, ["device_ip", "app_id", "device_id"])
    out = grouping.attach_distinct(df, "device_ip", {"ip_distinct_apps": "app_id", "ip_distinct_devices": "device_id"})
    return out.select("id", "ip_distinct_apps", "ip_distinct_devices")


def sequence_index(spark: SparkSession, base: str) -> DataFrame:
    """Position of each impression among its device ip's: overall, within the day and within the app."""
    df = _with_day(impressions(spark, base, ["hour", "device_ip", "app_id"]))
    df = grouping.sequence_index(df, ["device_ip"], "hour", "id", "ip_seq")
    df = grouping.sequence_index(df, ["device_ip", "day"], "hour", "id", "ip_day_seq")
    df = grouping.sequence_index(df, ["device_ip", "app_id"], "hour", "id", "ip_app_seq")
    return df.select("id", "ip_seq", "ip_day_seq", "ip_app_seq")


def previous_gap(spark: SparkSession, base: str) -> DataFrame:
    """Hours since the device ip's previous impression, capped at ten million."""
    df = impressions(spark, base, ["hour", "device_ip"]).withColumn("rh", running_hour(F.col("hour"), FIRST_HOUR))
    return grouping.previous_gap(df, "device_ip", "rh", "id", "ip_hour_gap", 10_000_000).select("id", "ip_hour_gap")


def adjacent_hour_counts(spark: SparkSession, base: str) -> DataFrame:
    """Device-ip counts in the previous, current and next hour, and the signed differences."""
    df = impressions(spark, base, ["hour", "device_ip"]).withColumn("rh", running_hour(F.col("hour"), FIRST_HOUR))
    out = grouping.adjacent_period_counts(df, "device_ip", "rh", "ip")
    return out.select("id", "ip_prev_hour", "ip_hour", "ip_next_hour", "ip_diff_prev", "ip_diff_next")


def rare_collapse(spark: SparkSession, base: str) -> DataFrame:
    """Rare device ids and ips become count tokens; single-use ones share one token."""
    df = grouping.attach_counts(impressions(spark, base, ["device_ip", "device_id"]),
                                {"__ip_n": ["device_ip"], "__id_n": ["device_id"]})
    return df.select(
        "id",
        grouping.frequency_token(F.col("device_ip"), F.col("__ip_n"), 1000).alias("device_ip_token"),
        grouping.frequency_token(F.col("device_id"), F.col("__id_n"), 1000).alias("device_id_token"),
        F.when(F.col("__ip_n") == 1, F.lit("___only1")).otherwise(F.col("device_ip")).alias("device_ip_two_plus"),
        F.when(F.col("__id_n") == 1, F.lit("___only1")).otherwise(F.col("device_id")).alias("device_id_two_plus"),
    )


def click_history(spark: SparkSession, base: str) -> DataFrame:
    """Clicks of each known device's last four labelled impressions from earlier hours, as digits."""
    df = impressions(spark, base, ["click", "hour", "device_id"])
    return _history(df).select("id", "user_click_history")


def _history(df: DataFrame) -> DataFrame:
    known = df.where(F.col("device_id") != UNKNOWN_DEVICE)
    hist = encoding.label_history(known, "device_id", "hour", "id", "click", 4, "user_click_history")
    placeholder = df.where(F.col("device_id") == UNKNOWN_DEVICE).withColumn("user_click_history", F.lit(""))
    return hist.unionByName(placeholder)


# ---------------------------------------------------------------------------------------------
# Target encodings
# ---------------------------------------------------------------------------------------------

def day_prior_encoding(spark: SparkSession, base: str) -> DataFrame:
    """How well users' smoothed click rates from earlier days predict each later day's clicks.

    Everything is computed on (user, day) aggregates: the encoding of a (user, day) is shared by
    its rows, so rows, mean encoding and log losses follow from n and s of that cell.
    """
    df = _with_day(impressions(spark, base, ["click", "hour", "device_id", "device_ip", "device_model"]))
    df = df.where(F.col("click").isNotNull()).withColumn("user", resolved_user())
    stats = encoding.expanding_target_stats(df, ["user"], "day", "click")
    prior = encoding.earlier_period_prior(df, "day", "click")
    cells = stats.join(prior, "day").where(F.col("prior").isNotNull())
    enc = encoding.smoothed_rate(F.col("s_before"), F.col("n_before"), F.col("prior"), 10.0)
    cells = cells.withColumn("enc", enc)

    def cell_loss(p):
        p = F.least(F.greatest(p, F.lit(1e-7)), F.lit(1 - 1e-7))
        return -(F.col("s") * F.log(p) + (F.col("n") - F.col("s")) * F.log(F.lit(1.0) - p))

    return cells.groupBy("day").agg(
        F.sum("n").cast("long").alias("rows"),
        (F.sum("s") / F.sum("n")).alias("observed_rate"),
        (F.sum(F.col("enc") * F.col("n")) / F.sum("n")).alias("mean_encoding"),
        (F.sum(cell_loss(F.col("enc"))) / F.sum("n")).alias("log_loss_encoding"),
        (F.sum(cell_loss(F.col("prior"))) / F.sum("n")).alias("log_loss_prior"),
    )


def previous_day_rate(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed click rate of each impression's device ip on the previous day, with both days' counts."""
    df = _with_day(impressions(spark, base, ["click", "hour", "device_ip"]))
    df = df.withColumn("date", F.to_date(F.concat(F.lit("20"), F.col("day")), "yyyyMMdd"))
    df = df.withColumn("dnum", F.unix_date("date"))
    stats = encoding.previous_period_stats(df, "device_ip", "dnum", "click")
    prior = encoding.earlier_period_prior(df, "dnum", "click")
    table = stats.join(prior, "dnum", "left").select(
        "device_ip", "dnum",
        encoding.smoothed_rate(F.col("prev_s"), F.col("prev_n"), F.col("prior"), 10.0).alias("ip_prev_day_rate"),
        F.col("rows").cast("long").alias("ip_day_count"),
        F.col("prev_rows").cast("long").alias("ip_prev_day_count"),
    )
    return df.join(table, ["device_ip", "dnum"], "left").select(
        "id", "ip_prev_day_rate", "ip_day_count", "ip_prev_day_count",
        (F.col("ip_day_count") - F.col("ip_prev_day_count")).alias("ip_day_count_diff"),
    )


def leave_one_out(spark: SparkSession, base: str) -> DataFrame:
    """Damped leave-one-out click-rate factor of each impression's device ip."""
    df = impressions(spark, base, ["click", "device_ip"])
    out = encoding.leave_one_out_factor(df, "device_ip", "click", 10.0, 0.25, "ip_loo_factor")
    return out.select("id", "ip_loo_factor")


#: Keys of the earlier-rate encodings. ``aw`` tells app from web traffic and is the parent of all others.
RATE_KEYS = {
    "aw": ["aw"], "c14": ["c14"], "c17": ["c17"], "c21": ["c21"], "device_model": ["device_model"], "device_ip": ["device_ip"],
    "device_id": ["device_id"], "app_site": ["app_id", "site_id"], "domain": ["app_domain", "site_domain"],
    "ip_aw": ["device_ip", "aw"], "app_site_model": ["app_id", "site_id", "device_model"], "site_model": ["site_id", "device_model"],
    "app_model": ["app_id", "device_model"], "id_ip": ["device_id", "device_ip"], "c14_aw": ["c14", "aw"], "c17_aw": ["c17", "aw"],
    "c21_aw": ["c21", "aw"],
}


def with_traffic_type(df: DataFrame) -> DataFrame:
    return df.withColumn("aw", F.col("app_id").eqNullSafe(WEB_TRAFFIC_APP))


def target_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Smoothed click rates that each impression's single and crossed keys had on earlier days."""
    columns = ["app_id", "site_id", "app_domain", "site_domain", "device_id", "device_ip", "device_model", "c14", "c17", "c21"]
    df = with_traffic_type(_with_day(impressions(spark, base, ["click", "hour", *columns])))
    return encoding.attach_earlier_rates(df, "id", RATE_KEYS, "day", "click", parent="aw", counts=["app_site"])


#: Keys of the multiplicative encoding in their order, each with the weight of its prior.
FACTOR_KEYS = {
    "aw": (["aw"], 100), "device_ip": (["device_ip"], 10), "app_site": (["app_id", "site_id"], 100), "device_model": (["device_model"], 500),
    "app_site_model": (["app_id", "site_id", "device_model"], 50), "c1": (["c1"], 100), "c14": (["c14"], 50), "c17": (["c17"], 100),
    "c21": (["c21"], 100), "device_type": (["device_type"], 100), "device_conn_type": (["device_conn_type"], 100),
    "app_site_model_aw": (["app_id", "site_id", "device_model", "aw"], 100), "ip_app_site": (["device_ip", "app_id", "site_id"], 10),
}


def multiplicative_encoding(spark: SparkSession, base: str) -> DataFrame:
    """How much each of thirteen keys raises an impression's click rate beyond the keys before it, by earlier days."""
    columns = ["app_id", "site_id", "device_ip", "device_model", "device_type", "device_conn_type", "c1", "c14", "c17", "c21"]
    df = with_traffic_type(_with_day(impressions(spark, base, ["click", "hour", *columns])))
    return encoding.multiplicative_factors(df, "id", FACTOR_KEYS, "day", "click")


def hour_of_day_rate(spark: SparkSession, base: str) -> DataFrame:
    """Click rate per hour of day and traffic segment over the training days."""
    df = impressions(spark, base, ["click", "hour", "site_id"]).where(F.col("click").isNotNull() & (F.col("hour") < VALIDATION_DAY))
    rates = df.groupBy(segment().alias("segment"), F.substring("hour", 7, 2).alias("hour_of_day")).agg(
        F.count("*").alias("rows"), F.sum("click").cast("long").alias("clicks"))
    return rates.withColumn("rate", F.col("clicks") / F.col("rows"))


def encoding_sparsity(spark: SparkSession, base: str, buckets: int = 2 ** 15) -> DataFrame:
    """How sparse the training impressions are with an id per field value and with hashed values."""
    df = impressions(spark, base, ["hour", *IMPRESSION_FIELDS]).where(F.col("hour") < VALIDATION_DAY)
    values = [F.coalesce(F.col(c), F.lit("")) for c in IMPRESSION_FIELDS]
    # a row holds one id for each field, so only the size of the dictionary is to be counted
    distinct = df.select(F.posexplode(F.array(*values)).alias("position", "value")).distinct().agg(F.count("*").alias("dimension"))
    hashed = F.array_distinct(F.array(*[md5_mod(F.concat(v, F.lit(str(i))), buckets) for i, v in enumerate(values)]))
    ids = distinct.select(F.lit("one_hot").alias("encoding"), "dimension", F.lit(float(len(values))).alias("mean_entries"))
    return ids.unionByName(df.agg(F.lit("hashed").alias("encoding"), F.lit(buckets).cast("long").alias("dimension"),
                                  F.avg(F.size(hashed)).alias("mean_entries"))).withColumn("sparsity", F.col("mean_entries") / F.col("dimension"))


# ---------------------------------------------------------------------------------------------
# Hashed rows
# ---------------------------------------------------------------------------------------------

_HASHED_RAW = ["pub_id", "pub_domain", "pub_category", "banner_pos", "device_model", "device_conn_type",
               "c14", "c17", "c20", "c21"]


def own_tokens() -> list[Column]:
    """The first 11 tokens of the base click model, which an impression has by itself."""
    raw = [F.concat(F.lit(f + "-"), F.coalesce(F.col(f), F.lit(""))) for f in _HASHED_RAW]
    return [*raw, F.concat(F.lit("hour-"), F.substring(F.col("hour"), 7, 2))]


def group_tokens() -> list[Column]:
    """Its last four, which depend on counts and on the user's history."""
    ip = grouping.frequency_token(F.col("device_ip"), F.col("device_ip_count"), 1000, "device_ip")
    dev = grouping.frequency_token(F.col("device_id"), F.col("device_id_count"), 1000, "device_id")
    uh = F.concat(F.lit("smooth_user_hour_count-"),
                  F.when(F.col("user_hour_count") > 30, F.lit("0")).otherwise(F.col("user_hour_count").cast("string")))
    hist = F.when(F.col("user_count") > 30,
                  F.concat(F.lit("user_click_histroy-"), F.col("user_count").cast("string"))).otherwise(
        F.concat(F.lit("user_click_histroy-"), F.col("user_count").cast("string"), F.lit("-"),
                 F.col("user_click_history")))
    return [ip, dev, uh, hist]


HASHED_COLUMNS = ["click", "hour", "site_id", "site_domain", "site_category", "app_id", "app_domain", "app_category",
                  "device_id", "device_ip", "device_model", "device_conn_type", "banner_pos", "c14", "c17", "c20", "c21"]


def hashed_rows(spark: SparkSession, base: str) -> DataFrame:
    return with_hashed_fields(impressions(spark, base, HASHED_COLUMNS))


def with_hashed_fields(df: DataFrame) -> DataFrame:
    """``id, hour, label, segment, features`` of impressions: the 15 hashed fields, with counts and histories within ``df``.

    What an impression has by itself is hashed first and saved, so that only short rows move to be counted.
    """
    def hashed(tokens: list[Column]) -> Column:
        return F.transform(F.array(*tokens), lambda t: hash_bucket(t, 999999, 1))

    rows = kept(df.withColumns(publisher_columns()).select(
        "id", "hour", "click", segment().alias("segment"), "device_id", "device_ip", resolved_user().alias("user"),
        hashed(own_tokens()).alias("own")), "hashed_rows")
    counted = grouping.attach_counts(_history(rows), COUNT_KEYS, of=rows)
    return counted.select("id", "hour", F.col("click").alias("label"), "segment", F.concat("own", hashed(group_tokens())).alias("features"))


def hashed_fields(spark: SparkSession, base: str) -> DataFrame:
    """The 15 hashed feature indices of the base click model for every impression."""
    return hashed_rows(spark, base).select("id", "label", "segment", "features")


FIELD_WEIGHT_TEXT = "0.36514837167011077179"  # sqrt(2) / sqrt(15) printed with 20 decimals


def field_aware_lines(rows: DataFrame) -> DataFrame:
    """'id label field:index:weight ...' text of hashed rows (field numbers from 1, label NULL as 0)."""
    pairs = F.transform(
        "features", lambda x, i: F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string"),
                                          F.lit(":" + FIELD_WEIGHT_TEXT))
    )
    return rows.withColumn("line", F.concat_ws(
        " ", F.col("id"), F.coalesce(F.col("label").cast("string"), F.lit("0")), F.array_join(pairs, " ")
    ))


def field_aware_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each impression as a field-aware text row of its 15 hashed fields.

    The rows are written with a folder per segment to the new folder ``out``, by default one in the
    session's output folder.
    """
    df = field_aware_lines(kept(hashed_fields(spark, base), "hashed_fields"))
    export_lines(df, out or fresh_path(spark, "field_aware_lines"), partition_by=["segment"])
    return df.select("id", "segment", "line")


def group_bags(spark: SparkSession, base: str, max_group: int = 100) -> DataFrame:
    """Bag features of each impression's user group: L2-normalised token weights per field.

    Groups of ``max_group`` or more rows get an empty bag, and they are dropped before any token is
    collected, so no collected list exceeds ``2 * max_group`` entries.
    """
    df = impressions(spark, base, ["site_id", "app_id", "c14", "device_id", "device_ip", "device_model"])
    df = df.withColumn("user", resolved_user()).withColumn("pub_id", publisher_columns()["pub_id"])
    df = grouping.attach_counts(df, {"__app_n": ["app_id"], "__site_n": ["site_id"], "__c14_n": ["c14"],
                                     "__group_n": ["user"]})
    pub_n = F.when(is_app(), F.col("__app_n")).otherwise(F.col("__site_n"))
    df = df.select(
        "id", "user", "__group_n",
        F.when(is_app(), grouping.frequency_token(F.col("pub_id"), pub_n, 100, "app_id", inclusive=True))
        .otherwise(grouping.frequency_token(F.col("pub_id"), pub_n, 100, "site_id", inclusive=True)).alias("__pub_tok"),
        grouping.frequency_token(F.col("c14"), F.col("__c14_n"), 100, "c14", inclusive=True).alias("__c14_tok"),
    )
    # the token table feeds both the bags and the rows they are attached to: materialise it once
    df = cut_lineage(df)
    small = df.where(F.col("__group_n") < max_group)
    toks = small.select("user", F.explode(F.array(
        F.struct(F.lit(16).alias("field"), F.col("__pub_tok").alias("tok")),
        F.struct(F.lit(17).alias("field"), F.col("__c14_tok").alias("tok")),
    )).alias("t")).select("user", "t.field", "t.tok")
    counts = toks.groupBy("user", "field", "tok").agg(F.count(F.lit(1)).cast("double").alias("n"))
    norms = counts.groupBy("user", "field").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("norm"))
    entries = counts.join(norms, ["user", "field"]).select(
        "user",
        F.struct(
            F.col("field").cast("int").alias("field"),
            hash_bucket(F.concat(F.lit("group-"), F.col("tok"))).alias("index"),
            (F.col("n") / F.col("norm") / 2.0).alias("weight"),
        ).alias("e"),
    )
    bags = entries.groupBy("user").agg(F.array_sort(F.collect_list("e")).alias("bag"))
    empty = F.array().cast("array<struct<field:int,index:int,weight:double>>")
    return df.join(bags, "user", "left").select("id", F.coalesce("bag", empty).alias("bag"))


# ---------------------------------------------------------------------------------------------
# Filters, splits and samples
# ---------------------------------------------------------------------------------------------

def subset_filter(spark: SparkSession, base: str, app_prefix: str = WEB_TRAFFIC_APP,
                  device_not_prefix: str = UNKNOWN_DEVICE, c14_not_suffix: str = "0",
                  ip_rows: int = 1) -> DataFrame:
    """Impressions of one modelling segment: prefix, negated prefix and suffix, and exact ip frequency."""
    df = impressions(spark, base, ["hour", "click", "app_id", "device_id", "c14", "device_ip"])
    df = grouping.attach_counts(df, {"__ip_n": ["device_ip"]})
    keep = (
        F.col("app_id").startswith(app_prefix)
        & ~F.col("device_id").startswith(device_not_prefix)
        & ~F.col("c14").endswith(c14_not_suffix)
        & (F.col("__ip_n") == ip_rows)
    )
    return df.where(keep).select("id", "hour", "click")


def seen_users(spark: SparkSession, base: str) -> DataFrame:
    """Validation-day impressions flagged by whether their resolved user appears in training days."""
    df = impressions(spark, base, ["hour", "device_id", "device_ip", "device_model"]).withColumn("user", resolved_user())
    train_users = df.where(F.col("hour") < VALIDATION_DAY).select("user").distinct().withColumn("seen", F.lit(True))
    valid = df.where(F.col("hour").startswith(VALIDATION_DAY))
    return valid.join(train_users, "user", "left").select("id", F.coalesce("seen", F.lit(False)).alias("seen"))


def random_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded 80/10/10 split of labelled impressions, a pure function of (id, seed)."""
    df = impressions(spark, base, ["click"]).where(F.col("click").isNotNull())
    return df.select("id", split_by_weights(F.col("id"), {"train": 0.8, "validation": 0.1, "test": 0.1}, seed)
                     .alias("split"))


def sample_draws(spark: SparkSession, base: str, fraction: float = 0.05, seed: int = 42, boots: int = 3) -> DataFrame:
    """A seeded Bernoulli sample of ids and seeded Poisson bootstrap multiplicities for bagging."""
    ids = impressions(spark, base, [])
    draws = [ids.where(bernoulli_keep(F.col("id"), fraction, seed))
             .select(F.lit("sample").alias("draw"), "id", F.lit(1).alias("copies"))]
    for b in range(1, boots + 1):
        c = poisson_copies(F.col("id"), seed, str(b))
        draws.append(ids.select(F.lit(f"boot{b}").alias("draw"), "id", c.alias("copies")).where(F.col("copies") > 0))
    out = draws[0]
    for d in draws[1:]:
        out = out.unionByName(d)
    return out


def baseline(spark: SparkSession, base: str) -> DataFrame:
    """Constant training click rate, scored on training and validation rows."""
    df = impressions(spark, base, ["click", "hour"]).where(F.col("click").isNotNull())
    df = df.withColumn("part", F.when(F.col("hour") < VALIDATION_DAY, F.lit("train"))
                       .when(F.col("hour").startswith(VALIDATION_DAY), F.lit("validation")))
    cells = df.where(F.col("part").isNotNull()).groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("click").cast("double").alias("s")
    )
    rate = cells.where(F.col("part") == "train").select(F.first(F.col("s") / F.col("rows"))).scalar()
    p = F.least(F.greatest(rate, F.lit(1e-7)), F.lit(1 - 1e-7))
    cells = cells.withColumn("ll", -(F.col("s") * F.log(p) + (F.col("rows") - F.col("s")) * F.log(1 - p)) / F.col("rows"))
    return cells.groupBy().agg(
        F.max(F.when(F.col("part") == "train", F.col("rows"))).alias("train_rows"),
        F.max(F.when(F.col("part") == "train", F.col("s") / F.col("rows"))).alias("train_rate"),
        F.max(F.when(F.col("part") == "validation", F.col("rows"))).alias("validation_rows"),
        F.max(F.when(F.col("part") == "validation", F.col("s") / F.col("rows"))).alias("validation_rate"),
        F.max(F.when(F.col("part") == "train", F.col("ll"))).alias("train_log_loss"),
        F.max(F.when(F.col("part") == "validation", F.col("ll"))).alias("validation_log_loss"),
    )


# ---------------------------------------------------------------------------------------------
# Vocabularies
# ---------------------------------------------------------------------------------------------

def _positional_pairs(df: DataFrame, keep: list[str]) -> DataFrame:
    pairs = F.array(*[
        F.struct(F.lit(i).alias("position"), F.coalesce(F.col(c), F.lit("")).alias("value"))
        for i, c in enumerate(IMPRESSION_FIELDS)
    ])
    return df.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.position", "p.value")


def fit_feature_dictionary(train: DataFrame) -> DataFrame:
    """(position, value, feature_id): distinct training pairs numbered in (position, value) order."""
    distinct = _positional_pairs(train, []).distinct()
    numbered = running_totals(distinct, ["position", "value"], {"__pos": F.lit(1).cast("long")})
    return numbered.select("position", "value", (F.col("__pos") - 1).cast("int").alias("feature_id"))


#: Dictionary entries of one field that every task can look up for itself.
FEW_VALUES = 10_000


def apply_feature_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Sorted dictionary ids of each row's (position, value) pairs; unseen pairs are dropped.

    Fields of up to ``FEW_VALUES`` values are looked up in a broadcast table; only pairs of the others move.
    """
    sizes = dictionary.groupBy("position").agg(F.count("*").alias("entries")).where(F.col("entries") <= FEW_VALUES)
    few = F.col("position").isin([r["position"] for r in sizes.collect()])
    every, on = _positional_pairs(df, ["id"]), ["position", "value"]
    pairs = every.where(few).join(F.broadcast(dictionary.where(few)), on).unionByName(every.where(~few).join(dictionary.where(~few), on))
    ids = pairs.groupBy("id").agg(F.array_sort(F.collect_list("feature_id")).alias("features"))
    empty = F.array().cast("array<int>")
    return df.select("id", F.col("click").alias("label")).join(ids, "id", "left").select(
        "id", "label", F.coalesce("features", empty).alias("features")
    )


def feature_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Sparse rows of sorted (field, value) ids from a dictionary fitted on the training days."""
    df = kept(impressions(spark, base, ["click", "hour"] + IMPRESSION_FIELDS), "impressions")
    dictionary = kept(fit_feature_dictionary(df.where(F.col("hour") < VALIDATION_DAY)), "feature_dictionary")
    return apply_feature_dictionary(df, dictionary)


def category_index(spark: SparkSession, base: str) -> DataFrame:
    """Integer codes per categorical column by descending training frequency, ties by value."""
    train = impressions(spark, base, ["hour"] + IMPRESSION_FIELDS).where(F.col("hour") < VALIDATION_DAY)
    counts = profiling.long_values(train, IMPRESSION_FIELDS).where(F.col("value").isNotNull()) \
        .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    ranked = running_totals(counts.withColumn("__neg", -F.col("rows")), ["__neg", "value"],
                            {"__pos": F.lit(1).cast("long")}, ["column"])
    return ranked.select("column", "value", (F.col("__pos") - 1).cast("int").alias("code"), "rows")


# ---------------------------------------------------------------------------------------------
# Exports
# ---------------------------------------------------------------------------------------------

def vw_lines(df: DataFrame) -> DataFrame:
    """Namespaced linear-learner text: signed label, then site, app, device and creative groups."""
    def group(fields):
        return F.concat_ws(" ", *[F.concat(F.lit(f + "_"), F.coalesce(F.col(f), F.lit(""))) for f in fields])

    creative = ["c1", "banner_pos", "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21"]
    label = F.when(F.col("click") == 1, F.lit("1")).otherwise(F.lit("-1"))
    line = F.concat(
        label,
        F.lit(" |a "), group(["site_id", "site_domain", "site_category"]),
        F.lit(" |b "), group(["app_id", "app_domain", "app_category"]),
        F.lit(" |d "), group(["device_model", "device_type", "device_conn_type"]),
        F.lit(" |c "), group(creative), F.lit(" h_"), F.substring(F.col("hour"), 7, 2),
    )
    return df.withColumn("line", line)


def split_of_day(hour_col: str = "hour"):
    return (F.when(F.col(hour_col).startswith(TEST_DAY), F.lit("test"))
            .when(F.col(hour_col).startswith(VALIDATION_DAY), F.lit("validation"))
            .otherwise(F.lit("train")))


def vw_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Namespaced text line per impression.

    The lines are written with a folder per split to the new folder ``out``, by default one in the
    session's output folder.
    """
    df = vw_lines(impressions(spark, base, ["click", "hour"] + IMPRESSION_FIELDS))
    export_lines(df.withColumn("split", split_of_day()), out or fresh_path(spark, "click_lines"), partition_by=["split"])
    return df.select("id", "line")


def partitioned_rows(spark: SparkSession, base: str) -> DataFrame:
    """Impressions with unified publisher columns, segment, day and count features."""
    rows = kept(impressions(spark, base).withColumn("__row", F.monotonically_increasing_id()), "impressions")
    # counted without the columns that do not matter, so that whole rows move once
    counts = _count_features(rows.select("__row", "hour", "device_id", "device_ip", "device_model")).select("__row", *COUNT_KEYS)
    df = rows.withColumn("user", resolved_user()).join(counts, "__row").drop("__row")
    return _with_day(df).withColumns(publisher_columns()).withColumn("segment", segment())


def write_partitioned(df: DataFrame, out: str) -> None:
    """Write partitioned by segment and day; a rerun replaces only the partitions it writes."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("segment", "day").parquet(out))


def partitioned_write(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Route impressions to app and web outputs partitioned by segment and day.

    The table is written to ``out``, by default a new folder in the session's output folder, and its
    rows are returned from there.
    """
    df = partitioned_rows(spark, base).drop("user")
    out = out or fresh_path(spark, "impressions_by_segment")
    write_partitioned(df, out)
    return spark.read.schema(df.schema).parquet(out).select("id", "segment", "day", "click", "pub_id", "pub_domain", "pub_category",
                     "device_id_count", "device_ip_count", "user_count", "user_hour_count")

