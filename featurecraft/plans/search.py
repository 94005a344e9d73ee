"""Search-ad log jobs: validate raw tab-separated lines, parse the ``name:value`` feature field, and
project it onto the ordered feature list as sparse training rows or dense sentinel-filled vectors.

The feature list comes from the ``feature_catalog`` sidecar (a few dozen rows), which is read once
and turned into column expressions; the log itself is processed entirely by Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.operators.map_vectors import encode_terms, fit_terms, text_term
from featurecraft.session import cut_lineage, fresh_path
from featurecraft.sources.tables import read_table
from featurecraft.sources.writers import export_sparse, load_table, save_table

N_FIELDS = 24
LARGEST = 1.7976931348623157e308  # the largest double, used by the logs as a sentinel
MISSING_VALUE = -70000.0  # sentinel the logs use for a missing measurement
DISTANCE_CAP = 3e6
SENTINEL_ABSENT = {"distance", "ctr_7d", "cvr_7d"}


def feature_list(spark: SparkSession, base: str, source: str = "search_log") -> list[str]:
    """Feature names of one source in position order (a tiny sidecar table)."""
    rows = read_table(spark, base, "feature_catalog").where(F.col("source") == source) \
        .orderBy("position").select("feature", "position").collect()
    return [r["feature"] for r in rows]


def split_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every log line with its fields and the reason it is accepted or rejected."""
    df = read_table(spark, base, "search_log", ["line"])
    df = df.withColumn("fields", F.split(F.col("line"), "\t", -1))
    label = F.col("fields")[0]
    reason = (F.when(F.size("fields") != N_FIELDS, F.lit("wrong_field_count"))
              .when(~label.isin("0", "1"), F.lit("bad_label"))
              .when(label == "1", F.lit("accepted_positive"))
              .otherwise(F.lit("accepted_negative")))
    return df.withColumn("reason", reason)


def accepted(spark: SparkSession, base: str) -> DataFrame:
    df = split_lines(spark, base).where(F.col("reason").startswith("accepted"))
    return df.withColumn("label", F.col("fields")[0].cast("int"))


def parse_pairs(fields: Column, keep_missing_sentinel: bool) -> Column:
    """Array of (name, value) from the last field; malformed and non-finite pairs are skipped."""
    raw = F.split(F.element_at(fields, N_FIELDS), ",", -1)
    parts = F.transform(raw, lambda p: F.split(p, ":", -1))
    parsed = F.transform(parts, lambda a: F.struct(
        F.when(F.size(a) == 2, a[0]).alias("name"),
        F.when(F.size(a) == 2, a[1].try_cast("double")).alias("value")))

    def ok(p: Column) -> Column:
        v = p["value"]
        good = p["name"].isNotNull() & v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(LARGEST))
        if not keep_missing_sentinel:
            good = good & (v != F.lit(MISSING_VALUE))
        return good

    return F.filter(parsed, ok)


def _last_value(pairs: Column, name: str) -> Column:
    """Value of the last pair with this name (a repeated name keeps its later value)."""
    return F.try_element_at(F.filter(pairs, lambda p: p["name"] == F.lit(name)), F.lit(-1))["value"]


def ingest_report(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected line counts by reason, and feature pairs skipped on accepted lines."""
    lines = split_lines(spark, base)
    total_pairs = F.size(F.split(F.element_at("fields", N_FIELDS), ",", -1))
    skipped = F.when(F.col("reason").startswith("accepted"),
                     total_pairs - F.size(parse_pairs(F.col("fields"), False))).otherwise(F.lit(0))
    counts = lines.groupBy("reason").agg(F.count(F.lit(1)).alias("count"))
    pairs = lines.agg(F.lit("skipped_pairs").alias("reason"), F.coalesce(F.sum(skipped), F.lit(0)).cast("long").alias("count"))
    reasons = spark.createDataFrame([(r,) for r in ["wrong_field_count", "bad_label", "accepted_positive",
                                                    "accepted_negative"]], "reason string")
    lines_out = reasons.join(counts, "reason", "left").select("reason", F.coalesce("count", F.lit(0)).cast("long").alias("count"))
    return lines_out.unionByName(pairs)


def training_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Labelled sparse rows ``(index, value)`` of accepted lines, ascending by feature index.

    The rows are also written as zero-based sparse text ``label index:value ...`` to the new folder ``out``,
    by default one in the session's output folder.
    """
    names = feature_list(spark, base)
    df = accepted(spark, base).withColumn("pairs", parse_pairs(F.col("fields"), False))
    entries = []
    for i, name in enumerate(names):
        v = _last_value(F.col("pairs"), name)
        if name == "distance":
            v = F.when(v > DISTANCE_CAP, F.lit(None)).otherwise(v)
        elif name not in SENTINEL_ABSENT:
            v = F.coalesce(v, F.lit(0.0))
        entries.append(F.struct(F.lit(i).alias("index"), v.alias("value")))
    feats = F.filter(F.array(*entries), lambda e: e["value"].isNotNull())
    rows = df.select("label", feats.alias("features"))
    export_sparse(rows, out or fresh_path(spark, "search_training_text"))
    return rows


def feature_projection(spark: SparkSession, base: str) -> DataFrame:
    """Dense value vectors of accepted lines in feature order, with sentinels for absent values."""
    names = feature_list(spark, base)
    df = accepted(spark, base).withColumn("pairs", parse_pairs(F.col("fields"), True))
    values = []
    for name in names:
        v = _last_value(F.col("pairs"), name)
        if name == "distance":
            v = F.when(v > DISTANCE_CAP, F.lit(MISSING_VALUE)).otherwise(v)
        v = F.coalesce(v, F.lit(MISSING_VALUE if name in SENTINEL_ABSENT else -1.0))
        values.append(v)
    return df.select("label", F.array(*values).alias("values"))


def map_vectors(spark: SparkSession, base: str, known_before: str = "2026-01-17", out: str | None = None) -> DataFrame:
    """``label, features`` of accepted lines: device and city as indicators, the numbers of the last field as they are.

    The dictionary of terms comes from the lines before the day ``known_before`` and is saved in the new
    folder ``out``, by default one in the session's output folder, to encode later lines.
    """
    numbers = F.transform(F.filter(parse_pairs(F.col("fields"), False), lambda p: (p["name"] != "") & ~p["name"].contains("=")),
                          lambda p: F.struct(p["name"].alias("term"), p["value"].alias("value")))
    terms = F.concat(F.array(text_term("device", F.col("fields")[9]), text_term("city", F.col("fields")[10])), numbers)
    rows = cut_lineage(accepted(spark, base).select("label", F.col("fields")[11].alias("time"), terms.alias("terms"),
                                                    F.monotonically_increasing_id().alias("row")))
    out = out or fresh_path(spark, "search_terms")
    save_table(fit_terms(rows.where(F.col("time") < known_before)), out)
    return encode_terms(rows, load_table(spark, out), "row").select("label", "features")


def campaign_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Impressions, clicks, orders and their rates per day and ad campaign.

    Equal lines count once. Lines without 24 fields, two 0/1 flags and a valid time are written with their
    reason to the new folder ``out``, by default one in the session's output folder.
    """
    fields = F.split("line", "\t", -1)
    lines = read_table(spark, base, "search_log", ["line"]).distinct().withColumn("fields", fields)
    written = F.get("fields", F.lit(11))
    time = F.when(written.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.try_to_timestamp(written, F.lit("yyyy-MM-dd HH:mm:ss")))
    lines = lines.withColumn("reason", F.when(F.size("fields") != N_FIELDS, "wrong_field_count")
                             .when(~F.get("fields", F.lit(0)).isin("0", "1"), "bad_click").when(~F.get("fields", F.lit(1)).isin("0", "1"), "bad_order")
                             .when(time.isNull(), "bad_time"))
    lines.where("reason is not null").select("reason", "line").write.parquet(out or fresh_path(spark, "search_rejected"))
    sums = lines.where("reason is null").groupBy(F.to_date(F.substring(written, 1, 10)).alias("day"), F.col("fields")[6].alias("campaign")).agg(
        F.count("*").alias("impressions"), F.count_if(F.col("fields")[0] == "1").alias("clicks"), F.count_if(F.col("fields")[1] == "1").alias("orders"))
    return sums.select("*", (F.col("clicks") / F.col("impressions")).alias("ctr"), (F.col("orders") / F.nullif("clicks", F.lit(0))).alias("cvr"))
