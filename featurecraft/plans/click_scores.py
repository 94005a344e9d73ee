"""Jobs over stored model predictions: evaluation against observed clicks, blends and exports.

Predictions are a long table (model, id, score) with one row per (model, id). Labels come from the
impression log (one row per id); unlabelled impressions never enter a metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecraft.operators import blending, metrics
from featurecraft.operators.identity import is_app, segment
from featurecraft.session import fresh_path
from featurecraft.sources.tables import impressions, model_scores

BASE_MODEL = "ffm_base"
BLEND_WEIGHTS = {"ffm_base": 0.525, "ffm_bag": 0.225, "boost": 0.175, "forest": 0.075}
RANK_MODELS = ["ffm_base", "ffm_bag", "forest", "boost"]
VALIDATION_DAY = "260211"
TEST_DAY = "260212"


def scored_labelled(spark: SparkSession, base: str) -> DataFrame:
    """(model, id, score, click, segment) for every labelled impression a model scored."""
    labels = impressions(spark, base, ["click", "site_id"]).where(F.col("click").isNotNull())
    labels = labels.select("id", "click", segment(web_name="web").alias("segment"))
    scores = model_scores(spark, base).withColumnRenamed("click", "score")
    return scores.join(labels, "id", "inner")


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return model_scores(spark, base).withColumnRenamed("click", "score")


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    """Log loss of each model per traffic segment and pooled ('all')."""
    df = scored_labelled(spark, base)
    rolled = df.rollup("model", "segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(metrics.binary_log_loss(F.col("score"), F.col("click"))).alias("log_loss"),
    ).where(F.col("model").isNotNull())
    return rolled.select("model", F.coalesce("segment", F.lit("all")).alias("segment"), "rows", "log_loss")


def _predicted(spark: SparkSession, base: str) -> DataFrame:
    df = scored_labelled(spark, base)
    return df.withColumn("prediction", F.when(F.col("score") > 0.5, 1).otherwise(0))


def confusion(spark: SparkSession, base: str) -> DataFrame:
    """Counts of each model's 0.5-threshold predictions per (label, prediction), with accuracy."""
    return metrics.confusion(_predicted(spark, base), ["model"], "prediction", "click")


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class and support-weighted precision, recall, F1 and false positive rate of each model."""
    return metrics.classification_report(_predicted(spark, base), ["model"], "prediction", "click")


def auc(spark: SparkSession, base: str) -> DataFrame:
    """Area under the ROC curve of each model, ties counting half."""
    return metrics.auc(scored_labelled(spark, base), ["model"], "score", "click")


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """True and false positive rates of each model at every distinct score threshold."""
    roc = metrics.roc_points(scored_labelled(spark, base), ["model"], "score", "click")
    return roc.select("model", "threshold", "tp", "fp", "tpr", "fpr")


def threshold_curve(spark: SparkSession, base: str) -> DataFrame:
    """Precision, recall and F1 at every distinct threshold, with each model's average precision."""
    return metrics.threshold_curve(scored_labelled(spark, base), ["model"], "score", "click")


def normalized_gini(spark: SparkSession, base: str) -> DataFrame:
    """Normalised Gini coefficient of each model's scores, ties ordered by id."""
    return metrics.normalized_gini(scored_labelled(spark, base), ["model"], "score", "click", "id")


def lift_table(spark: SparkSession, base: str) -> DataFrame:
    """Mean score and observed click in ten equal-count bins of ascending score, per model."""
    return metrics.lift_table(scored_labelled(spark, base), ["model"], "score", "click", "id", 10)


def prediction_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Ids scored, validation truth ids, both, and truth ids lacking a score, per model."""
    truth = impressions(spark, base, ["hour", "click"]).where(
        F.col("hour").startswith(VALIDATION_DAY) & F.col("click").isNotNull()
    ).select("id", F.lit(True).alias("__truth"))
    n_truth = truth.select(F.count(F.lit(1))).scalar()
    scored = _scores(spark, base).join(truth, "id", "left")
    return scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count("__truth").alias("both"),
    ).select(
        "model", "scored", n_truth.alias("truth"), "both",
        (n_truth - F.col("both")).alias("unscored_truth"),
        (n_truth - F.col("both") == 0).alias("complete"),
    )


def model_vs_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Each model against the base model on the labelled ids both scored."""
    df = scored_labelled(spark, base)
    base_scores = df.where(F.col("model") == BASE_MODEL).select("id", F.col("score").alias("__base"))
    pairs = df.where(F.col("model") != BASE_MODEL).join(base_scores, "id", "inner")
    out = pairs.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(metrics.binary_log_loss(F.col("score"), F.col("click"))).alias("log_loss_model"),
        F.avg(metrics.binary_log_loss(F.col("__base"), F.col("click"))).alias("log_loss_baseline"),
    )
    return out.withColumn("delta", F.col("log_loss_model") - F.col("log_loss_baseline"))


def logit_blend(spark: SparkSession, base: str) -> DataFrame:
    """Sigmoid of the mean logit over the models that scored each impression."""
    return blending.blend_logit(_scores(spark, base), "id", "score", 1e-5)


def weighted_blend(spark: SparkSession, base: str) -> DataFrame:
    """Fixed-weight mean of four models per impression, over the weighted models that scored it."""
    return blending.blend_weighted(_scores(spark, base), BLEND_WEIGHTS, "id", "model", "score")


def rank_blend(spark: SparkSession, base: str) -> DataFrame:
    """Sum of four models' cumulative score ranks over the ids all four scored, stretched to [0, 1]."""
    scores = _scores(spark, base).where(F.col("model").isin(RANK_MODELS))
    complete = scores.groupBy("id").agg(F.count(F.lit(1)).alias("__m")).where(F.col("__m") == len(RANK_MODELS))
    scores = scores.join(complete.select("id"), "id", "left_semi")
    ranked = blending.cumulative_rank(scores, ["model"], "score", "rank")
    sums = ranked.groupBy("id").agg(F.sum("rank").alias("rank_sum"))
    return blending.stretch(sums, "rank_sum", "score")


def mean_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Test-day blended predictions rescaled so app traffic averages 0.13, then all rows 0.161."""
    test = impressions(spark, base, ["hour", "site_id"]).where(F.col("hour").startswith(TEST_DAY))
    blend = weighted_blend(spark, base).join(test.select("id", is_app().alias("__app")), "id", "inner")
    out = blending.calibrate_mean(blend, "click", F.col("__app"), 0.13, 0.161)
    return out.select("id", "click")


def export_lines(df: DataFrame) -> DataFrame:
    """(id, click_text) with the score rounded half up and printed with four decimals, ordered by id."""
    return df.select(
        "id", F.format_string("%.4f", F.round(F.col("click"), 4)).alias("click_text")
    ).orderBy(F.col("id").cast("decimal(20,0)"))


def write_prediction_csv(lines: DataFrame, out: str) -> None:
    """One gzipped CSV with header id,click; the sort is distributed, only the final write is single."""
    (lines.select("id", F.col("click_text").alias("click")).coalesce(1)
     .write.option("header", True).option("compression", "gzip").csv(out))


def prediction_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Calibrated test-day predictions as id-ordered text at four decimals.

    They are written as one file to the new folder ``out``, by default one in the session's output folder.
    """
    lines = export_lines(mean_calibration(spark, base))
    write_prediction_csv(lines, out or fresh_path(spark, "click_predictions"))
    return lines


def model_dependence(spark: SparkSession, base: str, fine: int = 16, max_cells: int | None = None) -> DataFrame:
    """Approximate maximal information coefficient between every pair of models' scores.

    Scores become equal-frequency ranks per model; each pair of models is reduced once to a fine
    ``fine`` x ``fine`` joint histogram of rank bins over the ids both scored. Coarser equal-frequency
    grids (a x b bins, a and b dividing ``fine``) are merges of that histogram, so every grid's
    mutual information comes from a table of at most fine^2 cells per pair. MIC is the largest
    I(a, b) / log2(min(a, b)) over grids with a * b at most ``max_cells`` (default rows^0.6).
    """
    scores = _scores(spark, base)
    ranked = blending.cumulative_rank(scores, ["model"], "score", "rank")
    ranked = ranked.select("model", "id", F.ceil(F.col("rank") * fine).cast("int").alias("fb"))
    x = ranked.select(F.col("model").alias("model_x"), "id", F.col("fb").alias("fx"))
    y = ranked.select(F.col("model").alias("model_y"), "id", F.col("fb").alias("fy"))
    joint = x.join(y, "id").where(F.col("model_x") < F.col("model_y")).groupBy(
        "model_x", "model_y", "fx", "fy").agg(F.count(F.lit(1)).alias("n"))
    sizes = [s for s in (2, 4, 8, 16, 32) if s <= fine and fine % s == 0]
    grids = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in sizes for b in sizes]))
    cells = joint.select("*", grids.alias("g")).select(
        "model_x", "model_y", "n", F.col("g.a").alias("a"), F.col("g.b").alias("b"),
        F.ceil(F.col("fx") * F.col("g.a") / fine).alias("bx"), F.ceil(F.col("fy") * F.col("g.b") / fine).alias("by"))
    grid_cells = cells.groupBy("model_x", "model_y", "a", "b", "bx", "by").agg(F.sum("n").alias("n"))
    key = ["model_x", "model_y", "a", "b"]
    w_all = Window.partitionBy(*key)
    w_x = Window.partitionBy(*key, "bx")
    w_y = Window.partitionBy(*key, "by")
    probs = grid_cells.select(
        *key, (F.col("n") / F.sum("n").over(w_all)).alias("pxy"),
        (F.sum("n").over(w_x) / F.sum("n").over(w_all)).alias("px"),
        (F.sum("n").over(w_y) / F.sum("n").over(w_all)).alias("py"),
        F.sum("n").over(w_all).alias("rows"))
    mi = probs.groupBy(*key).agg(
        F.sum(F.col("pxy") * F.log2(F.col("pxy") / (F.col("px") * F.col("py")))).alias("mi"),
        F.first("rows").alias("rows"))
    limit = F.lit(float(max_cells)) if max_cells else F.pow(F.col("rows"), F.lit(0.6))
    scored = mi.where(F.col("a") * F.col("b") <= limit).withColumn(
        "score", F.col("mi") / F.log2(F.least("a", "b").cast("double")))
    return scored.groupBy("model_x", "model_y").agg(
        F.first("rows").cast("long").alias("rows"), F.max("score").alias("mic"))
