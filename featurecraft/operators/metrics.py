"""Evaluation of scored rows: log loss, ROC, AUC, precision-recall, Gini, lift and confusion counts.

Inputs are long tables with a group column (a model, say), a score, a 0/1 label and, where an order
between tied scores matters, a unique tie-breaker. Orders over all rows of a group use
:mod:`featurecraft.operators.prefix`, never a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurecraft.functions.numeric import binary_log_loss, safe_divide
from featurecraft.operators.prefix import row_positions, running_totals


def log_loss(df: DataFrame, score: str, label: str, by: Sequence[str] = (), eps: float | None = 1e-7,
             nudge: float | None = None, weight: str | None = None) -> DataFrame:
    """Weighted mean negative log-likelihood per group, with the row count."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    ll = binary_log_loss(F.col(score), F.col(label), eps=eps, nudge=nudge)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.sum(ll * w) / F.sum(w)).alias("log_loss"),
    )


def score_counts(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Positives and negatives per (group, distinct score): the input of every threshold metric."""
    return df.groupBy(*group, score).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )


def roc_points(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """tp, fp, tpr and fpr at each distinct score threshold (score >= threshold predicts positive)."""
    group = list(group)
    counts = score_counts(df, group, score, label)
    cum = running_totals(counts, [score], {"tp": F.col("pos"), "fp": F.col("neg")}, group, descending=True)
    totals = counts.groupBy(*group).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return (
        cum.join(totals, on=group, how="inner")
        .select(
            *group,
            F.col(score).alias("threshold"),
            "pos",
            "neg",
            F.col("tp").cast("long").alias("tp"),
            F.col("fp").cast("long").alias("fp"),
            safe_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"),
            safe_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
            "P",
            "N",
        )
    )


def auc(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Area under the ROC curve, tied (positive, negative) pairs counting half; NULL if P or N is 0."""
    group = list(group)
    counts = score_counts(df, group, score, label)
    below = running_totals(counts, [score], {"neg_below": F.col("neg")}, group, inclusive=False)
    return below.groupBy(*group).agg(
        F.sum("pos").cast("long").alias("positives"),
        F.sum("neg").cast("long").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("__pairs"),
    ).select(
        *group,
        "positives",
        "negatives",
        F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None))
        .otherwise(F.col("__pairs") / (F.col("positives").cast("double") * F.col("negatives")))
        .alias("auc"),
    )


def threshold_curve(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Precision, recall and F1 at each distinct threshold, with the group's average precision."""
    group = list(group)
    roc = roc_points(df, group, score, label).where(F.col("P") > 0)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.col("tp") / F.col("P")
    curve = roc.select(*group, "threshold", "pos", "P", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when((F.col("precision") + F.col("recall")) == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    ap = curve.groupBy(*group).agg(F.sum(F.col("pos") / F.col("P") * F.col("precision")).alias("average_precision"))
    return curve.join(ap, on=group, how="inner").select(
        *group, "threshold", "precision", "recall", f1.alias("f1"), "average_precision"
    )


def normalized_gini(df: DataFrame, group: Sequence[str], score: str, label: str, tie: str) -> DataFrame:
    """g(score) / g(label) with g = 1 - 2 * sum(cum_y) / (total positives * rows), rows ascending.

    Sorted by the label itself, the positives come last, so sum(cum_y) = P (P + 1) / 2 and
    g(label) = 1 - (P + 1) / rows, whatever the tie rule.
    """
    group = list(group)
    cum = running_totals(df, [score, tie], {"cum_y": F.col(label).cast("long")}, group)
    agg = cum.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col(label)).cast("double").alias("__p"),
        F.sum("cum_y").cast("double").alias("__s"),
    )
    g_score = F.lit(1.0) - 2 * F.col("__s") / (F.col("__p") * F.col("rows"))
    g_label = F.lit(1.0) - (F.col("__p") + 1) / F.col("rows")
    return agg.select(
        *group,
        "rows",
        F.when((F.col("__p") == 0) | (g_label == 0), F.lit(None)).otherwise(g_score / g_label).alias("gini"),
    )


def lift_table(df: DataFrame, group: Sequence[str], score: str, label: str, tie: str, n_bins: int = 10) -> DataFrame:
    """Mean score and label in ``n_bins`` equal-count bins of ascending (score, tie)."""
    group = list(group)
    pos = row_positions(df, [score, tie], "__cum_w", group)
    totals = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__W"))
    raw = F.round(F.col("__cum_w") * n_bins / F.col("__W") + 0.4999999, 0)
    binned = pos.join(totals, on=group, how="inner").withColumn(
        "bin", F.least(F.greatest(raw, F.lit(1)), F.lit(n_bins)).cast("int")
    )
    return binned.groupBy(*group, "bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.col(score).cast("double")).alias("mean_score"),
        F.avg(F.col(label).cast("double")).alias("mean_click"),
    )


def confusion(df: DataFrame, group: Sequence[str], prediction: str, label: str,
              classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts per (label, prediction) cell with zero cells included, and the group's accuracy."""
    group = list(group)
    cells = [(a, b) for a in classes for b in classes]
    counts = df.groupBy(*group).agg(
        *[
            F.sum(F.when((F.col(label) == a) & (F.col(prediction) == b), 1).otherwise(0)).cast("long").alias(f"c_{a}_{b}")
            for a, b in cells
        ],
        F.count(F.lit(1)).alias("__n"),
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c_{a}_{b}").alias("rows"))
        for a, b in cells
    ]))
    correct = sum((F.col(f"c_{a}_{a}") for a in classes), F.lit(0))
    return counts.select(*group, stacked.alias("cell"), (correct / F.col("__n")).alias("accuracy")).select(
        *group, "cell.label", "cell.prediction", "cell.rows", "accuracy"
    )


def classification_report(df: DataFrame, group: Sequence[str], prediction: str, label: str,
                          classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and false positive rate, plus a support-weighted row."""
    group = list(group)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in classes:
        aggs += [
            F.sum(F.when(F.col(label) == c, 1).otherwise(0)).alias(f"sup_{c}"),
            F.sum(F.when(F.col(prediction) == c, 1).otherwise(0)).alias(f"pred_{c}"),
            F.sum(F.when((F.col(prediction) == c) & (F.col(label) == c), 1).otherwise(0)).alias(f"hit_{c}"),
        ]
    base = df.groupBy(*group).agg(*aggs)

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b)

    rows = []
    for c in classes:
        p = ratio(F.col(f"hit_{c}"), F.col(f"pred_{c}"))
        r = ratio(F.col(f"hit_{c}"), F.col(f"sup_{c}"))
        f1 = F.when((p + r) == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))
        fpr = ratio(F.col(f"pred_{c}") - F.col(f"hit_{c}"), F.col("__n") - F.col(f"sup_{c}"))
        rows.append(F.struct(F.lit(str(c)).alias("class"), p.alias("precision"), r.alias("recall"),
                             f1.alias("f1"), fpr.alias("fpr"), F.col(f"sup_{c}").cast("long").alias("support")))
    per_class = base.select(*group, F.explode(F.array(*rows)).alias("r")).select(*group, "r.*")
    weighted = per_class.groupBy(*group).agg(
        F.lit("weighted").alias("class"),
        *[
            (F.sum(F.col(m) * F.col("support")) / F.sum("support")).alias(m)
            for m in ("precision", "recall", "f1", "fpr")
        ],
        F.sum("support").cast("long").alias("support"),
    )
    return per_class.unionByName(weighted)


def regression_metrics(df: DataFrame, prediction: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, MSE, RMSE, MAE, MAPE (percent, rows with label 0 skipped) and R squared per group."""
    err = F.col(label) - F.col(prediction)
    stats = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(F.col(label) != 0, F.abs(err) / F.abs(F.col(label))))).alias("mape"),
        F.sum(err * err).alias("__sse"),
        (F.var_pop(F.col(label)) * F.count(F.lit(1))).alias("__sst"),
    )
    sst = F.col("__sst")
    return stats.select(
        *by, "rows", "mse", F.sqrt("mse").alias("rmse"), "mae", "mape",
        F.when(sst == 0, F.lit(None)).otherwise(F.lit(1.0) - F.col("__sse") / sst).alias("r2"),
    )
