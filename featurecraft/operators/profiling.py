"""Column profiles: value counts, cardinality, frequent values, label rates and count spectra.

Each profile first unpivots the chosen columns into (column, value) rows, so one aggregation serves
any number of columns, and map-side partial aggregation keeps hot values cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column",
                null_as: str | None = None) -> DataFrame:
    """Unpivot ``cols`` into (keep..., name, value) with string values; ``null_as`` replaces NULL."""
    staged = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    out = staged.unpivot(list(keep), list(cols), name, "value")
    if null_as is not None:
        out = out.withColumn("value", F.coalesce(F.col("value"), F.lit(null_as)))
    return out


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows and share of every (column, value); NULL is a value of its own."""
    counts = long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column").agg(F.sum("rows").alias("__total"))
    return counts.join(totals, "column").select(
        "column", "value", "rows", (F.col("rows") / F.col("__total")).alias("share")
    )


def cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values and NULL rows per column."""
    counts = long_values(df, cols).groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.groupBy("column").agg(
        F.count("value").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("nulls"),
    )


def frequent_values(df: DataFrame, cols: Sequence[str], support: float) -> DataFrame:
    """Exact counts of the non-NULL values filling at least ``support`` of their column's rows."""
    return value_counts(df, cols).where(F.col("value").isNotNull() & (F.col("share") >= support))


def rate_by(df: DataFrame, fields: Sequence[str], label: str, period: str | None = None,
            all_name: str = "all") -> DataFrame:
    """Positives, negatives and rate per (field, value[, period]); unlabelled rows are ignored.

    With ``period`` the output also holds the pooled rows with period ``all_name``.
    """
    keep = [label] + ([period] if period else [])
    long = long_values(df.where(F.col(label).isNotNull()), fields, keep=keep, name="field")
    group = ["field", "value"] + ([period] if period else [])
    per = long.groupBy(*group).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("negatives"),
    )
    if period:
        pooled = per.groupBy("field", "value").agg(
            F.lit(all_name).alias(period), F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
        )
        per = per.unionByName(pooled)
    return per.withColumn("rate", F.col("positives") / (F.col("positives") + F.col("negatives")))


def frequency_spectrum(df: DataFrame, cols: Sequence[str], max_count: int = 1024) -> DataFrame:
    """Number of (field, value) features per power-of-two count bucket (smallest power >= count)."""
    counts = long_values(df, cols, null_as="").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    bucket = None
    p = 1
    while p <= max_count:
        bucket = F.when(F.col("n") <= p, F.lit(p)) if bucket is None else bucket.when(F.col("n") <= p, F.lit(p))
        p *= 2
    return (
        counts.where(F.col("n") <= max_count)
        .groupBy(bucket.cast("long").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("features"))
    )


def novelty_rate(test: DataFrame, earlier: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: distinct non-NULL test values, those absent from ``earlier``, and their share."""
    t = long_values(test, cols).where(F.col("value").isNotNull()).distinct()
    e = long_values(earlier, cols).where(F.col("value").isNotNull()).distinct()
    flagged = t.join(e.withColumn("__seen", F.lit(True)), ["column", "value"], "left")
    return flagged.groupBy("column").agg(
        F.count(F.lit(1)).alias("test_values"),
        F.sum(F.when(F.col("__seen").isNull(), 1).otherwise(0)).cast("long").alias("new_values"),
    ).withColumn("novelty_rate", F.col("new_values") / F.col("test_values"))
