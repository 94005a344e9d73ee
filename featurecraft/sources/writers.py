"""Writers of training files and persisted tables.

Text exports are built with column expressions and written by Spark in parallel, one part file per
partition; only prediction files that must be a single sorted file are coalesced at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.session import fresh_path


def sparse_line(label: Column, features: Column, gbdt: bool = False) -> Column:
    """``label index:value ...`` (LIBSVM) or ``0.0 label 1 index:value ...`` (boosting-tool text)."""
    pairs = F.array_join(F.transform(features, lambda e: F.concat(
        e["index"].cast("string"), F.lit(":"), e["value"].cast("string"))), " ")
    if gbdt:
        return F.concat_ws(" ", F.lit("0.0"), label.cast("string"), F.lit("1"), pairs)
    return F.concat_ws(" ", label.cast("string"), pairs)


def export_sparse(df: DataFrame, path: str, label: str = "label", features: str = "features",
                  gbdt: bool = False) -> None:
    """Write sparse rows of (index, value) structs as text lines."""
    df.select(sparse_line(F.col(label), F.col(features), gbdt).alias("value")).write.text(path)


def export_lines(df: DataFrame, path: str, line: str = "line", partition_by: list[str] | None = None) -> None:
    """Write a prepared text column, optionally one folder per value of ``partition_by``."""
    writer = df.select(*(partition_by or []), F.col(line).alias("value")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def save_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Persist a feature table or fitted statistics as Parquet.

    Without partitions ``path`` must be a new folder; with them, a rerun replaces the partitions it writes.
    """
    writer = df.write
    if partition_by:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` saved in a new folder and read back, so that what follows computes it once however often it reads it."""
    path = fresh_path(df.sparkSession, name)
    save_table(df, path)
    return load_table(df.sparkSession, path)


def load_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
