"""Table loaders.

Every loader takes the folder that holds the tables, so one job runs unchanged against any copy of
the data. Loaders select columns early so that Parquet scans read only what a job uses, and they
remove the exact repeats that the logs are known to carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Categorical columns of the impression log, in table order (everything after id, click and hour).
IMPRESSION_FIELDS = [
    "c1", "banner_pos", "site_id", "site_domain", "site_category", "app_id", "app_domain",
    "app_category", "device_id", "device_ip", "device_model", "device_type", "device_conn_type",
    "c14", "c15", "c16", "c17", "c18", "c19", "c20", "c21",
]


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table; ``columns`` prunes the read schema."""
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def dealt_by(df: DataFrame, key: str, rows_a_part: int = 50_000) -> DataFrame:
    """Rows dealt by ``key`` to parts of about ``rows_a_part`` rows, so that a task's memory does not grow with the table.

    Without a fixed number, Spark makes parts by compressed size, and small rows compress to very many a part.
    What then groups or joins by the key needs no further shuffle.
    """
    return df.repartition(max(1, -(-df.count() // rows_a_part)), key)


def impressions(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """Impression log with one row per id.

    Repeated deliveries are exact copies of one row, so ``distinct`` over the selected columns keeps
    one row per id. Unlike ``dropDuplicates(["id"])`` it runs as a hash aggregate, and every branch
    of a job that reads the same columns shares one deduplicating shuffle.
    """
    cols = None
    if columns is not None:
        cols = ["id"] + [c for c in columns if c != "id"]
    return read_table(spark, base, "impressions", cols).distinct()


def model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Model predictions with one row per (model, id); repeated rows are exact copies."""
    return read_table(spark, base, "model_scores", ["model", "id", "click"]).distinct()


def loans(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "loans", columns)
