"""Tasks get a bounded number of rows, however small the rows are."""

from pyspark.sql import functions as F

from featurecraft.plans import credit


def largest_part(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_logins_of_many_loans_are_spread(spark, tmp_path):
    made_up = spark.range(200_000).select(
        F.col("id").alias("idx"), F.lit("2025-01-01").cast("date").alias("listing_info"), F.lit(1).alias("log_code"),
        F.lit(2).alias("log_type"), F.lit("2024-12-01").alias("log_date"))
    made_up.coalesce(1).write.parquet(str(tmp_path / "login_log.parquet"))
    logins = credit.valid_logins(spark, str(tmp_path))
    assert logins.count() == 200_000 and largest_part(logins) < 80_000
