"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurecraft.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new shared folder and read back.

    Later steps then start from files instead of recomputing ``df``, also after executors are lost,
    and Spark knows the table's real size when it plans joins. The files stay until the folder named
    by ``spark.checkpoint.dir`` is cleared.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
