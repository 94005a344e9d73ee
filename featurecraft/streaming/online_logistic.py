"""A logistic click model updated by each micro-batch of an impression stream.

Each batch runs a few full-batch gradient steps on hashed-token features, starting from the weights
saved by the latest earlier batch. Weights and the batch's held-out metrics are written into
``batch_id`` partitions with overwrite, so a batch replayed after a restart reads the same starting
weights and rewrites the same rows. The weight table is bounded by the hash dimension, not the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.functions.hashing import md5_mod
from featurecraft.session import path_exists
from featurecraft.sources.tables import IMPRESSION_FIELDS

HASH_DIM = 2 ** 15
BIAS = -1
WEIGHTS = "bucket long, w double"


def token_buckets(dim: int = HASH_DIM) -> Column:
    """Hash bucket of each (position, value) token of the 21 categorical columns, plus the bias slot."""
    return F.array(F.lit(BIAS).cast("long"), *[
        md5_mod(F.concat(F.coalesce(F.col(c), F.lit("")), F.lit(str(i))), dim) for i, c in enumerate(IMPRESSION_FIELDS)
    ])


def token_rows(rows: DataFrame) -> DataFrame:
    """``y, buckets``: label and token buckets of every row."""
    return rows.select(F.col("click").cast("double").alias("y"), token_buckets().alias("buckets"))


def _margins(batch: pa.RecordBatch, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of every row's buckets in ``weights``, and the sum of what stands there."""
    places = batch.column("buckets").flatten().to_numpy().reshape(len(batch), -1) - BIAS
    return places, weights[places].sum(axis=1)


def _dense(weights: DataFrame) -> np.ndarray:
    """The table ``bucket, w`` as one weight per bucket, the bias first; 0 for buckets that it lacks."""
    table, dense = weights.toArrow(), np.zeros(HASH_DIM - BIAS)
    dense[table["bucket"].to_numpy() - BIAS] = table["w"].to_numpy()
    return dense


def gradient_steps(tokens: DataFrame, weights: DataFrame, steps: int, lr: float, l2: float) -> DataFrame:
    """``bucket, w`` after ``steps`` full-batch gradient steps of L2 logistic loss over ``token_rows`` from ``weights``.

    Every task gets all weights, of which there are ``HASH_DIM`` and the bias, and returns its part of the
    gradient summed by bucket. So a step is one pass over the rows, and none of them moves.
    """
    n = tokens.count()
    if n == 0:
        return weights
    current = _dense(weights)
    for _ in range(steps):
        def slopes(batches: Iterator[pa.RecordBatch], at: np.ndarray = current) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(at))
            for batch in batches:
                places, margin = _margins(batch, at)
                errors = 1 / (1 + np.exp(-margin)) - batch.column("y").to_numpy()
                total += np.bincount(places.ravel(), np.repeat(errors, places.shape[1]), len(at))
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(held + BIAS), pa.array(total[held])], names=["bucket", "w"])

        gradient = _dense(tokens.mapInArrow(slopes, WEIGHTS).groupBy("bucket").agg(F.sum("w").alias("w"))) / n
        current = current - lr * (gradient + l2 * current)
    held = np.flatnonzero(current)
    return tokens.sparkSession.createDataFrame(pa.table({"bucket": held + BIAS, "w": current[held]}), WEIGHTS)


def evaluate(tokens: DataFrame, weights: DataFrame) -> DataFrame:
    """Accuracy (prediction 1 when p > 0.5) and log loss (p clipped to [1e-7, 1 - 1e-7]) on labelled ``token_rows``."""
    at = _dense(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = 1 / (1 + np.exp(-_margins(batch, at)[1]))
            yield pa.RecordBatch.from_arrays([batch.column("y"), pa.array(p)], names=["y", "p"])

    pc = F.least(F.greatest(F.col("p"), F.lit(1e-7)), F.lit(1 - 1e-7))
    return tokens.mapInArrow(scored, "y double, p double").agg(
        F.avg(((F.col("p") > 0.5).cast("double") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(-(F.col("y") * F.log(pc) + (1 - F.col("y")) * F.log(1 - pc))).alias("log_loss"),
    )


def _latest_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, path):  # no batch written yet
        return None
    earlier = spark.read.parquet(path).where(F.col("batch_id") < batch_id)
    last = earlier.select(F.max("batch_id")).first()[0]
    return None if last is None else earlier.where(F.col("batch_id") == last).drop("batch_id")


def _save(table: DataFrame, batch_id: int, path: str) -> None:
    """Write what a batch gave into its partition, in place of what an earlier try left there."""
    (table.withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def train_on_stream(spark: SparkSession, stream: DataFrame, validation: DataFrame, out: str, checkpoint: str,
                    steps: int = 10, lr: float = 1.0, l2: float = 1e-4) -> None:
    """Consume every available micro-batch of labelled impressions, updating and evaluating the model."""
    cores = spark.sparkContext.defaultParallelism
    validation = token_rows(validation).persist(StorageLevel.MEMORY_AND_DISK)

    def update(batch: DataFrame, batch_id: int) -> None:
        kept = token_rows(batch.where(F.col("click").isNotNull())).persist(StorageLevel.MEMORY_AND_DISK)
        n = kept.count()
        if n:
            rows = kept.coalesce(cores)  # many small parts would cost more than their rows in every step
            start = _latest_before(spark, out + "/weights", batch_id)
            if start is None:
                start = spark.createDataFrame([], WEIGHTS)
            before = _latest_before(spark, out + "/metrics", batch_id)
            seen = 0 if before is None else before.first()["rows_seen"]
            weights = gradient_steps(rows, start, steps, lr, l2)
            _save(weights, batch_id, out + "/weights")
            _save(evaluate(validation.coalesce(cores), weights).select(
                F.lit(seen + n).cast("long").alias("rows_seen"), "accuracy", "log_loss"), batch_id, out + "/metrics")
        kept.unpersist()

    query = (stream.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_metrics(spark: SparkSession, out: str) -> DataFrame:
    """One row per processed batch: batch_id, rows_seen, accuracy, log_loss."""
    return spark.read.parquet(out + "/metrics").select("batch_id", "rows_seen", "accuracy", "log_loss")


def deduplicated(stream: DataFrame, delay: str = "6 hours") -> DataFrame:
    """Drop repeated deliveries of an id within the watermark (copies share their hour)."""
    events = stream.withColumn("event_time", F.to_timestamp(F.concat(F.lit("20"), F.col("hour"), F.lit("Z")), "yyyyMMddHHX"))
    return events.withWatermark("event_time", delay).dropDuplicates(["id", "event_time"])
