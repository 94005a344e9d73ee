"""Whiten embedding vectors: uncorrelated components of unit variance, strongest first.

Centred rows are indexed into the blocks of a distributed matrix. Its transpose times itself is the
scatter matrix, whose side is the number of dimensions, so its eigenvectors are found locally. A second
distributed product with the whitening matrix projects all rows. No task holds more than some blocks,
and what reaches the driver has the size of the scatter matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecraft.llm.storage import stored

#: Rows of one matrix block.
ROWS_PER_BLOCK = 4096
#: Blocks that one task multiplies for the scatter matrix.
BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``sums`` of all ``count`` vectors, eigenvalues and eigenvectors (columns) in falling
    order, and ``trace``, the total variance. ``blocks`` are the centred vectors themselves."""

    count: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    eigenvectors: np.ndarray
    trace: float
    blocks: BlockMatrix | None


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    return vector.isNotNull() & ~F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))


def indexed(vectors: DataFrame, column: str) -> DataFrame:
    """The rows with a usable vector, as doubles, and their place ``index`` counted from 0 without gaps.

    Of vectors of several lengths those of the most frequent length stay, at a tie the longest. Rows are
    numbered within their file, and a table with a row per file says how many lie before it.
    """
    usable = vectors.withColumn(column, F.col(column).cast("array<double>")).where(is_usable(F.col(column)))
    at = F.monotonically_increasing_id()
    rows = stored(usable.select("*", F.shiftright(at, 33).alias("__part"), at.bitwiseAND(F.lit((1 << 33) - 1)).alias("__at")), "vectors")
    sizes = rows.groupBy("__part", F.size(column).alias("__size")).count()
    usual = sizes.groupBy("__size").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), F.desc("__size")).first()
    if usual is None:
        return rows.select(*vectors.columns, F.col("__at").alias("index"))
    if sizes.where(F.col("__size") != usual["__size"]).isEmpty():
        before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
        starts = sizes.select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
        return rows.join(F.broadcast(starts), "__part").select(*vectors.columns, (F.col("__start") + F.col("__at")).alias("index"))
    return indexed(rows.where(F.size(column) == usual["__size"]).select(*vectors.columns), column)


def _blocks(rows: DataFrame, column: str, mean: np.ndarray) -> BlockMatrix:
    """The centred vectors of ``rows(index, column)`` as one matrix, as wide as a block."""
    centred = F.zip_with(column, F.lit(mean.tolist()), lambda x, m: x - m)
    frame = rows.select("index", array_to_vector(centred).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(frame, "vector")).toBlockMatrix(ROWS_PER_BLOCK, len(mean))


def _covariance(matrix: BlockMatrix, count: int) -> np.ndarray:
    """Transpose times matrix, over the number of rows.

    The product has one block, to which all rows contribute. So the rows are dealt to many tasks, whose
    products are added up; the Python class does not pass that option on.
    """
    tasks = max(1, -(-count // (ROWS_PER_BLOCK * BLOCKS_PER_TASK)))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray() / count


def _sums(rows: DataFrame, column: str) -> np.ndarray:
    sums = rows.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()
    return np.array([r["s"] for r in sums])  # a row per dimension


def fit(rows: DataFrame, column: str) -> Whitening:
    """Mean and principal components of all vectors of ``rows``, a result of :func:`indexed`."""
    count, sums = rows.count(), _sums(rows, column)
    if not len(sums):
        return Whitening(count, sums, sums, np.empty((0, 0)), 0.0, None)
    blocks = _blocks(rows, column, sums / count)
    covariance = _covariance(blocks, count)
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    return Whitening(count, sums, values[::-1], directions[:, ::-1], float(np.trace(covariance)), blocks)


def whiten(rows: DataFrame, model: Whitening, components: int = 8, into: str = "whitened") -> tuple[DataFrame, float]:
    """The fitted ``rows`` with the array ``into``: their first ``components`` principal components at unit variance.

    Components without variance beyond rounding are left out, so constant vectors get an empty array.
    The second value is the largest absolute difference between the covariance of the result and the
    identity matrix.
    """
    noise = model.trace * len(model.sums) * np.finfo(float).eps
    kept = int((model.eigenvalues[:components] > noise).sum())
    if not kept:
        return rows.withColumn(into, F.array().cast("array<double>")), 0.0
    scale = model.eigenvectors[:, :kept] / np.sqrt(model.eigenvalues[:kept])
    spark = rows.sparkSession
    matrix = DenseMatrix(len(scale), kept, scale.T.ravel())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), len(scale), kept)
    product = model.blocks.multiply(projection).toIndexedRowMatrix()
    projected = MLUtils.convertVectorColumnsToML(callMLlibFunc("getIndexedRows", product._java_matrix_wrapper._java_model), "vector")
    white = stored(projected.select("index", vector_to_array("vector").alias(into)), "whitened")
    covariance = _covariance(_blocks(white, into, _sums(white, into) / model.count), model.count)
    return rows.join(white, "index"), float(np.abs(covariance - np.eye(kept)).max())
