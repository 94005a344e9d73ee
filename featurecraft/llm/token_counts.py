"""Token counts of texts, kept in a cache so that no text is encoded twice.

The cache is a Parquet table with a folder per tokenizer version, named by the digest of the tokenizer
file, and a row per digest of normalised content. A run looks all digests up, encodes one text for each
digest that is missing and appends the new counts. Digests, not texts, are grouped and joined, so many
copies of one text cost little.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.llm.encoding import Encoder, portions
from featurecraft.llm.storage import stored
from featurecraft.session import path_exists


def model_version(model: str) -> str:
    """Digest that names a tokenizer version: that of its file's content."""
    return hashlib.sha256(model.encode()).hexdigest()[:32]


def content_digest(text: Column, model: str) -> Column:
    """SHA-256 of the text as the tokenizer normalises it; NULL counts as empty.

    Texts that share it have equal counts. Where the tokenizer changes nothing before it splits a text,
    this is the digest of the text itself. Special tokens are looked for before that step, so texts that
    name one keep a digest of their own.
    """
    text = F.coalesce(text, F.lit(""))
    description = json.loads(model)
    if not description.get("normalizer"):
        return F.unhex(F.sha2(text, 256))
    special = [t["content"] for t in description.get("added_tokens", [])]

    @F.pandas_udf("string")
    def normalised(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        change = Tokenizer.from_str(model).normalizer.normalize_str
        for texts in batches:
            yield texts.map(lambda t: "raw " + t if any(s in t for s in special) else "own " + change(t))

    return F.unhex(F.sha2(normalised(text), 256))


def read_cache(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """``digest, n_tokens`` of all texts that this tokenizer version has counted; empty without a cache.

    Runs at the same time may both have appended a text. Their counts are equal, and it gives one row.
    """
    path = f"{cache.rstrip('/')}/version={version}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "digest binary, n_tokens long")
    return spark.read.schema("digest binary, n_tokens long").parquet(path).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(documents: DataFrame, cache: str, model: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row: UTF-8 bytes and tokens of the whole text.

    ``model`` is the content of a tokenizer file, used without begin, end or padding tokens. ``cache`` is a
    folder that this library made, or a new one; it needs to lie where all executors can write. A NULL text
    has 0 bytes and 0 tokens. Repeated rows, shared and missing ids each keep their row.
    """
    spark, version = documents.sparkSession, model_version(model)
    docs = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                              content_digest(F.col("text"), model).alias("digest")), "digests")
    # one row speaks for each digest, so that the texts of its copies stay where they are
    known = stored(rows.groupBy("digest").agg(F.min("doc_id").alias("asked_id"))
                   .join(read_cache(spark, cache, version), "digest", "left"), "known")
    missing = known.where("n_tokens is null").select(F.col("digest").alias("asked"), "asked_id")
    texts = (docs.withColumn("digest", content_digest(F.col("text"), model))
             .join(missing, (F.col("digest") == F.col("asked")) & F.col("doc_id").eqNullSafe(F.col("asked_id")), "left_semi"))
    shared = spark.sparkContext.broadcast(Encoder(model, end_id=0))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, column=1):
            _, lengths = shared.value(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths - 1)], names=["digest", "n_tokens"])

    # repeated rows may speak twice
    fresh = stored(texts.select("digest", "text").mapInArrow(counted, "digest binary, n_tokens long")
                   .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "fresh")
    fresh.write.mode("append").parquet(f"{cache.rstrip('/')}/version={version}")
    counts = known.where("n_tokens is not null").select("digest", "n_tokens").unionByName(fresh)
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
