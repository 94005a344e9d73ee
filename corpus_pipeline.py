"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it left, and the folder of tables.
All but the last return documents with the same columns. ``run`` writes every stage's result to the
shared folder, so that a lost executor never sends the job back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.llm import decontaminate, packing, quality_rules, queries, secret_scan, simhash
from featurecraft.llm.storage import stored
from featurecraft.sources.tables import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the current rule policy accepts."""
    return quality_rules.keep_passing(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no test item of the benchmark.

    Whether a document holds one depends on its text alone, so texts are told apart by their digest.
    Documents without an id, or with a shared one, are thus judged each by itself. NULL texts stay.
    """
    texts = docs.select(F.unhex(F.md5("text")).alias("digest"), "text")
    leaks = decontaminate.find_contained(texts, read_table(spark, tables, "benchmark"), doc_id="digest")
    leaked = stored(leaks.select(F.col("doc_id").alias("__leaked")).distinct(), "leaked")
    return docs.join(leaked, F.unhex(F.md5("text")) == F.col("__leaked"), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with credentials masked in their texts."""
    found = secret_scan.find_secrets(docs, secret_scan.train(docs), into="__found")
    masked = found.withColumn("text", secret_scan.without_secrets(F.col("text"), F.col("__found")))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of all documents with their token ids and places in sequences of 4096 ids."""
    return packing.pack(docs, queries.tokenizer_model("word_bpe_49k.json"), queries.END_ID)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
