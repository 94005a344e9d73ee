"""Jobs that apply the operators to the tables in a folder.

Each function takes a Spark session and a folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurecraft.llm import (
    decontaminate, encoding, packing, quality_rules, ranked_search, sanitize, secret_scan, shards, simhash, spans,
    token_counts, token_files, whitening,
)
from featurecraft.session import fresh_path
from featurecraft.sources.tables import read_table

#: Id that ends every document.
END_ID = 2


def tokenizer_model(name: str) -> str:
    """Content of a tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return encoding.read_model(os.path.join(os.environ["TOKENIZER_DIR"], name))


def training_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of equal row counts, each with the whole table's mixture of sources."""
    documents = read_table(spark, tables, "documents", ["doc_id", "source", "text"])
    digests = documents.select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return shards.interleave(digests, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def _with_crc32(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(3)
        data, offsets = memoryview(ids.values.to_numpy()).cast("B"), ids.offsets.to_pylist()
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(offsets, offsets[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""
    path = fresh_path(spark, "token_files")
    token_files.write_token_files(read_table(spark, tables, "documents", ["doc_id", "text"]), path,
                                  tokenizer_model("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, path).mapInArrow(
        _with_crc32, "doc_id long, start long, n_tokens long, ids_crc32 long")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences of 4096 ids."""
    pieces = packing.pack(read_table(spark, tables, "documents", ["doc_id", "text"]),
                          tokenizer_model("word_bpe_49k.json"), END_ID)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _good_ids(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "labels", ["doc_id", "quality", "toxic"]).where("quality = 1 and toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document under the current rule policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes(quality_rules.POLICIES["base"])).alias("base_failed"),
        quality_rules.passes(quality_rules.POLICIES["v1"]).alias("kept"),
        "n_exclamations", "n_lines", "failures")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near copies."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _span_digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per pattern kind, a checksum of the patterns' spans, and all spans as text."""
    own = spans.of_kinds(F.col("spans"), kinds)
    return found.select(
        "doc_id", *[F.size(spans.of_kinds(F.col("spans"), [k])).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(spans.listed(own), 256).alias("base_sha256"), spans.listed(F.col("spans")).alias("spans"))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document, and the words near it that the corpus ties to it."""
    found = sanitize.find_personal_data(read_table(spark, tables, "documents", ["doc_id", "text"]))
    return _span_digest(found, sanitize.PATTERN_KINDS)


def leaked_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document, by patterns and by a network trained on what patterns confirm."""
    documents = read_table(spark, tables, "documents", ["doc_id", "text"])
    found = secret_scan.find_secrets(documents, secret_scan.train(documents))
    return _span_digest(found, secret_scan.PATTERN_KINDS)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold 80 % or more of a test item's five-word shingles."""
    return decontaminate.find_contained(
        read_table(spark, tables, "documents", ["doc_id", "text"]), read_table(spark, tables, "benchmark"))


def document_token_counts(spark: SparkSession, tables: str, cache: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit`` tokens.

    Counts that the folder ``cache`` holds are not made again. By default a new cache is begun.
    """
    counts = token_counts.count_tokens(read_table(spark, tables, "documents", ["doc_id", "text"]),
                                       cache or fresh_path(spark, "token_cache"), tokenizer_model("byte_bpe_50k.json"))
    return counts.select("*", (F.col("n_tokens") > limit).alias("over_limit"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that answer each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables, "documents", ["doc_id", "text"]),
                                        read_table(spark, tables, "benchmark", ["item_id", "text"]))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The eight strongest components of every embedding at unit variance, a row each.

    Entries are first rounded down to steps of 1/1024. ``deviation`` tells exactly how far a vector lies from
    the mean: the sum of (n x - S)^2 over its dimensions, or NULL where that is beyond a 64-bit number.
    """
    vectors = read_table(spark, tables, "embeddings", ["vec_id", "embedding"]).where(whitening.is_usable(F.col("embedding")))
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    rows = whitening.indexed(vectors.select("vec_id", steps.alias("x")), "x")
    model = whitening.fit(rows, "x")
    white, error = whitening.whiten(rows, model)
    away = F.zip_with(F.col("x"), F.lit([int(s) for s in model.sums]).cast("array<long>"),
                      lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count), x.cast("long")), s))
    deviation = F.aggregate(away, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.lit((model.eigenvalues[:8] / (model.trace or 1.0)).tolist()).cast("array<double>")
    return (white.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))
