"""Token ids of documents as ORC files that can be read by stripe and searched by document id.

Ids are plain integer lists, which ORC run-length encodes. Files hold documents in ascending id
order, so the row index of a stripe has narrow id ranges, and a Bloom filter on the id settles the
rest: a reader that wants a few documents skips all other stripes and row groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurecraft.llm.encoding import Encoder, portions
from featurecraft.llm.storage import stored

_SCHEMA = "doc_id long, part int, part_start long, n_tokens int, ids array<int>"


def write_token_files(documents: DataFrame, path: str, model: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", stripe_bytes: int = 64 << 20, row_group: int = 10_000) -> None:
    """Encode every whole text and write ``path`` in ascending id order, rows without an id first.

    ``model`` is the content of a tokenizer file; ``end_id`` closes each document, so a NULL or empty
    text has that one id. Rows that share an id are ordered by a hash of their text. Texts are
    shuffled once, by id range; encoding happens on the way to the file.
    """

    shared = documents.sparkSession.sparkContext.broadcast(Encoder(model, end_id))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, before = shared.value, TaskContext.get().partitionId(), 0
        for batch in portions(batches, column=1):
            ids, lengths = encode(batch.column(1))
            ends = np.cumsum(lengths)
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(lengths), part, np.int32)),
                 pa.array(before + ends - lengths), pa.array(lengths.astype(np.int32)),
                 pa.ListArray.from_arrays(offsets, pa.array(ids))],
                names=["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += len(ids)

    order = ["doc_id", F.xxhash64("text")]
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    (rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(encoded, _SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", row_group).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before.

    A filter on ``doc_id`` reaches the files, where row indexes and Bloom filters prune it.
    """
    rows = spark.read.schema(_SCHEMA).orc(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # a row per file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start")), "starts")
    return rows.join(starts, "part").select(
        "doc_id", (F.col("file_start") + F.col("part_start")).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"), "ids")
