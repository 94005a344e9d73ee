"""Deal rows into shards that all have the mixture of the whole table.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank divided by its source's
size says how far through the source it lies; ordering all rows by that fraction interleaves the
sources in proportion, and cutting the order into equal stretches gives shards whose sizes differ by
one row at most.

No source is ranked in one task: hashes are even, so their leading bits cut any source into equal
buckets, and small tables of bucket sizes supply the ranks before each bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurecraft.llm.storage import stored

#: Rows that one task orders at a time, about.
ROWS_PER_BUCKET = 100_000


def interleave(rows: DataFrame, n_shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    Every shard holds each source's share of the table, to within a row or two. NULL is a source of
    its own. The result depends on the rows and the seed, not on their order; repeated rows take
    places of their own. Columns named ``shard`` or ``slot`` are replaced. Rows are shuffled twice, so
    pass ids and what else the shards' readers need, rather than whole texts.
    """
    rows = rows.drop("shard", "slot")
    keyed = rows.select(
        "*", F.col(source).alias("__source"), F.xxhash64(F.lit(seed), *rows.columns).alias("__hash"),
        F.xxhash64(F.lit(seed + 1), *rows.columns).alias("__tie"))
    keyed = stored(keyed, "shard_rows")
    total = keyed.count()
    bits = max(8, math.ceil(math.log2(max(total, 1) / ROWS_PER_BUCKET)))
    keyed = keyed.withColumn("__bucket", F.shiftright("__hash", 64 - bits))

    of_source = Window.partitionBy("__source")
    earlier = of_source.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("__source", "__bucket").agg(F.count("*").alias("__n"))
    sizes = stored(sizes.select(
        F.col("__source").alias("__s"), F.col("__bucket").alias("__b"), F.sum("__n").over(of_source).alias("__size"),
        F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")), "source_sizes")
    in_bucket = Window.partitionBy("__source", "__bucket").orderBy("__hash", "__tie")
    ranked = keyed.join(sizes, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__bucket") == F.col("__b")))
    # each source starts at an offset of its own, so that many small sources do not all meet in the middle
    rank = F.col("__before") + F.row_number().over(in_bucket) - 1
    offset = F.pmod(F.xxhash64(F.lit(seed), "__source"), F.lit(1 << 20)) / (1 << 20)
    ranked = stored(ranked.withColumn("__fraction", (rank + offset) / F.col("__size"))
                    .withColumn("__stretch", F.floor(F.col("__fraction") * (1 << bits)))
                    .select(*rows.columns, "__source", "__tie", "__fraction", "__stretch"), "shard_ranks")

    stretches = ranked.groupBy("__stretch").agg(F.count("*").alias("__n"))  # a row per bucket
    before = Window.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stored(stretches.select(
        "__stretch", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")), "stretch_sizes")
    in_stretch = Window.partitionBy("__stretch").orderBy("__fraction", "__source", "__tie")
    place = F.col("__before") + F.row_number().over(in_stretch) - 1
    return (ranked.join(stretches, "__stretch").withColumn("__place", place)
            .withColumn("shard", F.expr(f"int(__place * {n_shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"__place - (shard * {total} + {n_shards - 1}) div {n_shards}"))
            .select(*rows.columns, "shard", "slot"))
