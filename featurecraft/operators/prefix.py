"""Distributed running totals over a global order.

A window with ``orderBy`` and no ``partitionBy`` (or with a few, huge partitions) runs in one task.
Here the rows are dealt into ranges of (group, order key), as many as the number of rows calls for.
Each range is summed (a tiny table), the sums before each range are added up over that table, and the
rows of a range are accumulated in their own window partition. Ranges follow the groups, so columns of
very different value ranges share the work evenly. Ties in the full order key always land in one
range, so the result equals the single-window answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecraft.session import cut_lineage

_RANGE = "__fc_range"
_OFFSET = "__fc_offset_"

#: Rows that one task orders and accumulates.
ROWS_PER_RANGE = 250_000


def running_totals(
    df: DataFrame,
    order_cols: Sequence[str],
    values: dict[str, Column],
    partition_cols: Sequence[str] = (),
    descending: bool = False,
    inclusive: bool = True,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that expression in the given order.

    ``order_cols`` must be non-NULL. With ``inclusive`` the current row is included; ties in the
    order columns are summed in an unspecified but consistent order, so callers that need a total
    order add a tie-breaker column. ``descending`` runs the sum from the largest key down. The input
    is computed once and kept in the checkpoint folder.
    """
    order_cols, partition_cols = list(order_cols), list(partition_cols)
    staged = cut_lineage(df.select("*", *[expr.alias(f"__fc_v_{name}") for name, expr in values.items()]))
    n_ranges = -(-staged.count() // rows_per_range)
    if n_ranges > 1:
        ranged = staged.repartitionByRange(n_ranges, *partition_cols, *order_cols)
        # kept, because range bounds are sampled anew whenever a plan runs again
        staged = cut_lineage(ranged.withColumn(_RANGE, F.spark_partition_id()))
    else:
        staged = staged.withColumn(_RANGE, F.lit(0))

    totals = staged.groupBy(*partition_cols, _RANGE).agg(
        *[F.sum(f"__fc_v_{name}").alias(f"__fc_t_{name}") for name in values]
    )
    range_order = F.col(_RANGE).desc() if descending else F.col(_RANGE).asc()
    before = Window.partitionBy(*partition_cols).orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(c).alias(f"__fc_g_{c}") for c in partition_cols],
        F.col(_RANGE).alias("__fc_r"),
        *[F.coalesce(F.sum(f"__fc_t_{name}").over(before), F.lit(0)).alias(_OFFSET + name) for name in values],
    )
    same = F.col(_RANGE) == F.col("__fc_r")
    for c in partition_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"__fc_g_{c}"))

    row_order = [F.col(c).desc() if descending else F.col(c).asc() for c in order_cols]
    frame_end = Window.currentRow if inclusive else -1
    within = (
        Window.partitionBy(*partition_cols, _RANGE)
        .orderBy(*row_order)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return staged.join(offsets, same).select(
        *df.columns,
        *[
            (F.col(_OFFSET + name) + F.coalesce(F.sum(f"__fc_v_{name}").over(within), F.lit(0))).alias(name)
            for name in values
        ],
    )


def row_positions(
    df: DataFrame,
    order_cols: Sequence[str],
    name: str = "position",
    partition_cols: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """1-based position of each row in a total order (the caller makes ``order_cols`` unique)."""
    return running_totals(
        df, order_cols, {name: F.lit(1).cast("long")}, partition_cols, descending
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation at position q * (n - 1) of the ascending values.

    Values are first reduced to (value, count), then ranked with :func:`running_totals`, so no group
    of raw rows is ever collected in one task. Returns one row per partition with ``n`` and
    ``q_<i>`` columns in the order of ``probs``. NULL values are ignored.
    """
    partition_cols = list(partition_cols)
    whole = not partition_cols
    if whole:
        df = df.withColumn("__fc_all", F.lit(0))
        partition_cols = ["__fc_all"]
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*partition_cols, value_col)
        .agg(F.count(F.lit(1)).alias("__fc_cnt"))
    )
    ranked = running_totals(counts, [value_col], {"__fc_cum": F.col("__fc_cnt")}, partition_cols)
    stats = ranked.groupBy(*partition_cols).agg(F.max("__fc_cum").alias("n"))
    positioned = ranked.join(stats, on=partition_cols, how="inner")
    picks = []
    for i, q in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        # the value at 0-based index i is the smallest value whose inclusive running count exceeds i
        picks.append(F.min(F.when(F.col("__fc_cum") > F.floor(pos), F.col(value_col))).alias(f"__fc_lo{i}"))
        picks.append(F.min(F.when(F.col("__fc_cum") > F.ceil(pos), F.col(value_col))).alias(f"__fc_hi{i}"))
    reduced = positioned.groupBy(*partition_cols, "n").agg(*picks)
    cols = [*([] if whole else partition_cols), "n"]
    for i, q in enumerate(probs):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        frac = pos - F.floor(pos)
        lo_v = F.col(f"__fc_lo{i}").cast("double")
        hi_v = F.col(f"__fc_hi{i}").cast("double")
        cols.append((lo_v + frac * (hi_v - lo_v)).alias(f"q_{i}"))
    return reduced.select(*cols)
