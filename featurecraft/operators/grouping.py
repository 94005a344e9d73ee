"""Per-group features attached back to rows: counts, distinct counts, positions and gaps.

Rows are first reduced to (key, period) aggregates, and windows run over those reduced tables or over
ranges of rows, so a hot key (an anonymous-gateway ip, say) never becomes one huge window partition.
Distinct counts are attached by a join that deals the rows of frequent values to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurecraft.operators.prefix import row_positions

#: Values with more than one in so many rows are handled apart from all others.
FREQUENT = 10_000


def attach_counts(df: DataFrame, key_sets: dict[str, Sequence[str]], of: DataFrame | None = None) -> DataFrame:
    """For each name -> keys, attach the number of rows sharing those keys (NULL-safe).

    The rows of ``of`` are counted, by default those of ``df``. Keys that are part of other keys are counted
    and attached together with them, so the rows of ``df`` move once for both.
    """
    of, out, open_ = df if of is None else of, df, dict(key_sets)
    for name, keys in sorted(key_sets.items(), key=lambda item: -len(item[1])):
        if name not in open_:
            continue
        within = [n for n, own in open_.items() if set(own) < set(keys)]
        open_ = {n: own for n, own in open_.items() if n != name and n not in within}
        counts = of.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        counts = counts.select(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)], name,
                               *[F.sum(name).over(Window.partitionBy(*key_sets[n])).alias(n) for n in within])
        cond = [out[k].eqNullSafe(counts[f"__key{i}"]) for i, k in enumerate(keys)]
        out = out.join(counts, cond, "left").drop(*[f"__key{i}" for i in range(len(keys))])
    return out.select(*df.columns, *key_sets)


def attach_statistics(df: DataFrame, stats: DataFrame, key: str, rows: str, spread_by: str) -> DataFrame:
    """``df`` with the columns of ``stats``, which has one row per value of ``key``; NULL where a value is missing.

    ``rows`` names the column of ``stats`` that tells how many rows of ``df`` have the value; it is not
    attached. Values with more than one in ``FREQUENT`` of all rows are fewer than ``FREQUENT``, so they are
    looked up in a broadcast table, and their rows are dealt to all tasks by the column ``spread_by``.
    """
    values = [F.col(c) for c in stats.columns if c not in (key, rows)]
    frequent = F.col(rows) * FREQUENT > stats.select(F.sum(rows)).scalar()
    hot = stats.where(frequent).select(F.col(key).alias("__hot"), F.struct(*values).alias("__of_hot"))
    others = stats.where(~frequent).select(F.col(key).alias("__key"), F.xxhash64(key).alias("__place"), F.struct(*values).alias("__of_key"))
    alone = F.col("__hot").isNull() & F.col(key).isNotNull()
    dealt = df.join(F.broadcast(hot), F.col(key) == F.col("__hot"), "left").withColumn(
        "__dealt", F.when(alone, F.xxhash64(key)).otherwise(F.xxhash64(spread_by)))
    found = dealt.join(others, (F.col(key) == F.col("__key")) & (F.col("__dealt") == F.col("__place")), "left")
    names = [c for c in stats.columns if c not in (key, rows)]
    return found.select(*df.columns, *[F.coalesce(F.col("__of_hot")[c], F.col("__of_key")[c]).alias(c) for c in names])


def attach_distinct(df: DataFrame, key: str, targets: dict[str, str], row_id: str = "id") -> DataFrame:
    """For each name -> column, attach the number of distinct values of the column in the row's group; NULL is one."""
    stats = df.groupBy(key).agg(F.count("*").alias("__rows"), *[F.count_distinct(F.struct(c)).alias(name) for name, c in targets.items()])
    return attach_statistics(df, stats, key, "__rows", row_id)


def sequence_index(df: DataFrame, keys: Sequence[str], period: str, tie: str, name: str) -> DataFrame:
    """1-based position of each row in its group ordered by (period, tie), counted in ranges of rows."""
    return row_positions(df, [period, tie], name, keys).withColumn(name, F.col(name).cast("int"))


def previous_gap(df: DataFrame, key: str, period: str, tie: str, name: str, cap: int) -> DataFrame:
    """Periods since the key's previous row in (period, tie) order, capped; the first row gets ``cap``.

    Only the first row of each (key, period) can have a non-zero gap; it is found as the smallest tie
    value, and the previous period comes from a lag over the reduced (key, period) table.
    """
    per = df.groupBy(key, period).agg(F.min(tie).alias("__first"))
    w = Window.partitionBy(key).orderBy(period)
    per = per.withColumn("__prev", F.lag(period).over(w))
    gap = F.when(F.col(tie) != F.col("__first"), F.lit(0)).when(F.col("__prev").isNull(), F.lit(cap)).otherwise(
        F.least(F.col(period) - F.col("__prev"), F.lit(cap))
    )
    return df.join(per, [key, period], "left").withColumn(name, gap.cast("long")).drop("__first", "__prev")


def adjacent_period_counts(df: DataFrame, key: str, period: str, prefix: str) -> DataFrame:
    """The key's row count in the previous, current and next period (0 if none) and the differences."""
    per = df.groupBy(key, period).agg(F.count(F.lit(1)).alias("__cur"))
    prev = per.select(key, (F.col(period) + 1).alias(period), F.col("__cur").alias("__prev"))
    nxt = per.select(key, (F.col(period) - 1).alias(period), F.col("__cur").alias("__next"))
    table = per.join(prev, [key, period], "left").join(nxt, [key, period], "left")
    table = table.select(
        key, period,
        F.col("__cur").alias(f"{prefix}_hour"),
        F.coalesce("__prev", F.lit(0)).cast("long").alias(f"{prefix}_prev_hour"),
        F.coalesce("__next", F.lit(0)).cast("long").alias(f"{prefix}_next_hour"),
    )
    return df.join(table, [key, period], "left").withColumns({
        f"{prefix}_diff_prev": F.col(f"{prefix}_hour") - F.col(f"{prefix}_prev_hour"),
        f"{prefix}_diff_next": F.col(f"{prefix}_next_hour") - F.col(f"{prefix}_hour"),
    })


def frequency_token(value: Column, count: Column, threshold: int, name: str | None = None,
                    inclusive: bool = False) -> Column:
    """The value itself when its count passes the threshold, else a 'less-<count>' token.

    With ``name`` both forms get the prefix '<name>-'.
    """
    passes = count >= threshold if inclusive else count > threshold
    prefix = f"{name}-" if name else ""
    return F.when(passes, F.concat(F.lit(prefix), value)).otherwise(
        F.concat(F.lit(prefix + "less-"), count.cast("string"))
    )


def attach_group_value(df: DataFrame, keys: Sequence[str], columns: Sequence[str], function: Callable[..., float], name: str,
                       result: str = "double") -> DataFrame:
    """Attach ``function`` of each group's ``columns``, given as pandas Series, to the group's rows.

    For what Spark's aggregates cannot express. All rows of a group are held by one task, so groups must fit
    in its memory; the rows themselves are joined back and stay spread out. NULL keys form a group.
    """
    own = F.pandas_udf(function, result, F.PandasUDFType.GROUPED_AGG)
    values = df.groupBy(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]).agg(own(*[F.col(c) for c in columns]).alias(name))
    same = [df[k].eqNullSafe(values[f"__key{i}"]) for i, k in enumerate(keys)]
    return df.join(values, same, "left").drop(*[f"__key{i}" for i in range(len(keys))])
