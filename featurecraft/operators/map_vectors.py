"""Sparse vectors of rows that are maps from names to text or numbers, without a given list of features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurecraft.operators.prefix import row_positions


def text_term(name: str, value: Column) -> Column:
    """``term, value`` of a text: the indicator ``name=value``. NULL counts as empty."""
    return F.struct(F.concat(F.lit(name + "="), F.coalesce(value, F.lit(""))).alias("term"), F.lit(1.0).alias("value"))


def fit_terms(rows: DataFrame, terms: str = "terms") -> DataFrame:
    """``term, index``: the distinct terms of all rows in code point order, numbered from 0."""
    distinct = rows.select(F.explode(terms).alias("t")).select("t.term").distinct()
    return row_positions(distinct, ["term"]).select("term", (F.col("position") - 1).cast("int").alias("index"))


def encode_terms(rows: DataFrame, dictionary: DataFrame, row_id: str, terms: str = "terms", into: str = "features") -> DataFrame:
    """``rows`` with ``into``: their ``index, value`` pairs by ascending index. Unknown terms are dropped.

    Of terms that a row repeats the last value counts. ``row_id`` must be unique.
    """
    pairs = rows.select(row_id, F.posexplode(terms).alias("at", "t")).groupBy(row_id, "t.term").agg(F.max_by("t.value", "at").alias("value"))
    known = pairs.join(dictionary, "term").groupBy(row_id).agg(F.array_sort(F.collect_list(F.struct("index", "value"))).alias(into))
    empty = F.array().cast("array<struct<index:int,value:double>>")
    return rows.drop(terms).join(known, row_id, "left").withColumn(into, F.coalesce(into, empty))
