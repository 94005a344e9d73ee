"""Readers for the raw formats the jobs start from: delimited text, concatenated daily files with
repeated header rows, CSV members inside zip or tar archives, labelled token lines and LIBSVM rows.

Every reader returns a DataFrame whose work Spark splits across files or input splits; archives are
opened one per task, so many archives are read in parallel and a bad one is reported, not fatal.
"""

from __future__ import annotations

import io
import tarfile
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, paths: str | list[str], schema: T.StructType | str | None = None,
                   sep: str = ",", header: bool = True, encoding: str = "UTF-8", infer: bool = False) -> DataFrame:
    """CSV or TSV with a declared schema, inferred types (opt-in) or all-string columns."""
    reader = spark.read.option("header", header).option("sep", sep).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer)
    return reader.csv(paths)


def read_many(spark: SparkSession, directory: str, glob: str, schema: T.StructType | None = None,
              header: bool = True, recursive: bool = False) -> DataFrame:
    """Concatenate the files of a folder picked by name, dropping header rows repeated inside them.

    Daily files joined end to end carry their header line again; such rows hold their column's own
    name in every column and are filtered out.
    """
    reader = spark.read.option("header", header).option("pathGlobFilter", glob).option("recursiveFileLookup", recursive)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(directory)
    is_header = None
    for c in df.columns:
        cond = F.col(c).cast("string") == F.lit(c)
        is_header = cond if is_header is None else is_header & cond
    return df.where(~F.coalesce(is_header, F.lit(False))) if is_header is not None else df


ARCHIVE_ROW_SCHEMA = "archive string, member string, line_no long, line string, error string"


def read_archives(spark: SparkSession, glob_path: str, member_suffix: str = ".csv") -> DataFrame:
    """Text lines of the CSV members of many zip or tar archives, one archive per task.

    Unreadable archives give one row with ``error`` set and no lines, so a batch of downloads can be
    checked without stopping the job.
    """
    files = spark.read.format("binaryFile").load(glob_path).select("path", "content")

    def explode_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    members = _archive_members(bytes(content), member_suffix)
                    for name, text in members:
                        for i, line in enumerate(text.splitlines()):
                            out.append((path, name, i, line, None))
                except (zipfile.BadZipFile, tarfile.TarError, OSError, UnicodeDecodeError) as exc:
                    out.append((path, None, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["archive", "member", "line_no", "line", "error"])

    return files.mapInPandas(explode_archives, ARCHIVE_ROW_SCHEMA)


def _archive_members(content: bytes, suffix: str) -> list[tuple[str, str]]:
    buf = io.BytesIO(content)
    if zipfile.is_zipfile(buf):
        with zipfile.ZipFile(buf) as z:
            return [(n, z.read(n).decode("utf-8")) for n in z.namelist() if n.endswith(suffix)]
    buf.seek(0)
    with tarfile.open(fileobj=buf) as t:
        out = []
        for m in t.getmembers():
            if m.isfile() and m.name.endswith(suffix):
                out.append((m.name, t.extractfile(m).read().decode("utf-8")))
        return out


def read_labeled_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Lines of ``label<sep>v0<sep>v1...`` as a label and (position, value) tokens; empty is a value."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep, -1)
    tokens = F.transform(F.slice(parts, 2, F.size(parts) - 1),
                         lambda v, i: F.struct(i.alias("position"), v.alias("value")))
    return lines.select(parts[0].cast("int").alias("label"), tokens.alias("tokens"))


def read_libsvm(spark: SparkSession, path: str, index_base: int = 1) -> DataFrame:
    """``label index:value ...`` rows as a label and (index, value) structs with zero-based indices."""
    lines = spark.read.text(path).where(F.trim("value") != "")
    parts = F.split(F.trim(F.col("value")), r"\s+")
    pairs = F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda p: F.split(p, ":"))
    feats = F.transform(pairs, lambda a: F.struct((a[0].cast("int") - index_base).alias("index"),
                                                   a[1].cast("double").alias("value")))
    return lines.select(parts[0].cast("double").alias("label"), feats.alias("features"))


def range_table(spark: SparkSession, start: int, stop: int, step: int = 1, partitions: int | None = None) -> DataFrame:
    """Generated integers ``id`` in [start, stop) for reindexing and tests."""
    return spark.range(start, stop, step, numPartitions=partitions)
