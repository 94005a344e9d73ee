"""Session-level helpers: where to cut lineage and where to write job outputs.

A job never picks a machine-local folder on a cluster. The shared folder comes from the
session's ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory). Only when the
session runs in local mode and names no folder does this module create a private scratch folder,
which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "featurecraft.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, creating a local one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="featurecraft-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for tables and files a job writes: ``featurecraft.output.dir`` or beside the checkpoints."""
    base = spark.conf.get(_OUTPUT_CONF, None)
    if not base:
        base = _strip_scheme(checkpoint_dir(spark)).rstrip("/")
        base = base + "/featurecraft-output"
        spark.conf.set(_OUTPUT_CONF, base)
    path = "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])
    return path


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused output folder for one run of a job."""
    return output_dir(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whatever store the path names."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def finished_once(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` gives, written below the folder ``path``, or read from there if a run has finished it.

    Every attempt writes to a folder of its own and counts once Spark has marked it as complete, so a job
    that was stopped can be started again and takes up its work at the first missing table.
    """
    store = spark._jvm.org.apache.hadoop.fs.Path(path)
    marks = store.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(spark._jvm.org.apache.hadoop.fs.Path(store, "*/_SUCCESS"))
    done = sorted(mark.getPath().getParent().toString() for mark in marks or [])
    if not done:
        done = [f"{path}/{uuid.uuid4().hex[:12]}"]
        make().write.parquet(done[0])
    return spark.read.parquet(done[0])


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that lost executors recompute nothing upstream."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _strip_scheme(path: str) -> str:
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def local_path(path: str) -> str:
    """Filesystem form of a ``file:`` URI, for the few writers that use Python file APIs."""
    return os.path.abspath(_strip_scheme(path))
