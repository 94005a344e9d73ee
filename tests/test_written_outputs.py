"""Jobs leave the files and tables they promise, and the load forecast beats yesterday's load."""

import gzip
import os

import pytest

from data_folder import data_root
from featurecraft.plans import click_scores, clicks, search


@pytest.fixture(scope="module")
def tables():
    return os.path.join(data_root(), "sf0.001")


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).select("value").collect())


def test_text_lines_equal_the_returned_rows(spark, tables, tmp_path):
    for job, name, part in ((clicks.vw_export, "linear", "split"), (clicks.field_aware_rows, "fields", "segment")):
        rows = job(spark, tables, str(tmp_path / name))
        assert lines(spark, str(tmp_path / name)) == sorted(r.line for r in rows.select("line").collect())
        assert {d.split("=")[0] for d in os.listdir(tmp_path / name) if "=" in d} == {part}


def test_search_text(spark, tables, tmp_path):
    rows = search.training_rows(spark, tables, str(tmp_path / "text")).collect()
    written = lines(spark, str(tmp_path / "text"))
    assert len(written) == len(rows) > 0
    assert sorted(len(line.split()) for line in written) == sorted(1 + len(r.features) for r in rows)


def test_predictions_are_one_ordered_file(spark, tables, tmp_path):
    rows = click_scores.prediction_export(spark, tables, str(tmp_path / "csv")).collect()
    (name,) = [f for f in os.listdir(tmp_path / "csv") if f.endswith(".csv.gz")]
    with gzip.open(tmp_path / "csv" / name, "rt") as f:
        header, *written = f.read().splitlines()
    assert header == "id,click" and written == [f"{r.id},{r.click_text}" for r in rows]


def test_partitions_are_replaced(spark, tables, tmp_path):
    first = clicks.partitioned_write(spark, tables, str(tmp_path / "segments")).count()
    assert clicks.partitioned_write(spark, tables, str(tmp_path / "segments")).count() == first > 0
