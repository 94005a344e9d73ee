"""Readers and writers on small files that the tests build themselves (made-up rows)."""

from __future__ import annotations

import io
import os
import tarfile
import tempfile
import zipfile

from pyspark.sql import functions as F

from featurecraft.sources import readers, writers


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="sources-test-")


def test_read_many_drops_repeated_headers(spark):
    d = _tmp()
    # two made-up daily files joined end to end, the second repeating its header inside the data
    with open(os.path.join(d, "day1.csv"), "w") as f:
        f.write("station,temp\nA,1\nB,2\nstation,temp\nC,3\n")
    with open(os.path.join(d, "other.txt"), "w") as f:
        f.write("station,temp\nZ,9\n")
    df = readers.read_many(spark, d, "*.csv")
    assert sorted(r.station for r in df.collect()) == ["A", "B", "C"]


def test_read_archives_reports_bad_ones(spark):
    d = _tmp()
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("a.csv", "x,y\n1,2\n")
        z.writestr("notes.txt", "ignored")
    open(os.path.join(d, "good.zip"), "wb").write(buf.getvalue())
    tbuf = io.BytesIO()
    with tarfile.open(fileobj=tbuf, mode="w") as t:
        data = b"x,y\n3,4\n"
        info = tarfile.TarInfo("b.csv")
        info.size = len(data)
        t.addfile(info, io.BytesIO(data))
    open(os.path.join(d, "good.tar"), "wb").write(tbuf.getvalue())
    open(os.path.join(d, "broken.zip"), "wb").write(b"made-up corrupt archive bytes")
    rows = readers.read_archives(spark, d).collect()
    lines = sorted(r.line for r in rows if r.line is not None)
    assert lines == ["1,2", "3,4", "x,y", "x,y"]
    assert [r.archive.endswith("broken.zip") for r in rows if r.error] == [True]


def test_libsvm_round_trip(spark):
    d = _tmp()
    df = spark.createDataFrame([(1, [(0, 1.5), (3, 2.0)]), (0, [(2, -1.0)])],
                               "label int, features array<struct<index:int,value:double>>")
    writers.export_sparse(df, d + "/svm")
    back = readers.read_libsvm(spark, d + "/svm", index_base=0)
    got = sorted((r.label, [(e["index"], e["value"]) for e in r.features]) for r in back.collect())
    assert got == [(0.0, [(2, -1.0)]), (1.0, [(0, 1.5), (3, 2.0)])]


def test_labeled_text_keeps_empty_values(spark):
    d = _tmp()
    with open(os.path.join(d, "rows.txt"), "w") as f:
        f.write("1\tmouse\t\tblack\n0\tcat\ttabby\t\n")
    rows = readers.read_labeled_text(spark, d).orderBy("label").collect()
    assert [(t.position, t.value) for t in rows[1].tokens] == [(0, "mouse"), (1, ""), (2, "black")]
    assert rows[0].tokens[2].value == ""


def test_save_load_round_trip(spark):
    d = _tmp()
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "k string, v double")
    writers.save_table(df, d + "/t")
    assert sorted(writers.load_table(spark, d + "/t").collect()) == sorted(df.collect())


def test_delimited_all_strings_by_default(spark):
    d = _tmp()
    with open(os.path.join(d, "x.tsv"), "w") as f:
        f.write("a\tb\n1\t2\n")
    df = readers.read_delimited(spark, d + "/x.tsv", sep="\t")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "string"]
    assert readers.range_table(spark, 0, 5).agg(F.sum("id")).first()[0] == 10
