"""Pipeline stages keep clean documents, whatever their ids, and leave the columns as they are."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(word, n):
    return " ".join(f"{word}{i}" for i in range(n))


def test_leaking_documents_go_alone(spark, tmp_path):
    """Missing and shared ids do not draw clean documents along."""
    item = prose("item", 30)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = [(None, f"{prose('a', 50)} {item} {prose('b', 50)}"), (None, prose("c", 90)), (7, item), (7, prose("d", 70)), (8, None), (9, ""), (None, None)]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in docs], SCHEMA)
    left = corpus_pipeline.drop_benchmark_leaks(spark, rows, str(tmp_path))
    assert left.columns == rows.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in left.collect()) == sorted(
        (str(i), str(t)) for i, t in docs if not t or item not in t)


def test_only_poor_texts_and_copies_go(spark, tmp_path):
    rng = random.Random(1)
    good = ". ".join(" ".join("".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(12)) for _ in range(10)) + "."
    docs = [(1, good), (2, good), (None, good), (3, "too short"), (4, None), (5, "")]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in docs], SCHEMA)
    kept = corpus_pipeline.drop_poor_documents(spark, rows, str(tmp_path))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "None"]
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, kept, str(tmp_path)).collect()] == [1]
    masked = corpus_pipeline.mask_secrets(spark, rows, str(tmp_path))
    assert masked.columns == rows.columns and masked.count() == len(docs)
