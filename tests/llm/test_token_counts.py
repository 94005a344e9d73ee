"""Cached token counts equal those of the plain tokenizer, and no text is encoded twice."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from featurecraft.llm import token_counts
from featurecraft.llm.encoding import read_model

SPECIAL = [(300, "a <|endoftext|>b"), (301, "A  <|ENDOFTEXT|>b"), (302, "a <|endoftext|> b"), (303, "Once MORE"), (304, "once  more")]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_and_cache(spark, rows, documents, tmp_path, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    model, plain, cache = read_model(path), Tokenizer.from_file(path), str(tmp_path / "cache")
    more = spark.createDataFrame([(i, t, None, None, "own", "own", "own") for i, t in SPECIAL], documents.schema)

    def want(texts):
        return sorted((i or -1, len((t or "").encode()), len(plain.encode(t or "", add_special_tokens=False).ids)) for i, t in texts)

    def got(docs):
        return sorted((r["doc_id"] or -1, r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, cache, model).collect())

    def stored():
        return spark.read.parquet(cache).count()

    assert got(documents) == want([r[:2] for r in rows])
    known = stored()
    assert got(documents.where("doc_id < 20")) == want([r[:2] for r in rows if r[0] is not None and r[0] < 20])
    assert stored() == known
    assert got(documents.unionByName(more)) == want([r[:2] for r in rows] + SPECIAL)
    # texts that differ only in what the tokenizer normalises away share an entry
    assert stored() == known + (4 if name.startswith("word") else 5)


def test_stored_counts_are_used_for_their_tokenizer_only(spark, documents, nothing, tmp_path):
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    version, cache = token_counts.model_version(model), str(tmp_path / "cache")
    # a count made up for the test shows that it is looked up
    row = spark.range(1).select(F.unhex(F.sha2(F.lit("one"), 256)).alias("digest"), F.lit(77).cast("long").alias("n_tokens"))
    row.write.parquet(f"{cache}/version={version}")
    counts = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(documents.where("doc_id in (203, 204)"), cache, model).collect()}
    assert counts == {203: 77, 204: 2}
    counts = token_counts.count_tokens(documents.where("doc_id = 203"), cache, model + "\n").collect()
    assert counts[0]["n_tokens"] == 1
    assert token_counts.count_tokens(nothing, str(tmp_path / "other"), model).isEmpty()
