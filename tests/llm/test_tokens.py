"""Token files and packed sequences give back exactly what the tokenizer made."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from featurecraft.llm import packing, token_files
from featurecraft.llm.encoding import read_model

END = 2


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoded(path, rows):
    encode = Tokenizer.from_file(path)
    return [(r[0], tuple(encode.encode(r[1] or "", add_special_tokens=False).ids) + (END,)) for r in rows]


def test_token_files_round_trip(spark, documents, nothing, path, encoded, tmp_path):
    token_files.write_token_files(documents, str(tmp_path / "t"), read_model(path), END)
    read = token_files.read_token_files(spark, str(tmp_path / "t"))
    got = read.orderBy("start").collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter(encoded)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    known = [r.doc_id for r in got if r.doc_id is not None]
    assert known == sorted(known)
    assert [r.doc_id for r in read.where("doc_id = 9").collect()] == [9]
    assert "EqualTo(doc_id,9)" in read.where("doc_id = 9")._jdf.queryExecution().toString()
    token_files.write_token_files(nothing, str(tmp_path / "none"), read_model(path), END)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("size", [64, 4096])
def test_packing_keeps_every_id_once_and_in_order(documents, nothing, path, encoded, size):
    pieces = packing.pack(documents, read_model(path), END, size).collect()
    assert sum(len(p.ids) // 4 for p in pieces) == sum(len(ids) for _, ids in encoded)
    known = Counter(encoded)
    whole, place = [], Counter()
    for p in pieces:  # in order within each task
        ids = np.frombuffer(p.ids, "<u4").tolist()
        if p.start == 0:
            whole.append((p.doc_id, []))
        assert len(whole[-1][1]) == p.start and p.offset == place[p.sequence_id]
        whole[-1][1].extend(ids)
        place[p.sequence_id] += len(ids)
    assert Counter((i, tuple(ids)) for i, ids in whole) == known
    assert max(place.values()) <= size
    assert packing.pack(nothing, read_model(path), END, size).count() == 0


def test_cuts_cost_the_least():
    """The queue finds the same cost as trying every choice."""
    rng = np.random.default_rng(1)
    for _ in range(200):
        positions = [0, *np.cumsum(rng.integers(1, 6, 12)).tolist()]
        penalties, size = rng.integers(0, 9, 13).tolist(), int(rng.integers(6, 15))
        best = [0] + [10 ** 9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + size - (positions[j] - positions[i]) + penalties[j] for i in range(j) if positions[j] - positions[i] <= size)
        cuts = packing.choose_cuts(positions, penalties, size)
        ends = [0, *cuts]
        assert cuts[-1] == positions[-1] and all(b - a <= size for a, b in zip(ends, ends[1:]))
        assert sum(size - (b - a) + penalties[positions.index(b)] for a, b in zip(ends, ends[1:])) == best[-1]
