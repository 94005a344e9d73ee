"""Personal data and secrets. All addresses, numbers and keys here are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from featurecraft.llm import sanitize, secret_scan


def test_patterns():
    text = "é a.b@c.de x@y @z.com 1.2.3.4 1.2.3.999 4111 1111 1111 1111 4111 1111 1111 1112 +1 (234) 555-0100 a@b.c@d.e"
    found = [(k, text[a:b]) for k, a, b in sanitize.pattern_spans(text)]
    assert ("email", "a.b@c.de") in found and ("ip", "1.2.3.4") in found and ("phone", "+1 (234) 555-0100") in found
    assert ("email", "a@b.c") in found and sum(k == "email" for k, _ in found) == 2 and sum(k == "ip" for k, _ in found) == 1
    assert sanitize.pattern_spans("card 4111-1111-1111-1111.") == [("card", 5, 24)]
    text = "Password = \"abcd1234\" token:short AKIAABCDEFGHIJKL " + "0a" * 16 + " " + "0a" * 15
    assert [(k, text[a:b]) for k, a, b in secret_scan.pattern_spans(text)] == [
        ("assign", "Password = \"abcd1234"), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0a" * 16)]


def test_words_that_disclose_a_value(spark, nothing):
    """A nickname stands only beside one address, in ever new sentences; other words stand everywhere."""
    rng = random.Random(2)
    common = ["about", "after", "again", "being", "could", "every", "first", "found", "great", "house", "later", "never"]
    some = lambda n: " ".join(rng.choices(common, k=n))
    texts = [(i, f"{some(6)} Zorblatt {some(1)} ann@mail.example {some(9)}") for i in range(8)]
    texts += [(100 + i, f"{some(20)} bob{i}@mail.example {some(20)}") for i in range(60)]
    texts += [(200 + i, "same words near copies only carl@mail.example again") for i in range(30)] + [(300, None), (None, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sanitize.find_personal_data(docs)
    assert found.count() == len(texts)
    more = found.select("doc_id", F.explode("spans").alias("s")).where("s.kind in ('generalise', 'remove')").join(docs, "doc_id")
    words = [r.text[r.s.start:r.s.end] for r in more.collect()]
    assert words == ["Zorblatt"] * 8
    clean = docs.join(found, "doc_id").where("doc_id = 0").select(sanitize.sanitized(F.col("text"), F.col("spans"))).first()[0]
    assert "Zorblatt" not in clean and "[email]" in clean and "ann@" not in clean
    assert sanitize.find_personal_data(nothing).count() == 0


def test_words_far_from_a_value_disclose_it_too(spark):
    """The addresses are made up. A nickname opens and closes every text that holds one address in its middle."""
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choices(["about", "after", "again", "being", "could", "every", "first", "found"], k=n))
    texts = [(i, f"Zorblatt {some(40)} ann@mail.example {some(40)} (zorblatt)") for i in range(8)]
    texts += [(100 + i, f"{some(40)} bob{i}@mail.example {some(40)}") for i in range(60)]
    found = sanitize.find_personal_data(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    told = {r.doc_id: [texts[r.doc_id][1][s.start:s.end] for s in r.spans if s.kind in ("generalise", "remove")] for r in found if r.doc_id < 8}
    assert told == {i: ["Zorblatt", "zorblatt"] for i in range(8)}
    assert all(len(r.spans) == 1 for r in found if r.doc_id >= 100)


def test_network_finds_keys_without_a_pattern(spark, documents, nothing):
    rng = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    key = lambda n: "".join(rng.choices(letters, k=n)) + "7"
    plain = lambda: f"the page www.site{rng.randint(1, 99)}.example.com on 2024-01-{rng.randint(10, 28)}.12"
    windows, labels = [], []
    for i in range(600):
        text = f"use {key(30)} here" if i % 2 else plain()
        for a, b in secret_scan.candidates(text):
            windows.append(secret_scan.window(text, a, b))
            labels.append(i % 2)
    net = secret_scan.fit(windows, labels)
    texts = [(i, f"now take {key(30)} please") for i in range(50)] + [(100 + i, plain()) for i in range(50)] + [(200, None)]
    found = secret_scan.find_secrets(spark.createDataFrame(texts, "doc_id long, text string"), net).where(F.size("spans") > 0)
    hits = [r.doc_id for r in found.collect()]
    assert sum(i < 100 for i in hits) >= 45 and sum(i >= 100 for i in hits) <= 2
    masked = found.select(secret_scan.without_secrets(F.col("text"), F.col("spans"))).first()[0]
    assert masked == "now take [secret] please" or hits[0] >= 100
    assert secret_scan.train(nothing) is None and secret_scan.find_secrets(nothing, None).count() == 0


def test_examples_teach_keys_and_not_patterns(spark):
    """The keys are made up. Nothing of a pattern's wording stays, and no unconfirmed key counts as harmless."""
    rng = random.Random(6)
    key = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    found = list(secret_scan.examples(f'now token = "{"0a1b" * 10}" and {key(40)} or understandable 4111111111111111'))
    assert not any("token" in own or '"' in own for own, _ in found)
    assert [own[17:40].strip("\0")[:14] for own, label in found if not label] == ["understandable", "41111111111111"]
    words = lambda n: " ".join("".join(rng.choices("abdeilnorst", k=rng.randint(2, 16))) for _ in range(n))
    texts = [f'{words(30)} token = "{rng.getrandbits(160):040x}" {words(30)} 10.20.{i % 250}.{i % 99} {words(9)} '
             f'https://www.{words(1)}.example/{"/".join(words(9).split())} {words(9)}' for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    net = secret_scan.train(docs)
    hidden = [f"see https://www.example.com/{'pages/of/the/archive/' * 3}{key(32)} there" for _ in range(40)]
    hidden += [f"{words(5)} {key(32)} {words(5)}" for _ in range(40)] + [f"see https://www.example.com/{'pages/of/the/archive/' * 3} there"] * 5
    rows = secret_scan.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(hidden)], "doc_id long, text string"), net)
    hits = {r.doc_id for r in rows.where("exists(spans, s -> s.end - s.start >= 32)").collect()}
    assert len([i for i in hits if i < 40]) >= 36 and len([i for i in hits if 40 <= i < 80]) >= 36 and not any(i >= 80 for i in hits)


def test_network_learns_from_every_candidate(spark, monkeypatch):
    """The words and keys are made up. None is left out, however many there are."""
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abdeilnorst", k=14)) for _ in range(50)) + f' token = "{rng.getrandbits(160):040x}"' for _ in range(400)]
    rows = secret_scan.labelled_candidates(spark.createDataFrame([(t,) for t in texts], "text string")).toArrow()
    expected = {own for text in texts for own, _ in secret_scan.examples(text)}
    assert len(expected) > 20_000 and sorted(rows["window"].to_pylist()) == sorted(expected)
    seen = set()
    monkeypatch.setattr(secret_scan, "encode", lambda windows: seen.update(windows))
    monkeypatch.setattr(secret_scan, "_trained", lambda weights, batches, rate: list(batches))
    secret_scan._pass(secret_scan.Network(*[np.zeros(1)] * 4), rows)
    assert seen == expected


def literal(text, patterns):
    """Spans by plain patterns, each with a check of its matches."""
    found = [(kind, *m.span()) for kind, (pattern, holds) in patterns.items() for m in re.finditer(pattern, text) if holds(m)]
    return sorted(found, key=lambda s: (s[1], list(patterns).index(s[0])))


def digits(m):
    return [int(c) for c in m[0] if c in "0123456789"]


def luhn(m):
    d = digits(m)[::-1]
    return 14 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}
SECRET = {
    "assign": (r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 32),
}


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "b.c", "1", "25", "256", " ", "-", "+", "(", "é", "4111 1111 1111 1111", "+1 555 010 0100", "_", "0.0.0.0"]), max_size=24).map("".join))
def test_personal_patterns_equal_literal_ones(text):
    assert sanitize.pattern_spans(text) == literal(text, PERSONAL)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["token", "SECRET", "api_key", "apikey", "=", ":", " ", '"', "'", "abcd", "0a1b2c3d", "AKIA", "ABCD1234", "x", "0" * 30, "/", "\n"]), max_size=20).map("".join))
def test_secret_patterns_equal_literal_ones(text):
    assert secret_scan.pattern_spans(text) == literal(text, SECRET)


@pytest.mark.parametrize("between", [" ", ",", " said the other one at "])
def test_time_grows_with_the_text(spark, between):
    """The addresses and keys are made up. A hundred thousand findings in one text take seconds."""
    text = between.join(f"10.{i % 250}.{i // 250 % 250}.7" for i in range(100_000))
    began = time.monotonic()
    assert sum(1 for _ in sanitize._near(text, sanitize.pattern_spans(text))) == 100_000
    keys = between.join(f"token={i:032x} or understandable" for i in range(100_000))
    frame = spark.createDataFrame([(1, keys)], "doc_id long, text string")
    found = secret_scan.find_secrets(frame, None)
    row = found.select(F.size("spans"), secret_scan.without_secrets(F.col("text"), F.col("spans"))).first()
    assert row[0] == 200_000 and row[1].count("[secret]") == 100_000
    assert len(list(secret_scan.examples(keys[:500_000]))) > 0
    assert time.monotonic() - began < 60
