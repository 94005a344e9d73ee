"""Documents made up for the tests, odd ones included."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, spans string, shard string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeilnorst", k=rng.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture(scope="session")
def rows():
    """Prose, copies, repeated rows, shared ids, missing values and one very long text."""
    texts = [(i, prose(i, 60 + i)) for i in range(40)]
    texts += [(100 + i, prose(3, 63)) for i in range(12)] + [(120, prose(5, 65) + " more")]
    texts += [(200, None), (201, ""), (202, " \n "), (203, "one"), (204, "one two"), (205, "é " * 30), (206, prose(9, 30_000))]
    texts += [(None, prose(50, 80)), (None, None), (7, prose(51, 70)), (8, prose(8, 68)), (8, prose(8, 68))]
    return [(i, t, ["en", "de", None][k % 3], "big" if k % 2 else f"s{k % 5}", "own", "own", "own") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
