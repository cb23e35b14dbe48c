import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, row string, id int, digest string"


def sentence(rng, n):
    """Invented words; made up for the tests."""
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Odd texts by id: copies, near copies, a chain, empty and very long ones; all made up."""
    rng = random.Random(7)
    base = sentence(rng, 200).split()
    found = {1: " ".join(base), 2: "\t".join(base), 3: " ".join(base).upper()}
    for i in range(10, 40):  # near copies of one text, each changed in a few places
        copy = list(base)
        for at in rng.sample(range(200), rng.randint(1, 6)):
            copy[at] = "changed"
        found[i] = " ".join(copy)
    found |= {50: None, 51: "", 52: " \n ", 53: "one two", 54: "One  two", 55: "12345 67", 56: "é" * 50}
    found[60] = sentence(rng, 60_000)
    found |= {i: sentence(rng, rng.randint(1, 80)) for i in range(100, 140)}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    rows = [(i, t, "xx" if i % 2 else None, "r", 1, "d") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
