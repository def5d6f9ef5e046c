import random

import pytest

WORDS = ("river stone lamp garden window paper bridge cloud market yellow silver quiet running north engine coffee "
         "winter signal orange table forest mirror pocket letter planet summer button carpet island rocket").split()


@pytest.fixture()
def prose():
    """Makes up a text of n words; the same seed gives the same text."""

    def make(n: int, seed: int = 0) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + str(rng.randrange(100)) for _ in range(n))

    return make


@pytest.fixture()
def documents(spark):
    """Documents from texts, numbered from 0, with further columns of clashing names."""

    def make(texts: list, first: int = 0):
        rows = [(first + i, text, "x", i, "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, id string, size int, value string")

    return make
