"""Small made-up documents with the odd rows every operator must cope with."""

import random

import pytest

WORDS = ("river stone light window garden paper morning silver bridge winter table letter forest "
         "market island orange candle mirror thunder village").split()


def prose(seed: int, n: int) -> str:
    """Made-up sentences of ``n`` words."""
    rng = random.Random(seed)
    words = [rng.choice(WORDS) + rng.choice(["", "", "s", "ing", "ed"]) + str(rng.randrange(9)) * rng.randrange(2) for _ in range(n)]
    return ". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, n, 9)) + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, null ids, and columns whose names could clash."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one two"), (5, prose(5, 60)), (6, prose(5, 60)), (7, prose(7, 40_000)),
            (8, "naïve café 東京 😀\x85 é\x1cend"), (8, "naïve café 東京 😀\x85 é\x1cend"), (None, prose(5, 60)), (None, None)]
    return spark.createDataFrame(
        [(i, t, None if i == 4 else "en", None if i == 5 else "site", None, "x", i, 0.5, "y") for i, t in rows],
        "doc_id long, text string, lang string, source string, n_chars long, `key` string, size long, score double, words string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
