"""Made-up documents that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, key string, id int, rate string, print int"

#: Texts without words, with odd white space, long runs and rare characters; invented for the tests.
ODD = [None, "", " ", "\t\n", "a", "a a", " lead  and trail ", "one\n \ntwo   three", "éé ü 日本 😀", "x" * 5000, "ab " * 3000]


def words(rng: random.Random, n: int, letters: str = "aeioulnrst") -> list[str]:
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(5)
    out = list(ODD)
    for _ in range(25):
        w = words(rng, rng.randint(20, 300))
        out += [" ".join(w), "\n".join(w), " ".join(w).upper()]  # equal up to white space, and in capitals
        w[rng.randrange(len(w))] = "changed"
        out.append(" ".join(w))
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """Documents with a NULL id, a repeated row, NULL languages and sources, and clashing column names."""
    rows = [
        (i, x, (None, "xx", "yy")[i % 3], (None, "s1", "s2", "é", "s3")[i % 5], "key", i, None, 1)
        for i, x in enumerate(texts)
    ]
    rows += [rows[20], (None, "no id here", "xx", "s1", None, None, None, None), (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
