"""Small made-up tables with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, kept string, low bigint, `class` bigint"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(400)}" for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blanks, copies, near copies, a repeated row, repeated and missing ids, a long text, clashing columns."""
    base = sentence(1, 300)
    near = base + " and one more end"
    texts = [
        (1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t "), (7, "two words"), (8, "TWO  words"),
        (9, sentence(2, 20000)), (10, "日本語 ünï 'll  <|endoftext|>\r\n"), (10, "another text under a known id"),
        (11, "again"), (11, "again"), (None, base), (None, None), (12, "x" * 3000), (13, sentence(3, 40)),
    ]
    return spark.createDataFrame([(i, t, "en", "k", 0, 1) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
