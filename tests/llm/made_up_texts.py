"""Document rows for the text operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "a", "one two", "é世\U0001F600 \x00 \x85", "x" * 70_000, "word " * 20_000, "  a  b \r\n c "]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture
def documents(spark):
    """Builds ``documents`` from texts, with ids 0, 1, ... and an extra column ``ids``."""

    def build(texts):
        rows = [(i, t, None if i % 5 == 0 else "en", "s", "clash") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, ids string").repartition(3)

    return build
