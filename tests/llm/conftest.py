"""Small document tables that the tests build, and the public vocabularies."""

from __future__ import annotations

import os
import random

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ENGLISH = "the of and to in is that for it with was on are this from by be have not they which one".split()
FRENCH = "le la les des une est dans pour que qui sur avec pas par plus sont mais nous été où".split()


def prose(seed: int, size: int, words: list[str] = ENGLISH) -> str:
    """Made-up prose: frequent words between invented ones."""
    rng = random.Random(seed)
    made = ("".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(3, 8))) for _ in range(size))
    return " ".join(w if rng.random() < 0.5 else rng.choice(words) for w in made)


@pytest.fixture(scope="session")
def vocabularies() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank, one-word and very long texts, repeated rows, clashing extra columns."""
    long = prose(1, 40_000)
    rows = [
        (1, prose(2, 80), "en", "a", 1),
        (1, prose(2, 80), "en", "a", 1),
        (2, prose(2, 80), "en", "b", 1),
        (3, None, None, None, None),
        (None, prose(3, 90, FRENCH), "fr", None, 2),
        (4, "", "en", "a", 0),
        (5, " \n\t ", "fr", "a", 4),
        (6, "word", None, "c", 4),
        (7, "12 34 !!", "en", "c", 8),
        (8, long, "en", "d", len(long)),
        (9, "é" * 120_000, "fr", "d", 120_000),
        (10, prose(4, 60, FRENCH), "fr", "e", 3),
    ]
    clashing = "score lang_pred doc node digest label key leaks private confirmed token_ids decoded verdict kept host".split()
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.selectExpr("*", *(f"'x' AS {name}" for name in clashing))
