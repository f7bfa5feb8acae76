"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, tag string, row string, n_words string"


def prose(rng: random.Random, n: int, words: list[str]) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> dict[int | None, str | None]:
    """Invented texts with copies, near copies, a shared passage and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice(["ka", "lo", "mi", "Su", "té", "ro"]) for _ in range(rng.randint(1, 4))) for _ in range(400)]
    found = {i: prose(rng, rng.randint(1, 160), words) for i in range(30)}
    shared = prose(rng, 60, words)
    for i in range(30, 36):
        found[i] = f"{prose(rng, 50, words)}\n{shared}\t{prose(rng, 20, words)}"
    base = prose(rng, 200, words).split(" ")
    for i in range(36, 46):
        edited = list(base)
        for _ in range(i - 36):
            edited[rng.randrange(200)] = "changed"
        found[i] = " ".join(edited)
    found |= {50: None, 51: "", 52: " \n\t ", 53: "one", 54: "one", 55: found[3], 56: "12 !! 34", 57: "same " * 90,
              58: " wide\xa0spaces\x1cand \x85 controls 's don't  <|endoftext|>\r\n", 59: prose(rng, 5000, words)}
    return found


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table; further columns have names that operators use."""
    rows = [(i, t, "xx" if i % 2 else None, None if i % 7 == 0 else "web", None, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def empty(docs):
    return docs.where("doc_id < 0")
