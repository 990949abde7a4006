"""Small documents with the cases that every corpus operator must take."""

from __future__ import annotations

import random

import pytest

#: Clashes with names that the operators use themselves.
EXTRA = ("size", "key", "hash", "node", "n_words", "kept", "covered", "quality", "label")
SCHEMA = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA)


def make_documents() -> list[tuple]:
    """Invented texts: copies, near copies, nulls, blanks, one very long text and repeated rows."""
    pick = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("n", "r", "st")] + ["the", "of", "and", "to"]
    base = [pick.choice(words) for _ in range(120)]
    rows: list[tuple] = []
    for i in range(60):
        text = list(base if i % 3 == 0 else [pick.choice(words) for _ in range(pick.randint(3, 150))])
        for _ in range(i % 7):
            text[pick.randrange(len(text))] = pick.choice(words)
        lines = [" ".join(text[k : k + 12]) for k in range(0, len(text), 12)]
        rows.append((i, "\n".join(lines).replace("st", "ST", i % 2), f"s{i % 4}"))
    rows += [(100, None, "s1"), (101, "", None), (102, " \n\t ", "s2"), (None, rows[0][1], "s0"), (None, None, None)]
    rows += [rows[3], rows[3], (103, " ".join(pick.choice(words) for _ in range(60_000)), "s3"), (104, "é漢 😀\x85x", "s1")]
    return [(*row, *(f"extra {c}" for c in EXTRA)) for row in rows]


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return make_documents()


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
