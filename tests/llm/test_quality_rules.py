from __future__ import annotations

import random
import re
from collections import Counter

from counterdesk.llm.quality_rules import judged


def measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_a_plain_count(spark, odd_documents, odd_rows):
    pick = random.Random(3)
    pieces = ["a", "b", "the ", " ", "\n", "\t", "#", "c c ", "\x85", "é", "\x0b", "\x1c"]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 400))) for _ in range(300)]
    made = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    columns = ["text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for frame in (made, odd_documents):
        for row in judged(frame).select(columns).collect():
            assert tuple(row)[1:] == measured(row.text)


def test_verdicts(spark):
    pick = random.Random(1)
    words = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("an", "er", "il", "os")]
    prose = " ".join("the" if i % 5 == 0 else pick.choice(words) for i in range(200))
    cases = {
        "prose": (prose, True),
        "short": ("the " + prose[:100], False),
        "symbols": (prose.replace(" ", "### "), False),
        "no stop words": (prose.replace("the", "xyz"), False),
        "repeated": ("the same few words again " * 60, False),
        "null": (None, False),
        "empty": ("", False),
    }
    rows = spark.createDataFrame([(k, t) for k, (t, _) in cases.items()], "doc_id string, text string")
    assert {r.doc_id: r.kept for r in judged(rows).collect()} == {k: v for k, (_, v) in cases.items()}


def test_empty_table_and_other_columns(odd_documents, no_documents):
    assert judged(no_documents).collect() == []
    assert {r["size"] for r in judged(odd_documents).collect()} == {"extra size"}
