from __future__ import annotations

from collections import Counter

from counterdesk.llm.line_dedup import BLANK, remove_repeated_lines


def one_by_one(rows: list[tuple]) -> Counter:
    """Read the documents in order and drop the lines of windows seen before."""
    seen, result = set(), Counter()
    distinct = {(r[0], r[1]) for r in rows if r[1] is not None}
    texts: dict[tuple, str] = {}
    for doc_id, text in sorted(distinct, key=lambda r: (r[0] is None, r[0] or 0)):
        lines = text.split("\n")
        filled = [(i, x.strip(BLANK)) for i, x in enumerate(lines) if x.strip(BLANK)]
        dropped = set()
        for k in range(max(len(filled) - 2, min(len(filled), 1))):
            window = tuple(x for _, x in filled[k : k + 3])
            if window in seen:
                dropped |= {i for i, _ in filled[k : k + 3]}
            seen.add(window)
        texts[doc_id, text] = "\n".join(x for i, x in enumerate(lines) if i not in dropped)
    for row in rows:
        result[row[0], texts.get((row[0], row[1]))] += 1
    return result


def test_same_as_reading_in_order(odd_documents, odd_rows):
    found = remove_repeated_lines(odd_documents).collect()
    assert Counter((r.doc_id, r.text) for r in found) == one_by_one(odd_rows)
    assert {r["hash"] for r in found} == {"extra hash"}


def test_passage_within_other_lines(spark):
    passage = "one line\n two line \nthree line\nfour line"
    rows = [(2, f"before\n{passage}\n\nafter"), (1, passage), (3, "one line\ntwo line\nother")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in found} == {
        1: (passage, 0),
        2: ("before\n\nafter", 4),
        3: (rows[2][1], 0),
    }


def test_long_passage_within_one_line(spark):
    def sentence(name: str, words: int) -> str:
        return " ".join([f"{name.capitalize()}word", *(f"{name}{i}" for i in range(words - 2)), f"{name}last."])

    passage = " ".join(sentence(name, 15) for name in "abcd")
    unbroken = sentence("long", 60)
    halves = f"{sentence('left', 30)} {sentence('right', 30)}"
    rows = [
        (1, f"first\n{passage}\n{unbroken}\n{halves}\nend"),
        (2, f"other\n{passage}\nneighbours"),
        (3, f"Words before it. {passage} Words after it.\nmore"),
        (4, f"on top\n{unbroken}\nbelow"),
        (5, f"over\n\n{halves}\nunder"),
        (6, f"A. B. Smith and J. K. L. Jones met. {sentence('new', 50)}"),
        (7, f"A. B. Smith and J. K. L. Jones left. {sentence('old', 50)}"),
    ]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {
        1: rows[0][1],
        2: "other\nneighbours",
        3: "Words before it. Words after it.\nmore",
        4: "on top\nbelow",
        5: "over\n\nunder",
        6: rows[5][1],
        7: rows[6][1],
    }


def test_empty_table(no_documents):
    assert remove_repeated_lines(no_documents).collect() == []
