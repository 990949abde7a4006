from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from counterdesk.llm.count_transducers import CountTransducer
from counterdesk.llm.phrase_mining import collocations


def plain_counts(rows: list[tuple]) -> dict[str, Counter]:
    """Counts of all runs of up to four words per language; the empty run counts the words."""
    counts: dict[str, Counter] = {}
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            for i in range(len(words)):
                found.update(tuple(words[i : i + k]) for k in range(5) if i + k <= len(words))
    return counts


def plain_collocations(rows: list[tuple], least: int, percent: int, best: int) -> list[tuple]:
    result = []
    for lang, counts in plain_counts(rows).items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + size]
            for p, a in phrases.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= percent * counts[p[i : i + size]]
        }
        scored = []
        for p, a in phrases.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, counts[()], -score))
    return sorted(result)


@pytest.mark.parametrize("range_bytes", [20_000, 10_000_000])
def test_same_phrases_as_plain_counting(spark, odd_documents, odd_rows, range_bytes):
    documents = odd_documents.withColumn("lang", F.when(F.col("source") != "s1", F.col("source")))
    rows = [(r[1], r[2] if r[2] != "s1" else None) for r in odd_rows]
    found = collocations(documents.repartition(5), 3, 80, 150, range_bytes).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 3, 80, 150)


def test_pieces_blanks_and_ties(spark):
    texts = ["New York, new\tYork  city. NEW york", "new", "york city new york", "É é É é É", None, "", " ,. "] * 2
    rows = [(t, lang) for t in texts for lang in ("en", None)]
    found = collocations(spark.createDataFrame(rows, "text string, lang string"), 2, 80, 10).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 2, 80, 10)


def test_no_documents(no_documents):
    assert collocations(no_documents.withColumn("lang", F.lit("en"))).collect() == []


def test_automaton_round_trip_and_union():
    words = pa.array(["b", "", "a", "b"])
    paths = np.array([[0, 2, 3], [2, 0, 2], [0, 0, 3], [1, 1, 1], [1, 1, 1]], np.uint64)
    built = CountTransducer.build(words, paths, np.array([[2, 5, 1]]))
    assert built.words.to_pylist() == ["", "a", "b"]
    assert built.paths.T.tolist() == [[1, 2, 2, 0, 0], [2, 1, 2, 0, 0]] and built.weights.tolist() == [[5, 3]]
    row = built.arcs()
    again = CountTransducer.from_arcs(*(row[c][0] for c in ("words", "labels", "fans", "weights")))
    assert again.paths.tolist() == built.paths.tolist() and again.weights.tolist() == [[5, 3]]
    both = CountTransducer.union([built, again])
    assert both.paths.tolist() == built.paths.tolist() and both.weights.tolist() == [[10, 6]]
