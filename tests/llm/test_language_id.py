from __future__ import annotations

import random
from collections import Counter

import numpy as np

from counterdesk.llm.language_id import NGRAM_SIZES, count_ngrams, identify, train

SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "yb": ["schö", "ent", "ung", "pf"], "zc": ["eau", "oi", "qué", "to"]}


def made_up(pick: random.Random, lang: str, words: int) -> str:
    """Text in an invented language; most words are new."""
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 6))) for _ in range(words))


def ngrams(word: str, size: int) -> list[str]:
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def test_held_out_accuracy(spark):
    pick = random.Random(6)
    rows = [(i, lang := pick.choice(list(SYLLABLES)), made_up(pick, lang, pick.randint(5, 60))) for i in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    model = train(documents.where("doc_id < 400"))
    found = {r.doc_id: r for r in identify(documents.drop("lang"), model).collect()}
    assert sum(found[i].lang_pred == lang for i, lang, _ in rows if i >= 400) >= 0.98 * 200
    assert all(0 <= r.score <= 1 for r in found.values())
    small = train(documents.where("doc_id < 400"), entries_per_language=20)
    assert len(small.words) <= 60
    right = [r.lang_pred == rows[r.doc_id][1] for r in identify(documents.where("doc_id >= 400"), small).collect()]
    assert sum(right) >= 0.95 * 200


def test_words_come_before_ngrams(spark):
    rows = [("xa", "banana banana"), ("yb", "bananas banan anana nanan"), (None, "banana"), ("xa", None)]
    model = train(spark.createDataFrame(rows, "lang string, text string"))
    assert model.languages == ["xa", "yb"]
    known, unknown, other = model.word_frequencies(["banana", "xxnanas", "qq"])
    assert np.allclose(known, np.log([2 / 3, 0.5 / 5]))
    # Of the n-grams of the unknown word, the model has "nana", "anas" and "nas ".
    xa = Counter(g for w, n in (("banana", 2),) for g in ngrams(w, 4) for _ in range(n))
    yb = Counter(g for w in ("bananas", "banan", "anana", "nanan") for g in ngrams(w, 4))
    grams = ["nana", "anas", "nas "]
    expected = [np.mean([np.log((c[g] or 0.5) / (c.total() + 1)) for g in grams]) for c in (xa, yb)]
    assert np.allclose(unknown, expected) and not other.any()


def test_odd_rows(spark, odd_documents, odd_rows, no_documents):
    documents = odd_documents.withColumnRenamed("source", "lang")
    model = train(documents)
    found = identify(documents, model).collect()
    assert len(found) == len(odd_rows)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id in (100, 101, 102))
    digits = spark.createDataFrame([(1, "12 ² ½ _ ,"), (2, "x²")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify(digits, model).orderBy("doc_id").collect()] == [True, False]
    nothing = train(no_documents.withColumnRenamed("source", "lang"))
    assert {r.lang_pred for r in identify(documents, nothing).collect()} == {"und"}
    assert identify(no_documents, model).collect() == []


def test_ngram_counts():
    words, counts = ["ab", "c", "déf", "ab"], np.array([2, 3, 1, 5])
    assert [size for size, *_ in count_ngrams(words, counts)] == list(NGRAM_SIZES)
    for size, entries, found in count_ngrams(words, counts):
        expected: Counter = Counter()
        for word, count in zip(words, counts.tolist(), strict=True):
            for gram in ngrams(word, size):
                expected[gram] += count
        assert dict(zip(entries, found.tolist(), strict=True)) == dict(expected)
