from __future__ import annotations

from counterdesk.llm.benchmark_decontamination import find_leaks

QUESTION = (
    "A farmer has 12 cows and sells 5 cows to Anna for 300 dollars each. Then Anna gives 12 loaves of bread "
    "and 7 km of rope to the old farmer who lives near the long river. How much did Anna pay in total?"
)
SCHEMA = "item_id long, text string"


def leaks(spark, documents, items):
    table = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_leaks(table, spark.createDataFrame(items, SCHEMA)).collect()}


def test_changed_values_are_found_if_they_are_consistent(spark):
    copied = f"some words before it {QUESTION} and after it"
    changed = QUESTION.replace("12", "31").replace("Anna", "Boris").replace("300", "41").replace(" 5 ", " 9 ")
    scrambled = QUESTION
    for number, word in enumerate(["12", "Anna", "12", "Anna", "Anna"]):
        scrambled = scrambled.replace(word, f"X{number}" if word == "Anna" else str(90 + number), 1)
    other = "A farmer has many cows and sells some of them each year. The rest of this text is about rivers."
    documents = [copied, changed, scrambled, other, None, "", copied, QUESTION[:60]]
    assert leaks(spark, documents, [(7, QUESTION), (8, None), (9, "too short")]) == {(0, 7), (1, 7), (6, 7)}


def test_item_that_occurs_twice_with_other_values(spark):
    changed = QUESTION.replace("12", "31").replace("Anna", "Boris").replace("300", "41").replace(" 5 ", " 9 ")
    assert leaks(spark, [f"{QUESTION} And now another one. {changed}"], [(7, QUESTION)]) == {(0, 7)}


def test_short_items(spark):
    items = [(1, "Who was the first king?"), (2, "Where is Anna?"), (3, "How many cows does Anna have?")]
    documents = [
        "They asked: who was the first king? Nobody knew.",
        "Where is Anna? And where is Boris?",
        "Where is Boris?",
        "How many cows does Boris have?",
        "who was the last king?",
    ]
    assert leaks(spark, documents, items) == {(0, 1), (1, 2), (3, 3)}


def test_odd_rows_and_empty_tables(spark, odd_documents, odd_rows, no_documents):
    items = spark.createDataFrame([(1, odd_rows[1][1]), (2, QUESTION)], SCHEMA)
    assert {(r.doc_id, r.item_id) for r in find_leaks(odd_documents, items).collect()} == {(1, 1)}
    assert find_leaks(no_documents, items).collect() == []
    assert find_leaks(odd_documents, spark.createDataFrame([], SCHEMA)).collect() == []
