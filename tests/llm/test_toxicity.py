from __future__ import annotations

import random

from counterdesk.llm.toxicity import TRAINING_ROWS, score_documents, train


def test_held_out_accuracy_and_odd_rows(spark, odd_documents, odd_rows, no_documents):
    """The texts and the insults in them are made up for the test."""
    pick = random.Random(2)
    words = [f"{a}{b}{c}" for a in "bdfglm" for b in "aeiou" for c in ("n", "r", "st")]
    rows = []
    for i in range(900):
        text = [pick.choice(words) for _ in range(pick.randint(20, 200))]
        toxic = int(i % 6 == 0)
        for insult in pick.sample(["zonkhead", "gribblefool", "snarkwit"], 2) if toxic else []:
            text.insert(pick.randrange(len(text)), insult)
        rows.append((i, " ".join(text), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = table.select("doc_id", "toxic").union(spark.createDataFrame([(None, 1), (5, None)], "a long, b int"))
    model = train(table.drop("toxic"), labels.where("doc_id < 600 or doc_id is null"))
    scored = {r.doc_id: r for r in score_documents(table, model).collect()}
    right = sum(scored[i].predicted == toxic for i, _, toxic in rows if i >= 600)
    assert right >= 0.97 * 300
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored.values())
    assert len(score_documents(odd_documents, model).collect()) == len(odd_rows)
    assert score_documents(no_documents, model).collect() == []
    again = train(table.repartition(5), labels.where("doc_id < 600"), TRAINING_ROWS)
    assert abs(again.weights - model.weights).max() < 1e-6


def test_without_both_classes(spark, odd_documents):
    labels = spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        assert all(0 < r.score <= 0.5 for r in score_documents(odd_documents, train(odd_documents, known)).collect())
