"""Intent document, text features, model quality, routing and canned responses."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from counterdesk.operators import features, intents
from counterdesk.plans import intent_jobs
from counterdesk.sources import intents as intent_source
from counterdesk.sources.tables import SCHEMAS
from oracle import assert_same, duck


def _lemmas(spark, d):
    return {r.form: r.lemma for r in spark.read.parquet(os.path.join(d, "lemmas.parquet")).collect()}


def _py_tokens(text, lemmas):
    if text is None:
        return []
    return [lemmas.get(t, t) for t in re.findall(r"\w\w+", text.lower())]


@pytest.mark.parametrize(
    "name,sql",
    [
        ("intent_examples", intent_source.INTENT_EXAMPLES_SQL),
        ("intent_responses", intent_source.INTENT_RESPONSES_SQL),
        ("intent_route", intents.INTENT_ROUTE_SQL),
    ],
)
def test_intent_jobs_match_sql(spark, sf001, name, sql):
    assert_same(getattr(intent_jobs, name)(spark, sf001), duck(sf001), sql)


def test_tokens_small(spark):
    lemmas = spark.createDataFrame([("shirts", "shirt")], SCHEMAS["lemmas"])
    # Texts made up for the test: punctuation, accents, emoji, digits with commas.
    df = spark.createDataFrame(
        [(1, "T-shirts?"), (2, "y"), (3, "Café crème 😀 1,500"), (4, None), (5, "snake_case_word")],
        "utterance_id BIGINT, text STRING",
    )
    got = {r.utterance_id: r.tokens for r in features.normalize_text(df, lemmas).collect()}
    assert got == {1: ["shirt"], 2: [], 3: ["café", "crème", "500"], 4: [], 5: ["snake_case_word"]}


def test_normalize_text_matches_python(spark, sf001):
    lem = _lemmas(spark, sf001)
    got = {r.utterance_id: list(r.tokens) for r in intent_jobs.normalize_text(spark, sf001).collect()}
    utts = spark.read.parquet(os.path.join(sf001, "utterances.parquet")).collect()
    assert len(got) == len(utts)
    for u in utts:
        assert got[u.utterance_id] == _py_tokens(u.text, lem), u.text


def test_long_lemma_tables_are_joined(spark, sf001):
    """The joined form gives the tokens of the literal one, also for repeated and missing texts."""
    utts = spark.read.parquet(os.path.join(sf001, "utterances.parquet"))
    lemmas = spark.read.parquet(os.path.join(sf001, "lemmas.parquet"))
    extra = spark.createDataFrame([(1, None), (1, ""), (2, "Parkas parkas  SHIRTS parkas"), (2, "hi")], "utterance_id BIGINT, text STRING")
    utts = utts.select("utterance_id", "text").unionByName(extra)
    few = features.normalize_text(utts, lemmas)
    joined = features.normalize_text(utts, lemmas, literal_lemmas=0)
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, few.collect()))
    # More word forms than fit a plan as literals.
    many = lemmas.unionByName(spark.range(150_000).selectExpr("concat('zz', id) AS form", "concat('z', id) AS lemma"))
    got = features.normalize_text(spark.createDataFrame([(1, "zz7 parkas zz149999")], "utterance_id BIGINT, text STRING"), many)
    assert got.collect()[0].tokens == ["z7", "parka", "z149999"]


def test_batch_scores_equal_single_messages():
    rng = np.random.default_rng(3)
    terms = [f"t{i}" for i in range(40)]
    idf, w, b = rng.random(40) + 1, rng.normal(size=(6, 40)), rng.normal(size=6)
    texts = [list(rng.choice([*terms, "unknown"], size=n)) for n in rng.integers(0, 12, 300)] + [None, [], ["unknown"]]
    rows, best, scores = intents.best_intents(pd.Series(texts), pd.Index(terms, dtype=object), idf, w, b)
    got = {r: (k, s) for r, k, s in zip(rows, best, scores)}
    for i, text in enumerate(texts):
        counts = np.array([(text or []).count(t) for t in terms])
        if not counts.any():
            assert i not in got
            continue
        x = counts * idf
        margins = w @ (x / np.sqrt(x @ x)) + b
        assert got[i][0] == margins.argmax() and abs(got[i][1] - margins.max()) < 1e-12
    nothing = intents.best_intents(pd.Series([], dtype=object), pd.Index(terms, dtype=object), idf, w, b)
    assert all(len(part) == 0 for part in nothing)


def test_tfidf_matches_brute_force(spark, sf001):
    lem = _lemmas(spark, sf001)
    utts = [u for u in spark.read.parquet(os.path.join(sf001, "utterances.parquet")).collect() if u.text is not None]
    docs = {u.utterance_id: _py_tokens(u.text, lem) for u in utts}
    n = len(docs)
    tc, df = Counter(), Counter()
    for toks in docs.values():
        tc.update(toks)
        df.update(set(toks))
    vocab = sorted(tc, key=lambda t: (-tc[t], t.encode()))[:2000]
    idf = {t: math.log((1 + n) / (1 + df[t])) + 1 for t in vocab}
    got = {r.term: (r.term_count, r.doc_freq, r.idf) for r in intent_jobs.tfidf_fit(spark, sf001).collect()}
    assert set(got) == set(vocab)
    for t in vocab:
        assert got[t][:2] == (tc[t], df[t])
        assert abs(got[t][2] - idf[t]) < 1e-9
    weights = {}
    for uid, toks in docs.items():
        c = Counter(t for t in toks if t in idf)
        raw = {t: k * idf[t] for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            weights[(uid, t)] = v / norm
    tr = {(r.utterance_id, r.term): r.weight for r in intent_jobs.tfidf_transform(spark, sf001).collect()}
    assert set(tr) == set(weights)
    assert all(abs(tr[k] - weights[k]) < 1e-9 for k in tr)


def test_idf_small(spark):
    df = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa"]), (3, ["aa", "cc"])], "utterance_id BIGINT, tokens ARRAY<STRING>")
    got = {r.term: r.idf for r in features.tfidf_fit(df).collect()}
    assert abs(got["aa"] - 1.0) < 1e-9
    assert abs(got["bb"] - 1.6931471805599454) < 1e-9


def test_model_quality_and_confusion(spark, sf001):
    preds = intent_jobs.intent_predict(spark, sf001).where(F.col("label").isNotNull())
    total = preds.count()
    correct = preds.where(F.col("predicted") == F.col("label")).count()
    assert total > 0 and correct / total >= 0.9
    conf = intents.intent_confusion(preds)
    assert conf.agg(F.sum("n")).collect()[0][0] == total


def test_classify_turns_quality(spark, sf001):
    out = intent_jobs.classify_turns(spark, sf001)
    turns = spark.read.parquet(os.path.join(sf001, "turns.parquet")).dropDuplicates(["message_id"])
    assert out.count() == turns.count()
    tags = spark.read.parquet(os.path.join(sf001, "intents.parquet")).select(F.col("tag").alias("button_intent"))
    j = turns.join(tags, "button_intent").join(out, "message_id")
    ok = j.where(F.col("intent") == F.col("button_intent")).count()
    assert ok / j.count() >= 0.85
    assert out.where(F.col("intent").isNull() & F.col("score").isNotNull()).count() == 0


def test_route_cases(spark):
    keywords = spark.createDataFrame([(0, "Ethnic Wear"), (1, "Shirts")], SCHEMAS["category_keywords"])
    routes = intents.route_table(spark, keywords)
    df = spark.createDataFrame(
        [("ethnic_wear_offer",), ("price_details",), ("greeting",), ("shirts_price",), ("jeans_price",), (None,)],
        "intent STRING",
    )
    got = {r.intent: (r.route, r.facet, r.category) for r in intents.route(df, routes).collect()}
    assert got["ethnic_wear_offer"] == ("category", "offer", "ethnic wear")
    assert got["price_details"] == ("overview", "price", None)
    assert got["greeting"] == ("fallback", None, None)
    assert got["shirts_price"] == ("category", "price", "shirts")
    assert got["jeans_price"] == ("fallback", None, None)


def test_canned_response_reproducible(spark, sf001):
    a = {r.message_id: r.response for r in intent_jobs.canned_response(spark, sf001, seed=7).collect()}
    b = {r.message_id: r.response for r in intent_jobs.canned_response(spark, sf001, seed=7).collect()}
    assert a == b
    docs = {r.tag: list(r.responses) for r in spark.read.parquet(os.path.join(sf001, "intents.parquet")).collect()}
    rows = intent_jobs.canned_response(spark, sf001, seed=7).collect()
    for r in rows:
        opts = docs.get(r.intent) or []
        assert (r.response in opts) if opts else r.response is None
    seen = {}
    for r in rows:
        if docs.get(r.intent):
            seen.setdefault(r.intent, set()).add(r.response)
    assert any(len(v) > 1 for v in seen.values())


def test_intent_document_json_round_trip(spark, tmp_path):
    import json

    # An intent document made up for the test: repeats, an empty response list, a placeholder.
    doc = {"intents": [
        {"tag": "greeting", "patterns": ["hi", "hello", "hi"], "responses": ["Hello!", "Hi there"]},
        {"tag": "order_status", "patterns": ["where is my order"], "responses": []},
        {"tag": "shirts_offer", "patterns": ["shirt deals"], "responses": ["{category} offers:"]},
    ]}
    path = tmp_path / "intents.json"
    path.write_text(json.dumps(doc, indent=2))
    intents_df = intent_source.read_intent_document(spark, str(path))
    rows = sorted((r.intent_pos, r.tag) for r in intents_df.collect())
    assert rows == [(0, "greeting"), (1, "order_status"), (2, "shirts_offer")]
    ex = sorted((r.tag, r.pattern_pos, r.text) for r in intent_source.intent_examples(intents_df).collect())
    assert ex[:3] == [("greeting", 0, "hi"), ("greeting", 1, "hello"), ("greeting", 2, "hi")]
    resp = {(r.tag, r.response_pos): r.response for r in intent_source.intent_responses(intents_df).collect()}
    assert resp[("order_status", None)] is None
    assert resp[("shirts_offer", 0)] == "{category} offers:"
