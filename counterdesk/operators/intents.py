"""Intent classification: training, scoring, routing and canned responses.

Training texts are the intent document's example phrases plus labelled
utterances (those with ``utterance_id % 5 = 0`` are held out for
evaluation).  Texts become unit-length TF-IDF vectors over a capped
vocabulary, and a multinomial logistic regression (MLlib, a linear model)
is fitted on them.  The model is then stored as two plain tables:

* vocabulary ``(term, idf, term_count, doc_freq)``
* weights ``(tag, term, weight)``, with ``term`` NULL for a tag's intercept.

A text's intent is the tag with the largest ``sum(weight x tfidf) +
intercept``; a text without any vocabulary term gets no intent (NULL)
rather than whichever tag has the largest intercept.  Scoring reads the
two tables once and runs map-side in a pandas UDF (one sparse matrix product
per Arrow batch), so classifying messages needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer, StringIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from counterdesk.operators.features import MAX_FEATURES, normalize_text, tfidf_fit
from counterdesk.session import collect_bounded
from counterdesk.sources.intents import intent_examples

HOLDOUT_MOD = 5
MAX_WEIGHT_ROWS = 5_000_000
REG_PARAM = 1e-4
MAX_ITER = 25


def is_held_out(utterance_id: F.Column) -> F.Column:
    return F.pmod(utterance_id, F.lit(HOLDOUT_MOD)) == 0


def training_texts(intents: DataFrame, utterances: DataFrame) -> DataFrame:
    """(doc_id, text, label): every example phrase, and labelled non-held-out utterances."""
    examples = intent_examples(intents).join(
        intents.select("tag", "intent_pos"), "tag"
    ).select(
        F.concat(F.lit("p"), F.col("intent_pos"), F.lit(":"), F.col("pattern_pos")).alias("doc_id"),
        "text",
        F.col("tag").alias("label"),
    )
    labelled = utterances.where(F.col("label").isNotNull() & ~is_held_out(F.col("utterance_id")))
    utts = labelled.select(
        F.concat(F.lit("u"), F.col("utterance_id").cast("string")).alias("doc_id"), "text", "label"
    )
    return examples.unionByName(utts)


@dataclass
class IntentModel:
    """The trained model as tables: vocabulary and weights (intercepts have term NULL)."""

    vocabulary: DataFrame
    weights: DataFrame


def train_intent_model(
    spark: SparkSession,
    train: DataFrame,
    lemmas: DataFrame,
    max_features: int = MAX_FEATURES,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
) -> IntentModel:
    """Fit vocabulary, IDF and a multinomial linear model on (doc_id, text, label)."""
    docs = normalize_text(train, lemmas, "doc_id", "text").join(train.select("doc_id", "label"), "doc_id")
    docs = docs.persist()
    vocab = tfidf_fit(docs.select("doc_id", "tokens"), "doc_id", max_features)
    vrows = sorted(
        (r["term"], r["idf"]) for r in collect_bounded(vocab.select("term", "idf"), max_features, "vocabulary")
    )
    terms = [t for t, _ in vrows]
    idfs = [i for _, i in vrows]
    cv = CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol="tf")
    scale = ElementwiseProduct(scalingVec=Vectors.dense(idfs), inputCol="tf", outputCol="tfidf")
    norm = Normalizer(p=2.0, inputCol="tfidf", outputCol="features")
    indexer = StringIndexer(inputCol="label", outputCol="y", stringOrderType="alphabetAsc").fit(docs)
    data = indexer.transform(norm.transform(scale.transform(cv.transform(docs)))).select("features", "y")
    data = data.persist()
    lr = LogisticRegression(
        family="multinomial",
        featuresCol="features",
        labelCol="y",
        regParam=reg_param,
        elasticNetParam=0.0,
        standardization=False,
        maxIter=max_iter,
    )
    model = lr.fit(data)
    data.unpersist()
    docs.unpersist()
    tags = list(indexer.labels)
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    rows = [
        (tags[k], terms[j], float(w[k, j]))
        for k in range(len(tags))
        for j in range(len(terms))
        if w[k, j] != 0.0
    ]
    rows += [(tags[k], None, float(b[k])) for k in range(len(tags))]
    weights = spark.createDataFrame(rows, "tag STRING, term STRING, weight DOUBLE")
    vocab_table = spark.createDataFrame(vrows, "term STRING, idf DOUBLE").join(
        vocab.select("term", "term_count", "doc_freq"), "term"
    )
    return IntentModel(vocab_table, weights)


SCORE_TYPE = T.StructType(
    [T.StructField("intent", T.StringType()), T.StructField("score", T.DoubleType())]
)


def best_intents(token_lists, vocabulary: pd.Index, idf: np.ndarray, weights: np.ndarray,
                 intercepts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(rows, intents, scores) of the texts that have a vocabulary term, by position.

    The whole batch is one sparse matrix of unit-length TF-IDF rows, held as
    sorted (row, term) entries, and is multiplied with ``weights`` (intent by
    term) one intent at a time, so memory grows with the entries only.
    """
    lists = [() if tokens is None else tokens for tokens in token_lists]
    row = np.repeat(np.arange(len(lists)), [len(tokens) for tokens in lists])
    term = vocabulary.get_indexer(pd.Index(list(chain.from_iterable(lists)), dtype=object))
    known = term >= 0
    entries, counts = np.unique(row[known] * len(vocabulary) + term[known], return_counts=True)
    if not len(entries) or not len(intercepts):
        return np.array([], int), np.array([], int), np.array([])
    row, term = np.divmod(entries, len(vocabulary))
    value = counts * idf[term]
    rows, starts = np.unique(row, return_index=True)
    length = np.sqrt(np.add.reduceat(value * value, starts))
    best, score = np.zeros(len(rows), int), np.full(len(rows), -np.inf)
    for intent, intercept in enumerate(intercepts):
        margin = np.add.reduceat(weights[intent, term] * value, starts) / length + intercept
        higher = margin > score
        best[higher], score[higher] = intent, margin[higher]
    return rows, best, score


def intent_scorer(model: IntentModel):
    """A pandas UDF from a token array to struct(intent, score), built from the model tables.

    The tables are read once here; their size is bounded by the vocabulary
    cap times the number of intents.  Texts without a vocabulary term get no
    intent; of equal scores, the first intent by name wins.
    """
    vrows = sorted(collect_bounded(model.vocabulary.select("term", "idf"), MAX_WEIGHT_ROWS, "vocabulary"))
    wrows = collect_bounded(model.weights, MAX_WEIGHT_ROWS, "intent weights")
    vocabulary = pd.Index([r["term"] for r in vrows], dtype=object)
    idf = np.array([r["idf"] for r in vrows], dtype=float)
    term_pos = {term: j for j, term in enumerate(vocabulary)}
    tags = sorted({r["tag"] for r in wrows})
    tag_pos = {t: k for k, t in enumerate(tags)}
    w = np.zeros((len(tags), len(vocabulary)))
    b = np.zeros(len(tags))
    for r in wrows:
        if r["term"] is None:
            b[tag_pos[r["tag"]]] = r["weight"]
        elif r["term"] in term_pos:
            w[tag_pos[r["tag"]], term_pos[r["term"]]] = r["weight"]

    @F.pandas_udf(SCORE_TYPE)
    def score(token_lists: pd.Series) -> pd.DataFrame:
        rows, best, scores = best_intents(token_lists, vocabulary, idf, w, b)
        intents, found = np.full((2, len(token_lists)), None, dtype=object)
        intents[rows] = np.array(tags, dtype=object)[best]
        found[rows] = scores
        return pd.DataFrame({"intent": intents, "score": found})

    return score


def classify(texts: DataFrame, model: IntentModel, lemmas: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """(id, intent, score) for each text."""
    scorer = intent_scorer(model)
    docs = normalize_text(texts, lemmas, id_col, text_col)
    return docs.select(id_col, scorer(F.col("tokens")).alias("s")).select(
        id_col, F.col("s.intent").alias("intent"), F.col("s.score").alias("score")
    )


def held_out(utterances: DataFrame) -> DataFrame:
    return utterances.where(is_held_out(F.col("utterance_id")))


def intent_predict(utterances: DataFrame, model: IntentModel, lemmas: DataFrame) -> DataFrame:
    """(utterance_id, label, predicted, score) for held-out utterances."""
    test = held_out(utterances)
    scored = classify(test, model, lemmas, "utterance_id")
    return test.select("utterance_id", "label").join(scored, "utterance_id").select(
        "utterance_id", "label", F.col("intent").alias("predicted"), "score"
    )


def intent_confusion(predictions: DataFrame) -> DataFrame:
    """(label, predicted, n) over labelled held-out predictions."""
    return (
        predictions.where(F.col("label").isNotNull())
        .groupBy("label", "predicted")
        .agg(F.count(F.lit(1)).alias("n"))
    )


# Fixed handlers, in rule order: intent -> (route, facet).
FIXED_ROUTES = [
    ("product_details", "overview", "details"),
    ("price_details", "overview", "price"),
    ("offer", "overview", "offer"),
    ("discount", "overview", "offer"),
    ("order_status", "order_question", "order_status"),
    ("expected_delivery_time", "order_question", "expected_delivery_time"),
    ("expected_date_of_delivery", "order_question", "expected_date_of_delivery"),
    ("expected_date_of_refund", "order_question", "expected_date_of_refund"),
    ("expected_date_of_return", "order_question", "expected_date_of_return"),
    ("expected_date_of_replacement", "order_question", "expected_date_of_replacement"),
    ("order_cancellation", "cancel", None),
    ("order_rescheduling", "reschedule", None),
    ("other_request", "other_request", None),
    ("complaint_existing", "complaint", None),
    ("price_range", "price_search", None),
]
CATEGORY_FACETS = ("details", "price", "offer")


def route_table(spark: SparkSession, keywords: DataFrame) -> DataFrame:
    """(intent, route, facet, category): fixed handlers, then one row per category facet.

    Category intents are ``<keyword, lower-cased, spaces as underscores>_<facet>``;
    a fixed handler wins when an intent matches both.
    """
    fixed = spark.createDataFrame(
        [(i, r, f, None, k) for k, (i, r, f) in enumerate(FIXED_ROUTES)],
        "intent STRING, route STRING, facet STRING, category STRING, prio INT",
    )
    slug = F.regexp_replace(F.lower(F.col("keyword")), " ", "_")
    cats = keywords.select(
        F.explode(F.array(*[F.lit(f) for f in CATEGORY_FACETS])).alias("facet"),
        slug.alias("slug"),
        F.lower(F.col("keyword")).alias("category"),
        "keyword_pos",
    ).select(
        F.concat(F.col("slug"), F.lit("_"), F.col("facet")).alias("intent"),
        F.lit("category").alias("route"),
        "facet",
        "category",
        (F.lit(len(FIXED_ROUTES)) + F.col("keyword_pos")).cast("int").alias("prio"),
    )
    both = fixed.unionByName(cats)
    return both.groupBy("intent").agg(F.min_by(F.struct("route", "facet", "category"), F.col("prio")).alias("r")).select(
        "intent", "r.route", "r.facet", "r.category"
    )


def route(intents: DataFrame, routes: DataFrame, intent_col: str = "intent") -> DataFrame:
    """Attach (route, facet, category) to an intent column.

    Intents without a handler -- unknown tags, and no intent at all -- go to
    ``fallback``.
    """
    r = routes.select(
        F.col("intent").alias("_intent"), F.col("route").alias("_route"), F.col("facet").alias("_facet"),
        F.col("category").alias("_category"),
    )
    return (
        intents.join(F.broadcast(r), F.col(intent_col) == F.col("_intent"), "left")
        .withColumn("route", F.coalesce(F.col("_route"), F.lit("fallback")))
        .withColumn("facet", F.col("_facet"))
        .withColumn("category", F.col("_category"))
        .drop("_intent", "_route", "_facet", "_category")
    )


def canned_response(messages: DataFrame, intents: DataFrame, seed: int) -> DataFrame:
    """(message_id, intent, response): one of the pressed intent's responses.

    The element is chosen by a hash of (message_id, seed) modulo the number
    of responses, so every response can be chosen and a rerun with the same
    seed picks the same one.
    """
    asks = messages.where(F.col("button_intent").isNotNull()).select(
        "message_id", F.col("button_intent").alias("intent")
    )
    idx = F.pmod(F.xxhash64(F.col("message_id"), F.lit(seed)), F.size("responses"))
    return asks.join(
        F.broadcast(intents.select(F.col("tag").alias("intent"), "responses")), "intent", "left"
    ).select(
        "message_id",
        "intent",
        F.when(F.size("responses") > 0, F.try_element_at("responses", (idx + 1).cast("int"))).alias("response"),
    )


INTENT_ROUTE_SQL = """
WITH m AS (SELECT DISTINCT message_id, button_intent AS intent FROM turns
           WHERE button_intent IS NOT NULL),
cats AS (
  SELECT replace(lower(keyword), ' ', '_') || '_' || f.facet AS intent, f.facet,
         lower(keyword) AS category, keyword_pos
  FROM category_keywords, (VALUES ('details'), ('price'), ('offer')) f(facet)),
cat AS (SELECT intent, arg_min(facet, keyword_pos) AS facet, arg_min(category, keyword_pos) AS category
        FROM cats GROUP BY intent)
SELECT m.message_id, m.intent,
  CASE WHEN m.intent IN ('product_details', 'price_details', 'offer', 'discount') THEN 'overview'
       WHEN m.intent IN ('order_status', 'expected_delivery_time', 'expected_date_of_delivery',
         'expected_date_of_refund', 'expected_date_of_return', 'expected_date_of_replacement')
         THEN 'order_question'
       WHEN m.intent = 'order_cancellation' THEN 'cancel'
       WHEN m.intent = 'order_rescheduling' THEN 'reschedule'
       WHEN m.intent = 'other_request' THEN 'other_request'
       WHEN m.intent = 'complaint_existing' THEN 'complaint'
       WHEN m.intent = 'price_range' THEN 'price_search'
       WHEN cat.intent IS NOT NULL THEN 'category'
       ELSE 'fallback' END AS route,
  CASE WHEN m.intent = 'product_details' THEN 'details'
       WHEN m.intent = 'price_details' THEN 'price'
       WHEN m.intent IN ('offer', 'discount') THEN 'offer'
       WHEN m.intent IN ('order_status', 'expected_delivery_time', 'expected_date_of_delivery',
         'expected_date_of_refund', 'expected_date_of_return', 'expected_date_of_replacement')
         THEN m.intent
       WHEN m.intent IN ('order_cancellation', 'order_rescheduling', 'other_request',
         'complaint_existing', 'price_range') THEN NULL
       ELSE cat.facet END AS facet,
  CASE WHEN m.intent IN ('product_details', 'price_details', 'offer', 'discount', 'order_status',
         'expected_delivery_time', 'expected_date_of_delivery', 'expected_date_of_refund',
         'expected_date_of_return', 'expected_date_of_replacement', 'order_cancellation',
         'order_rescheduling', 'other_request', 'complaint_existing', 'price_range') THEN NULL
       ELSE cat.category END AS category
FROM m LEFT JOIN cat ON cat.intent = m.intent
"""
