"""Intent jobs: the intent document, text features, model training and scoring."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.operators import features, intents
from counterdesk.plans.common import load
from counterdesk.session import new_table_path
from counterdesk.sources import intents as intent_source
from counterdesk.sources.tables import distinct_turns

log = logging.getLogger("counterdesk")


def intent_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled row per training phrase of the intent document."""
    return intent_source.intent_examples(load(spark, data_dir, "intents"))


def intent_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intent with its canned responses, keeping intents that have none."""
    return intent_source.intent_responses(load(spark, data_dir, "intents"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, lemmatised token list of every utterance."""
    return features.normalize_text(load(spark, data_dir, "utterances"), load(spark, data_dir, "lemmas"))


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    utts = load(spark, data_dir, "utterances").where(F.col("text").isNotNull())
    return features.normalize_text(utts, load(spark, data_dir, "lemmas"))


def tfidf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary (2000 most frequent terms) and IDF over the utterance corpus."""
    return features.tfidf_fit(_corpus(spark, data_dir))


def tfidf_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weight of every (utterance, vocabulary term)."""
    corpus = _corpus(spark, data_dir)
    return features.tfidf_transform(corpus, features.tfidf_fit(corpus))


def trained_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> intents.IntentModel:
    """Train on the intent document and labelled utterances; store the model tables."""
    train = intents.training_texts(load(spark, data_dir, "intents"), load(spark, data_dir, "utterances"))
    model = intents.train_intent_model(spark, train, load(spark, data_dir, "lemmas"))
    out_dir = out_dir or new_table_path(spark, "intent_model")
    model.vocabulary.write.mode("errorifexists").parquet(f"{out_dir}/vocabulary")
    model.weights.write.mode("errorifexists").parquet(f"{out_dir}/weights")
    return load_model(spark, out_dir)


def load_model(spark: SparkSession, model_dir: str) -> intents.IntentModel:
    """Read stored model tables (vocabulary and weights)."""
    return intents.IntentModel(
        spark.read.parquet(f"{model_dir}/vocabulary"), spark.read.parquet(f"{model_dir}/weights")
    )


def train_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, store vocabulary and weight tables, report held-out accuracy; returns the weights."""
    model = trained_model(spark, data_dir)
    preds = intents.intent_predict(load(spark, data_dir, "utterances"), model, load(spark, data_dir, "lemmas"))
    acc = preds.where(F.col("label").isNotNull()).agg(
        F.avg((F.coalesce(F.col("predicted") == F.col("label"), F.lit(False))).cast("double"))
    ).collect()[0][0]
    log.info("held-out intent accuracy: %s", acc)
    return model.weights


def intent_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted intent and score for every held-out utterance."""
    model = trained_model(spark, data_dir)
    return intents.intent_predict(load(spark, data_dir, "utterances"), model, load(spark, data_dir, "lemmas"))


def intent_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each true intent is predicted as each intent, over held-out utterances."""
    return intents.intent_confusion(intent_predict(spark, data_dir))


def classified_turns(spark: SparkSession, data_dir: str, model: intents.IntentModel) -> DataFrame:
    """(message_id, intent, score, route, facet, category) for every distinct message."""
    msgs = distinct_turns(load(spark, data_dir, "turns"))
    scored = intents.classify(msgs, model, load(spark, data_dir, "lemmas"), "message_id")
    routes = intents.route_table(spark, load(spark, data_dir, "category_keywords"))
    return intents.route(scored, routes).select("message_id", "intent", "score", "route", "facet", "category")


def classify_turns(spark: SparkSession, data_dir: str, staging_path: str | None = None) -> DataFrame:
    """Classify and route every chat message; write them to a staging table for the dialog jobs."""
    model = trained_model(spark, data_dir)
    staging_path = staging_path or new_table_path(spark, "classified_turns")
    classified_turns(spark, data_dir, model).write.mode("errorifexists").parquet(staging_path)
    return spark.read.parquet(staging_path)


def intent_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Handler route, facet and category of each pressed intent button."""
    msgs = distinct_turns(load(spark, data_dir, "turns")).where(F.col("button_intent").isNotNull())
    routes = intents.route_table(spark, load(spark, data_dir, "category_keywords"))
    return intents.route(
        msgs.select("message_id", F.col("button_intent").alias("intent")), routes
    ).select("message_id", "intent", "route", "facet", "category")


def canned_response(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One canned response of the pressed intent per message, reproducible for a seed."""
    return intents.canned_response(
        distinct_turns(load(spark, data_dir, "turns")), load(spark, data_dir, "intents"), seed
    )
