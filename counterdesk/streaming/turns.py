"""Chat messages as a stream: intake, per-hour intent counts, classification.

Every job runs with a checkpoint folder, so a stopped query resumes where it
left off.  Each micro-batch first appends its new messages to an intake table,
which drops repeated deliveries; what the job derives from them is written to a
folder named by the batch id, so a repeated batch replaces its own output.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.functions.dates import utc_hour
from counterdesk.operators import intents
from counterdesk.session import new_table_path
from counterdesk.sources.tables import SCHEMAS
from counterdesk.streaming.sources import (
    INTAKE_SCHEMA,
    existing_table,
    run_to_end,
    store_new_turns,
    stream_table,
)


def run_intake(turns: DataFrame, root: str, derive: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Take in all available messages below ``root``, and write what ``derive`` makes of the new ones."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = store_new_turns(batch, posixpath.join(root, "table"), batch_id)
        if derive:
            derive(new).write.mode("overwrite").parquet(posixpath.join(root, "derived", f"batch_id={batch_id}"))

    query = turns.writeStream.option("checkpointLocation", posixpath.join(root, "checkpoint")).foreachBatch(write)
    run_to_end(query.trigger(availableNow=True).start())


def stream_turn_intake(spark: SparkSession, data_dir: str, out_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the intake stream over the turns table; returns the intake table."""
    root = out_root or new_table_path(spark, "turn_intake")
    run_intake(stream_table(spark, data_dir, "turns", max_files_per_trigger), root)
    table = spark.read.schema(INTAKE_SCHEMA).parquet(posixpath.join(root, "table"))
    return table.select(*(c.split()[0] for c in SCHEMAS["turns"].split(", ")))


def intent_counts(turns: DataFrame) -> DataFrame:
    """Messages per (UTC hour of sending, pressed intent)."""
    return turns.groupBy(utc_hour("ts").alias("hour"), "button_intent").agg(F.count(F.lit(1)).alias("n_messages"))


def stream_intent_counts(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Count messages as they stream in; every batch adds its own counts, however late its messages are."""
    root = out_root or new_table_path(spark, "intent_counts")
    run_intake(stream_table(spark, data_dir, "turns", max_files_per_trigger), root, intent_counts)
    return (
        spark.read.parquet(posixpath.join(root, "derived"))
        .groupBy("hour", "button_intent")
        .agg(F.sum("n_messages").alias("n_messages"))
    )


def classified(turns: DataFrame, model: intents.IntentModel, lemmas: DataFrame, routes: DataFrame) -> DataFrame:
    """Classified and routed messages."""
    scored = intents.classify(turns, model, lemmas, "message_id")
    return intents.route(scored, routes).select("message_id", "intent", "score", "route", "facet", "category")


def stream_classify_turns(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify messages as they stream in, into a staging table for the dialog stream."""
    from counterdesk.plans.common import load
    from counterdesk.plans.intent_jobs import load_model, trained_model

    root = out_root or new_table_path(spark, "classified_stream")
    model_dir = posixpath.join(root, "model")
    trained = existing_table(spark, posixpath.join(model_dir, "weights")) is not None
    model = load_model(spark, model_dir) if trained else trained_model(spark, data_dir, model_dir)
    routes = intents.route_table(spark, load(spark, data_dir, "category_keywords"))
    lemmas = load(spark, data_dir, "lemmas")
    run_intake(
        stream_table(spark, data_dir, "turns", max_files_per_trigger),
        root,
        lambda new: classified(new, model, lemmas, routes),
    )
    return spark.read.parquet(posixpath.join(root, "derived")).drop("batch_id")
