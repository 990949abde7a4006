"""The dialog rules on a live stream of chat turns, and the transcript it feeds.

Each micro-batch first adds its new messages to an intake table, then replays the
sessions they belong to from that table and settles order changes with all other
sessions (``operators.dialog_log``).  A message that arrives late takes its place
by its own time, whatever the delay, and the replies after it are corrected.

Everything that the stream remembers -- messages, replies with their open prompts
and commands, orders -- is in tables below ``root``, in folders named by the batch.
A stopped stream goes on from its checkpoint; a repeated batch replaces its own
folders, so no message is counted twice and none has more than one command.

A batch reads the session column of the stored messages to find those it needs,
so take in messages by the minute or hour on a long history, not one by one.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.operators import changes, dialog, dialog_log, intents, replies
from counterdesk.session import materialize
from counterdesk.streaming.sources import INTAKE_SCHEMA, run_to_end, store_new_turns, stream_table


def run_dialog_stream(turns: DataFrame, orders: DataFrame, routes: DataFrame, root: str,
                      derive: Callable[[DataFrame, int], None] | None = None) -> None:
    """Take in all available turns below ``root`` and keep replies and orders current.

    ``derive`` is called per batch with the current replies of all sessions that it
    replayed, and the batch number.
    """
    table, log = posixpath.join(root, "intake"), posixpath.join(root, "replies")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = store_new_turns(batch, table, batch_id)
        taken_in = spark.read.schema(INTAKE_SCHEMA).parquet(table).where(F.col("batch_id") <= batch_id)
        # The first batch's sessions are all there is.
        touched = materialize(dialog_log.of_sessions(taken_in, new), "touched_sessions") if batch_id else taken_in
        inputs = dialog.dialog_inputs(touched.withColumn("intent", F.col("button_intent")), orders, routes)
        current = dialog_log.settle_replies(inputs, log, batch_id=batch_id)
        outcomes = changes.command_outcomes(dialog.emitted_commands(current), orders)
        changes.apply_changes(orders, changes.last_accepted(outcomes)).write.mode("overwrite").parquet(
            posixpath.join(root, "orders", f"batch_id={batch_id}")
        )
        if derive:
            derive(current.where(F.col("batch_id") == batch_id), batch_id)

    query = turns.writeStream.option("checkpointLocation", posixpath.join(root, "checkpoint")).foreachBatch(write)
    run_to_end(query.trigger(availableNow=True).start())


def stored_replies(spark: SparkSession, root: str) -> DataFrame:
    """The stream's current replies, one per message."""
    return dialog_log.read_log(spark, posixpath.join(root, "replies"))


def stored_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders with all changes made in the dialogs so far."""
    snapshots = spark.read.parquet(posixpath.join(root, "orders"))
    newest = snapshots.agg(F.max("batch_id").alias("batch_id"))
    return snapshots.join(F.broadcast(newest), "batch_id", "left_semi").drop("batch_id")


def _run(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int | None, derive=None) -> None:
    from counterdesk.plans.common import load, orders

    routes = intents.route_table(spark, load(spark, data_dir, "category_keywords"))
    turns = stream_table(spark, data_dir, "turns", max_files_per_trigger)
    run_dialog_stream(turns, orders(spark, data_dir), routes, root, derive)


def stream_chat_sessions(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the dialog stream over the turns table; returns what ``replay_chat_sessions`` gives for all turns."""
    from counterdesk.session import new_table_path

    root = out_root or new_table_path(spark, "dialog_stream")
    _run(spark, data_dir, root, max_files_per_trigger)
    return dialog.final_replies(stored_replies(spark, root))


def stream_transcript(spark: SparkSession, data_dir: str, out_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """User and assistant lines of every session, written as messages stream in.

    A batch writes the sessions whose replies it made or corrected; a session's
    newest lines count.
    """
    from counterdesk.plans import dialog_jobs
    from counterdesk.session import new_table_path

    root = out_root or new_table_path(spark, "transcript_stream")
    table = posixpath.join(root, "transcript")

    def write(corrected: DataFrame, batch_id: int) -> None:
        rendered = dialog_jobs.rendered_replies(spark, data_dir, corrected)
        replies.transcript(rendered).write.mode("overwrite").parquet(
            posixpath.join(table, f"batch_id={batch_id}")
        )

    _run(spark, data_dir, root, max_files_per_trigger, write)
    return dialog_log.newest_versions(spark.read.parquet(table), ["batch_id"]).drop("batch_id")
