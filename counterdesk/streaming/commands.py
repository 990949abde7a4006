"""The order command log as a stream: outcomes and an orders snapshot per batch.

Commands arrive in command_id order but are judged per order in (ts,
command_id) order, so a late command can change the outcome of commands
already seen.  Each micro-batch therefore:

1. appends its new commands (repeats dropped, also against earlier
   batches) to the command log, as folder ``batch_id=N``;
2. re-judges only the orders this batch touched, using their whole log;
3. writes a new outcome version and a new orders snapshot, each as folder
   ``batch_id=N``: untouched orders are carried over from version N-1,
   touched ones are recomputed from the exported orders.

Every write goes to a folder named by the batch id and is replaced as a
whole if the batch is retried, and nothing ever overwrites a version that
a later batch reads, so a restart from the checkpoint never applies a
command twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.operators import changes
from counterdesk.sources.tables import SCHEMAS
from counterdesk.streaming.sources import existing_table, run_to_end, stream_table


def _version(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """Newest ``batch_id`` version below ``before``, or None when there is none."""
    versions = existing_table(spark, path)
    if versions is None:
        return None
    newest = versions.where(F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    return None if newest is None else versions.where(F.col("batch_id") == newest).drop("batch_id")


def _all_before(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    """All rows logged by batches below ``before``, or None when there is no log."""
    log = existing_table(spark, path)
    return None if log is None else log.where(F.col("batch_id") < before).drop("batch_id")


def command_batch_writer(spark: SparkSession, orders: DataFrame, root: str):
    """The ``foreachBatch`` function: log, re-judge touched orders, write versions."""
    log_path = posixpath.join(root, "log")
    out_path = posixpath.join(root, "outcomes")
    snap_path = posixpath.join(root, "snapshots")
    cols = [c.split()[0] for c in SCHEMAS["order_commands"].split(", ")]

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = _all_before(spark, log_path, batch_id)
        new = batch.select(*cols).dropDuplicates(["command_id"])
        if seen is not None:
            new = new.join(seen.select("command_id"), "command_id", "left_anti")
        new.write.mode("overwrite").parquet(posixpath.join(log_path, f"batch_id={batch_id}"))
        log = spark.read.parquet(log_path).where(F.col("batch_id") <= batch_id).drop("batch_id")
        touched = spark.read.parquet(posixpath.join(log_path, f"batch_id={batch_id}")).select("order_id").distinct()

        touched_log = log.join(touched, "order_id", "left_semi")
        judged = changes.command_outcomes(touched_log, orders)
        previous = _version(spark, out_path, batch_id)
        outcomes = judged if previous is None else previous.join(touched, "order_id", "left_anti").unionByName(judged)
        this_version = posixpath.join(out_path, f"batch_id={batch_id}")
        outcomes.write.mode("overwrite").parquet(this_version)
        rejudged = spark.read.parquet(this_version).join(touched, "order_id", "left_semi")

        prev_snap = _version(spark, snap_path, batch_id)
        touched_orders = orders.join(touched, "order_id", "left_semi")
        redone = changes.apply_changes(touched_orders, changes.last_accepted(rejudged))
        base = orders if prev_snap is None else prev_snap
        snapshot = base.join(touched, "order_id", "left_anti").unionByName(redone.select(*base.columns))
        snapshot.write.mode("overwrite").parquet(posixpath.join(snap_path, f"batch_id={batch_id}"))

    return write


def run_command_stream(commands: DataFrame, spark: SparkSession, orders: DataFrame, root: str,
                       available_now: bool = True):
    w = (
        commands.writeStream.option("checkpointLocation", posixpath.join(root, "checkpoint"))
        .foreachBatch(command_batch_writer(spark, orders, root))
    )
    return w.trigger(availableNow=True).start() if available_now else w.start()


def latest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _version(spark, posixpath.join(root, "outcomes"), 1 << 62)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return _version(spark, posixpath.join(root, "snapshots"), 1 << 62)


def stream_order_commands(spark: SparkSession, data_dir: str, out_root: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the command log as a stream; returns the final outcome of every command."""
    from counterdesk.plans.common import orders
    from counterdesk.session import new_table_path

    root = out_root or new_table_path(spark, "command_stream")
    typed_path = posixpath.join(root, "orders")
    typed = existing_table(spark, typed_path)
    if typed is None:
        orders(spark, data_dir).write.parquet(typed_path)
        typed = spark.read.parquet(typed_path)
    run_to_end(run_command_stream(stream_table(spark, data_dir, "order_commands", max_files_per_trigger),
                                  spark, typed, root))
    return latest_outcomes(spark, root).select("command_id", "order_id", "kind", "outcome")
