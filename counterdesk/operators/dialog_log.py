"""Dialog replies with order changes shared between all sessions.

A cancellation made in one conversation must be seen by every later message
about that order, in any conversation.  Running a customer's or an order's
messages in one sequence would do that, but one busy account would then be one
long task.  Instead, sessions are replayed independently and settled in rounds:

1. replay the sessions, noting for each reply which order it looked up and
   which earlier change it found;
2. find, per order, the change that really came last before each lookup;
3. replay only the sessions with a lookup that found something else, now with
   the right changes, and go back to step 2 until there are none.

Each round settles at least the earliest message that was still wrong, because a
reply depends on earlier messages only; so the rounds end, with the result of a
single sequential replay.  In practice few sessions touch the same order, and
two or three rounds are enough.

Every round is a folder of the log, ``batch_id=N/round=K``, holding the whole
sessions it replayed.  The newest version of a session counts.  The same log
serves one batch over all sessions and a stream in which each micro-batch
replays the sessions that got new messages, however late those are.

Most sessions never look up an order, so no other session can change their
replies.  The log holds the others apart (``revisable=1``), with their messages:
later rounds read only these, and the prepared messages of all sessions are
computed and dealt out once.  After the first round, only orders that the last
replayed sessions look up or change are compared again.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.operators import dialog
from counterdesk.operators.changes import BUCKET_MICROS, UPDATED_STATUS
from counterdesk.session import materialize

LOG_SCHEMA = dialog.REPLAY_SCHEMA + ", batch_id BIGINT, round INT"
REPLY_COLUMNS = [*dialog.REPLY_COLUMNS, "batch_id", "round"]


def newest_versions(log: DataFrame, version: list[str]) -> DataFrame:
    """The rows of each session's newest version; ``version`` names the columns that number them from 0.

    Only sessions written again after the very first version are looked up, so
    a log with few corrections costs one small join, and one without any none.
    """
    again = F.lit(False)
    for column in version:
        again = again | (F.col(column) > 0)
    if log.where(again).isEmpty():
        return log
    newest = (
        log.where(again).groupBy(F.col("session_id").alias("_session"))
        .agg(F.max(F.struct(*version)).alias("_newest"))
    )
    joined = log.join(newest, F.col("session_id").eqNullSafe(F.col("_session")), "left")
    return joined.where(F.col("_newest").isNull() | (F.struct(*version) == F.col("_newest"))).select(*log.columns)


def read_log(spark: SparkSession, path: str, batch_id: int | None = None, round_no: int | None = None) -> DataFrame:
    """The current replies: after all batches, after the given one, or after one of its rounds."""
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    if batch_id is not None:
        log = log.where(F.col("batch_id") <= batch_id)
    if round_no is not None:
        log = log.where((F.col("batch_id") < batch_id) | (F.col("round") <= round_no))
    if log.where("batch_id > 0").isEmpty():
        # Within one batch, only revisable sessions have several versions.
        current = log.where("revisable = 0").unionByName(newest_versions(log.where("revisable = 1"), ["round"]))
    else:
        current = newest_versions(log, ["batch_id", "round"])
    return current.select(*REPLY_COLUMNS)


def revisable_messages(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The prepared messages of all revisable sessions, as the first round of their newest batch stored them."""
    log = spark.read.schema(LOG_SCHEMA).parquet(path).where(
        (F.col("batch_id") <= batch_id) & (F.col("round") == 0) & (F.col("revisable") == 1)
    )
    return newest_versions(log, ["batch_id"]).select(*dialog.INPUT_COLUMNS)


def order_events(replies: DataFrame) -> DataFrame:
    """The replies that look up or change an order."""
    return replies.where("checked_order is not null or command_kind is not null").select(
        "message_id", "session_id", "seq", "ts", "order_id", "command_kind", "checked_order", "checked_status"
    )


def changes_before_lookups(replies: DataFrame) -> DataFrame:
    """Per message that looks up an order: what it found, and the order's last earlier change in any session.

    The last change is searched within (order, hour) groups first and then among
    the hours that have one, so that no order is one task.
    """
    place = [F.coalesce(c, F.lit(dialog.FIRST)) for c in (F.unix_micros("ts"), F.col("seq"), F.col("message_id"))]
    kinds = F.create_map(*[F.lit(x) for pair in UPDATED_STATUS.items() for x in pair])
    change = F.struct(
        F.element_at(kinds, F.col("command_kind")).alias("status"),
        F.col("session_id").alias("session"),
        F.concat_ws(",", *place).alias("at"),
    )
    events = order_events(replies).select(
        "message_id",
        "session_id",
        F.coalesce("checked_order", "order_id").alias("seen_order"),
        "checked_order",
        "checked_status",
        F.struct(*place).alias("place"),
        F.floor(place[0] / F.lit(BUCKET_MICROS)).alias("hour"),
        F.when(F.col("command_kind").isNotNull(), change).alias("change"),
    )
    earlier = (Window.unboundedPreceding, -1)
    in_hour = Window.partitionBy("seen_order", "hour").orderBy("place").rowsBetween(*earlier)
    hours = Window.partitionBy("seen_order").orderBy("hour").rowsBetween(*earlier)
    last_of_hour = F.max_by("change", F.when(F.col("change").isNotNull(), F.col("place")))
    before_hour = (
        events.groupBy("seen_order", "hour").agg(last_of_hour.alias("last"))
        .select("seen_order", "hour", F.last("last", ignorenulls=True).over(hours).alias("before"))
    )
    return (
        events.withColumn("within", F.last("change", ignorenulls=True).over(in_hour))
        .where("checked_order is not null")
        .join(before_hour, ["seen_order", "hour"])
        .withColumn("seen", F.coalesce("within", "before"))
        .select("message_id", "session_id", "checked_status", "seen_order",
                F.col("seen.status").alias("seen_status"), F.col("seen.session").alias("seen_session"),
                F.col("seen.at").alias("seen_at"))
    )


def of_sessions(rows: DataFrame, sessions: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of the given sessions, or with ``left_anti`` those of all others."""
    wanted = sessions.select(F.col("session_id").alias("_session")).distinct()
    return rows.join(wanted, F.col("session_id").eqNullSafe(F.col("_session")), how)


def of_orders(events: DataFrame, others: DataFrame) -> DataFrame:
    """The events about an order that ``others`` look up or change."""
    order = F.coalesce("checked_order", "order_id")
    wanted = others.select(order.alias("_seen")).distinct()
    return events.withColumn("_seen", order).join(wanted, "_seen", "left_semi").drop("_seen")


def settle_replies(inputs: DataFrame, path: str, modal: bool = False, batch_id: int = 0) -> DataFrame:
    """Replay sessions into the log at ``path`` until all of them agree on every order; returns all replies.

    ``inputs``: the prepared messages (:func:`dialog.dialog_inputs`) of the
    sessions to replay, each with all its messages so far.  Sessions of earlier
    batches that an order change of these reaches follow by themselves.  A
    repeated batch replaces its own folders.
    """
    spark = inputs.sparkSession
    batch = posixpath.join(path, f"batch_id={batch_id}")

    def write_round(replayed: DataFrame, round_no: int) -> DataFrame:
        folder = posixpath.join(batch, f"round={round_no}")
        # Later rounds and batches replay few sessions.
        made = dialog.replay_for_log(replayed, modal, even=batch_id == 0 and round_no == 0)
        made.write.mode("overwrite").partitionBy("revisable").parquet(folder)
        return spark.read.schema(dialog.REPLAY_SCHEMA).parquet(folder)

    write_round(inputs, 0)
    first = materialize(order_events(read_log(spark, path, batch_id, 0)), "order_events")
    events, touched, round_no = first, first, 0
    while True:
        # A table of its own, as it is small enough to be sent to all tasks in most rounds.
        wrong = materialize(
            changes_before_lookups(touched).where(~F.col("checked_status").eqNullSafe(F.col("seen_status")))
            .select("session_id").distinct(),
            "sessions_to_mend",
        )
        if wrong.isEmpty():
            return read_log(spark, path, batch_id, round_no)
        before = materialize(of_sessions(events, wrong), "events_to_mend")
        lookups = of_sessions(changes_before_lookups(of_orders(events, before)), wrong)
        seen = lookups.where("seen_status is not null").select(
            F.col("message_id").alias("_message"), *dialog.SEEN_COLUMNS
        )
        replayed = of_sessions(revisable_messages(spark, path, batch_id), wrong).join(
            seen, F.col("message_id").eqNullSafe(F.col("_message")), "left"
        ).drop("_message")
        round_no += 1
        after = order_events(write_round(replayed, round_no))
        mended = spark.read.schema(LOG_SCHEMA).option("basePath", path).parquet(
            *[posixpath.join(batch, f"round={k}") for k in range(1, round_no + 1)]
        )
        events = of_sessions(first, mended, "left_anti").unionByName(order_events(newest_versions(mended, ["round"])))
        # Lookups of all other orders find what they found before.
        touched = materialize(of_orders(events, before.unionByName(after)), "touched_events")
