"""Reports on replayed dialogs: where customers get stuck, and what the assistant can't place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterdesk.operators.dialog import PROMPT_REPLIES
from counterdesk.operators.orders import first_order_rows

# Answers to prompts, which are no requests.
PROMPT_ANSWERS = ("exit", "y", "n")
COMPLAINT_REPLIES = ("complaint", "general_complaint")
CALL_WITHIN = dt.timedelta(hours=2)


def prompt_dropoffs(replies: DataFrame) -> DataFrame:
    """(prompt, n_asked, n_repeated, n_abandoned) per prompt that was ever pending.

    A prompt is named by the reply that asks it.  ``n_asked`` counts messages
    that ask it anew, ``n_repeated`` those that ask it while it was pending
    already, ``n_abandoned`` the sessions that end with it pending.
    """
    names = F.create_map(*[F.lit(x) for pair in PROMPT_REPLIES.items() for x in pair])
    pending = F.transform(F.split(F.coalesce("pending", F.lit("")), ","), lambda flag: F.try_element_at(names, flag))
    session = Window.partitionBy("session_id").orderBy("ts", "seq", "message_id")
    steps = (
        replies.withColumn("now", F.array_compact(pending))
        .withColumn("before", F.coalesce(F.lag("now").over(session), F.array().cast("array<string>")))
        .withColumn("last", F.lead("message_id").over(session).isNull())
    )
    return (
        steps.withColumn("prompt", F.explode("now"))
        .groupBy("prompt")
        .agg(
            F.count(F.when((F.col("reply_code") == F.col("prompt")) & ~F.array_contains("before", F.col("prompt")), 1))
            .alias("n_asked"),
            F.count(F.when((F.col("reply_code") == F.col("prompt")) & F.array_contains("before", F.col("prompt")), 1))
            .alias("n_repeated"),
            F.count(F.when(F.col("last"), 1)).alias("n_abandoned"),
        )
    )


def complaint_callbacks(replies: DataFrame, messages: DataFrame, shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """One call-back per recorded complaint: whom to call, about what, and by when.

    Customers are promised a call within two hours.  ``status`` is that of the
    sender's first row of the order; complaints without an order have none.
    """
    made = replies.where(F.col("reply_code").isin(*COMPLAINT_REPLIES)).select(
        "message_id", F.when(F.col("reply_code") == "complaint", F.col("order_id")).alias("order_id")
    )
    contacts = shoppers.groupBy("user_id").agg(F.min(F.struct("display_name", "email")).alias("contact"))
    return (
        messages.select("message_id", "user_id", "ts", "text")
        .join(made, "message_id")
        .join(contacts, "user_id", "left")
        .join(first_order_rows(orders, ["order_id", "user_id"], ["status"]), ["order_id", "user_id"], "left")
        .select(
            "message_id", "user_id", "contact.display_name", "contact.email", "order_id", "status",
            F.col("text").alias("complaint"), (F.col("ts") + F.lit(CALL_WITHIN)).alias("due_ts"),
        )
    )


def phrase(text: F.Column | str) -> F.Column:
    """The text in lower case with single spaces; accents, punctuation and emoji stay."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def phrases_to_label(replies: DataFrame, messages: DataFrame, utterances: DataFrame, intents: DataFrame) -> DataFrame:
    """Typed phrases that got the fallback reply and that no labelled phrase covers.

    Per phrase: its messages, those that opened a session, its senders, and the
    first and last time it was sent.
    """
    known = (
        utterances.where("label is not null")
        .select(phrase("text").alias("phrase"))
        .union(intents.select(F.explode("patterns").alias("text")).select(phrase("text")))
        .distinct()
    )
    openers = messages.groupBy("session_id").agg(F.min(F.struct("ts", "seq", "message_id")).alias("first")).select(
        F.col("first.message_id").alias("message_id"), F.lit(1).alias("opener")
    )
    unplaced = replies.where("reply_code = 'fallback'").select("message_id")
    return (
        messages.where("button_intent is null and text is not null")
        .withColumn("phrase", phrase("text"))
        .where(F.col("phrase").rlike(r"\p{L}") & ~F.col("phrase").isin(*PROMPT_ANSWERS))
        .join(unplaced, "message_id", "left_semi")
        .join(openers, "message_id", "left")
        .groupBy("phrase")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count("opener").alias("n_openers"),
            F.countDistinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .join(known, "phrase", "left_anti")
    )
