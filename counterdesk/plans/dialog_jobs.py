"""Dialog jobs: replay chat logs, answer chat questions, render replies and transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.operators import catalog, dialog, dialog_log, dialog_reports, intents, replies, search, tiers
from counterdesk.plans.common import load, orders, products
from counterdesk.plans.common import tiers as load_tiers
from counterdesk.plans.intent_jobs import classified_turns, trained_model
from counterdesk.session import materialize, new_table_path
from counterdesk.sources.tables import distinct_turns


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_turns(load(spark, data_dir, "turns"))


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return intents.route_table(spark, load(spark, data_dir, "category_keywords"))


def button_intents(messages: DataFrame) -> DataFrame:
    """(message_id, intent) taken from the quick-reply button the customer pressed."""
    return messages.select("message_id", F.col("button_intent").alias("intent"))


def replay(spark: SparkSession, data_dir: str, modal: bool = False, intents_df: DataFrame | None = None) -> DataFrame:
    """Replies of every message by the dialog rules; intents from buttons unless given.

    Order changes are shared between all sessions.  The replies are a table in
    the shared folder, so several reports can read them without a new replay.
    """
    if intents_df is None:
        with_intent = load(spark, data_dir, "turns").withColumn("intent", F.col("button_intent"))
    else:
        with_intent = materialize(
            _messages(spark, data_dir).join(intents_df.select("message_id", "intent"), "message_id", "left"),
            "classified_messages",
        )
    inputs = dialog.dialog_inputs(with_intent, orders(spark, data_dir), _routes(spark, data_dir))
    return dialog_log.settle_replies(inputs, new_table_path(spark, "dialog_replies"), modal)


def said_messages(replies_df: DataFrame) -> DataFrame:
    """The distinct messages behind replies to pressed buttons, as the replies record them.

    Reading them there saves telling repeated deliveries apart and joining the turns.
    """
    return replies_df.select("message_id", "session_id", "user_id", "seq", "ts", F.col("said").alias("text"),
                             F.col("intent").alias("button_intent"))


def replay_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply, open prompts and order command per message, using the pressed buttons as intents."""
    return dialog.final_replies(replay(spark, data_dir))


def replay_chat_sessions_modal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay under the older modal flow: prompt answers are not classified."""
    return replay(spark, data_dir, modal=True).drop("said")


def replay_classified_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every message with the trained model, then replay on the predicted intents."""
    model = trained_model(spark, data_dir)
    staged_path = new_table_path(spark, "classified_turns")
    classified_turns(spark, data_dir, model).write.mode("errorifexists").parquet(staged_path)
    predicted = spark.read.parquet(staged_path).select("message_id", "intent")
    return replay(spark, data_dir, intents_df=predicted).drop("said")


def dialog_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order commands the replayed dialogs emit, in the command-log shape."""
    return dialog.emitted_commands(replay(spark, data_dir))


def general_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints made in chat without an order: the latest per session."""
    made = replay(spark, data_dir).where("reply_code = 'general_complaint'")
    return dialog.general_complaints(made, said_messages(made))


def prompt_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dialog prompt: how often it is asked, asked again, and left unanswered."""
    return dialog_reports.prompt_dropoffs(replay(spark, data_dir))


def complaint_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls promised to customers who complained in chat, with contact, order and deadline."""
    made = replay(spark, data_dir).where(F.col("reply_code").isin(*dialog_reports.COMPLAINT_REPLIES))
    return dialog_reports.complaint_callbacks(
        made, said_messages(made), load(spark, data_dir, "shoppers"), orders(spark, data_dir)
    )


def phrases_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed phrases that the dialog can't place and no labelled phrase covers."""
    replies_df = replay(spark, data_dir)
    return dialog_reports.phrases_to_label(
        replies_df, said_messages(replies_df), load(spark, data_dir, "utterances"), load(spark, data_dir, "intents")
    )


def _category_asks(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("route") == "category").select("message_id", "user_id", "facet", "category")


def _chat_asks(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = _messages(spark, data_dir).where(F.col("button_intent").isNotNull())
    return _category_asks(
        intents.route(msgs.select("message_id", "user_id", F.col("button_intent").alias("intent")),
                      _routes(spark, data_dir))
    )


def chat_category_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category questions asked in chat, answered with the first five listings for the sender's tier."""
    asks = _chat_asks(spark, data_dir)
    return tiers.personalised_answers(asks, load_tiers(spark, data_dir), products(spark, data_dir),
                                      id_col="message_id").select(
        "message_id", "facet", "category", "tier", "rank", *tiers.LISTING_COLUMNS
    )


def _catalog_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = products(spark, data_dir)
    span = catalog.price_span(p)
    return catalog.category_list(p).select(
        "categories",
        span.select("min_price").scalar().alias("min_price"),
        span.select("max_price").scalar().alias("max_price"),
        catalog.offer_list(p).select("offers").scalar().alias("offers"),
    )


def rendered_replies(spark: SparkSession, data_dir: str, replies_df: DataFrame) -> DataFrame:
    """Reply text, link and nested listings for the given dialog replies, next to what was said.

    Content is looked up by each reply's own intent, whether a button or a
    classifier gave it, and only for the given replies.
    """
    r = _routes(spark, data_dir).select(F.col("intent").alias("_i"), "route", "facet", "category")
    routed = materialize(
        replies_df.join(F.broadcast(r), F.col("intent") == F.col("_i"), "left").select(
            *replies.REPLY_COLUMNS, *replies.WORDED_COLUMNS, "route", "facet", "category"
        ),
        "routed_replies",
    )
    category_replies = routed.where("reply_code = 'category'")
    customer_tiers = materialize(load_tiers(spark, data_dir), "customer_tiers")
    catalogue = products(spark, data_dir)
    requests = _category_asks(category_replies).withColumnRenamed("message_id", "request_id")
    spans = tiers.tier_price_span(requests, customer_tiers, catalogue).drop("tier")
    offers = tiers.tier_offer_list(requests, customer_tiers, catalogue).drop("tier")
    facts = spans.unionByName(offers, allowMissingColumns=True).withColumnRenamed("request_id", "message_id")
    answers = tiers.personalised_answers(
        category_replies.join(facts, "message_id", "left"), customer_tiers, catalogue, id_col="message_id",
        nested=True, counted=category_replies,
    )
    searches = routed.where("reply_code = 'price_search'").select("message_id", F.col("said").alias("text"))
    resolved = search.resolve_searches(searches, load(spark, data_dir, "category_keywords"),
                                       id_col="message_id", text_col="text")
    counts = search.count_searches(resolved, catalogue, id_col="message_id")
    return replies.render_replies(routed, _catalog_facts(spark, data_dir), answers, counts)


def render_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rendered reply per chat message, across all handler routes."""
    return rendered_replies(spark, data_dir, replay(spark, data_dir)).drop("said")


def chat_transcript(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Interleaved user and assistant lines per session, appended to a transcript table."""
    out_path = out_path or new_table_path(spark, "transcript")
    lines = replies.transcript(rendered_replies(spark, data_dir, replay(spark, data_dir)))
    lines.write.mode("append").parquet(out_path)
    return spark.read.parquet(out_path)
