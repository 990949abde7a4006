"""Dialog rules on scripted sessions, and the replay jobs on the shop tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from counterdesk.operators import dialog, dialog_log, dialog_reports, intents
from counterdesk.plans import dialog_jobs
from counterdesk.sources.orders import typed_orders
from counterdesk.sources.tables import SCHEMAS

ORDERS = [
    ("42", "Order Placement", "3/10/2026", None, None, None, "na", None, None, "U1", None, 0),
    ("42", "In-Transit", "3/10/2026", None, None, None, "na", None, None, "U1", None, 1),
    ("43", "In-Transit", "3/11/2026", None, None, None, "na", None, None, "U1", None, 2),
    ("44", "Order Confirmation", "3/12/2026", None, None, None, "na", None, None, "U1", None, 3),
    ("50", "Order Placement", "3/12/2026", None, None, None, "na", None, None, "U2", None, 4),
]


def _log_path():
    return os.path.join(tempfile.mkdtemp(prefix="dialog-test-"), "log")


def _run(spark, sessions, modal=False):
    """sessions: {session_id: [(text, intent), ...]} for user U1 (made-up chat turns)."""
    rows = []
    mid = 0
    for k, (sid, turns) in enumerate(sessions.items()):
        for seq, (text, intent) in enumerate(turns):
            mid += 1
            ts = dt.datetime(2026, 3, 1, 10 + k, seq, tzinfo=dt.timezone.utc)
            rows.append((mid, sid, "U1", seq, ts, ts, text, intent))
    msgs = spark.createDataFrame(rows, SCHEMAS["turns"])
    orders = typed_orders(spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"]))
    kw = spark.createDataFrame([(0, "Shirts")], SCHEMAS["category_keywords"])
    routes = intents.route_table(spark, kw)
    inputs = dialog.dialog_inputs(msgs.withColumn("intent", F.col("button_intent")), orders, routes)
    out = dialog_log.settle_replies(inputs, _log_path(), modal).collect()
    by = {}
    for r in sorted(out, key=lambda r: (r.session_id, r.seq)):
        by.setdefault(r.session_id, []).append(r)
    return by


def codes(rows):
    return [r.reply_code for r in rows]


def test_cancel_flow_and_catalog_interruption(spark):
    got = _run(spark, {
        "a": [("cancel it", "order_cancellation"), ("42", None), ("shirts please", "shirts_details"),
              ("moving", None)],
    })["a"]
    assert codes(got) == ["list_orders", "ask_cancel_reason", "category", "cancel_recorded"]
    assert got[2].pending == "reason"
    assert (got[3].command_kind, got[3].order_id, got[3].command_reason) == ("cancel", "42", "moving")


def test_exit_at_reason_prompt_cancels(spark):
    got = _run(spark, {"a": [("cancel", "order_cancellation"), ("44", None), ("EXIT", None)]})["a"]
    assert codes(got) == ["list_orders", "ask_cancel_reason", "cancel_recorded"]
    assert got[2].command_reason == "EXIT"


def test_invalid_ids_and_not_changeable(spark):
    got = _run(spark, {"a": [("cancel", "order_cancellation"), ("042", None), ("50", None), ("43", None)]})["a"]
    assert codes(got) == ["list_orders", "invalid_order_id", "invalid_order_id", "cannot_cancel"]


def test_reschedule_window(spark):
    got = _run(spark, {"a": [("move", "order_rescheduling"), ("42", None), ("2026-3-9", None),
                              ("2026-02-30", None), ("2026-3-13", None), ("please", None)]})["a"]
    assert codes(got) == ["list_orders", "ask_new_date", "date_out_of_window", "invalid_date",
                          "ask_reschedule_reason", "reschedule_recorded"]
    assert got[5].command_new_date == dt.date(2026, 3, 13)
    modal = _run(spark, {"a": [("move", "order_rescheduling"), ("42", None), ("2026-3-9", None)]},
                 modal=True)["a"]
    assert codes(modal)[-1] == "ask_reschedule_reason"


def test_complaints(spark):
    got = _run(spark, {
        "a": [("bad", "complaint_existing"), ("Y", None), ("44", None), ("torn", None)],
        "b": [("bad", "complaint_existing"), ("n", None), ("rude driver", None)],
        "c": [("bad", "complaint_existing"), ("maybe", None)],
    })
    assert codes(got["a"]) == ["ask_complaint_has_order", "list_orders_for_complaint",
                               "ask_complaint_reason", "complaint"]
    assert got["a"][3].command_kind == "complaint"
    assert codes(got["b"]) == ["ask_complaint_has_order", "ask_complaint_text", "general_complaint"]
    assert codes(got["c"]) == ["ask_complaint_has_order", "main_menu"]


def test_question_and_other_request(spark):
    got = _run(spark, {
        "a": [("where", "order_status"), ("42", None)],
        "b": [("help", "other_request"), ("42", None)],
    })
    assert codes(got["a"]) == ["list_orders", "order_answer"]
    assert (got["a"][1].answer_field, got["a"][1].answer_value) == ("status", "Order Placement")
    assert codes(got["b"]) == ["list_orders", "other_request_details"]


def test_stale_prompt_does_not_change_another_order(spark):
    got = _run(spark, {"a": [("cancel", "order_cancellation"), ("44", None), ("status?", "order_status"),
                              ("42", None), ("whatever", None)]})["a"]
    assert codes(got) == ["list_orders", "ask_cancel_reason", "list_orders", "order_answer", "fallback"]
    assert all(r.command_kind is None for r in got)


def test_second_cancel_in_session_refused(spark):
    got = _run(spark, {"a": [("cancel", "order_cancellation"), ("44", None), ("r", None),
                              ("cancel", "order_cancellation"), ("44", None)]})["a"]
    assert codes(got)[-1] == "cannot_cancel"


def test_modal_flow(spark):
    got = _run(spark, {"a": [("bad", "complaint_existing"), ("44", None), ("torn", "shirts_details"),
                              ("exit", None), ("shirts", "shirts_details")]}, modal=True)["a"]
    assert codes(got) == ["list_orders", "ask_complaint_reason", "canned_complaint", "session_ended",
                          "session_ended"]


def test_replay_jobs_cover_every_message(spark, sf0001):
    out = dialog_jobs.replay_chat_sessions(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/turns.parquet").select("message_id").distinct().count()
    assert out.count() == n
    assert out.where("reply is null or pending is null").count() == 0
    rendered = dialog_jobs.render_replies(spark, sf0001)
    assert rendered.count() == n and rendered.where(F.col("text").isNull()).count() == 0
    tr = dialog_jobs.chat_transcript(spark, sf0001)
    assert tr.count() == 2 * n


def test_general_complaints_keep_latest_per_session(spark):
    rows = []
    # Chat turns made up for the test: two complaints without an order in one session.
    script = [("bad", "complaint_existing"), ("n", None), ("first issue", None),
              ("bad", "complaint_existing"), ("n", None), ("second issue", None)]
    for seq, (text, intent) in enumerate(script):
        ts = dt.datetime(2026, 3, 1, 10, seq, tzinfo=dt.timezone.utc)
        rows.append((seq + 1, "s1", "U1", seq, ts, ts, text, intent))
    msgs = spark.createDataFrame(rows, SCHEMAS["turns"])
    orders = typed_orders(spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"]))
    routes = intents.route_table(spark, spark.createDataFrame([(0, "Shirts")], SCHEMAS["category_keywords"]))
    replies = dialog.replay_sessions(
        dialog.dialog_inputs(msgs.withColumn("intent", F.col("button_intent")), orders, routes)
    )
    got = dialog.general_complaints(replies, msgs).collect()
    assert [(r.session_id, r.text) for r in got] == [("s1", "second issue")]


def test_rendered_reply_content(spark, sf0001):
    rendered = dialog_jobs.render_replies(spark, sf0001)
    cats = rendered.where(F.col("reply_code") == "category").collect()
    assert cats and all(r.link.startswith("/shop/") and " " not in r.link for r in cats)
    assert all(len(r.items or []) <= 5 for r in cats)
    prompts = rendered.where(F.col("reply_code") == "list_orders").collect()
    assert prompts and all(r.link == f"/orders/{r.user_id}" for r in prompts)
    priced = [r for r in cats if "Prices there: " in r.text]
    assert priced and any("Offers there: " in r.text for r in cats)
    for r in priced:
        low, high = re.search(r"Prices there: ([0-9.,]+) to ([0-9.,]+)\.(?: |$)", r.text).groups()
        assert all(Decimal(low.replace(",", "")) <= i.net_discounted_price <= Decimal(high.replace(",", ""))
                   for i in r.items or [] if i.net_discounted_price is not None)
    refused = rendered.where("reply_code = 'cannot_cancel'").collect()
    assert refused and all(re.match(r"Order \S+ \(.+\) is past cancelling", r.text) for r in refused)


def test_prompt_dropoffs(spark):
    replies = spark.createDataFrame(
        [(1, "a", 0, "list_orders", "order_id"), (2, "a", 1, "invalid_order_id", "order_id"),
         (3, "a", 2, "list_orders", "order_id"), (4, "b", 0, "list_orders", "order_id"),
         (5, "b", 1, "ask_cancel_reason", "reason"), (6, "b", 2, "cancel_recorded", None),
         (7, "b", 3, "list_orders", "order_id"), (8, "b", 4, "exited", None)],
        "message_id BIGINT, session_id STRING, seq INT, reply_code STRING, pending STRING",
    ).withColumn("ts", F.timestamp_seconds("seq"))
    got = {tuple(r) for r in dialog_reports.prompt_dropoffs(replies).collect()}
    assert got == {("list_orders", 3, 1, 1), ("ask_cancel_reason", 1, 0, 0)}


def test_phrases_to_label(spark):
    # Chat turns made up for the test.
    texts = [("Gift  CARD?", None), ("gift card?", None), ("y", None), ("Hello", None), ("123", None), ("gift card?", "x")]
    msgs = spark.createDataFrame(
        [(i, "s", f"U{i % 2}", i, t, b) for i, (t, b) in enumerate(texts)],
        "message_id BIGINT, session_id STRING, user_id STRING, seq INT, text STRING, button_intent STRING",
    ).withColumn("ts", F.timestamp_seconds("seq"))
    replies = msgs.select("message_id", F.lit("fallback").alias("reply_code"))
    labelled = spark.createDataFrame([("HELLO ", "greeting"), ("gift card?", None)], "text STRING, label STRING")
    patterns = spark.createDataFrame([(["bye"],)], "patterns ARRAY<STRING>")
    got = dialog_reports.phrases_to_label(replies, msgs, labelled, patterns).drop("first_ts", "last_ts").collect()
    assert [tuple(r) for r in got] == [("gift card?", 2, 1, 2)]


def test_message_times_survive_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        inputs = spark.createDataFrame([(1, "s", "U1", 0, "hi")],
                                       "message_id BIGINT, session_id STRING, user_id STRING, seq INT, text STRING")
        inputs = inputs.withColumn("ts", F.timestamp_seconds(F.lit(1793511000))).withColumn("valid", F.lit(False))
        inputs = inputs.select(*[c if c in inputs.columns else F.lit(None).cast("string").alias(c)
                                 for c in dialog.INPUT_COLUMNS])
        assert dialog.replay_sessions(inputs).select(F.unix_seconds("ts")).first()[0] == 1793511000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_message_numbers_stay_exact_next_to_missing_ones(spark):
    """Made-up turns: one without a number, one whose number has no exact floating-point form."""
    large = 2**53 + 1
    inputs = spark.createDataFrame([(None, "s", 0), (large, "s", 1)], "message_id BIGINT, session_id STRING, seq INT")
    inputs = inputs.withColumn("ts", F.timestamp_seconds(F.lit(0))).withColumn("valid", F.lit(False))
    inputs = inputs.select(*[c if c in inputs.columns else F.lit(None).cast("string").alias(c)
                             for c in dialog.INPUT_COLUMNS])
    assert {r.message_id for r in dialog.replay_sessions(inputs).collect()} == {None, large}


def test_first_replay_uses_all_shuffle_partitions(spark):
    """Made-up turns, a few per session: small partitions stay apart, so no core waits for a merged one."""
    inputs = spark.range(400).select(
        F.col("id").alias("message_id"), F.concat(F.lit("s"), F.col("id") % 100).alias("session_id"),
        F.lit(0).alias("seq"), F.timestamp_seconds("id").alias("ts"), F.lit(False).alias("valid"),
    )
    inputs = inputs.select(*[c if c in inputs.columns else F.lit(None).cast("string").alias(c)
                             for c in dialog.INPUT_COLUMNS])
    replies = dialog_log.settle_replies(inputs, _log_path())
    assert replies.count() == 400
    files = replies.select(F.input_file_name()).distinct().count()
    assert files == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_sessions_share_order_changes(spark):
    cancel = [("cancel", "order_cancellation"), ("44", None), ("changed my mind", None)]
    got = _run(spark, {
        "a": cancel, "b": cancel[:2], "c": [("bad", "complaint_existing"), ("y", None), ("44", None), ("torn", None)],
        "d": cancel, "e": cancel[:2],
    })
    assert codes(got["a"]) == ["list_orders", "ask_cancel_reason", "cancel_recorded"]
    assert codes(got["b"]) == ["list_orders", "cannot_cancel"]
    assert got["b"][1].answer_value == "order cancelled"
    # A complaint opens the order again, for one more change.
    assert codes(got["d"]) == codes(got["a"]) and codes(got["e"]) == codes(got["b"])


def _random_turns(seed, sessions=40, length=14):
    """Made-up chat turns of many sessions about the same few orders, with equal times and a missing one."""
    rng = random.Random(seed)
    texts = [("cancel", "order_cancellation"), ("move", "order_rescheduling"), ("bad", "complaint_existing"),
             ("42", None), ("44", None), ("44", None), ("2026-3-13", None), ("y", None), ("because", None), (None, None)]
    rows = []
    for s in range(sessions):
        minute = rng.randrange(60)
        for seq in range(length):
            minute += rng.randrange(3)
            ts = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
            text, intent = rng.choice(texts)
            rows.append((len(rows), f"s{s}", "U1", seq, None if s == seq == 3 else ts, ts, text, intent))
    return rows


def _one_by_one(inputs):
    """All messages in one sequence by time, with one table of order changes."""
    rows = [r.asDict() for r in dialog._micros(inputs).collect()]
    changes, states, out = {}, {}, set()
    for row in sorted(rows, key=dialog._moment):
        state = states.setdefault(row["session_id"], {**dialog.new_state(), "changes": changes})
        r = dialog.step(state, row)
        out.add((row["message_id"], r["reply_code"], r["pending"], r["command_kind"], r["order_id"],
                 r["command_new_date"], r["command_reason"], r["answer_value"]))
    return out


def test_settled_replies_equal_one_sequence(spark, sf0001):
    made_up = typed_orders(spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"]))
    routes = intents.route_table(spark, spark.createDataFrame([(0, "Shirts")], SCHEMAS["category_keywords"]))
    stored = spark.read.parquet(f"{sf0001}/turns.parquet").dropDuplicates(["message_id"])
    tables = [(stored, dialog_jobs.orders(spark, sf0001))]
    tables += [(spark.createDataFrame(_random_turns(seed), SCHEMAS["turns"]), made_up) for seed in (1, 2)]
    for turns, orders in tables:
        inputs = dialog.dialog_inputs(turns.withColumn("intent", F.col("button_intent")), orders, routes)
        got = dialog_log.settle_replies(inputs, _log_path()).select(
            "message_id", "reply_code", "pending", "command_kind", "order_id", "command_new_date", "command_reason",
            "answer_value",
        ).collect()
        assert len(got) == turns.count()
        assert {tuple(r) for r in got} == _one_by_one(inputs)


def test_repeated_deliveries_get_one_reply_wherever_batches_end(spark):
    turns = spark.createDataFrame(_random_turns(3), SCHEMAS["turns"])
    routes = intents.route_table(spark, spark.createDataFrame([(0, "Shirts")], SCHEMAS["category_keywords"]))
    orders = typed_orders(spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"]))
    once, twice = (dialog.dialog_inputs(t.withColumn("intent", F.col("button_intent")), orders, routes)
                   for t in (turns, turns.union(turns)))
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        got = dialog_log.settle_replies(twice, _log_path()).collect()
    finally:
        spark.conf.set(size, before)
    assert len(got) == turns.count()
    assert {(r.message_id, r.reply_code, r.pending, r.command_kind, r.order_id, r.command_new_date, r.command_reason,
             r.answer_value) for r in got} == _one_by_one(once)
    assert {(r.message_id, r.said) for r in got} == {(r.message_id, r.text) for r in turns.collect()}


def test_complaint_callbacks(spark):
    at = dt.datetime(2026, 3, 1, 23, 30)
    # Complaints and contacts made up for the test.
    messages = spark.createDataFrame([(1, "U1", " Torn\n", 0), (2, "U9", None, 0), (3, "U1", "hi", 0)],
                                     "message_id BIGINT, user_id STRING, text STRING, seq INT").withColumn("ts", F.lit(at))
    replies = spark.createDataFrame([(1, "complaint", "42"), (2, "general_complaint", None), (3, "fallback", None)],
                                    "message_id BIGINT, reply_code STRING, order_id STRING")
    shoppers = spark.createDataFrame([("U1", "Ann", "ann@example.com")], "user_id STRING, display_name STRING, email STRING")
    orders = typed_orders(spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"]))
    got = dialog_reports.complaint_callbacks(replies, messages, shoppers, orders)
    due = at + dt.timedelta(hours=2)
    assert {tuple(r) for r in got.collect()} == {
        (1, "U1", "Ann", "ann@example.com", "42", "Order Placement", " Torn\n", due),
        (2, "U9", None, None, None, None, None, due),
    }


def test_only_sessions_that_look_up_orders_are_kept_for_later_rounds(spark):
    rows = [  # Made-up chat turns.
        (1, "a", 0, "cancel", "order_cancellation"), (2, "a", 1, "44", None), (3, "a", 2, "moving", None),
        (4, "b", 0, "cancel", "order_cancellation"), (5, "b", 1, "44", None),
        (6, "c", 0, "where", "order_status"), (7, "c", 1, "44", None), (8, "c", 2, "thanks", None),
    ]
    at = dt.datetime(2026, 3, 1, 10, tzinfo=dt.timezone.utc)
    turns = spark.createDataFrame(
        [(i, s, "U1", n, at + dt.timedelta(minutes=i), at, text, intent) for i, s, n, text, intent in rows],
        SCHEMAS["turns"],
    )
    orders = typed_orders(spark.createDataFrame(ORDERS, SCHEMAS["shop_orders"]))
    routes = intents.route_table(spark, spark.createDataFrame([(0, "Shirts")], SCHEMAS["category_keywords"]))
    path = _log_path()
    inputs = dialog.dialog_inputs(turns.withColumn("intent", F.col("button_intent")), orders, routes)
    settled = {r.message_id: r.reply_code for r in dialog_log.settle_replies(inputs, path).collect()}
    assert settled == {1: "list_orders", 2: "ask_cancel_reason", 3: "cancel_recorded", 4: "list_orders",
                       5: "cannot_cancel", 6: "list_orders", 7: "order_answer", 8: "fallback"}
    log = spark.read.parquet(path)
    assert {(r.session_id, r.revisable, r.round) for r in log.collect()} == {
        ("a", 1, 0), ("b", 1, 0), ("b", 1, 1), ("c", 0, 0)}
    assert {r.message_id: r.text for r in log.where("round = 0").collect()} == {
        1: "cancel", 2: "44", 3: "moving", 4: "cancel", 5: "44", 6: None, 7: None, 8: None}
