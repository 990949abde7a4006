"""Streams equal their batch jobs for any split into micro-batches and across restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from counterdesk.operators import changes
from counterdesk.plans import order_jobs
from counterdesk.plans.common import orders
from counterdesk.streaming import commands as command_stream
from counterdesk.streaming import turns as turn_stream
from oracle import rows_of_spark


def _split(src_dir: str, name: str, dst_dir: str, parts: int, upto: int | None = None) -> None:
    """Write the first ``upto`` of ``parts`` slices of a table, in stored order, as files."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    folder = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts if upto is None else upto):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(table.slice(i * step, step), path)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def _copy_static(src, dst, names):
    for n in names:
        t = pq.read_table(os.path.join(src, f"{n}.parquet"))
        pq.write_table(t, os.path.join(dst, f"{n}.parquet"))


def test_intake_and_counts_across_restart(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    _split(sf0001, "turns", data, 5, upto=2)
    root = os.path.join(scratch, "intake")
    croot = os.path.join(scratch, "counts")
    turn_stream.stream_turn_intake(spark, data, root, max_files_per_trigger=1)
    turn_stream.stream_intent_counts(spark, data, croot, max_files_per_trigger=1)
    _split(sf0001, "turns", data, 5)
    got = turn_stream.stream_turn_intake(spark, data, root, max_files_per_trigger=1)
    batch = spark.read.parquet(os.path.join(sf0001, "turns.parquet")).dropDuplicates(["message_id"])
    assert rows_of_spark(got.select(*batch.columns)) == rows_of_spark(batch)
    counts = turn_stream.stream_intent_counts(spark, data, croot, max_files_per_trigger=1)
    from counterdesk.functions.dates import utc_hour

    want = batch.groupBy(utc_hour("ts").alias("hour"), "button_intent").agg(F.count(F.lit(1)).alias("n_messages"))
    assert rows_of_spark(counts) == rows_of_spark(want)


def test_command_stream_equals_batch(spark, sf0001, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    _copy_static(sf0001, data, ["shop_orders"])
    _split(sf0001, "order_commands", data, 4, upto=1)
    root = os.path.join(scratch, "cmds")
    command_stream.stream_order_commands(spark, data, root, max_files_per_trigger=1)
    _split(sf0001, "order_commands", data, 4)
    got = command_stream.stream_order_commands(spark, data, root, max_files_per_trigger=1)
    typed = orders(spark, sf0001)
    cmds = spark.read.parquet(os.path.join(sf0001, "order_commands.parquet"))
    want = changes.command_outcomes(cmds, typed)
    assert rows_of_spark(got) == rows_of_spark(want.select("command_id", "order_id", "kind", "outcome"))
    snap = command_stream.latest_snapshot(spark, root)
    want_snap = changes.apply_changes(typed, changes.last_accepted(want))
    assert rows_of_spark(snap.select(*want_snap.columns)) == rows_of_spark(want_snap)
    assert order_jobs.apply_order_commands(spark, sf0001).count() == got.count()


def test_classify_stream_equals_batch(spark, sf0001, scratch):
    from counterdesk.plans.intent_jobs import classified_turns, load_model

    data = os.path.join(scratch, "data")
    os.makedirs(data)
    _copy_static(sf0001, data, ["intents", "utterances", "lemmas", "category_keywords"])
    _split(sf0001, "turns", data, 3)
    root = os.path.join(scratch, "cls")
    got = turn_stream.stream_classify_turns(spark, data, root, max_files_per_trigger=1)
    model = load_model(spark, os.path.join(root, "model"))
    want = classified_turns(spark, sf0001, model)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("newest_first", [False, True])
def test_dialog_stream_equals_batch_in_any_arrival_order(spark, sf0001, scratch, newest_first):
    """Sessions are torn over files that arrive in or against their order, with a restart between them."""
    from counterdesk.operators import dialog
    from counterdesk.plans import dialog_jobs
    from counterdesk.streaming import dialog as dialog_stream

    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "dialog")
    folder = os.path.join(data, "turns.parquet")
    os.makedirs(folder)
    _copy_static(sf0001, data, ["shop_orders", "category_keywords"])
    turns = pq.read_table(os.path.join(sf0001, "turns.parquet")).sort_by([("seq", "ascending"), ("ts", "ascending")])
    third = -(-turns.num_rows // 3)
    for part in (2, 1, 0) if newest_first else (0, 1, 2):
        pq.write_table(turns.slice(part * third, third + 9), os.path.join(folder, f"part-{part}.parquet"))
        got = dialog_stream.stream_chat_sessions(spark, data, root)
    assert rows_of_spark(got) == rows_of_spark(dialog_jobs.replay_chat_sessions(spark, sf0001))

    shop_orders = orders(spark, sf0001)
    commands = dialog.emitted_commands(dialog_jobs.replay(spark, sf0001))
    outcomes = changes.command_outcomes(commands, shop_orders)
    want = changes.apply_changes(shop_orders, changes.last_accepted(outcomes))
    stored = dialog_stream.stored_orders(spark, root)
    assert rows_of_spark(stored.select(*want.columns)) == rows_of_spark(want)


def test_transcript_stream_equals_batch(spark, sf0001, scratch):
    from counterdesk.plans import dialog_jobs
    from counterdesk.streaming import dialog as dialog_stream

    data = os.path.join(scratch, "data")
    os.makedirs(data)
    _copy_static(sf0001, data, ["shop_orders", "category_keywords", "products", "shoppers"])
    _split(sf0001, "turns", data, 2)
    got = dialog_stream.stream_transcript(spark, data, os.path.join(scratch, "lines"), max_files_per_trigger=1)
    want = dialog_jobs.chat_transcript(spark, sf0001)
    assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_messages_are_kept_however_late_they_arrive(spark, sf0001, scratch):
    """Weeks-old files come after the newest one, with a stop and a restart between them."""
    turns = pq.read_table(os.path.join(sf0001, "turns.parquet")).sort_by("received_ts")
    data, folder = os.path.join(scratch, "data"), os.path.join(scratch, "data", "turns.parquet")
    os.makedirs(folder)
    third = -(-turns.num_rows // 3)
    intake, counts = os.path.join(scratch, "intake"), os.path.join(scratch, "counts")
    for part in (2, 0, 1):
        pq.write_table(turns.slice(part * third, third), os.path.join(folder, f"part-{part}.parquet"))
        pq.write_table(turns.slice(part * third, 5), os.path.join(folder, f"again-{part}.parquet"))
        got = turn_stream.stream_turn_intake(spark, data, intake)
        counted = turn_stream.stream_intent_counts(spark, data, counts)
    batch = spark.read.parquet(os.path.join(sf0001, "turns.parquet")).dropDuplicates(["message_id"])
    assert rows_of_spark(got.select(*batch.columns)) == rows_of_spark(batch)
    assert rows_of_spark(counted) == rows_of_spark(turn_stream.intent_counts(batch))


def test_unreadable_earlier_version_stops_the_command_stream(spark, sf0001, scratch):
    """The damaged file is made up for the test."""
    from counterdesk.streaming.sources import existing_table

    assert existing_table(spark, os.path.join(scratch, "missing")) is None
    broken = os.path.join(scratch, "outcomes", "batch_id=0")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-0.parquet"), "wb") as file:
        file.write(b"not a table")
    with pytest.raises(Exception, match="part-0.parquet|FOOTER|footer"):
        command_stream.latest_outcomes(spark, scratch)
