"""Order lookups, rules and command application.

Jobs with DuckDB SQL are compared with it; command application is compared
with a plain sequential fold over each order's commands.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from counterdesk.operators import changes, follow_up, intents
from counterdesk.operators import orders as order_ops
from counterdesk.plans import order_jobs
from counterdesk.sources import orders as order_source
from counterdesk.sources.orders import typed_orders
from counterdesk.sources.tables import SCHEMAS, read_table
from oracle import assert_same, duck

SQL_JOBS = {
    "ingest_shop_orders": order_source.INGEST_SHOP_ORDERS_SQL,
    "export_orders_snapshot": order_source.TYPED_ORDERS_SQL,
    "user_order_list": order_ops.USER_ORDER_LIST_SQL,
    "validate_orders": order_ops.VALIDATE_ORDERS_SQL,
    "validate_orders_unscoped": order_ops.VALIDATE_ORDERS_UNSCOPED_SQL,
    "order_lookup": order_ops.ORDER_LOOKUP_SQL,
    "order_answers": order_ops.ORDER_ANSWERS_SQL,
    "change_eligibility": order_ops.CHANGE_ELIGIBILITY_SQL,
    "reschedule_check": order_ops.RESCHEDULE_CHECK_SQL,
    "order_id_near_misses": order_ops.ORDER_ID_NEAR_MISSES_SQL,
    "request_dates": order_ops.REQUEST_DATES_SQL,
}


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
def test_order_jobs_match_sql(spark, sf001, name):
    assert_same(getattr(order_jobs, name)(spark, sf001), duck(sf001), SQL_JOBS[name])


@pytest.mark.parametrize("name", ["ingest_shop_orders", "export_orders_snapshot", "order_answers"])
def test_order_jobs_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(order_jobs, name)(spark, odd_dir), duck(odd_dir), SQL_JOBS[name])


def test_export_dates(spark):
    raw = spark.createDataFrame(
        [
            ("1", "Order Placement", "1/10/2025", "1/9/2025 2:20", "00:00.0", "2026-3-7 10:00:01.5",
             "na", "2025-02-30", "", "U1", None, 0),
            ("1", "Order Placement", " 1/10/2025", "12:05.3", "2026-03-07", None, "na", "13/1/2025",
             " padded ", "U1", None, 1),
        ],
        SCHEMAS["shop_orders"],
    )
    rows = {r.row_pos: r for r in order_source.ingest_shop_orders(raw).collect()}
    assert rows[0].expected_date_of_delivery == dt.date(2025, 1, 10)
    assert rows[0].expected_date_of_refund == dt.date(2025, 1, 9)
    assert rows[0].expected_date_of_return_pickup is None
    assert rows[0].expected_date_of_replacement == dt.date(2026, 3, 7)
    assert rows[0].updated_status_date is None
    assert rows[0].bad_dates == 2
    assert rows[1].expected_date_of_delivery is None
    assert rows[1].expected_date_of_return_pickup == dt.date(2026, 3, 7)
    assert rows[1].bad_dates == 3


def test_request_dates_cases(spark):
    texts = ["2026-3-7", "2026-03-07", "2026-02-30", "26-03-07", "2026-03-07 ", "soon", None]
    df = spark.createDataFrame(list(enumerate(texts)), "message_id BIGINT, text STRING")
    got = {r.message_id: (r.is_valid, r.requested_date) for r in order_ops.request_dates(df).collect()}
    assert got[0] == (True, dt.date(2026, 3, 7))
    assert got[1] == (True, dt.date(2026, 3, 7))
    assert all(got[i] == (False, None) for i in range(2, 7))


def _fold(cmds, facts):
    """Sequential fold: walk each order's commands in (ts, command_id) order."""
    out = {}
    by_order = {}
    for c in cmds:
        by_order.setdefault(c["order_id"], []).append(c)
    for oid, lst in by_order.items():
        lst.sort(key=lambda c: (c["ts"], c["command_id"]))
        f = facts.get(oid)
        state = f["updated_status"] if f else None
        for c in lst:
            if f is None:
                out[c["command_id"]] = "unknown_order"
                continue
            if c["kind"] in ("cancel", "reschedule") and f["status"] not in (
                "Order Placement", "Order Confirmation"
            ):
                out[c["command_id"]] = "not_changeable"
                continue
            if c["kind"] == "reschedule":
                e = f["expected_date_of_delivery"]
                if c["new_date"] is None or e is None or not 1 <= (c["new_date"] - e).days <= 3:
                    out[c["command_id"]] = "bad_date"
                    continue
            if c["kind"] == "complaint":
                out[c["command_id"]] = "accepted"
                state = "order complaint"
            elif state in ("order cancelled", "order rescheduled"):
                out[c["command_id"]] = "already_changed"
            else:
                out[c["command_id"]] = "accepted"
                state = "order cancelled" if c["kind"] == "cancel" else "order rescheduled"
    return out


def _check_fold(spark, orders_raw, commands):
    typed = typed_orders(orders_raw)
    got = {r.command_id: r.outcome for r in changes.command_outcomes(commands, typed).collect()}
    facts = {}
    for r in typed.orderBy("row_pos").collect():
        facts.setdefault(r.order_id, r.asDict())
    cmds = [r.asDict() for r in commands.dropDuplicates(["command_id"]).collect()]
    assert got == _fold(cmds, facts)


def test_command_outcomes_equal_fold_on_data(spark, sf001):
    _check_fold(spark, read_table(spark, sf001, "shop_orders"), read_table(spark, sf001, "order_commands"))


def t(hour: int) -> dt.datetime:
    return dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)


def test_command_outcomes_equal_fold_small(spark):
    orders = spark.createDataFrame(
        [
            ("1", "Order Placement", "3/10/2026", None, None, None, "na", None, None, "U1", None, 0),
            ("1", "In-Transit", "3/10/2026", None, None, None, "na", None, None, "U1", None, 1),
            ("2", "Order Confirmation", "3/10/2026", None, None, None, "order cancelled", None, None, "U1", None, 2),
            ("3", "Delivery Attempt", "3/10/2026", None, None, None, None, None, None, "U2", None, 3),
        ],
        SCHEMAS["shop_orders"],
    )
    d = dt.date
    # Commands made up for the test: repeats, hour-bucket crossings, late logs.
    cmds = spark.createDataFrame(
        [
            (1, "1", "U1", t(1), "cancel", None, "r1"),
            (1, "1", "U1", t(1), "cancel", None, "r1"),
            (2, "1", "U1", t(1), "cancel", None, "r2"),
            (3, "1", "U1", t(3), "complaint", None, "r3"),
            (4, "1", "U1", t(5), "reschedule", d(2026, 3, 12), "r4"),
            (5, "1", "U1", t(5), "reschedule", d(2026, 3, 14), "r5"),
            (9, "1", "U1", t(0), "complaint", None, "early"),
            (6, "2", "U1", t(2), "cancel", None, None),
            (7, "2", "U1", t(4), "complaint", None, "c"),
            (8, "2", "U1", t(6), "cancel", None, "again"),
            (10, "3", "U2", t(2), "cancel", None, "no"),
            (11, "042", "U2", t(2), "cancel", None, "no"),
        ],
        SCHEMAS["order_commands"],
    )
    _check_fold(spark, orders, cmds)
    got = {r.command_id: r.outcome for r in changes.command_outcomes(cmds, typed_orders(orders)).collect()}
    assert got[2] == "already_changed" and got[4] == "accepted" and got[5] == "bad_date"
    assert got[8] == "accepted" and got[10] == "not_changeable" and got[11] == "unknown_order"
    snap = changes.apply_changes(
        typed_orders(orders), changes.last_accepted(changes.command_outcomes(cmds, typed_orders(orders)))
    )
    rows = {r.row_pos: r for r in snap.collect()}
    assert rows[0].updated_status == rows[1].updated_status == "order rescheduled"
    assert rows[0].updated_status_date == d(2026, 3, 12)
    assert rows[2].updated_status == "order cancelled" and rows[2].updated_status_reason == "again"
    assert rows[3].updated_status is None


def test_apply_order_commands_writes_snapshot(spark, sf0001):
    out = order_jobs.apply_order_commands(spark, sf0001)
    n = spark.read.parquet(os.path.join(sf0001, "order_commands.parquet")).select("command_id").distinct().count()
    assert out.count() == n
    state = order_jobs.order_current_state(spark, sf0001)
    assert state.count() == spark.read.parquet(
        os.path.join(sf0001, "shop_orders.parquet")
    ).select("order_id").distinct().count()
    assert state.agg(F.sum("n_accepted")).collect()[0][0] == out.where("outcome = 'accepted'").count()


def test_command_outcomes_random_logs_equal_fold(spark):
    """Random command logs (made up for the test) across many orders and hours."""
    import random

    rnd = random.Random(11)
    statuses = ["Order Placement", "Order Confirmation", "In-Transit", "Order Delivery"]
    updates = [None, "na", "order cancelled", "order rescheduled", "order complaint", ""]
    order_rows = []
    for k in range(60):
        order_rows.append((str(k), rnd.choice(statuses), f"3/{rnd.randint(5, 20)}/2026", None, None, None,
                           rnd.choice(updates), None, None, "U1", None, k))
    order_rows.append(("7", "In-Transit", "3/1/2026", None, None, None, "na", None, None, "U1", None, 999))
    cmds = []
    cid = 0
    for k in range(70):
        for _ in range(rnd.randint(0, 12)):
            cid += 1
            kind = rnd.choice(["cancel", "reschedule", "complaint"])
            hour = rnd.choice([0, 0, 1, 2, 5, 9, 23])
            ts = dt.datetime(2026, 3, rnd.randint(1, 3), hour, rnd.randint(0, 59), tzinfo=dt.timezone.utc)
            nd = dt.date(2026, 3, rnd.randint(1, 25)) if kind == "reschedule" and rnd.random() > 0.1 else None
            row = (cid, str(k), "U1", ts, kind, nd, f"r{cid}")
            cmds.append(row)
            if rnd.random() < 0.1:
                cmds.append(row)
    orders = spark.createDataFrame(order_rows, SCHEMAS["shop_orders"])
    commands = spark.createDataFrame(cmds, SCHEMAS["order_commands"])
    _check_fold(spark, orders, commands)


def test_reschedule_window_without_lower_limit(spark):
    orders = spark.createDataFrame(
        [("1", "Order Placement", "3/10/2026", None, None, None, "na", None, None, "U1", None, 0)],
        SCHEMAS["shop_orders"],
    )
    d = dt.date
    # Reschedule requests made up for the test: offsets -1, 0, 1, 3 and 4 days.
    cmds = spark.createDataFrame(
        [(i, "1", "U1", t(1), "reschedule", d(2026, 3, 10 + off), None)
         for i, off in enumerate([-1, 0, 1, 3, 4])],
        SCHEMAS["order_commands"],
    )
    typed = typed_orders(orders)
    strict = {r.command_id: r.outcome for r in order_ops.reschedule_check(cmds, typed).collect()}
    loose = {r.command_id: r.outcome for r in order_ops.reschedule_check(cmds, typed, min_days=None).collect()}
    assert [strict[i] for i in range(5)] == ["bad_date", "bad_date", "ok", "ok", "bad_date"]
    assert [loose[i] for i in range(5)] == ["ok", "ok", "ok", "ok", "bad_date"]


def test_buttons_between_order_question_and_answer(spark):
    """Catalogue buttons are passed over; order buttons end the search, even on an order number."""
    turns = [
        ("a", [("order_status", "where is it"), ("price_range", "exit"), ("parkas_price", "7"), (None, "8")]),
        ("b", [("order_status", "where is it"), ("order_cancellation", "7"), (None, "8")]),
        ("c", [("expected_delivery_time", "when"), ("offer", "7"), (None, "hm"), (None, "7"), (None, "8")]),
        ("d", [("order_status", "where is it"), (None, None), (None, "EXIT"), (None, "7")]),
    ]
    rows = [
        (100 * i + k, session, "U1", k, text, button)
        for i, (session, said) in enumerate(turns)
        for k, (button, text) in enumerate(said)
    ]
    schema = "message_id long, session_id string, user_id string, seq int, text string, button_intent string"
    keywords = spark.createDataFrame([(0, "Parkas")], "keyword_pos int, keyword string")
    routed = intents.route(spark.createDataFrame(rows, schema), intents.route_table(spark, keywords), "button_intent")
    day = dt.date(2026, 3, 7)
    dates = ["expected_date_of_delivery", "expected_date_of_refund", "expected_date_of_return_pickup"]
    dates.append("expected_date_of_replacement")
    schema = "order_id string, user_id string, row_pos long, status string, " + ", ".join(f"{d} date" for d in dates)
    shop_orders = spark.createDataFrame(
        [(o, "U1", i, "In-Transit", day, None, None, None) for i, o in enumerate("78")], schema
    )
    found = {tuple(r) for r in order_ops.order_answers(routed, shop_orders).collect()}
    assert found == {(0, 3, "8", "status", "In-Transit"), (200, 203, "7", "expected_date_of_delivery", "2026-03-07")}


def test_merging_a_newer_export(spark):
    columns = "user_id string, status string, expected_date_of_delivery date, updated_status string, "
    columns += "updated_status_date date, updated_status_reason string"
    day, later = dt.date(2026, 3, 7), dt.date(2026, 3, 9)
    standing = [
        ("1", "U1", "In-Transit", day, "na", None, None, 0),
        ("2", "U1", "In-Transit", day, "order cancelled", day, "too late", 1),
        ("3", "U2", "In-Transit", None, None, None, None, 0),
        ("4", "U2", "In-Transit", day, "na", None, None, 0),
    ]
    newer = [
        ("1", "U1", "In-Transit", later, "na", None, None, 7),
        ("1", "U1", "Order Delivery", later, "na", None, None, 8),
        ("2", "U1", "In-Transit", day, "na", None, None, 9),
        ("3", "U2", "In-Transit", None, None, None, None, 10),
        ("5", "U3", "Order Placement", day, "na", None, None, 11),
    ]
    table = spark.createDataFrame(standing, f"order_id string, {columns}, n_accepted long")
    export = spark.createDataFrame(newer, f"order_id string, {columns}, row_pos long")
    merged = follow_up.merge_order_export(table, export)
    assert {r.order_id: (r.change, r.expected_date_of_delivery, r.updated_status) for r in merged.collect()} == {
        "1": ("updated", later, "na"),
        "2": ("same", day, "order cancelled"),
        "3": ("same", None, None),
        "4": ("absent", day, "na"),
        "5": ("new", day, "na"),
    }
    again = follow_up.merge_order_export(merged.join(table.select("order_id", "n_accepted"), "order_id", "left"), export)
    assert {r.change for r in again.collect()} == {"same", "absent"}


@pytest.mark.parametrize(
    "job, kind", [("apply_cancellations", "cancel"), ("apply_reschedules", "reschedule"), ("apply_complaints", "complaint")]
)
def test_orders_after_one_kind_of_command(spark, sf001, job, kind):
    """Every row of an order carries the last accepted command of the kind; all else stays as exported."""
    typed = typed_orders(read_table(spark, sf001, "shop_orders")).orderBy("row_pos").collect()
    facts = {}
    for r in typed:
        facts.setdefault(r.order_id, r.asDict())
    log = read_table(spark, sf001, "order_commands").where(F.col("kind") == kind).dropDuplicates(["command_id"])
    cmds = sorted((r.asDict() for r in log.withColumn("day", F.to_date("ts")).collect()), key=lambda c: (c["ts"], c["command_id"]))
    outcomes = _fold(cmds, facts)
    last = {c["order_id"]: c for c in cmds if outcomes[c["command_id"]] == "accepted"}
    status = {"cancel": "order cancelled", "reschedule": "order rescheduled", "complaint": "order complaint"}[kind]
    want = []
    for r in typed:
        row, c = r.asDict(), last.get(r.order_id)
        if c:
            row["updated_status"], row["updated_status_reason"] = status, c["reason"]
            row["updated_status_date"] = c["new_date"] if kind == "reschedule" else c["day"]
        want.append(row)
    assert last
    assert [r.asDict() for r in getattr(order_jobs, job)(spark, sf001).orderBy("row_pos").collect()] == want


def test_state_is_merged_into_an_earlier_table(spark, sf0001, tmp_path):
    """Orders that the export lacks stay, changed ones are replaced, new ones are added."""
    state = order_jobs.order_current_state(spark, sf0001)
    first, second = [r.order_id for r in state.orderBy("order_id").limit(2).collect()]
    gone = state.where(F.col("order_id") == first).withColumn("order_id", F.lit("from an earlier export"))
    outdated = state.withColumn("status", F.when(F.col("order_id") == second, "outdated").otherwise(F.col("status")))
    earlier = str(tmp_path / "state")
    outdated.where(F.col("order_id") != first).unionByName(gone).write.parquet(earlier)
    merged = order_jobs.order_current_state(spark, sf0001, earlier)
    rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    assert rows(merged) == rows(state.unionByName(gone))
