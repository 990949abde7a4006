"""The assistant's dialog rules, replayed over chat logs.

Everything that can be computed per message is computed in Spark first and
joined onto the turns: the intent and its route, whether the text is one of
the sender's order numbers and that order's facts (first file row), and
whether the text is a valid date.  What remains is the ordered, stateful part
-- which prompt is pending -- and that runs per session, in (ts, seq,
message_id) order, through one transition function (``mapInArrow`` over
session-sorted partitions).

State is a set of independent flags (several prompts can be pending at
once, so a single state enum would be wrong) plus slots for the stored
intent, order and date.

Sessions are the grouping key: a session is one conversation, so a group
stays small even for a customer with a huge history.  Whether an order can
still be cancelled or rescheduled depends on changes made in any session;
``dialog_log.settle_replies`` brings those in.

Reply codes (one per message):

``overview``, ``category``, ``price_search`` -- catalogue answers;
``ask_complaint_has_order``, ``list_orders_for_complaint``,
``ask_complaint_text``, ``ask_complaint_reason``, ``complaint``,
``general_complaint``, ``canned_complaint`` -- complaints;
``list_orders``, ``invalid_order_id``, ``order_answer``,
``ask_cancel_reason``, ``cannot_cancel``, ``cancel_recorded``,
``ask_new_date``, ``invalid_date``, ``date_out_of_window``,
``ask_reschedule_reason``, ``cannot_reschedule``, ``reschedule_recorded``,
``other_request_details`` -- orders; ``main_menu``, ``exited``,
``session_ended``, ``fallback``.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterdesk.functions.dates import parse_request_date
from counterdesk.functions.joins import spread_join
from counterdesk.operators.changes import UPDATED_STATUS
from counterdesk.operators.orders import (
    ANSWER_FIELDS,
    CHANGEABLE_STATUSES,
    LOCKING_UPDATES,
    ORDER_QUESTIONS,
    first_order_rows,
)

FLAGS = (
    "new_existing_complaint",
    "order_id_complaint",
    "existing_complaint_reason",
    "new_complaint_reason",
    "order_id",
    "reason",
    "reschedule_date",
    "reason_reschedule",
)
# The reply that asks each prompt; reports name prompts by it.
PROMPT_REPLIES = {
    "new_existing_complaint": "ask_complaint_has_order",
    "order_id_complaint": "list_orders_for_complaint",
    "existing_complaint_reason": "ask_complaint_reason",
    "new_complaint_reason": "ask_complaint_text",
    "order_id": "list_orders",
    "reason": "ask_cancel_reason",
    "reschedule_date": "ask_new_date",
    "reason_reschedule": "ask_reschedule_reason",
}
CATALOG_ROUTES = ("overview", "category", "price_search")
ORDER_ROUTES = ("order_question", "cancel", "reschedule", "other_request")
MIN_DAYS, MAX_DAYS = 1, 3
# Stands for a missing time or number when messages are put in order.
FIRST = -(2**63)

INPUT_COLUMNS = [
    "message_id", "session_id", "user_id", "seq", "ts", "text", "intent", "route",
    "valid", "status", "expected_date_of_delivery", "expected_date_of_refund",
    "expected_date_of_return_pickup", "expected_date_of_replacement", "updated_status",
    "requested_date",
]
# The latest change of an order in any session before a message, as far as it is known.
SEEN_COLUMNS = ["seen_order", "seen_status", "seen_session", "seen_at"]

OUTPUT_SCHEMA = (
    "message_id BIGINT, session_id STRING, user_id STRING, seq INT, ts TIMESTAMP, "
    "intent STRING, reply_code STRING, order_id STRING, answer_field STRING, "
    "answer_value STRING, command_kind STRING, command_new_date DATE, command_reason STRING, "
    "pending STRING, checked_order STRING, checked_status STRING, said STRING"
)
# Replies of a revisable session (1) rest on order changes that other sessions may make.  Their
# messages are kept beside the replies, so the session can be replayed from them; others have NULL.
KEPT_SCHEMA = (
    "text STRING, route STRING, valid BOOLEAN, status STRING, expected_date_of_delivery DATE, "
    "expected_date_of_refund DATE, expected_date_of_return_pickup DATE, "
    "expected_date_of_replacement DATE, updated_status STRING, requested_date DATE"
)
REPLAY_SCHEMA = f"{OUTPUT_SCHEMA}, {KEPT_SCHEMA}, revisable INT"
# Times pass through Python as whole microseconds, so clock changes can't shift them.
_PYTHON_SCHEMA = REPLAY_SCHEMA.replace("ts TIMESTAMP", "ts BIGINT")
REPLY_COLUMNS = [field.split()[0] for field in OUTPUT_SCHEMA.split(", ")]
_KEPT = [field.split()[0] for field in KEPT_SCHEMA.split(", ")]
# Requests that depend on whether the order can still be changed.
CHANGE_REQUESTS = ("order_cancellation", "order_rescheduling")


def _micros(inputs: DataFrame) -> DataFrame:
    return inputs.withColumn("ts", F.unix_micros("ts"))


def _timestamps(replies: DataFrame) -> DataFrame:
    return replies.withColumn("ts", F.timestamp_micros("ts"))


def dialog_inputs(messages: DataFrame, orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Turns with everything the rules need per message, joined in Spark.

    ``messages``: turns with an ``intent`` column (the pressed button or a
    classifier's output), repeated deliveries included; they are read twice.
    ``orders``: typed orders; ``routes``: the route table.

    Only texts as long as some order number are compared with the orders; the
    others, which are most, are not shuffled for it.
    """
    facts = first_order_rows(
        orders,
        ["order_id", "user_id"],
        ["status", "expected_date_of_delivery", "expected_date_of_refund",
         "expected_date_of_return_pickup", "expected_date_of_replacement", "updated_status"],
    ).select(
        F.col("order_id").alias("_order"), F.col("user_id").alias("_owner"), F.lit(True).alias("valid"),
        "status", "expected_date_of_delivery", "expected_date_of_refund",
        "expected_date_of_return_pickup", "expected_date_of_replacement", "updated_status",
    )
    r = routes.select(F.col("intent").alias("_i"), F.col("route"))
    said = messages.select("message_id", "session_id", "user_id", "seq", "ts", "text", "intent")
    number = F.length("order_id")
    shortest, longest = (orders.select(f(number)).scalar() for f in (F.min, F.max))
    like_number = F.coalesce(F.length("text").between(shortest, longest), F.lit(False))
    return (
        spread_join(said.where(like_number), facts, {"text": "_order", "user_id": "_owner"}, "message_id", "left")
        .unionByName(said.where(~like_number), allowMissingColumns=True)
        .join(F.broadcast(r), F.col("intent") == F.col("_i"), "left")
        .withColumn("valid", F.coalesce("valid", F.lit(False)))
        .withColumn("requested_date", parse_request_date(F.col("text")))
        .select(*INPUT_COLUMNS)
    )


def new_state() -> dict:
    return {"flags": [], "intent": None, "order": None, "new_date": None, "changes": {}, "ended": False}


def _low(text) -> str | None:
    return text.lower() if isinstance(text, str) else None


def _date(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, dt.datetime):
        return v.date()
    return v


def _fmt(v) -> str | None:
    d = _date(v)
    return d.isoformat() if isinstance(d, dt.date) else (None if d is None else str(d))


def _order_from(row: dict) -> dict:
    return {
        "order_id": row["text"],
        "status": row["status"],
        "expected_date_of_delivery": _fmt(row["expected_date_of_delivery"]),
        "expected_date_of_refund": _fmt(row["expected_date_of_refund"]),
        "expected_date_of_return_pickup": _fmt(row["expected_date_of_return_pickup"]),
        "expected_date_of_replacement": _fmt(row["expected_date_of_replacement"]),
        "updated_status": row["updated_status"],
    }


def _moment(row: dict) -> tuple:
    """The message's place in time among all messages; missing values come first, as in Spark."""
    return tuple(FIRST if row[c] is None else int(row[c]) for c in ("ts", "seq", "message_id"))


def _change_before(state: dict, row: dict) -> str | None:
    """The status that the latest change of the stored order wrote, in this or another session.

    What this session did is known exactly; another session's change counts
    if it is the later one.
    """
    order_id = state["order"]["order_id"]
    status, at = state["changes"].get(order_id, (None, None))
    if row.get("seen_order") == order_id and row["seen_session"] != row["session_id"]:
        seen_at = tuple(int(v) for v in row["seen_at"].split(","))
        if at is None or seen_at > at:
            status = row["seen_status"]
    return status


def plain_reply(state: dict, text: str | None, intent: str | None, route: str | None, modal: bool = False) -> str | None:
    """The reply to a message that neither answers a prompt nor opens one; None for all others.

    More than half of all messages are such, and they leave the state as it is.
    """
    if modal and (state["flags"] or state["ended"] or _low(text) == "exit"):
        return None
    if route in CATALOG_ROUTES:
        return route
    if state["flags"] or route in ORDER_ROUTES or intent == "complaint_existing":
        return None
    return "fallback"


def step(state: dict, row: dict, modal: bool = False) -> dict:
    """Apply one message to the state; returns the output fields for that message."""
    flags = set(state["flags"])
    out = {"reply_code": "fallback", "order_id": None, "answer_field": None, "answer_value": None,
           "command_kind": None, "command_new_date": None, "command_reason": None,
           "checked_order": None, "checked_status": None}
    text, low, intent, route = row["text"], _low(row["text"]), row["intent"], row["route"]
    plain = plain_reply(state, text, intent, route, modal)

    def store_order():
        state["order"] = _order_from(row)
        out["order_id"] = row["text"]
        flags.difference_update({"reason", "reschedule_date", "reason_reschedule"})

    def eligible():
        """The stored order can still be changed; notes which change the answer rests on."""
        order, changed = state["order"], _change_before(state, row)
        out.update(checked_order=order["order_id"], checked_status=changed)
        return order["status"] in CHANGEABLE_STATUSES and (changed or order["updated_status"]) not in LOCKING_UPDATES

    def refuse(code):
        """Refuse a change, naming the stage or earlier change that rules it out."""
        order = state["order"]
        if order["status"] in CHANGEABLE_STATUSES:
            field, value = "updated_status", out["checked_status"] or order["updated_status"]
        else:
            field, value = "status", order["status"]
        out.update(reply_code=code, order_id=order["order_id"], answer_field=field, answer_value=value)

    def emit(kind, reason, new_date=None):
        order = state["order"]
        out.update(order_id=order["order_id"], command_kind=kind, command_reason=reason,
                   command_new_date=new_date)
        state["changes"][order["order_id"]] = (UPDATED_STATUS[kind], _moment(row))

    def after_valid_order():
        """A valid order number answers the pending order prompt."""
        store_order()
        stored = state["intent"]
        order = state["order"]
        if stored in ORDER_QUESTIONS:
            field = ANSWER_FIELDS[stored]
            out.update(reply_code="order_answer", answer_field=field, answer_value=order[field])
        elif stored == "order_cancellation":
            if eligible():
                flags.add("reason")
                out["reply_code"] = "ask_cancel_reason"
            else:
                refuse("cannot_cancel")
        elif stored == "order_rescheduling":
            if eligible():
                flags.add("reschedule_date")
                out["reply_code"] = "ask_new_date"
            else:
                refuse("cannot_reschedule")
        elif stored == "complaint_existing":
            flags.add("existing_complaint_reason")
            out["reply_code"] = "ask_complaint_reason"
        else:
            return False
        return True

    def date_answer():
        new_date = _date(row["requested_date"])
        if new_date is None:
            out["reply_code"] = "invalid_date"
            return
        expected = _date(state["order"]["expected_date_of_delivery"])
        expected = dt.date.fromisoformat(expected) if isinstance(expected, str) else expected
        diff = (new_date - expected).days if expected is not None else None
        lo = MIN_DAYS if not modal else None
        if diff is not None and diff <= MAX_DAYS and (lo is None or diff >= lo):
            state["new_date"] = new_date.isoformat()
            flags.discard("reschedule_date")
            flags.add("reason_reschedule")
            out["reply_code"] = "ask_reschedule_reason"
        else:
            out["reply_code"] = "date_out_of_window"

    def record_reschedule():
        flags.discard("reason_reschedule")
        if eligible():
            emit("reschedule", text, dt.date.fromisoformat(state["new_date"]))
            out["reply_code"] = "reschedule_recorded"
        else:
            refuse("cannot_reschedule")

    def record_cancel():
        flags.discard("reason")
        if eligible():
            emit("cancel", text)
            out["reply_code"] = "cancel_recorded"
        else:
            refuse("cannot_cancel")

    if plain is not None:
        out["reply_code"] = plain
    elif modal:
        _modal_step(state, row, flags, out, low, intent, route, store_order, after_valid_order,
                    date_answer, record_cancel, record_reschedule)
    elif intent == "complaint_existing":
        flags.add("new_existing_complaint")
        out["reply_code"] = "ask_complaint_has_order"
    elif "new_existing_complaint" in flags:
        flags.discard("new_existing_complaint")
        if low == "y":
            flags.add("order_id_complaint")
            out["reply_code"] = "list_orders_for_complaint"
        elif low == "n":
            flags.add("new_complaint_reason")
            out["reply_code"] = "ask_complaint_text"
        else:
            out["reply_code"] = "main_menu"
    elif "order_id_complaint" in flags:
        if low == "exit":
            flags.discard("order_id_complaint")
            out["reply_code"] = "exited"
        elif not row["valid"]:
            out["reply_code"] = "invalid_order_id"
        else:
            store_order()
            flags.discard("order_id_complaint")
            flags.add("existing_complaint_reason")
            out["reply_code"] = "ask_complaint_reason"
    elif "existing_complaint_reason" in flags:
        flags.discard("existing_complaint_reason")
        if low == "exit":
            out["reply_code"] = "exited"
        else:
            emit("complaint", text)
            out["reply_code"] = "complaint"
    elif "new_complaint_reason" in flags:
        flags.discard("new_complaint_reason")
        out["reply_code"] = "exited" if low == "exit" else "general_complaint"
        if low != "exit":
            out["command_reason"] = text
    elif route in ORDER_ROUTES:
        flags.add("order_id")
        state["intent"] = intent
        out["reply_code"] = "list_orders"
    else:
        handled = False
        if "order_id" in flags:
            handled = True
            if low == "exit":
                flags.discard("order_id")
                out["reply_code"] = "exited"
            elif not row["valid"]:
                out["reply_code"] = "invalid_order_id"
            else:
                flags.discard("order_id")
                handled = after_valid_order()
        if not handled:
            if "reason" in flags:
                record_cancel()
            elif "reschedule_date" in flags:
                if low == "exit":
                    flags.discard("reschedule_date")
                    out["reply_code"] = "exited"
                else:
                    date_answer()
            elif "reason_reschedule" in flags:
                record_reschedule()
            elif state["intent"] == "other_request" and out["order_id"] is not None:
                out["reply_code"] = "other_request_details"
            else:
                out["reply_code"] = "fallback"

    state["flags"] = sorted(flags)
    out["pending"] = ",".join(state["flags"]) or None
    return out


def _modal_step(state, row, flags, out, low, intent, route, store_order, after_valid_order,
                date_answer, record_cancel, record_reschedule):
    """The older console flow: prompts are answered without classifying the answer."""
    if state["ended"]:
        out["reply_code"] = "session_ended"
    elif "order_id" in flags:
        if low == "exit":
            flags.discard("order_id")
            out["reply_code"] = "exited"
        elif not row["valid"]:
            out["reply_code"] = "invalid_order_id"
        else:
            flags.discard("order_id")
            if state["intent"] == "other_request":
                store_order()
                out["reply_code"] = "other_request_details"
            else:
                after_valid_order()
    elif "existing_complaint_reason" in flags:
        flags.discard("existing_complaint_reason")
        out["reply_code"] = "exited" if low == "exit" else "canned_complaint"
    elif "reason" in flags:
        record_cancel()
    elif "reschedule_date" in flags:
        if low == "exit":
            flags.discard("reschedule_date")
            out["reply_code"] = "exited"
        else:
            date_answer()
    elif "reason_reschedule" in flags:
        record_reschedule()
    elif low == "exit":
        state["ended"] = True
        out["reply_code"] = "session_ended"
    elif route in ORDER_ROUTES or intent == "complaint_existing":
        flags.add("order_id")
        state["intent"] = intent
        out["reply_code"] = "list_orders"


def _values(column: pa.Array) -> list:
    """The values of a column; missing ones are None and whole numbers stay exact."""
    # NumPy is quicker, but has no missing whole numbers.
    exact = column.null_count == 0 or pa.types.is_string(column.type) or pa.types.is_date(column.type)
    return column.to_numpy(zero_copy_only=False).tolist() if exact else column.to_pylist()


def _without_copies(batch: pa.RecordBatch, last: tuple | None) -> pa.RecordBatch:
    """Leave out repeated deliveries, which follow their message; ``last`` is the (session, message) before."""
    places = list(zip(_values(batch.column("session_id")), _values(batch.column("message_id"))))
    kept = [place != before or place[1] is None for place, before in zip(places, [last, *places])]
    return batch if all(kept) else batch.filter(pa.array(kept))


def _in_dialog(batch: pa.RecordBatch, session: str | None, state: dict | None, modal: bool) -> np.ndarray:
    """Positions of the messages from the first one of their session that may open a prompt or end the chat.

    The messages before them all have plain replies and leave no state.
    """
    opens = pc.or_kleene(pc.is_in(batch.column("route"), pa.array(ORDER_ROUTES)),
                         pc.equal(batch.column("intent"), "complaint_existing"))
    if modal:
        opens = pc.or_kleene(opens, pc.equal(pc.utf8_lower(batch.column("text")), "exit"))
    opens = pc.fill_null(opens, False).to_numpy(zero_copy_only=False).copy()
    sessions = np.array(_values(batch.column("session_id")), dtype=object)
    opens[0] |= state is not None and sessions[0] == session
    rows = np.arange(len(sessions))
    starts = np.maximum.accumulate(np.where(np.append(True, sessions[1:] != sessions[:-1]), rows, 0))
    return np.flatnonzero(np.maximum.accumulate(np.where(opens, rows, -1)) >= starts)


def _replay_batch(batch: pa.RecordBatch, session: str | None, state: dict | None, modal: bool) -> tuple:
    """Run session-sorted messages through the rules; returns their replies and the last session with its state.

    ``session`` and ``state`` are those that the messages before ended with; a
    session without any prompt so far has no state.
    """
    types = {"BIGINT": pa.int64(), "INT": pa.int32(), "DATE": pa.date32(), "STRING": pa.string(), "BOOLEAN": pa.bool_()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, _PYTHON_SCHEMA.split(", "))])
    batch = pa.RecordBatch.from_arrays([c.cast(pa.string()) if pa.types.is_null(c.type) else c for c in batch.columns],
                                       names=batch.schema.names)
    names, size = batch.schema.names, batch.num_rows
    live = _in_dialog(batch, session, state, modal)
    columns = [_values(c) for c in batch.take(pa.array(live)).columns]
    sessions, texts, intents, routes = (columns[names.index(c)] for c in ("session_id", "text", "intent", "route"))
    results = {name: [None] * len(live) for name in schema.names if name not in names and name != "said"}
    codes, pending = results["reply_code"], results["pending"]
    for i in range(len(live)):
        if state is None or sessions[i] != session:
            session, state = sessions[i], new_state()
        code = plain_reply(state, texts[i], intents[i], routes[i], modal)
        if code is not None:
            codes[i] = code
            if state["flags"]:
                pending[i] = ",".join(state["flags"])
            continue
        for name, value in step(state, {name: c[i] for name, c in zip(names, columns)}, modal).items():
            if value is not None:
                results[name][i] = value
    if not len(live) or live[-1] != size - 1:
        session, state = batch.column("session_id")[-1].as_py(), None
    # A missing row number takes a missing value.
    kept = pc.if_else(pc.equal(batch.column("revisable"), 1), pa.array(range(size), pa.int64()), None)
    place = np.full(size, -1)
    place[live] = np.arange(len(live))
    place = pa.array(place, mask=place < 0)
    route = batch.column("route")
    plain = pc.if_else(pc.is_in(route, pa.array(CATALOG_ROUTES)), route, "fallback")
    arrays = []
    for field in schema:
        if field.name in results:
            made = pa.array(results[field.name], field.type).take(place)
            arrays.append(pc.coalesce(made, plain) if field.name == "reply_code" else made)
        elif field.name in _KEPT:
            arrays.append(batch.column(field.name).take(kept))
        else:
            arrays.append(batch.column("text" if field.name == "said" else field.name))
    return pa.RecordBatch.from_arrays(arrays, schema=schema), session, state


def replay_sessions(inputs: DataFrame, modal: bool = False) -> DataFrame:
    """One output row per message: reply code, answered fields and emitted command.

    Turns are hash-partitioned by session and sorted by (session, ts, seq,
    message_id) inside each partition, so every session arrives as one
    contiguous run.  ``mapInArrow`` then streams through the partition
    holding only the current session's state -- no session is ever
    gathered into one in-memory group.

    Changes made in other sessions count as far as ``inputs`` names them in
    ``SEEN_COLUMNS``.  ``checked_order`` and ``checked_status`` tell which
    order a reply looked up and the change it found, if any; ``said`` is the
    customer's text.  Repeated deliveries of a message get one reply.
    """
    return replay_for_log(inputs, modal).select(*REPLY_COLUMNS)


def replay_for_log(inputs: DataFrame, modal: bool = False, even: bool = False) -> DataFrame:
    """The replies of :func:`replay_sessions` with what is needed to replay sessions again.

    Only sessions that ask for a change and name an order can look one up: these
    are ``revisable`` and keep their messages in the columns of ``KEPT_SCHEMA``.

    ``even`` keeps all shuffle partitions apart.  It is for many messages: the
    rules take far longer than reading, and a few merged partitions would leave
    cores idle at the end.
    """

    def run(batches):
        session, state, last = None, None, None
        for batch in batches:
            batch = _without_copies(batch, last)
            if batch.num_rows:
                last = batch.column("session_id")[-1].as_py(), batch.column("message_id")[-1].as_py()
                replies, session, state = _replay_batch(batch, session, state, modal)
                yield replies

    # The window finds the rows as they are dealt and sorted already.
    session = Window.partitionBy("session_id")
    asks, names = F.max(F.col("intent").isin(*CHANGE_REQUESTS)).over(session), F.max("valid").over(session)
    tasks = [int(inputs.sparkSession.conf.get("spark.sql.shuffle.partitions"))] if even else []
    return _timestamps(
        _micros(inputs)
        .repartition(*tasks, "session_id")
        .sortWithinPartitions("session_id", "ts", "seq", "message_id")
        .withColumn("revisable", F.coalesce(asks & names, F.lit(False)).cast("int"))
        .mapInArrow(run, _PYTHON_SCHEMA)
    )


def emitted_commands(replies: DataFrame) -> DataFrame:
    """Order commands emitted by the dialogs, shaped like the command log."""
    return replies.where(F.col("command_kind").isNotNull()).select(
        F.col("message_id").alias("command_id"),
        "order_id",
        "user_id",
        "ts",
        F.col("command_kind").alias("kind"),
        F.col("command_new_date").alias("new_date"),
        F.col("command_reason").alias("reason"),
    )


def general_complaints(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """Complaints made without an order: the latest per session."""
    recorded = replies.where(F.col("reply_code") == "general_complaint").join(
        messages.select("message_id", "text"), "message_id"
    )
    latest = F.max_by(F.struct("message_id", "ts", "text"), F.struct("seq", "message_id"))
    return recorded.groupBy("user_id", "session_id").agg(latest.alias("c")).select(
        "user_id", "session_id", F.col("c.message_id").alias("message_id"), F.col("c.ts").alias("ts"),
        F.col("c.text").alias("text"),
    )


def final_replies(replies: DataFrame) -> DataFrame:
    """(message_id, reply, pending, command, order_id, new_date, reason), one row per message.

    ``pending`` lists the prompts left open after the message, each named by
    the reply that asks it.
    """
    names = F.create_map(*[F.lit(x) for pair in PROMPT_REPLIES.items() for x in pair])
    flags = F.split(F.coalesce("pending", F.lit("")), ",")
    return replies.select(
        "message_id",
        F.col("reply_code").alias("reply"),
        F.array_compact(F.transform(flags, lambda flag: F.try_element_at(names, flag))).alias("pending"),
        F.col("command_kind").alias("command"),
        "order_id",
        F.col("command_new_date").alias("new_date"),
        F.col("command_reason").alias("reason"),
    )
