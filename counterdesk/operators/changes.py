"""Order changes: judge logged cancellations, reschedules and complaints, apply them.

Rules, per order, in (ts, command_id) order:

* fixed refusals first: ``unknown_order`` (no row has exactly that
  order_id), ``not_changeable`` (a cancel or reschedule of an order past
  Order Placement / Order Confirmation), ``bad_date`` (a reschedule whose
  new date is not 1 to 3 days after the expected delivery date);
* of the remaining commands, complaints are always accepted; a cancel or
  reschedule is accepted exactly when the previous remaining command of the
  order is a complaint, or there is none and the exported updated_status is
  not already cancelled or rescheduled; otherwise ``already_changed``.

That "previous remaining command" rule equals a step-by-step fold, because
a complaint unlocks an order and an accepted cancel or reschedule locks it.
It needs only the previous command, so it is a ``lag`` -- computed in two
levels so that an order with a huge command log is not one task: ``lag``
within (order, hour) buckets, and the last command of the previous
non-empty bucket for each bucket's first command.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterdesk.functions.dates import utc_day
from counterdesk.operators.orders import CHANGEABLE_STATUSES, LOCKING_UPDATES, first_order_rows, in_window, order_facts
from counterdesk.sources.orders import TYPED_ORDERS_SQL
from counterdesk.sources.tables import distinct_commands

UPDATED_STATUS = {
    "cancel": "order cancelled",
    "reschedule": "order rescheduled",
    "complaint": "order complaint",
}
BUCKET_MICROS = 3_600_000_000


def command_outcomes(
    commands: DataFrame, orders: DataFrame, min_days: int | None = 1, max_days: int = 3
) -> DataFrame:
    """(command_id, order_id, kind, ts, new_date, reason, outcome) for distinct commands."""
    facts = order_facts(orders).select(
        "order_id",
        F.col("status").alias("_status"),
        F.col("expected_date_of_delivery").alias("_expected"),
        F.col("updated_status").alias("_updated"),
        F.lit(True).alias("_known"),
    )
    cmds = distinct_commands(commands).join(facts, "order_id", "left")
    day_diff = F.datediff(F.col("new_date"), F.col("_expected"))
    changing = F.col("kind").isin("cancel", "reschedule")
    fixed = (
        F.when(F.col("_known").isNull(), F.lit("unknown_order"))
        .when(changing & ~F.coalesce(F.col("_status").isin(*CHANGEABLE_STATUSES), F.lit(False)),
              F.lit("not_changeable"))
        .when(
            (F.col("kind") == "reschedule")
            & (day_diff.isNull() | ~F.coalesce(in_window(day_diff, min_days, max_days), F.lit(False))),
            F.lit("bad_date"),
        )
    )
    judged = cmds.withColumn("_fixed", fixed).withColumn(
        "_bucket", F.floor(F.unix_micros("ts") / F.lit(BUCKET_MICROS))
    )
    remaining = judged.where(F.col("_fixed").isNull())
    order_key = F.struct("ts", "command_id")
    in_bucket = Window.partitionBy("order_id", "_bucket").orderBy("ts", "command_id")
    remaining = remaining.withColumn("_prev", F.lag("kind").over(in_bucket))
    bucket_last = remaining.groupBy("order_id", "_bucket").agg(
        F.max_by("kind", order_key).alias("_last")
    )
    bucket_prev = bucket_last.withColumn(
        "_prev_bucket", F.lag("_last").over(Window.partitionBy("order_id").orderBy("_bucket"))
    ).drop("_last")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket"))
    starts_open = ~F.coalesce(F.col("_updated").isin(*LOCKING_UPDATES), F.lit(False))
    accepted = (
        (F.col("kind") == "complaint")
        | (prev == F.lit("complaint"))
        | (prev.isNull() & starts_open)
    )
    decided = remaining.join(bucket_prev, ["order_id", "_bucket"]).withColumn(
        "outcome", F.when(accepted, F.lit("accepted")).otherwise(F.lit("already_changed"))
    )
    cols = ["command_id", "order_id", "user_id", "kind", "ts", "new_date", "reason", "outcome"]
    refused = judged.where(F.col("_fixed").isNotNull()).withColumn("outcome", F.col("_fixed"))
    return refused.select(*cols).unionByName(decided.select(*cols))


def _written_status(kind: F.Column) -> F.Column:
    """The change status that an accepted command of this kind writes."""
    pairs = [F.lit(x) for pair in UPDATED_STATUS.items() for x in pair]
    return F.element_at(F.create_map(*pairs), kind)


def _written_date(kind: F.Column, new_date: F.Column, ts: F.Column) -> F.Column:
    """The new delivery day of a reschedule, else the day of the command."""
    return F.when(kind == "reschedule", new_date).otherwise(utc_day(ts))


def last_accepted(outcomes: DataFrame) -> DataFrame:
    """Per order: the update written by its last accepted command, and how many were accepted."""
    acc = outcomes.where(F.col("outcome") == "accepted")
    last = F.max_by(
        F.struct("kind", "ts", "new_date", "reason"), F.struct("ts", "command_id")
    )
    return (
        acc.groupBy("order_id")
        .agg(last.alias("_c"), F.count(F.lit(1)).alias("n_accepted"))
        .select(
            "order_id",
            "n_accepted",
            _written_status(F.col("_c.kind")).alias("_new_status"),
            _written_date(F.col("_c.kind"), F.col("_c.new_date"), F.col("_c.ts")).alias("_new_date"),
            F.col("_c.reason").alias("_new_reason"),
        )
    )


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Orders with every row of a changed order carrying its last accepted update."""
    j = orders.join(changes.drop("n_accepted"), "order_id", "left")
    changed = F.col("_new_status").isNotNull()
    return j.select(
        *[
            F.when(changed, F.col("_new_status")).otherwise(F.col("updated_status")).alias(c)
            if c == "updated_status"
            else F.when(changed, F.col("_new_date")).otherwise(F.col("updated_status_date")).alias(c)
            if c == "updated_status_date"
            else F.when(changed, F.col("_new_reason")).otherwise(F.col("updated_status_reason")).alias(c)
            if c == "updated_status_reason"
            else F.col(c)
            for c in orders.columns
        ]
    )


def outcomes_daily(outcomes: DataFrame) -> DataFrame:
    """Commands per UTC day, kind and outcome."""
    return outcomes.groupBy(utc_day("ts").alias("day"), "kind", "outcome").agg(
        F.count(F.lit(1)).alias("n_commands")
    )


def current_state(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """One current row per order number after the accepted commands."""
    firsts = (
        snapshot.groupBy("order_id")
        .agg(
            F.min_by(
                F.struct(
                    "user_id",
                    "status",
                    "expected_date_of_delivery",
                    "updated_status",
                    "updated_status_date",
                    "updated_status_reason",
                ),
                F.col("row_pos"),
            ).alias("_r"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .select("order_id", "_r.*", "n_rows")
    )
    return firsts.join(changes.select("order_id", "n_accepted"), "order_id", "left").select(
        "order_id",
        "user_id",
        "status",
        "expected_date_of_delivery",
        "updated_status",
        "updated_status_date",
        "updated_status_reason",
        "n_rows",
        F.coalesce("n_accepted", F.lit(0)).cast("bigint").alias("n_accepted"),
    )


def change_history(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every version of each order's change status, and when it held.

    Version 0 is the exported state of the order's first row; each accepted
    command adds one, in (ts, command_id) order.  Versions are numbered within
    hour buckets first and the buckets are chained after that, so an order with
    a very long log is not one task.
    """
    accepted = outcomes.where("outcome = 'accepted'").withColumn(
        "_bucket", F.floor(F.unix_micros("ts") / F.lit(BUCKET_MICROS))
    )
    in_bucket = Window.partitionBy("order_id", "_bucket").orderBy("ts", "command_id")
    by_bucket = Window.partitionBy("order_id").orderBy("_bucket")
    buckets = (
        accepted.groupBy("order_id", "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_first"))
        .select(
            "order_id",
            "_bucket",
            F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
            F.lead("_first").over(by_bucket).alias("_next_first"),
        )
    )
    changed = (
        accepted.withColumn("_at", F.row_number().over(in_bucket))
        .withColumn("_next", F.lead("ts").over(in_bucket))
        .join(buckets, ["order_id", "_bucket"])
        .select(
            "order_id",
            (F.col("_before") + F.col("_at")).cast("bigint").alias("version"),
            "command_id",
            F.col("ts").alias("valid_from"),
            F.coalesce("_next", "_next_first").alias("valid_to"),
            _written_status(F.col("kind")).alias("updated_status"),
            _written_date(F.col("kind"), F.col("new_date"), F.col("ts")).alias("updated_status_date"),
            F.col("reason").alias("updated_status_reason"),
        )
    )
    first_change = accepted.groupBy("order_id").agg(F.min("ts").alias("valid_to"))
    exported = first_order_rows(
        orders, ["order_id"], ["updated_status", "updated_status_date", "updated_status_reason"]
    ).join(first_change, "order_id", "left")
    return exported.select(
        "order_id",
        F.lit(0).cast("bigint").alias("version"),
        F.lit(None).cast("bigint").alias("command_id"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        "valid_to",
        "updated_status",
        "updated_status_date",
        "updated_status_reason",
    ).unionByName(changed)


def _outcomes_sql() -> str:
    return f"""
WITH c AS (SELECT DISTINCT * FROM order_commands),
typed AS ({TYPED_ORDERS_SQL}),
firsts AS (SELECT order_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1),
f AS (SELECT t.* FROM firsts JOIN typed t ON t.row_pos = firsts.row_pos),
j AS (
  SELECT c.*, f.order_id AS known, f.status AS o_status, f.updated_status AS o_updated,
    c.new_date - f.expected_date_of_delivery AS day_diff
  FROM c LEFT JOIN f ON f.order_id = c.order_id),
fixed AS (
  SELECT *, CASE
    WHEN known IS NULL THEN 'unknown_order'
    WHEN kind IN ('cancel', 'reschedule')
         AND NOT coalesce(o_status IN ('Order Placement', 'Order Confirmation'), false) THEN 'not_changeable'
    WHEN kind = 'reschedule' AND (day_diff IS NULL OR day_diff NOT BETWEEN 1 AND 3) THEN 'bad_date'
    END AS refusal
  FROM j),
remaining AS (
  SELECT *, lag(kind) OVER (PARTITION BY order_id ORDER BY ts, command_id) AS prev
  FROM fixed WHERE refusal IS NULL)
SELECT command_id, order_id, kind, ts, new_date, reason, refusal AS outcome FROM fixed WHERE refusal IS NOT NULL
UNION ALL
SELECT command_id, order_id, kind, ts, new_date, reason,
  CASE WHEN kind = 'complaint' OR prev = 'complaint'
         OR (prev IS NULL AND NOT coalesce(o_updated IN ('order cancelled', 'order rescheduled'), false))
       THEN 'accepted' ELSE 'already_changed' END
FROM remaining
"""


COMMAND_OUTCOMES_SQL = _outcomes_sql()

APPLY_ORDER_COMMANDS_SQL = f"""
WITH o AS ({COMMAND_OUTCOMES_SQL})
SELECT command_id, order_id, kind, outcome FROM o
"""

COMMAND_OUTCOMES_DAILY_SQL = f"""
WITH o AS ({COMMAND_OUTCOMES_SQL})
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, kind, outcome, count(*) AS n_commands
FROM o GROUP BY 1, 2, 3
"""


def _current_state_sql() -> str:
    return f"""
WITH o AS ({COMMAND_OUTCOMES_SQL}),
acc AS (SELECT * FROM o WHERE outcome = 'accepted'),
last AS (
  SELECT order_id, count(*) AS n_accepted,
    arg_max(kind, (ts, command_id)) AS kind, arg_max(ts, (ts, command_id)) AS ts,
    arg_max(new_date, (ts, command_id)) AS new_date, arg_max(reason, (ts, command_id)) AS reason,
    arg_max_null(reason, (ts, command_id)) AS reason_or_null
  FROM acc GROUP BY order_id),
typed AS ({TYPED_ORDERS_SQL}),
firsts AS (SELECT order_id, min(row_pos) AS row_pos, count(*) AS n_rows FROM shop_orders GROUP BY 1)
SELECT f.order_id, t.user_id, t.status, t.expected_date_of_delivery,
  CASE WHEN l.order_id IS NULL THEN t.updated_status
       ELSE CASE l.kind WHEN 'cancel' THEN 'order cancelled' WHEN 'reschedule' THEN 'order rescheduled'
                        ELSE 'order complaint' END END AS updated_status,
  CASE WHEN l.order_id IS NULL THEN t.updated_status_date
       WHEN l.kind = 'reschedule' THEN l.new_date
       ELSE CAST(timezone('UTC', l.ts) AS DATE) END AS updated_status_date,
  CASE WHEN l.order_id IS NULL THEN t.updated_status_reason ELSE l.reason_or_null END AS updated_status_reason,
  f.n_rows, coalesce(l.n_accepted, 0) AS n_accepted
FROM firsts f JOIN typed t ON t.row_pos = f.row_pos
LEFT JOIN last l ON l.order_id = f.order_id
"""


ORDER_CURRENT_STATE_SQL = _current_state_sql()

ORDER_CHANGE_HISTORY_SQL = f"""
WITH o AS ({COMMAND_OUTCOMES_SQL}),
typed AS ({TYPED_ORDERS_SQL}),
firsts AS (SELECT order_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1),
v AS (
  SELECT t.order_id, NULL AS command_id, NULL AS valid_from, t.updated_status, t.updated_status_date,
    t.updated_status_reason
  FROM firsts f JOIN typed t ON t.row_pos = f.row_pos
  UNION ALL
  SELECT order_id, command_id, ts,
    CASE kind WHEN 'cancel' THEN 'order cancelled' WHEN 'reschedule' THEN 'order rescheduled'
              ELSE 'order complaint' END,
    CASE WHEN kind = 'reschedule' THEN new_date ELSE CAST(timezone('UTC', ts) AS DATE) END, reason
  FROM o WHERE outcome = 'accepted')
SELECT order_id, row_number() OVER w - 1 AS version, command_id, valid_from, lead(valid_from) OVER w AS valid_to,
  updated_status, updated_status_date, updated_status_reason
FROM v WINDOW w AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST, command_id)
"""
