"""Orders that staff should look after, and merging a newer order export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterdesk.operators.changes import ORDER_CURRENT_STATE_SQL
from counterdesk.operators.orders import ORDER_ANSWERS_SQL, first_order_rows
from counterdesk.sources.orders import TYPED_ORDERS_SQL

#: Status -> what is promised, and the column with its day.  All others but a done delivery promise delivery.
PROMISES = {
    "Refund request received": ("refund", "expected_date_of_refund"),
    "Return request received": ("return", "expected_date_of_return_pickup"),
    "Replacement request raised": ("replacement", "expected_date_of_replacement"),
}
DELIVERED = "Order Delivery"
UPDATES = ("updated_status", "updated_status_date", "updated_status_reason")


def overdue_orders(
    orders: DataFrame, state: DataFrame, answers: DataFrame, messages: DataFrame, as_of: dt.date | None
) -> DataFrame:
    """Orders whose promised day lies before ``as_of``, with the questions asked about them in chat.

    ``orders`` is the typed export, ``state`` one current row per order, and
    ``answers`` the answered order questions, whose times are in ``messages``.
    A rescheduled order is promised for its new day; cancelled and delivered
    orders, and those without a readable day, are left out.
    """
    first = first_order_rows(orders, ["order_id"], ["user_id", "status", "expected_date_of_delivery", *(d for _, d in PROMISES.values())])
    known = first.join(state.select("order_id", "updated_status", "updated_status_date"), "order_id")
    promise, due = F.when(F.col("status") == DELIVERED, None), F.when(F.col("status") == DELIVERED, None)
    for status, (name, day) in PROMISES.items():
        promise, due = promise.when(F.col("status") == status, name), due.when(F.col("status") == status, F.col(day))
    due = due.when(F.col("updated_status") == "order rescheduled", F.col("updated_status_date"))
    late = (
        known.select(
            "order_id", "user_id", "status", promise.otherwise("delivery").alias("promise"),
            due.otherwise(F.col("expected_date_of_delivery")).alias("due_date"), "updated_status",
        )
        .where(~F.col("updated_status").eqNullSafe("order cancelled") & (F.col("due_date") < F.lit(as_of).cast("date")))
        .withColumn("days_late", F.datediff(F.lit(as_of).cast("date"), "due_date"))
    )
    asked = (
        answers.select("order_id", "message_id")
        .join(messages.select("message_id", "ts"), "message_id")
        .groupBy("order_id")
        .agg(F.count("*").alias("n_questions"), F.max("ts").alias("last_asked_ts"))
    )
    return late.join(asked, "order_id", "left").select(
        "order_id", "user_id", "status", "promise", "due_date", "days_late",
        F.coalesce("n_questions", F.lit(0)).cast("long").alias("n_questions"), "last_asked_ts",
    )


def merge_order_export(standing: DataFrame, newer: DataFrame) -> DataFrame:
    """Bring the standing order table up to date with a newer typed export.

    Changes that customers made in chat (``n_accepted`` > 0) stay.  ``change``
    says whether an order is new, updated, the same, or absent from the export,
    in which case its standing row is kept.
    """
    columns = ["user_id", "status", "expected_date_of_delivery", *UPDATES]
    old = standing.select("order_id", F.struct(*columns).alias("old"), (F.col("n_accepted") > 0).alias("changed_in_chat"))
    new = first_order_rows(newer, ["order_id"], columns).select("order_id", F.struct(*columns).alias("new"))
    both = old.join(new, "order_id", "full")
    keeps = F.coalesce("changed_in_chat", F.lit(False))
    merged = F.struct(
        *(F.when(keeps, F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c) if c in UPDATES else F.col(f"new.{c}") for c in columns)
    )
    merged = both.withColumn("merged", F.when(F.col("new").isNull(), F.col("old")).otherwise(merged))
    change = (
        F.when(F.col("new").isNull(), "absent")
        .when(F.col("old").isNull(), "new")
        .when(F.col("merged").eqNullSafe(F.col("old")), "same")
        .otherwise("updated")
    )
    return merged.select("order_id", change.alias("change"), "merged.*")


OVERDUE_ORDERS_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL}),
firsts AS (SELECT order_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1),
state AS ({ORDER_CURRENT_STATE_SQL}),
day AS (SELECT max(CAST(timezone('UTC', ts) AS DATE)) AS as_of FROM turns),
asked AS (
  SELECT a.order_id, count(*) AS n, max(m.ts) AS last_ts
  FROM ({ORDER_ANSWERS_SQL}) a JOIN (SELECT DISTINCT message_id, ts FROM turns) m USING (message_id) GROUP BY 1),
due AS (
  SELECT t.order_id, t.user_id, t.status,
    CASE t.status WHEN 'Refund request received' THEN 'refund' WHEN 'Return request received' THEN 'return'
      WHEN 'Replacement request raised' THEN 'replacement' ELSE 'delivery' END AS promise,
    CASE t.status WHEN 'Refund request received' THEN t.expected_date_of_refund
      WHEN 'Return request received' THEN t.expected_date_of_return_pickup
      WHEN 'Replacement request raised' THEN t.expected_date_of_replacement
      WHEN 'Order Delivery' THEN NULL
      ELSE CASE WHEN s.updated_status = 'order rescheduled' THEN s.updated_status_date
        ELSE t.expected_date_of_delivery END END AS due_date
  FROM firsts f JOIN typed t ON t.row_pos = f.row_pos JOIN state s ON s.order_id = f.order_id
  WHERE s.updated_status IS DISTINCT FROM 'order cancelled')
SELECT d.order_id, d.user_id, d.status, d.promise, d.due_date, CAST(as_of - d.due_date AS INTEGER) AS days_late,
  coalesce(a.n, 0) AS n_questions, a.last_ts AS last_asked_ts
FROM due d CROSS JOIN day LEFT JOIN asked a ON a.order_id = d.order_id WHERE d.due_date < as_of
"""
