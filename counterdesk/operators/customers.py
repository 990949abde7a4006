"""One service record per customer, from orders, order changes, chats and catalogue requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterdesk.operators.changes import COMMAND_OUTCOMES_SQL, ORDER_CURRENT_STATE_SQL
from counterdesk.operators.tiers import CUSTOMER_TIER_SQL

COUNTS = ["n_orders", "n_cancelled", "n_rescheduled", "n_complaints", "n_refused", "n_sessions", "n_requests"]


def service_profile(
    tiers: DataFrame, order_state: DataFrame, outcomes: DataFrame, turns: DataFrame, requests: DataFrame
) -> DataFrame:
    """One row per customer of ``tiers``; counts are 0 where the customer did nothing.

    Every table is summed up per customer before it is joined, with partial
    sums ahead of the shuffle, so a very busy account costs no more than others.
    """

    def with_status(status: str) -> F.Column:
        return F.count(F.when(F.col("updated_status") == status, 1))

    orders = order_state.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        with_status("order cancelled").alias("n_cancelled"),
        with_status("order rescheduled").alias("n_rescheduled"),
        with_status("order complaint").alias("n_complaints"),
    )
    refused = outcomes.where("outcome <> 'accepted'").groupBy("user_id").agg(F.count(F.lit(1)).alias("n_refused"))
    chats = (
        turns.groupBy("user_id", "session_id")
        .agg(F.max("ts").alias("ts"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.max("ts").alias("last_message_ts"))
    )
    asked = requests.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_requests"))
    profile = tiers.select("user_id", "tier")
    for part in (orders, refused, chats, asked):
        profile = profile.join(part, "user_id", "left")
    return profile.fillna(0, COUNTS).select("user_id", "tier", *COUNTS[:6], "last_message_ts", COUNTS[6])


CUSTOMER_SERVICE_PROFILE_SQL = f"""
WITH tiers AS ({CUSTOMER_TIER_SQL}),
state AS ({ORDER_CURRENT_STATE_SQL}),
outcomes AS ({COMMAND_OUTCOMES_SQL}),
refused AS (
  SELECT c.user_id, count(DISTINCT c.command_id) AS n
  FROM order_commands c JOIN outcomes o ON o.command_id = c.command_id
  WHERE o.outcome <> 'accepted' GROUP BY 1),
orders AS (
  SELECT user_id, count(*) AS n, count(*) FILTER (updated_status = 'order cancelled') AS n_cancelled,
    count(*) FILTER (updated_status = 'order rescheduled') AS n_rescheduled,
    count(*) FILTER (updated_status = 'order complaint') AS n_complaints
  FROM state GROUP BY 1),
chats AS (SELECT user_id, count(DISTINCT session_id) AS n, max(ts) AS last_ts FROM turns GROUP BY 1),
asked AS (SELECT user_id, count(*) AS n FROM browse_requests GROUP BY 1)
SELECT t.user_id, t.tier, coalesce(o.n, 0), coalesce(o.n_cancelled, 0), coalesce(o.n_rescheduled, 0),
  coalesce(o.n_complaints, 0), coalesce(r.n, 0), coalesce(c.n, 0), c.last_ts, coalesce(a.n, 0)
FROM tiers t LEFT JOIN orders o USING (user_id) LEFT JOIN refused r USING (user_id)
LEFT JOIN chats c USING (user_id) LEFT JOIN asked a USING (user_id)
"""
