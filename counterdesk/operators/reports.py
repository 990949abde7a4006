"""Reports over chat traffic, browse requests and orders.

Approximate distinct counts use HyperLogLog++ (``approx_count_distinct``)
and quantiles use Greenwald-Khanna sketches (``percentile_approx``): both
are partial aggregates merged after the shuffle, so a hot group (the busy
account, a popular category) never has to be materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterdesk.functions.dates import utc_day

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
LATENESS_SECONDS = 3600


def approx_distinct_askers(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per category asked in the browse screens: requests, and approximate distinct askers."""
    asks = requests.where(
        F.col("facet").isin("details", "price", "offer") & F.col("category").isNotNull()
    )
    return asks.groupBy(F.lower("category").alias("category_key")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
    )


APPROX_DISTINCT_ASKERS_EXACT_SQL = """
SELECT lower(category) AS category_key, count(*) AS n_requests, count(DISTINCT user_id) AS users
FROM browse_requests WHERE facet IN ('details', 'price', 'offer') AND category IS NOT NULL
GROUP BY 1
"""


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per status: count of order values, and approximate median and 90th percentile."""
    q = F.percentile_approx("order_value", [0.5, 0.9], accuracy)
    return (
        orders.where(F.col("order_value").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_values"), q.alias("q"))
        .select(
            "status",
            "n_values",
            F.col("q")[0].cast("decimal(12,2)").alias("p50"),
            F.col("q")[1].cast("decimal(12,2)").alias("p90"),
        )
    )


def approx_daily_active_chatters(messages: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day: messages (exact) and approximate distinct chatting customers."""
    return messages.groupBy(utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("user_id", rsd).cast("bigint").alias("approx_users"),
    )


APPROX_DAILY_ACTIVE_CHATTERS_EXACT_SQL = """
WITH m AS (SELECT DISTINCT message_id, user_id, ts FROM turns)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_messages, count(DISTINCT user_id) AS users
FROM m GROUP BY 1
"""


def session_summary(messages: DataFrame) -> DataFrame:
    """Per session: customer, size, first and last time, button presses, first intent."""
    return messages.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("button_intent").alias("n_buttons"),
        F.max("seq").alias("max_seq"),
        F.min_by("button_intent", F.struct("seq", "message_id")).alias("first_intent"),
    )


SESSION_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT * FROM turns)
SELECT session_id, min(user_id) AS user_id, count(*) AS n_messages, min(ts) AS first_ts,
       max(ts) AS last_ts, count(button_intent) AS n_buttons, max(seq) AS max_seq,
       arg_min_null(button_intent, (seq, message_id)) AS first_intent
FROM m GROUP BY session_id
"""


def late_turn_report(messages: DataFrame, lateness_seconds: int = LATENESS_SECONDS) -> DataFrame:
    """Per UTC day of sending: messages, late arrivals, and the largest delay in seconds."""
    delay = F.floor((F.unix_micros("received_ts") - F.unix_micros("ts")) / F.lit(1_000_000))
    return (
        messages.withColumn("_delay", delay)
        .groupBy(utc_day("ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(F.col("_delay") > lateness_seconds, 1)).alias("n_late"),
            F.max("_delay").cast("bigint").alias("max_delay_seconds"),
        )
    )


LATE_TURN_REPORT_SQL = """
WITH m AS (SELECT DISTINCT message_id, ts, received_ts FROM turns),
d AS (SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
             CAST(floor((epoch_us(received_ts) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS delay FROM m)
SELECT day, count(*) AS n_messages, count(*) FILTER (WHERE delay > 3600) AS n_late,
       max(delay) AS max_delay_seconds
FROM d GROUP BY day
"""
