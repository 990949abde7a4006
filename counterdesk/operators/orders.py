"""Order lookups from chat: order lists, ID validation, lookups, answers, rules.

Order numbers are compared as text, exactly: ``042``, `` 42 `` and ``42``
are different numbers.  When an order_id repeats in the export, "the order"
means its first file row (smallest ``row_pos``); those first rows are found
with a partially aggregated ``min_by`` rather than a window, so an order or
customer with many rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterdesk.functions.dates import parse_request_date
from counterdesk.functions.joins import spread_join
from counterdesk.functions.lists import first_seen_list
from counterdesk.sources.orders import TYPED_ORDERS_SQL

CHANGEABLE_STATUSES = ("Order Placement", "Order Confirmation")
LOCKING_UPDATES = ("order cancelled", "order rescheduled")
ORDER_QUESTIONS = (
    "order_status",
    "expected_delivery_time",
    "expected_date_of_delivery",
    "expected_date_of_refund",
    "expected_date_of_return",
    "expected_date_of_replacement",
)
ORDER_REQUESTS = ("order_cancellation", "order_rescheduling", "other_request")
COMPLAINT = "complaint_existing"
# Which order column answers each order question.
ANSWER_FIELDS = {
    "order_status": "status",
    "expected_delivery_time": "expected_date_of_delivery",
    "expected_date_of_delivery": "expected_date_of_delivery",
    "expected_date_of_refund": "expected_date_of_refund",
    "expected_date_of_return": "expected_date_of_return_pickup",
    "expected_date_of_replacement": "expected_date_of_replacement",
}


def is_exit(text) -> F.Column:
    """The message says ``exit``, in any case, with no trimming."""
    return F.coalesce(F.lower(text) == F.lit("exit"), F.lit(False))


def first_order_rows(orders: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """The first file row per ``keys`` (smallest row_pos), with ``cols``."""
    picked = F.min_by(F.struct("row_pos", *cols), F.col("row_pos"))
    return orders.groupBy(*keys).agg(picked.alias("_r")).select(*keys, "_r.*")


def user_order_list(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each shopper's distinct order numbers in file order, as one string."""
    lists = first_seen_list(orders, ["user_id"], "order_id", out="order_ids", count_out="n_orders")
    return shoppers.select("user_id").join(lists, "user_id", "left").select(
        "user_id",
        F.coalesce("order_ids", F.lit("")).alias("order_ids"),
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
    )


USER_ORDER_LIST_SQL = """
WITH firsts AS (
  SELECT user_id, order_id, min(row_pos) AS first_pos FROM shop_orders GROUP BY 1, 2),
lists AS (
  SELECT user_id, string_agg(order_id, ', ' ORDER BY first_pos) AS order_ids, count(*) AS n
  FROM firsts GROUP BY 1)
SELECT s.user_id, coalesce(l.order_ids, '') AS order_ids, coalesce(l.n, 0) AS n_orders
FROM shoppers s LEFT JOIN lists l ON l.user_id = s.user_id
"""


def owned_pairs(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, user_id) pairs: who owns which order number."""
    return orders.select("order_id", "user_id").distinct()


def validate_orders(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """(message_id, user_id, is_valid): the text is exactly one of the sender's order numbers."""
    pairs = owned_pairs(orders).withColumnRenamed("user_id", "_owner")
    said = messages.where(F.col("text").isNotNull()).select("message_id", "user_id", "text")
    return spread_join(said, pairs, {"text": "order_id", "user_id": "_owner"}, "message_id", "left").select(
        "message_id", "user_id", F.col("order_id").isNotNull().alias("is_valid")
    )


VALIDATE_ORDERS_SQL = """
WITH m AS (SELECT DISTINCT message_id, user_id, text FROM turns WHERE text IS NOT NULL),
p AS (SELECT DISTINCT order_id, user_id FROM shop_orders)
SELECT m.message_id, m.user_id, p.order_id IS NOT NULL AS is_valid
FROM m LEFT JOIN p ON p.order_id = m.text AND p.user_id = m.user_id
"""


def validate_orders_unscoped(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """(message_id, is_valid, owned): the text is any existing order number; owned by the sender?"""
    owners = orders.groupBy("order_id").agg(F.collect_set("user_id").alias("_owners"))
    said = messages.where(F.col("text").isNotNull()).select("message_id", "user_id", "text")
    return spread_join(said, owners, {"text": "order_id"}, "message_id", "left").select(
        "message_id",
        F.col("_owners").isNotNull().alias("is_valid"),
        F.coalesce(F.array_contains("_owners", F.col("user_id")), F.lit(False)).alias("owned"),
    )


VALIDATE_ORDERS_UNSCOPED_SQL = """
WITH m AS (SELECT DISTINCT message_id, user_id, text FROM turns WHERE text IS NOT NULL)
SELECT m.message_id,
       EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = m.text) AS is_valid,
       EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = m.text AND o.user_id = m.user_id) AS owned
FROM m
"""

LOOKUP_COLUMNS = [
    "status",
    "expected_date_of_delivery",
    "expected_date_of_refund",
    "expected_date_of_return_pickup",
    "expected_date_of_replacement",
    "updated_status",
]


def order_lookup(messages: DataFrame, orders: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The sender's order each valid message names: its first file row.

    ``orders`` are typed orders (dates parsed).  Messages that are not one of
    the sender's order numbers give no row.
    """
    cols = cols or LOOKUP_COLUMNS
    firsts = first_order_rows(orders, ["order_id", "user_id"], cols).withColumnRenamed(
        "user_id", "_owner"
    )
    return spread_join(messages, firsts, {"text": "order_id", "user_id": "_owner"}, "message_id").drop("_owner")


def order_lookup_unscoped(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """The order each message names, whoever owns it: the number's first file row.

    Messages whose text is no order number give no row.
    """
    firsts = first_order_rows(
        orders, ["order_id"], ["user_id", "status", "expected_date_of_delivery", "updated_status"]
    ).withColumnRenamed("user_id", "owner_id")
    return spread_join(messages.select("message_id", "text"), firsts, {"text": "order_id"}, "message_id").select(
        "message_id", "order_id", "row_pos", "owner_id", "status", "expected_date_of_delivery", "updated_status"
    )


ORDER_LOOKUP_UNSCOPED_SQL = f"""
WITH typed AS ({TYPED_ORDERS_SQL}),
m AS (SELECT DISTINCT message_id, text FROM turns),
firsts AS (SELECT order_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1)
SELECT m.message_id, t.order_id, t.row_pos, t.user_id AS owner_id, t.status, t.expected_date_of_delivery,
  t.updated_status
FROM m JOIN firsts f ON f.order_id = m.text JOIN typed t ON t.row_pos = f.row_pos
"""


#: Routes whose messages never answer an order question.
CATALOG_ROUTES = ("overview", "category", "price_search")


def order_answers(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Answer each order question with the asked field of the order named next.

    ``messages`` has the ``route`` of each message's button.  Within a session
    (by seq), catalogue and price-search buttons are passed over, whatever
    their text.  The first other later message that is one of the sender's
    order numbers or an interruption (``exit``, or another order question,
    order request or complaint button) decides; an interruption gives no
    answer, even if its text is an order number.

    One pass: each message is left-joined once to the first order row of
    (its text, its sender), and the window's ``first`` carries that order's
    fields along with the next message's id, so no second lookup is needed.
    """
    fields = list(dict.fromkeys(ANSWER_FIELDS.values()))
    firsts = first_order_rows(orders, ["order_id", "user_id"], fields).select(
        F.col("order_id").alias("_order"), F.col("user_id").alias("_owner"), *fields
    )
    m = spread_join(messages, firsts, {"text": "_order", "user_id": "_owner"}, "message_id", "left").withColumn(
        "_valid", F.col("_order").isNotNull()
    )
    interrupt = F.coalesce(is_exit(F.col("text")), F.lit(False)) | F.coalesce(
        F.col("button_intent").isin(*ORDER_QUESTIONS, *ORDER_REQUESTS, COMPLAINT), F.lit(False)
    )
    later = Window.partitionBy("session_id").orderBy("seq", "message_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    shown = [
        (F.col(f) if f == "status" else F.date_format(F.col(f), "yyyy-MM-dd")).alias(f) for f in fields
    ]
    nxt = F.first(
        F.when(
            (F.col("_valid") | interrupt) & ~F.col("route").isin(*CATALOG_ROUTES),
            F.struct(F.col("message_id").alias("id"), (F.col("_valid") & ~interrupt).alias("valid"),
                     F.col("_order").alias("order_id"), *shown),
        ),
        ignorenulls=True,
    ).over(later)
    field = F.create_map(*[x for k, v in ANSWER_FIELDS.items() for x in (F.lit(k), F.lit(v))])
    value = F.coalesce(*[F.when(F.col("field") == f, F.col(f"_next.{f}")) for f in fields])
    return (
        m.withColumn("_next", nxt)
        .where(F.col("button_intent").isin(*ORDER_QUESTIONS) & F.col("_next.valid"))
        .withColumn("field", F.element_at(field, F.col("button_intent")))
        .select(
            "message_id",
            F.col("_next.id").alias("answer_message_id"),
            F.col("_next.order_id").alias("order_id"),
            "field",
            value.alias("value"),
        )
    )


def change_eligibility(orders: DataFrame) -> DataFrame:
    """Per order row: can it still be cancelled or rescheduled, and what blocks it."""
    eligible = F.col("status").isin(*CHANGEABLE_STATUSES) & ~F.coalesce(
        F.col("updated_status").isin(*LOCKING_UPDATES), F.lit(False)
    )
    named_update = F.col("updated_status").isNotNull() & ~F.col("updated_status").isin("", "na")
    blocking = F.when(eligible, F.lit(None).cast("string")).when(
        named_update, F.col("updated_status")
    ).otherwise(F.col("status"))
    return orders.select("row_pos", "order_id", eligible.alias("eligible"), blocking.alias("blocking_stage"))


CHANGE_ELIGIBILITY_SQL = """
SELECT row_pos, order_id,
  status IN ('Order Placement', 'Order Confirmation')
    AND coalesce(updated_status NOT IN ('order cancelled', 'order rescheduled'), true) AS eligible,
  CASE WHEN status IN ('Order Placement', 'Order Confirmation')
            AND coalesce(updated_status NOT IN ('order cancelled', 'order rescheduled'), true) THEN NULL
       WHEN updated_status IS NOT NULL AND updated_status NOT IN ('', 'na') THEN updated_status
       ELSE status END AS blocking_stage
FROM shop_orders
"""


def order_facts(orders: DataFrame) -> DataFrame:
    """First file row per order number: the facts commands are judged against."""
    return first_order_rows(
        orders, ["order_id"], ["user_id", "status", "expected_date_of_delivery", "updated_status"]
    )


def in_window(day_diff: F.Column, min_days: int | None, max_days: int) -> F.Column:
    """The new date is at most ``max_days`` after the expected one, and at least ``min_days``.

    ``min_days=None`` drops the lower limit (the older console flow accepted
    any earlier date).
    """
    upper = day_diff <= max_days
    return upper if min_days is None else upper & (day_diff >= min_days)


def reschedule_check(
    commands: DataFrame, orders: DataFrame, min_days: int | None = 1, max_days: int = 3
) -> DataFrame:
    """Every logged reschedule judged against the order as exported."""
    facts = order_facts(orders).select(
        "order_id", "status", "expected_date_of_delivery", "updated_status", F.lit(True).alias("_known")
    )
    day_diff = F.datediff(F.col("new_date"), F.col("expected_date_of_delivery"))
    eligible = F.col("status").isin(*CHANGEABLE_STATUSES) & ~F.coalesce(
        F.col("updated_status").isin(*LOCKING_UPDATES), F.lit(False)
    )
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("unknown_order"))
        .when(~eligible, F.lit("not_changeable"))
        .when(day_diff.isNull() | ~in_window(day_diff, min_days, max_days), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
    return (
        commands.where(F.col("kind") == "reschedule")
        .join(facts, "order_id", "left")
        .select(
            "command_id",
            "order_id",
            F.when(F.col("_known"), day_diff).cast("int").alias("day_diff"),
            outcome.alias("outcome"),
        )
    )


def order_id_near_misses(messages: DataFrame, orders: DataFrame) -> DataFrame:
    """Messages that miss one of the sender's order numbers only by spaces or leading zeros.

    Only texts that cleaning changes can miss so.  They meet the distinct
    (order_id, owner) pairs twice: with the exact text, to drop messages that
    are already valid, then with the cleaned text.
    """
    pairs = owned_pairs(orders).withColumnRenamed("user_id", "_owner")
    exact = pairs.select(F.col("order_id").alias("_exact"), F.col("_owner").alias("_exact_owner"))
    cleaned = F.regexp_replace(F.regexp_replace(F.col("text"), r"(?U)^\s+|\s+$", ""), "^0+", "")
    changed = (
        messages.where(F.col("text").isNotNull())
        .select("message_id", "user_id", "text", cleaned.alias("_cleaned"))
        .where(F.col("_cleaned") != F.col("text"))
    )
    invalid = spread_join(changed, exact, {"text": "_exact", "user_id": "_exact_owner"}, "message_id", "left_anti")
    return spread_join(
        invalid, pairs, {"_cleaned": "order_id", "user_id": "_owner"}, "message_id", counted=changed
    ).select("message_id", "user_id", "text", "order_id")


def request_dates(messages: DataFrame) -> DataFrame:
    """(message_id, is_valid, requested_date): the whole text is a real yyyy-M-d day."""
    d = parse_request_date(F.col("text"))
    return messages.select("message_id", d.isNotNull().alias("is_valid"), d.alias("requested_date"))


ORDER_LOOKUP_SQL = """
WITH m AS (SELECT DISTINCT message_id, user_id, text FROM turns WHERE text IS NOT NULL),
firsts AS (
  SELECT order_id, user_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1, 2),
typed AS ({typed})
SELECT m.message_id, f.order_id, f.row_pos, t.status, t.expected_date_of_delivery, t.updated_status
FROM m JOIN firsts f ON f.order_id = m.text AND f.user_id = m.user_id
JOIN typed t ON t.row_pos = f.row_pos
"""

RESCHEDULE_CHECK_SQL = """
WITH c AS (SELECT DISTINCT * FROM order_commands WHERE kind = 'reschedule'),
firsts AS (SELECT order_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1),
typed AS ({typed}),
f AS (SELECT t.* FROM firsts JOIN typed t ON t.row_pos = firsts.row_pos)
SELECT c.command_id, c.order_id,
  CAST(CASE WHEN f.order_id IS NOT NULL THEN c.new_date - f.expected_date_of_delivery END AS INTEGER) AS day_diff,
  CASE WHEN f.order_id IS NULL THEN 'unknown_order'
       WHEN NOT (f.status IN ('Order Placement', 'Order Confirmation')
                 AND coalesce(f.updated_status NOT IN ('order cancelled', 'order rescheduled'), true))
         THEN 'not_changeable'
       WHEN c.new_date - f.expected_date_of_delivery IS NULL
         OR c.new_date - f.expected_date_of_delivery NOT BETWEEN 1 AND 3 THEN 'bad_date'
       ELSE 'ok' END AS outcome
FROM c LEFT JOIN f ON f.order_id = c.order_id
"""

ORDER_ID_NEAR_MISSES_SQL = """
WITH m AS (SELECT DISTINCT message_id, user_id, text FROM turns WHERE text IS NOT NULL),
p AS (SELECT DISTINCT order_id, user_id FROM shop_orders)
SELECT m.message_id, m.user_id, m.text, p.order_id
FROM m JOIN p ON p.user_id = m.user_id
  AND p.order_id = ltrim(regexp_replace(m.text, '^\\s+|\\s+$', '', 'g'), '0')
WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.order_id = m.text AND q.user_id = m.user_id)
"""

REQUEST_DATES_SQL = """
WITH m AS (SELECT DISTINCT message_id, text FROM turns),
d AS (SELECT message_id,
  CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
    try(make_date(CAST(split_part(text, '-', 1) AS INT), CAST(split_part(text, '-', 2) AS INT),
                  CAST(split_part(text, '-', 3) AS INT))) END AS requested_date FROM m)
SELECT message_id, requested_date IS NOT NULL AS is_valid, requested_date FROM d
"""

ORDER_ANSWERS_SQL = """
WITH m AS (SELECT DISTINCT * FROM turns),
p AS (SELECT DISTINCT order_id, user_id FROM shop_orders),
v AS (
  SELECT m.*, (p.order_id IS NOT NULL) AS is_valid,
    (lower(m.text) = 'exit' OR m.button_intent IN ('order_status', 'expected_delivery_time',
      'expected_date_of_delivery', 'expected_date_of_refund', 'expected_date_of_return',
      'expected_date_of_replacement', 'order_cancellation', 'order_rescheduling',
      'other_request', 'complaint_existing')) AS interrupt,
    (m.button_intent IN ('product_details', 'price_details', 'offer', 'discount', 'price_range')
      OR m.button_intent IN (SELECT replace(lower(keyword), ' ', '_') || '_' || facet
        FROM category_keywords, (VALUES ('details'), ('price'), ('offer')) f(facet))) AS shopping
  FROM m LEFT JOIN p ON p.order_id = m.text AND p.user_id = m.user_id),
q AS (
  SELECT a.message_id, a.button_intent AS intent,
    (SELECT b.message_id FROM v b WHERE b.session_id = a.session_id
       AND (b.seq, b.message_id) > (a.seq, a.message_id)
       AND (b.is_valid OR coalesce(b.interrupt, false)) AND NOT coalesce(b.shopping, false)
     ORDER BY b.seq, b.message_id LIMIT 1) AS next_id
  FROM v a WHERE a.button_intent IN ('order_status', 'expected_delivery_time',
      'expected_date_of_delivery', 'expected_date_of_refund', 'expected_date_of_return',
      'expected_date_of_replacement')),
firsts AS (SELECT order_id, user_id, min(row_pos) AS row_pos FROM shop_orders GROUP BY 1, 2),
typed AS ({typed})
SELECT q.message_id, q.next_id AS answer_message_id, f.order_id,
  CASE q.intent WHEN 'order_status' THEN 'status'
    WHEN 'expected_delivery_time' THEN 'expected_date_of_delivery'
    WHEN 'expected_date_of_delivery' THEN 'expected_date_of_delivery'
    WHEN 'expected_date_of_refund' THEN 'expected_date_of_refund'
    WHEN 'expected_date_of_return' THEN 'expected_date_of_return_pickup'
    ELSE 'expected_date_of_replacement' END AS field,
  CASE q.intent WHEN 'order_status' THEN t.status
    WHEN 'expected_delivery_time' THEN strftime(t.expected_date_of_delivery, '%Y-%m-%d')
    WHEN 'expected_date_of_delivery' THEN strftime(t.expected_date_of_delivery, '%Y-%m-%d')
    WHEN 'expected_date_of_refund' THEN strftime(t.expected_date_of_refund, '%Y-%m-%d')
    WHEN 'expected_date_of_return' THEN strftime(t.expected_date_of_return_pickup, '%Y-%m-%d')
    ELSE strftime(t.expected_date_of_replacement, '%Y-%m-%d') END AS value
FROM q JOIN v n ON n.message_id = q.next_id AND n.is_valid AND NOT coalesce(n.interrupt, false)
JOIN firsts f ON f.order_id = n.text AND f.user_id = n.user_id
JOIN typed t ON t.row_pos = f.row_pos
"""


def _with_typed(sql: str) -> str:
    return sql.replace("{typed}", TYPED_ORDERS_SQL)


ORDER_LOOKUP_SQL = _with_typed(ORDER_LOOKUP_SQL)
RESCHEDULE_CHECK_SQL = _with_typed(RESCHEDULE_CHECK_SQL)
ORDER_ANSWERS_SQL = _with_typed(ORDER_ANSWERS_SQL)
