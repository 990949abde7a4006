"""Customer spending tiers and tier-personalised catalogue answers.

A customer's tier comes from their delivered orders: ``BS`` (best sellers)
with zero or one delivery, otherwise ``L``, ``M`` or ``H`` by mean order
value.  A listing is promoted to tier ``BS`` when ``new_tag = 'BS'`` and to
``L``/``M``/``H`` when ``tag`` says so, so one listing can serve two tiers.

The "tier join" explodes each listing into the tiers it serves and reduces
per (category, tier) *before* meeting the requests, which replaces an
``OR`` join condition with an equi-join on a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterdesk.functions.joins import spread_join
from counterdesk.functions.lists import first_seen_list
from counterdesk.operators.catalog import NO_DISCOUNT, first_listings, real_offers

DELIVERED = "Order Delivery"
LOW_LIMIT = 1500
MEDIUM_LIMIT = 4000
TIERS = ("BS", "L", "M", "H")


def customer_tier(
    shoppers: DataFrame,
    orders: DataFrame,
    low_limit: int = LOW_LIMIT,
    medium_limit: int = MEDIUM_LIMIT,
) -> DataFrame:
    """(user_id, n_delivered, avg_value, tier) for every shopper.

    Every delivered file row counts, including rows without a value; the
    mean skips missing values and is compared exactly (sum against limit
    times count) rather than through a rounded average.
    """
    delivered = (
        orders.where(F.col("status") == DELIVERED)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_delivered"),
            F.sum("order_value").alias("value_sum"),
            F.count("order_value").alias("value_n"),
        )
    )
    n = F.coalesce(F.col("n_delivered"), F.lit(0)).cast("bigint")
    s, k = F.col("value_sum"), F.col("value_n")
    tier = (
        F.when(n <= 1, F.lit("BS"))
        .when(F.coalesce(k, F.lit(0)) == 0, F.lit("H"))
        .when(s <= F.lit(low_limit) * k, F.lit("L"))
        .when(s <= F.lit(medium_limit) * k, F.lit("M"))
        .otherwise(F.lit("H"))
    )
    return (
        shoppers.select("user_id")
        .join(delivered, "user_id", "left")
        .select(
            "user_id",
            n.alias("n_delivered"),
            (s.cast("double") / k).alias("avg_value"),
            tier.alias("tier"),
        )
    )


CUSTOMER_TIER_SQL = """
WITH d AS (
  SELECT user_id, count(*) AS n, sum(order_value) AS s, count(order_value) AS k
  FROM shop_orders WHERE status = 'Order Delivery' GROUP BY user_id)
SELECT s.user_id, coalesce(d.n, 0) AS n_delivered,
       CAST(d.s AS DOUBLE) / nullif(d.k, 0) AS avg_value,
       CASE WHEN coalesce(d.n, 0) <= 1 THEN 'BS'
            WHEN coalesce(d.k, 0) = 0 THEN 'H'
            WHEN d.s <= 1500 * d.k THEN 'L'
            WHEN d.s <= 4000 * d.k THEN 'M'
            ELSE 'H' END AS tier
FROM shoppers s LEFT JOIN d ON d.user_id = s.user_id
"""


def tier_summary(tiers: DataFrame) -> DataFrame:
    """Customers and their delivered orders per tier."""
    return tiers.groupBy("tier").agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("n_delivered").cast("bigint").alias("n_delivered")
    )


TIER_SUMMARY_SQL = f"""
WITH t AS ({CUSTOMER_TIER_SQL})
SELECT tier, count(*) AS n_users, sum(n_delivered) AS n_delivered FROM t GROUP BY tier
"""


def request_tiers(requests: DataFrame, tiers: DataFrame, id_col: str = "request_id",
                  counted: DataFrame | None = None) -> DataFrame:
    """Attach each request's customer tier; customers unknown to the shop are BS."""
    customers = tiers.select(F.col("user_id").alias("_customer"), "tier")
    known = spread_join(requests, customers, {"user_id": "_customer"}, id_col, "left", counted)
    return known.drop("_customer").withColumn(
        "tier", F.coalesce(F.col("tier"), F.lit("BS"))
    )


def served_listings(products: DataFrame) -> DataFrame:
    """One row per (listing, tier it is promoted to), categories keyed lower-case."""
    served = F.filter(
        F.array(
            F.when(F.col("new_tag") == "BS", F.lit("BS")),
            F.when(F.col("tag").isin("L", "M", "H"), F.col("tag")),
        ),
        lambda t: t.isNotNull(),
    )
    return products.where(F.col("category_key").isNotNull()).withColumn(
        "tier", F.explode(served)
    )


def tier_catalog_coverage(products: DataFrame) -> DataFrame:
    """How many listings each tier can be shown per category."""
    return (
        served_listings(products)
        .groupBy("category_key", "tier")
        .agg(
            F.count(F.lit(1)).alias("n_products"),
            F.min("row_pos").alias("first_row_pos"),
            F.min("net_discounted_price").alias("min_net_price"),
            F.max("net_discounted_price").alias("max_net_price"),
        )
    )


_SERVED_SQL = """
  SELECT p.*, lower(p.category) AS category_key, 'BS' AS tier FROM products p
  WHERE p.category IS NOT NULL AND p.new_tag = 'BS'
  UNION ALL
  SELECT p.*, lower(p.category) AS category_key, p.tag AS tier FROM products p
  WHERE p.category IS NOT NULL AND p.tag IN ('L', 'M', 'H')
"""

TIER_CATALOG_COVERAGE_SQL = f"""
WITH served AS ({_SERVED_SQL})
SELECT category_key, tier, count(*) AS n_products, min(row_pos) AS first_row_pos,
       min(net_discounted_price) AS min_net_price, max(net_discounted_price) AS max_net_price
FROM served GROUP BY category_key, tier
"""

BUNDLE_COLUMNS = [
    "r_product_id",
    "r_product_name",
    "r_details",
    "r_price",
    "r_net_discounted_price",
    "r_offer",
]
LISTING_COLUMNS = [
    "product_id",
    "product_name",
    "details",
    "price",
    "net_discounted_price",
    "offer",
    *BUNDLE_COLUMNS,
]


def tier_first_listings(products: DataFrame) -> DataFrame:
    """First five listings per (category_key, tier, facet).

    ``details`` and ``price`` rank all served listings; ``offer`` ranks only
    listings with a real offer.  The result is at most 5 rows per
    (category, tier, facet), small enough for Spark to broadcast to the
    requests.
    """
    served = served_listings(products).select("category_key", "tier", "row_pos", *LISTING_COLUMNS)
    has_offer = F.col("offer").isNotNull() & (F.col("offer") != F.lit(NO_DISCOUNT))
    # One pass: every listing ranks in the "all" list, real offers also in the "offer" list.
    lists = F.when(has_offer, F.array(F.lit("all"), F.lit("offer"))).otherwise(F.array(F.lit("all")))
    ranked = first_listings(served.withColumn("_list", F.explode(lists)), ["category_key", "tier", "_list"])
    facets = F.when(F.col("_list") == "offer", F.array(F.lit("offer"))).otherwise(
        F.array(F.lit("details"), F.lit("price"))
    )
    return ranked.withColumn("facet", F.explode(facets)).drop("_list")


def personalised_answers(
    asks: DataFrame, tiers: DataFrame, products: DataFrame, id_col: str = "request_id",
    nested: bool = False, counted: DataFrame | None = None,
) -> DataFrame:
    """First five listings of each ask's category for the asker's tier, with bundles.

    ``asks`` has (``id_col``, user_id, facet, category); the category is
    compared exactly with the lower-cased catalogue category.

    ``nested`` keeps every ask with all its columns and adds its listings as one
    list, ``items``, NULL if there are none.  The lists are made once per
    category, facet and tier, and no ask is shuffled with its listings.
    ``counted``: a table with the same asks that is cheap to read.
    """
    counted = asks if counted is None else counted
    top = (
        tier_first_listings(products)
        .withColumnRenamed("facet", "top_facet")
        .withColumnRenamed("tier", "top_tier")
        .withColumn("rank", F.col("rank").cast("int"))
    )
    keys = ["category_key", "top_facet", "top_tier"]
    if nested:
        top = top.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("rank", *LISTING_COLUMNS))).alias("items"))
    answers = spread_join(
        request_tiers(asks, tiers, id_col, counted),
        top,
        {"category": "category_key", "facet": "top_facet", "tier": "top_tier"},
        id_col,
        "left" if nested else "inner",
        counted=counted,
        counted_on=["category", "facet"],
    )
    if nested:
        return answers.drop(*keys)
    return answers.select(id_col, "user_id", "facet", "category", "tier", "rank", *LISTING_COLUMNS)


def answer_catalog_requests(requests: DataFrame, tiers: DataFrame, products: DataFrame) -> DataFrame:
    """Per browse request: the first five listings for the customer's tier, with bundles."""
    asks = requests.where(F.col("facet").isin("details", "price", "offer")).select(
        "request_id", "user_id", "facet", "category"
    )
    return personalised_answers(asks, tiers, products).select(
        "request_id", "user_id", "facet", "tier", "rank", *LISTING_COLUMNS
    )


ANSWER_CATALOG_REQUESTS_SQL = f"""
WITH tiers AS ({CUSTOMER_TIER_SQL}),
served AS ({_SERVED_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_key, tier ORDER BY row_pos) AS rank_all
  FROM served),
ranked_offer AS (
  SELECT *, row_number() OVER (PARTITION BY category_key, tier ORDER BY row_pos) AS rank_offer
  FROM served WHERE offer IS NOT NULL AND offer <> 'No discount'),
reqs AS (
  SELECT r.request_id, r.user_id, r.facet, r.category, coalesce(t.tier, 'BS') AS tier
  FROM browse_requests r LEFT JOIN tiers t ON t.user_id = r.user_id
  WHERE r.facet IN ('details', 'price', 'offer'))
SELECT q.request_id, q.user_id, q.facet, q.tier, CAST(p.rank_all AS INTEGER) AS rank,
       p.product_id, p.product_name, p.details, p.price, p.net_discounted_price, p.offer,
       p.r_product_id, p.r_product_name, p.r_details, p.r_price, p.r_net_discounted_price, p.r_offer
FROM reqs q JOIN ranked p ON p.category_key = q.category AND p.tier = q.tier
WHERE q.facet IN ('details', 'price') AND p.rank_all <= 5
UNION ALL
SELECT q.request_id, q.user_id, q.facet, q.tier, CAST(p.rank_offer AS INTEGER) AS rank,
       p.product_id, p.product_name, p.details, p.price, p.net_discounted_price, p.offer,
       p.r_product_id, p.r_product_name, p.r_details, p.r_price, p.r_net_discounted_price, p.r_offer
FROM reqs q JOIN ranked_offer p ON p.category_key = q.category AND p.tier = q.tier
WHERE q.facet = 'offer' AND p.rank_offer <= 5
"""


def _with_category_facts(requests: DataFrame, tiers: DataFrame, facet: str, facts: DataFrame) -> DataFrame:
    """The requests of one facet with their tier and the facts of (category_key, served_tier), if any."""
    asks = requests.where(F.col("facet") == facet).select("request_id", "user_id", "category")
    return spread_join(
        request_tiers(asks, tiers),
        facts,
        {"category": "category_key", "tier": "served_tier"},
        "request_id",
        "left",
        counted=asks,
        counted_on=["category"],
    )


def tier_price_span(requests: DataFrame, tiers: DataFrame, products: DataFrame) -> DataFrame:
    """Per price request, the net-price span over all listings for the customer's tier."""
    spans = (
        served_listings(products)
        .groupBy("category_key", F.col("tier").alias("served_tier"))
        .agg(
            F.min("net_discounted_price").alias("min_net_price"),
            F.max("net_discounted_price").alias("max_net_price"),
        )
    )
    return _with_category_facts(requests, tiers, "price", spans).select(
        "request_id", "tier", "min_net_price", "max_net_price"
    )


TIER_PRICE_SPAN_SQL = f"""
WITH tiers AS ({CUSTOMER_TIER_SQL}),
served AS ({_SERVED_SQL}),
reqs AS (
  SELECT r.request_id, r.category, coalesce(t.tier, 'BS') AS tier
  FROM browse_requests r LEFT JOIN tiers t ON t.user_id = r.user_id
  WHERE r.facet = 'price')
SELECT q.request_id, q.tier, min(p.net_discounted_price) AS min_net_price,
       max(p.net_discounted_price) AS max_net_price
FROM reqs q LEFT JOIN served p ON p.category_key = q.category AND p.tier = q.tier
GROUP BY q.request_id, q.tier
"""


def tier_offer_list(requests: DataFrame, tiers: DataFrame, products: DataFrame) -> DataFrame:
    """Per offer request, the distinct real offers for the customer's tier in first-seen order."""
    lists = first_seen_list(
        real_offers(served_listings(products)).withColumnRenamed("tier", "served_tier"),
        ["category_key", "served_tier"],
        "offer",
        out="offers",
    )
    return _with_category_facts(requests, tiers, "offer", lists).select(
        "request_id", "tier", F.coalesce("offers", F.lit("")).alias("offers")
    )


TIER_OFFER_LIST_SQL = f"""
WITH tiers AS ({CUSTOMER_TIER_SQL}),
served AS ({_SERVED_SQL}),
firsts AS (
  SELECT category_key, tier, offer, min(row_pos) AS first_pos FROM served
  WHERE offer IS NOT NULL AND offer <> 'No discount' GROUP BY 1, 2, 3),
lists AS (
  SELECT category_key, tier, string_agg(offer, ', ' ORDER BY first_pos) AS offers
  FROM firsts GROUP BY 1, 2),
reqs AS (
  SELECT r.request_id, r.category, coalesce(t.tier, 'BS') AS tier
  FROM browse_requests r LEFT JOIN tiers t ON t.user_id = r.user_id
  WHERE r.facet = 'offer')
SELECT q.request_id, q.tier, coalesce(l.offers, '') AS offers
FROM reqs q LEFT JOIN lists l ON l.category_key = q.category AND l.tier = q.tier
"""


# Single-facet views of the personalised answers: the listing columns each
# facet shows, and the bundle columns shown beside them.
FACET_VIEWS = {
    "details": (["product_id", "product_name", "details"], ["r_product_id", "r_product_name", "r_details"]),
    "price": (
        ["product_id", "product_name", "price", "net_discounted_price"],
        ["r_product_id", "r_product_name", "r_price", "r_net_discounted_price"],
    ),
    "offer": (["product_id", "product_name", "price", "offer"], ["r_product_id", "r_product_name", "r_price", "r_offer"]),
}


def facet_view(answers: DataFrame, facet: str, with_bundle: bool) -> DataFrame:
    """One facet's rows of the personalised answers, with or without the bundle columns."""
    cols, bundle = FACET_VIEWS[facet]
    return answers.where(F.col("facet") == facet).select(
        "request_id", "tier", "rank", *cols, *(bundle if with_bundle else [])
    )


def facet_view_sql(facet: str, with_bundle: bool) -> str:
    cols, bundle = FACET_VIEWS[facet]
    picked = ", ".join(["request_id", "tier", "rank", *cols, *(bundle if with_bundle else [])])
    return f"WITH a AS ({ANSWER_CATALOG_REQUESTS_SQL}) SELECT {picked} FROM a WHERE facet = '{facet}'"


TIER_DETAILS_SQL = facet_view_sql("details", False)
TIER_PRICES_SQL = facet_view_sql("price", False)
TIER_OFFERS_SQL = facet_view_sql("offer", False)
BUNDLE_DETAILS_SQL = facet_view_sql("details", True)
BUNDLE_PRICES_SQL = facet_view_sql("price", True)
BUNDLE_OFFERS_SQL = facet_view_sql("offer", True)


CHAT_CATEGORY_ANSWERS_SQL = f"""
WITH tiers AS ({CUSTOMER_TIER_SQL}),
served AS ({_SERVED_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY category_key, tier ORDER BY row_pos) AS rank_all
  FROM served),
ranked_offer AS (
  SELECT *, row_number() OVER (PARTITION BY category_key, tier ORDER BY row_pos) AS rank_offer
  FROM served WHERE offer IS NOT NULL AND offer <> 'No discount'),
cats AS (
  SELECT replace(lower(keyword), ' ', '_') || '_' || f.facet AS intent, f.facet, lower(keyword) AS category,
         keyword_pos
  FROM category_keywords, (VALUES ('details'), ('price'), ('offer')) f(facet)),
cat AS (SELECT intent, arg_min(facet, keyword_pos) AS facet, arg_min(category, keyword_pos) AS category
        FROM cats GROUP BY intent),
m AS (SELECT DISTINCT message_id, user_id, button_intent FROM turns WHERE button_intent IS NOT NULL
        AND button_intent NOT IN ('product_details', 'price_details', 'offer', 'discount', 'order_status',
          'expected_delivery_time', 'expected_date_of_delivery', 'expected_date_of_refund',
          'expected_date_of_return', 'expected_date_of_replacement', 'order_cancellation',
          'order_rescheduling', 'other_request', 'complaint_existing', 'price_range')),
asks AS (
  SELECT m.message_id, cat.facet, cat.category, coalesce(t.tier, 'BS') AS tier
  FROM m JOIN cat ON cat.intent = m.button_intent LEFT JOIN tiers t ON t.user_id = m.user_id)
SELECT a.message_id, a.facet, a.category, a.tier, CAST(p.rank_all AS INTEGER) AS rank,
       p.product_id, p.product_name, p.details, p.price, p.net_discounted_price, p.offer,
       p.r_product_id, p.r_product_name, p.r_details, p.r_price, p.r_net_discounted_price, p.r_offer
FROM asks a JOIN ranked p ON p.category_key = a.category AND p.tier = a.tier
WHERE a.facet IN ('details', 'price') AND p.rank_all <= 5
UNION ALL
SELECT a.message_id, a.facet, a.category, a.tier, CAST(p.rank_offer AS INTEGER) AS rank,
       p.product_id, p.product_name, p.details, p.price, p.net_discounted_price, p.offer,
       p.r_product_id, p.r_product_name, p.r_details, p.r_price, p.r_net_discounted_price, p.r_offer
FROM asks a JOIN ranked_offer p ON p.category_key = a.category AND p.tier = a.tier
WHERE a.facet = 'offer' AND p.rank_offer <= 5
"""
