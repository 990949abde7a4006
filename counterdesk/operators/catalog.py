"""Catalogue questions: category and offer lists, price spans, first-five listings.

"First five" always means the first five matching listings in catalogue file
order (``row_pos``); nothing is ranked by price or popularity.  Per-category
work is done once on the catalogue side -- a top-5 window that Spark plans as
a partial ``WindowGroupLimit`` before the shuffle -- and only that small
result is joined to the requests, so the join never fans out to all
listings of a category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterdesk.functions.lists import first_seen_list

NO_DISCOUNT = "No discount"
FIRST_N = 5


def category_list(products: DataFrame) -> DataFrame:
    """Distinct categories (exact text) in first-seen order: (categories, n_categories)."""
    return first_seen_list(
        products, [], "category", out="categories", count_out="n_categories"
    ).select("categories", F.col("n_categories").cast("bigint"))


CATEGORY_LIST_SQL = """
WITH firsts AS (
  SELECT category, min(row_pos) AS first_pos FROM products
  WHERE category IS NOT NULL GROUP BY category)
SELECT coalesce(string_agg(category, ', ' ORDER BY first_pos), '') AS categories,
       count(*) AS n_categories
FROM firsts
"""


def price_span(products: DataFrame) -> DataFrame:
    """Lowest and highest list price over the whole catalogue."""
    return products.agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))


PRICE_SPAN_SQL = "SELECT min(price) AS min_price, max(price) AS max_price FROM products"


def real_offers(products: DataFrame) -> DataFrame:
    """Listings whose offer is an actual offer (not NULL, not exactly 'No discount')."""
    return products.where(F.col("offer").isNotNull() & (F.col("offer") != F.lit(NO_DISCOUNT)))


def offer_list(products: DataFrame) -> DataFrame:
    """Distinct real offers in first-seen order, as one string."""
    return first_seen_list(real_offers(products), [], "offer", out="offers")


OFFER_LIST_SQL = """
WITH firsts AS (
  SELECT offer, min(row_pos) AS first_pos FROM products
  WHERE offer IS NOT NULL AND offer <> 'No discount' GROUP BY offer)
SELECT coalesce(string_agg(offer, ', ' ORDER BY first_pos), '') AS offers FROM firsts
"""


def first_listings(products: DataFrame, keys: list[str], n: int = FIRST_N) -> DataFrame:
    """The first ``n`` listings per ``keys`` by row_pos, with ``rank`` 1..n."""
    w = Window.partitionBy(*keys).orderBy("row_pos")
    return products.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _requests(requests: DataFrame, facet: str) -> DataFrame:
    return requests.where(F.col("facet") == facet).select("request_id", "category")


def _category_top(requests: DataFrame, products: DataFrame, facet: str, cols: list[str]) -> DataFrame:
    top = first_listings(
        products.where(F.col("category_key").isNotNull()), ["category_key"]
    ).select("category_key", "rank", *cols)
    return (
        _requests(requests, facet)
        .join(top, F.col("category") == F.col("category_key"))
        .select("request_id", F.col("rank").cast("int"), *cols)
    )


def category_details(requests: DataFrame, products: DataFrame) -> DataFrame:
    """First five listings of the asked category: id, name, details."""
    return _category_top(requests, products, "details", ["product_id", "product_name", "details"])


def category_prices(requests: DataFrame, products: DataFrame) -> DataFrame:
    """First five listings of the asked category with list price."""
    return _category_top(requests, products, "price", ["product_id", "product_name", "price"])


def category_offers(requests: DataFrame, products: DataFrame) -> DataFrame:
    """First five listings of the asked category with price and offer (no-discount rows kept)."""
    return _category_top(
        requests, products, "offer", ["product_id", "product_name", "price", "offer"]
    )


_CATEGORY_TOP_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lower(category) ORDER BY row_pos) AS rank
  FROM products WHERE category IS NOT NULL)
SELECT r.request_id, CAST(p.rank AS INTEGER) AS rank, {cols}
FROM browse_requests r JOIN ranked p ON lower(p.category) = r.category
WHERE r.facet = '{facet}' AND p.rank <= 5
"""
CATEGORY_DETAILS_SQL = _CATEGORY_TOP_SQL.format(
    facet="details", cols="p.product_id, p.product_name, p.details"
)
CATEGORY_PRICES_SQL = _CATEGORY_TOP_SQL.format(
    facet="price", cols="p.product_id, p.product_name, p.price"
)
CATEGORY_OFFERS_SQL = _CATEGORY_TOP_SQL.format(
    facet="offer", cols="p.product_id, p.product_name, p.price, p.offer"
)


def category_price_span(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per price request, min and max list price over the whole asked category."""
    spans = (
        products.where(F.col("category_key").isNotNull())
        .groupBy("category_key")
        .agg(F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )
    return (
        _requests(requests, "price")
        .join(spans, F.col("category") == F.col("category_key"), "left")
        .select("request_id", "min_price", "max_price")
    )


CATEGORY_PRICE_SPAN_SQL = """
SELECT r.request_id, min(p.price) AS min_price, max(p.price) AS max_price
FROM browse_requests r LEFT JOIN products p ON lower(p.category) = r.category
WHERE r.facet = 'price'
GROUP BY r.request_id
"""


def category_offer_list(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Per offer request, the distinct real offers of the asked category in first-seen order."""
    lists = first_seen_list(
        real_offers(products).where(F.col("category_key").isNotNull()),
        ["category_key"],
        "offer",
        out="offers",
    )
    return (
        _requests(requests, "offer")
        .join(lists, F.col("category") == F.col("category_key"), "left")
        .select("request_id", F.coalesce("offers", F.lit("")).alias("offers"))
    )


CATEGORY_OFFER_LIST_SQL = """
WITH firsts AS (
  SELECT lower(category) AS category_key, offer, min(row_pos) AS first_pos FROM products
  WHERE category IS NOT NULL AND offer IS NOT NULL AND offer <> 'No discount'
  GROUP BY 1, 2),
lists AS (
  SELECT category_key, string_agg(offer, ', ' ORDER BY first_pos) AS offers
  FROM firsts GROUP BY 1)
SELECT r.request_id, coalesce(l.offers, '') AS offers
FROM browse_requests r LEFT JOIN lists l ON l.category_key = r.category
WHERE r.facet = 'offer'
"""


def relisted_products(products: DataFrame) -> DataFrame:
    """Product ids listed more than once, with how their prices differ."""
    return (
        products.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.min("row_pos").alias("first_row_pos"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.countDistinct("price").alias("n_prices"),
        )
        .where(F.col("n_listings") >= 2)
    )


RELISTED_PRODUCTS_SQL = """
SELECT product_id, count(*) AS n_listings, min(row_pos) AS first_row_pos,
       min(price) AS min_price, max(price) AS max_price, count(DISTINCT price) AS n_prices
FROM products GROUP BY product_id HAVING count(*) >= 2
"""
