"""The catalogue: every listing in file order, with a lower-case category key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.sources.raw_csv import read_numbered_csv

PRODUCT_COLUMNS = [
    "row_pos",
    "product_id",
    "product_name",
    "category",
    "category_key",
    "details",
    "price",
    "net_discounted_price",
    "offer",
    "tag",
    "new_tag",
    "r_product_id",
    "r_product_name",
    "r_details",
    "r_price",
    "r_net_discounted_price",
    "r_offer",
]


def category_key(col: str = "category"):
    """Category lower-cased, no trimming (a trailing space stays), NULL kept."""
    return F.lower(F.col(col))


def ingest_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue with ``category_key`` for case-insensitive matching.

    Nothing is dropped or reordered: re-listed product_ids stay separate
    rows, and ``row_pos`` carries file order for the first-five rules.
    Storing the key, rather than lower-casing at query time, lets filters on
    it reach the Parquet scan.
    """
    return raw.withColumn("category_key", category_key()).select(*PRODUCT_COLUMNS)


AMOUNTS = ("price", "net_discounted_price", "r_price", "r_net_discounted_price")


def read_raw_products(spark: SparkSession, path: str) -> DataFrame:
    """The CSV catalogue, numbered in file order, with exact amounts."""
    columns = [c for c in PRODUCT_COLUMNS if c not in ("row_pos", "category_key")]
    raw = read_numbered_csv(spark, path, columns)
    return raw.withColumns({c: F.col(c).try_cast("decimal(12,2)") for c in AMOUNTS})


INGEST_PRODUCTS_SQL = """
SELECT row_pos, product_id, product_name, category, lower(category) AS category_key, details,
  price, net_discounted_price, offer, tag, new_tag, r_product_id, r_product_name, r_details,
  r_price, r_net_discounted_price, r_offer
FROM products
"""
