"""Shared loading steps for the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterdesk.operators.tiers import customer_tier
from counterdesk.sources.orders import ingest_shop_orders, typed_orders
from counterdesk.sources.products import ingest_products
from counterdesk.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed orders (dates parsed), snapshot column order."""
    return typed_orders(load(spark, data_dir, "shop_orders"))


def orders_with_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_shop_orders(load(spark, data_dir, "shop_orders"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed catalogue with the lower-case category key."""
    return ingest_products(load(spark, data_dir, "products"))


def tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's spending tier."""
    return customer_tier(load(spark, data_dir, "shoppers"), load(spark, data_dir, "shop_orders"))
