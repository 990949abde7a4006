"""Catalogue and tier jobs over a data folder: each reads the tables it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterdesk.operators import catalog, tiers
from counterdesk.plans.common import load, products
from counterdesk.plans.common import tiers as load_tiers


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue categories in first-seen order, as one string with their count."""
    return catalog.category_list(products(spark, data_dir))


def price_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest and highest list price over the whole catalogue."""
    return catalog.price_span(products(spark, data_dir))


def offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct real offers (not 'No discount') in first-seen order, as one string."""
    return catalog.offer_list(products(spark, data_dir))


def category_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per details request: the first five listings of the asked category."""
    return catalog.category_details(load(spark, data_dir, "browse_requests"), products(spark, data_dir))


def category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price request: the first five listings of the asked category with list price."""
    return catalog.category_prices(load(spark, data_dir, "browse_requests"), products(spark, data_dir))


def category_price_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price request: list-price span over the whole asked category."""
    return catalog.category_price_span(
        load(spark, data_dir, "browse_requests"), products(spark, data_dir)
    )


def category_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer request: the first five listings of the asked category with price and offer."""
    return catalog.category_offers(load(spark, data_dir, "browse_requests"), products(spark, data_dir))


def category_offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer request: distinct real offers of the asked category in first-seen order."""
    return catalog.category_offer_list(
        load(spark, data_dir, "browse_requests"), products(spark, data_dir)
    )


def relisted_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids listed more than once, with how their listed prices differ."""
    return catalog.relisted_products(products(spark, data_dir))


def customer_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's spending tier (BS, L, M, H) from their delivered orders."""
    return load_tiers(spark, data_dir)


def tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shoppers and delivered orders per spending tier."""
    return tiers.tier_summary(load_tiers(spark, data_dir))


def tier_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings each tier can be shown per category, to spot empty combinations."""
    return tiers.tier_catalog_coverage(products(spark, data_dir))


def answer_catalog_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: first five tier-promoted listings, with bundles, per browse request."""
    return tiers.answer_catalog_requests(
        load(spark, data_dir, "browse_requests"), load_tiers(spark, data_dir), products(spark, data_dir)
    )


def tier_price_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per price request: net-price span of the category's listings for the customer's tier."""
    return tiers.tier_price_span(
        load(spark, data_dir, "browse_requests"), load_tiers(spark, data_dir), products(spark, data_dir)
    )


def tier_offer_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer request: distinct real offers of the category for the customer's tier."""
    return tiers.tier_offer_list(
        load(spark, data_dir, "browse_requests"), load_tiers(spark, data_dir), products(spark, data_dir)
    )


def _facet(spark: SparkSession, data_dir: str, facet: str, with_bundle: bool) -> DataFrame:
    return tiers.facet_view(answer_catalog_requests(spark, data_dir), facet, with_bundle)


def tier_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five tier-promoted listings per details request."""
    return _facet(spark, data_dir, "details", False)


def tier_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five tier-promoted listings with list and net price per price request."""
    return _facet(spark, data_dir, "price", False)


def tier_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five tier-promoted listings with a real offer per offer request."""
    return _facet(spark, data_dir, "offer", False)


def bundle_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """tier_details rows with the bundled product's id, name and details."""
    return _facet(spark, data_dir, "details", True)


def bundle_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """tier_prices rows with the bundled product's id, name, price and net price."""
    return _facet(spark, data_dir, "price", True)


def bundle_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """tier_offers rows with the bundled product's id, name, price and offer."""
    return _facet(spark, data_dir, "offer", True)
