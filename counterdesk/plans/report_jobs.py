"""Report jobs over the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from counterdesk.operators import reports
from counterdesk.plans.common import load
from counterdesk.sources.tables import distinct_turns


def approx_distinct_askers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category asked in the browse screens: requests and approximate distinct askers."""
    return reports.approx_distinct_askers(load(spark, data_dir, "browse_requests"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order status: approximate median and 90th percentile order value."""
    return reports.approx_order_value_quantiles(load(spark, data_dir, "shop_orders"))


def approx_daily_active_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: messages and approximate distinct chatting customers."""
    return reports.approx_daily_active_chatters(distinct_turns(load(spark, data_dir, "turns")))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chat session: customer, size, duration, button presses and first intent."""
    return reports.session_summary(distinct_turns(load(spark, data_dir, "turns")))


def late_turn_report(spark: SparkSession, data_dir: str, lateness_seconds: int = reports.LATENESS_SECONDS) -> DataFrame:
    """Per UTC day: messages, late arrivals and the largest arrival delay."""
    return reports.late_turn_report(distinct_turns(load(spark, data_dir, "turns")), lateness_seconds)
