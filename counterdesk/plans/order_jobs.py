"""Order jobs: ingest and export, chat lookups, rules, and command application."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.functions.dates import utc_day
from counterdesk.operators import changes, follow_up, intents
from counterdesk.operators import orders as order_ops
from counterdesk.operators.customers import service_profile
from counterdesk.plans.common import load, orders, orders_with_bad_dates, products, tiers
from counterdesk.session import materialize, new_table_path
from counterdesk.sources import orders as order_source
from counterdesk.sources import products as product_source
from counterdesk.sources.tables import distinct_turns

log = logging.getLogger("counterdesk")


def _written(df: DataFrame, kind: str, out_path: str | None) -> DataFrame:
    out_path = out_path or new_table_path(df.sparkSession, kind)
    df.write.mode("errorifexists").parquet(out_path)
    return df.sparkSession.read.parquet(out_path)


def import_order_csv(spark: SparkSession, csv_path: str, out_path: str | None = None) -> DataFrame:
    """Type the order system's raw CSV export and write it as a Parquet table in file order."""
    return _written(order_source.ingest_shop_orders(order_source.read_raw_orders(spark, csv_path)), "orders", out_path)


def import_catalog_csv(spark: SparkSession, csv_path: str, out_path: str | None = None) -> DataFrame:
    """Type the raw CSV catalogue and write it as a Parquet table in file order."""
    return _written(product_source.ingest_products(product_source.read_raw_products(spark, csv_path)), "products", out_path)


def ingest_shop_orders(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Type the raw order export, write it as a Parquet table, report unreadable dates."""
    out_path = out_path or new_table_path(spark, "orders")
    orders_with_bad_dates(spark, data_dir).write.mode("errorifexists").parquet(out_path)
    typed = spark.read.parquet(out_path)
    n_bad = typed.where(F.col("bad_dates") > 0).count()
    log.info("typed orders written to %s; %d rows have unreadable dates", out_path, n_bad)
    return typed


def ingest_products(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Type the catalogue with its category key and write it as a Parquet table."""
    out_path = out_path or new_table_path(spark, "products")
    products(spark, data_dir).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def export_orders_snapshot(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write typed orders as a new CSV folder and return the rows read back from it.

    Fails if the rows read back are not the rows that went in.
    """
    out_path = out_path or new_table_path(spark, "orders_csv")
    typed = orders(spark, data_dir)
    order_source.write_orders_csv(typed, out_path)
    stored = order_source.read_orders_csv(spark, out_path)
    if order_source.fingerprint(typed) != order_source.fingerprint(stored):
        raise ValueError(f"the orders snapshot in {out_path} differs from the orders written to it")
    return stored


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_turns(load(spark, data_dir, "turns"))


def user_order_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shopper's order numbers in file order, as shown when asking which order."""
    return order_ops.user_order_list(load(spark, data_dir, "shoppers"), load(spark, data_dir, "shop_orders"))


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each message's text is exactly one of the sender's order numbers."""
    return order_ops.validate_orders(_messages(spark, data_dir), load(spark, data_dir, "shop_orders"))


def validate_orders_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each message's text is exactly any order number, and owned by the sender."""
    return order_ops.validate_orders_unscoped(
        _messages(spark, data_dir), load(spark, data_dir, "shop_orders")
    )


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first file row of the sender's order that each valid message names."""
    return order_ops.order_lookup(
        _messages(spark, data_dir).select("message_id", "user_id", "text"),
        orders(spark, data_dir),
        ["status", "expected_date_of_delivery", "updated_status"],
    ).select("message_id", "order_id", "row_pos", "status", "expected_date_of_delivery", "updated_status")


def order_lookup_unscoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order that each message names, whoever owns it, for support staff."""
    return order_ops.order_lookup_unscoped(_messages(spark, data_dir), orders(spark, data_dir))


def order_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order questions answered with the asked field of the order named next in the session."""
    routes = intents.route_table(spark, load(spark, data_dir, "category_keywords"))
    routed = intents.route(_messages(spark, data_dir), routes, "button_intent")
    return order_ops.order_answers(routed, orders(spark, data_dir))


def change_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order row: whether it can still be cancelled or rescheduled, and what blocks it."""
    return order_ops.change_eligibility(load(spark, data_dir, "shop_orders"))


def reschedule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged reschedule judged against the exported order and the date window."""
    from counterdesk.sources.tables import distinct_commands

    return order_ops.reschedule_check(
        distinct_commands(load(spark, data_dir, "order_commands")), orders(spark, data_dir)
    )


def order_id_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that miss one of the sender's order numbers only by spaces or leading zeros."""
    return order_ops.order_id_near_misses(_messages(spark, data_dir), load(spark, data_dir, "shop_orders"))


def request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each message is, as a whole, a real yyyy-M-d date, and that date."""
    return order_ops.request_dates(_messages(spark, data_dir))


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.command_outcomes(load(spark, data_dir, "order_commands"), orders(spark, data_dir))


def apply_order_commands(
    spark: SparkSession,
    data_dir: str,
    snapshot_path: str | None = None,
    outcomes_path: str | None = None,
) -> DataFrame:
    """Judge and apply the command log; write the outcome table and a new orders snapshot."""
    outcomes_path = outcomes_path or new_table_path(spark, "command_outcomes")
    snapshot_path = snapshot_path or new_table_path(spark, "orders_snapshot")
    _outcomes(spark, data_dir).write.mode("errorifexists").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    snapshot = changes.apply_changes(orders(spark, data_dir), changes.last_accepted(outcomes))
    snapshot.write.mode("errorifexists").parquet(snapshot_path)
    log.info("outcomes in %s, orders snapshot in %s", outcomes_path, snapshot_path)
    return outcomes.select("command_id", "order_id", "kind", "outcome")


def command_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and refused order changes per UTC day, kind and outcome."""
    return changes.outcomes_daily(_outcomes(spark, data_dir))


def standing_orders(export: DataFrame, commands: DataFrame) -> DataFrame:
    """The current row of each order of a typed export after the commands, written as a table."""
    accepted = materialize(changes.last_accepted(changes.command_outcomes(commands, export)))
    return materialize(changes.current_state(changes.apply_changes(export, accepted), accepted), "order_state")


def order_current_state(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Current row per order number, merged into a state table keyed by order_id.

    Parquet tables cannot be updated in place, so the merge writes a new
    version of the table: unchanged rows of the previous version, plus the
    new and changed rows.  With no previous version every row is new.
    """
    typed = orders(spark, data_dir)
    accepted = materialize(changes.last_accepted(_outcomes(spark, data_dir)))
    state = changes.current_state(changes.apply_changes(typed, accepted), accepted)
    out = new_table_path(spark, "order_state")
    if state_path:
        previous = spark.read.parquet(state_path)
        merged = previous.join(state.select("order_id"), "order_id", "left_anti").unionByName(state)
    else:
        merged = state
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def overdue_orders(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Orders past their promised day, by default on the day of the last chat message."""
    turns = _messages(spark, data_dir)
    if as_of is None:
        as_of = turns.agg(F.max(utc_day("ts"))).first()[0]
    answers, state = order_answers(spark, data_dir), order_current_state(spark, data_dir)
    return follow_up.overdue_orders(orders(spark, data_dir), state, answers, turns, as_of)


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each order's change status, with its command and the time it held."""
    return changes.change_history(orders(spark, data_dir), materialize(_outcomes(spark, data_dir)))


def customer_service_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per customer: tier, orders, changes, refusals, chats and catalogue requests."""
    typed = orders(spark, data_dir)
    outcomes = materialize(_outcomes(spark, data_dir))
    accepted = changes.last_accepted(outcomes)
    state = changes.current_state(changes.apply_changes(typed, accepted), accepted)
    return service_profile(
        tiers(spark, data_dir), state, outcomes, load(spark, data_dir, "turns"), load(spark, data_dir, "browse_requests")
    )


def _apply_kind(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    cmds = load(spark, data_dir, "order_commands").where(F.col("kind") == kind)
    typed = orders(spark, data_dir)
    return changes.apply_changes(typed, changes.last_accepted(changes.command_outcomes(cmds, typed)))


def apply_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders after applying only the logged cancellations, by the same rules."""
    return _apply_kind(spark, data_dir, "cancel")


def apply_reschedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders after applying only the logged reschedules, by the same rules."""
    return _apply_kind(spark, data_dir, "reschedule")


def apply_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders after applying only the logged complaints."""
    return _apply_kind(spark, data_dir, "complaint")
