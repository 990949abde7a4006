"""Joins with busy keys: same rows as the plain join, and no task with a whole busy key."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from counterdesk.functions.joins import SHARES, busy_keys, spread_join
from counterdesk.operators import tiers
from counterdesk.sources.products import ingest_products
from counterdesk.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def messages(spark):
    """A third of the rows has one text, a tenth has none; the rest is spread over 500 texts."""
    text = F.when(F.col("id") % 3 == 0, "hello").when(F.col("id") % 10 == 1, None).otherwise(
        (F.col("id") % 500).cast("string")
    )
    return spark.range(20_000).select(F.col("id").alias("message_id"), text.alias("text"))


@pytest.fixture(scope="module")
def partners(spark):
    """Two rows for the busy text, one for each of 100 others, and one without a key."""
    rows = [("hello", 1), ("hello", 2), (None, 3)] + [(str(i), i) for i in range(100)]
    return spark.createDataFrame(rows, "word STRING, v INT")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_same_rows_as_plain_join(messages, partners, how):
    plain = messages.join(partners, F.col("text") == F.col("word"), how)
    assert _rows(spread_join(messages, partners, {"text": "word"}, "message_id", how)) == _rows(plain)


def test_empty_sides(messages, partners):
    none = messages.where("false")
    assert spread_join(none, partners, {"text": "word"}, "message_id", "left").count() == 0
    assert spread_join(messages, partners.where("false"), {"text": "word"}, "message_id", "left").count() == 20_000


def test_busy_keys_are_few(spark, messages):
    busy = busy_keys(messages, ["text"]).collect()
    assert len(busy) < SHARES and max(r._pieces for r in busy) > SHARES / 4
    assert len(busy_keys(spark.range(100_000), ["id"]).collect()) == 0


def test_largest_task_stays_near_the_median(spark, messages, partners):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = spread_join(messages, partners, {"text": "word"}, "message_id", "left")
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert len(sizes) == 16 and sizes[-1] < 2 * sizes[8]


def test_nested_answers_hold_the_listings_of_each_ask(spark):
    price = Decimal("1.00")
    products = ingest_products(spark.createDataFrame(
        [(f"p{n}", "name", "Shirts", "details", price, price, "No discount", None, "BS", *[None] * 6, n) for n in range(7)],
        SCHEMAS["products"],
    ))
    asks = spark.createDataFrame(
        [(1, "U1", "details", "shirts", "x"), (2, "U2", "offer", "shirts", "y"), (3, "U1", "price", "hats", "z")],
        "message_id BIGINT, user_id STRING, facet STRING, category STRING, session_id STRING",
    )
    customers = spark.createDataFrame([("U1", "BS")], "user_id STRING, tier STRING")
    rows = tiers.personalised_answers(asks, customers, products, "message_id", nested=True).collect()
    assert {(r.message_id, r.session_id): r["items"] and [(i["rank"], i.product_id) for i in r["items"]] for r in rows} == {
        (1, "x"): [(n + 1, f"p{n}") for n in range(5)], (2, "y"): None, (3, "z"): None}
