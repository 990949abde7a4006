"""Fixed schemas for the shop's tables and a reader for a folder of them.

Each table lives as ``<name>.parquet`` inside a data folder.  Reading with a
fixed schema keeps column types stable across exports and lets Spark prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Raw order export: dates are still text here.
    "shop_orders": (
        "order_id STRING, status STRING, expected_date_of_delivery STRING, "
        "expected_date_of_refund STRING, expected_date_of_return_pickup STRING, "
        "expected_date_of_replacement STRING, updated_status STRING, "
        "updated_status_date STRING, updated_status_reason STRING, user_id STRING, "
        "order_value DECIMAL(12,2), row_pos BIGINT"
    ),
    "products": (
        "product_id STRING, product_name STRING, category STRING, details STRING, "
        "price DECIMAL(12,2), net_discounted_price DECIMAL(12,2), offer STRING, "
        "tag STRING, new_tag STRING, r_product_id STRING, r_product_name STRING, "
        "r_details STRING, r_price DECIMAL(12,2), r_net_discounted_price DECIMAL(12,2), "
        "r_offer STRING, row_pos BIGINT"
    ),
    "shoppers": (
        "user_id STRING, display_name STRING, email STRING, signup_ts TIMESTAMP, "
        "channel STRING"
    ),
    "turns": (
        "message_id BIGINT, session_id STRING, user_id STRING, seq INT, ts TIMESTAMP, "
        "received_ts TIMESTAMP, text STRING, button_intent STRING"
    ),
    "order_commands": (
        "command_id BIGINT, order_id STRING, user_id STRING, ts TIMESTAMP, kind STRING, "
        "new_date DATE, reason STRING"
    ),
    "browse_requests": (
        "request_id BIGINT, user_id STRING, ts TIMESTAMP, facet STRING, category STRING, "
        "query_text STRING"
    ),
    "utterances": "utterance_id BIGINT, text STRING, label STRING",
    "intents": (
        "intent_pos INT, tag STRING, patterns ARRAY<STRING>, responses ARRAY<STRING>"
    ),
    "category_keywords": "keyword_pos INT, keyword STRING",
    "lemmas": "form STRING, lemma STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table from ``data_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_turns(turns: DataFrame) -> DataFrame:
    """One row per message_id.

    Messages delivered twice are identical rows, so any copy will do; a
    plain ``dropDuplicates`` on the key keeps one with a partial
    (map-side) aggregation before the shuffle.
    """
    return turns.dropDuplicates(["message_id"])


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command_id; commands logged twice are identical rows."""
    return commands.dropDuplicates(["command_id"])
