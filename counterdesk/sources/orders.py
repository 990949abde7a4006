"""The order export: typed ingest and CSV snapshots that read back exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.functions.dates import parse_export_date
from counterdesk.sources.raw_csv import read_numbered_csv

DATE_COLUMNS = [
    "expected_date_of_delivery",
    "expected_date_of_refund",
    "expected_date_of_return_pickup",
    "expected_date_of_replacement",
    "updated_status_date",
]

# Column order of a typed orders table (and of its CSV snapshots).
ORDER_COLUMNS = [
    "order_id",
    "status",
    *DATE_COLUMNS[:4],
    "updated_status",
    "updated_status_date",
    "updated_status_reason",
    "user_id",
    "order_value",
    "row_pos",
]

TYPED_ORDERS_SCHEMA = (
    "order_id STRING, status STRING, expected_date_of_delivery DATE, "
    "expected_date_of_refund DATE, expected_date_of_return_pickup DATE, "
    "expected_date_of_replacement DATE, updated_status STRING, updated_status_date DATE, "
    "updated_status_reason STRING, user_id STRING, order_value DECIMAL(12,2), row_pos BIGINT"
)


def ingest_shop_orders(raw: DataFrame) -> DataFrame:
    """Typed orders: the five date texts parsed to DATE, plus ``bad_dates``.

    ``bad_dates`` counts the row's date fields whose text was present but
    could not be read.  Every other column is copied as it is, so repeated
    order_ids stay separate rows keyed by ``row_pos``.
    """
    parsed = {c: parse_export_date(F.col(c)) for c in DATE_COLUMNS}
    bad = sum(
        (F.col(c).isNotNull() & parsed[c].isNull()).cast("int") for c in DATE_COLUMNS
    )
    return raw.select(
        "row_pos",
        "order_id",
        "status",
        *[parsed[c].alias(c) for c in DATE_COLUMNS[:4]],
        "updated_status",
        parsed["updated_status_date"].alias("updated_status_date"),
        "updated_status_reason",
        "user_id",
        "order_value",
        bad.cast("int").alias("bad_dates"),
    )


def read_raw_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order system's CSV export, numbered in file order; its dates are still text."""
    columns = [c for c in ORDER_COLUMNS if c != "row_pos"]
    raw = read_numbered_csv(spark, path, columns, optional=("user_id", "order_value"))
    return raw.withColumn("order_value", F.col("order_value").try_cast("decimal(12,2)"))


def typed_orders(raw: DataFrame) -> DataFrame:
    """Typed orders in snapshot column order, without ``bad_dates``."""
    return ingest_shop_orders(raw).select(*ORDER_COLUMNS)


# CSV layout shared by the writer and the reader: a quote character that is
# also its own escape, an empty string written as "" so that it stays
# distinct from NULL (an empty, unquoted field), and surrounding spaces kept.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


# On reading, an unquoted empty field is NULL and a quoted "" is the empty
# string.  The CSV reader reports an unquoted empty field as its null marker,
# so the marker is set to text no field can hold, keeping "" apart from NULL.
_NO_TEXT = "\u0000"


def write_orders_csv(orders: DataFrame, path: str) -> None:
    """Write typed orders as a folder of CSV files with one header line each.

    Dates are ``yyyy-MM-dd`` and amounts keep two decimals.  Text is quoted
    so commas, quotes, line breaks and non-ASCII characters survive.  The
    folder must be new: writing into an existing one is refused, so a
    snapshot that is being read is never replaced.
    """
    (
        orders.select(*ORDER_COLUMNS)
        .write.mode("errorifexists")
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV orders snapshot written by :func:`write_orders_csv`."""
    return (
        spark.read.schema(TYPED_ORDERS_SCHEMA)
        .options(**_CSV_OPTIONS)
        .option("nullValue", _NO_TEXT)
        .option("emptyValue", "")
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def fingerprint(orders: DataFrame) -> tuple:
    """Row count and a sum of row hashes: equal for equal rows in any order."""
    # NULL and empty text hash alike next to other columns, so NULLs are hashed as flags too.
    values = [F.col(c) for c in ORDER_COLUMNS]
    row_hash = F.xxhash64(*values, *[v.isNull() for v in values])
    return tuple(orders.agg(F.count(F.lit(1)), F.sum(row_hash.cast("decimal(20,0)"))).first())


# DuckDB form of the export date rules, for checking the Spark parser: {c} is
# the column.  Same layouts, same strictness (a real day or NULL).
_TIME_SQL = r"(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]+)?)?)?"
EXPORT_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})" + _TIME_SQL + "') "
    "THEN try(make_date(CAST(regexp_extract({c}, '^[0-9]+/[0-9]+/([0-9]+)', 1) AS INT), "
    "CAST(regexp_extract({c}, '^([0-9]+)/', 1) AS INT), "
    "CAST(regexp_extract({c}, '^[0-9]+/([0-9]+)/', 1) AS INT))) "
    "WHEN regexp_full_match({c}, '([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}})" + _TIME_SQL + "') "
    "THEN try(make_date(CAST(regexp_extract({c}, '^([0-9]+)-', 1) AS INT), "
    "CAST(regexp_extract({c}, '^[0-9]+-([0-9]+)-', 1) AS INT), "
    "CAST(regexp_extract({c}, '^[0-9]+-[0-9]+-([0-9]+)', 1) AS INT))) END"
)


def _d(c: str) -> str:
    return EXPORT_DATE_SQL.format(c=c)


TYPED_ORDERS_SQL = f"""
SELECT order_id, status,
  {_d('expected_date_of_delivery')} AS expected_date_of_delivery,
  {_d('expected_date_of_refund')} AS expected_date_of_refund,
  {_d('expected_date_of_return_pickup')} AS expected_date_of_return_pickup,
  {_d('expected_date_of_replacement')} AS expected_date_of_replacement,
  updated_status,
  {_d('updated_status_date')} AS updated_status_date,
  updated_status_reason, user_id, order_value, row_pos
FROM shop_orders
"""

INGEST_SHOP_ORDERS_SQL = f"""
WITH t AS ({TYPED_ORDERS_SQL}), r AS (SELECT * FROM shop_orders)
SELECT t.row_pos, t.order_id, t.status, t.expected_date_of_delivery, t.expected_date_of_refund,
  t.expected_date_of_return_pickup, t.expected_date_of_replacement, t.updated_status,
  t.updated_status_date, t.updated_status_reason, t.user_id, t.order_value,
  CAST((r.expected_date_of_delivery IS NOT NULL AND t.expected_date_of_delivery IS NULL)::INT
     + (r.expected_date_of_refund IS NOT NULL AND t.expected_date_of_refund IS NULL)::INT
     + (r.expected_date_of_return_pickup IS NOT NULL AND t.expected_date_of_return_pickup IS NULL)::INT
     + (r.expected_date_of_replacement IS NOT NULL AND t.expected_date_of_replacement IS NULL)::INT
     + (r.updated_status_date IS NOT NULL AND t.updated_status_date IS NULL)::INT AS INTEGER) AS bad_dates
FROM t JOIN r ON r.row_pos = t.row_pos
"""
