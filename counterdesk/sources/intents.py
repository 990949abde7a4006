"""The intent document: tags with example phrases and canned responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INTENT_DOCUMENT_SCHEMA = (
    "intents ARRAY<STRUCT<tag: STRING, patterns: ARRAY<STRING>, responses: ARRAY<STRING>>>"
)


def read_intent_document(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON intent document ``{"intents": [{tag, patterns, responses}]}``.

    Returns one row per intent with its 0-based ``intent_pos``, the same
    shape as the ``intents`` table.
    """
    doc = spark.read.schema(INTENT_DOCUMENT_SCHEMA).option("multiLine", "true").json(path)
    return doc.select(F.posexplode("intents").alias("intent_pos", "i")).select(
        F.col("intent_pos").cast("int"),
        F.col("i.tag").alias("tag"),
        F.coalesce(F.col("i.patterns"), F.array().cast("array<string>")).alias("patterns"),
        F.coalesce(F.col("i.responses"), F.array().cast("array<string>")).alias("responses"),
    )


def intent_examples(intents: DataFrame) -> DataFrame:
    """One labelled row per training phrase: (tag, pattern_pos, text).

    Phrases are kept exactly as stored, repeats included; intents without
    patterns give no rows.
    """
    return intents.select(
        "tag", F.posexplode("patterns").alias("pattern_pos", "text")
    ).select("tag", F.col("pattern_pos").cast("int"), "text")


def intent_responses(intents: DataFrame) -> DataFrame:
    """Every intent with each canned response; one NULL row when it has none."""
    return intents.select(
        "intent_pos", "tag", F.posexplode_outer("responses").alias("response_pos", "response")
    ).select("intent_pos", "tag", F.col("response_pos").cast("int"), "response")


INTENT_EXAMPLES_SQL = """
SELECT tag, CAST(p.pos - 1 AS INTEGER) AS pattern_pos, p.text
FROM intents, LATERAL (SELECT unnest(generate_series(1, len(patterns))) AS pos,
                              unnest(patterns) AS text) p
"""

INTENT_RESPONSES_SQL = """
SELECT intent_pos, tag, CAST(r.pos - 1 AS INTEGER) AS response_pos, r.response
FROM intents, LATERAL (SELECT unnest(generate_series(1, len(responses))) AS pos,
                              unnest(responses) AS response) r
UNION ALL
SELECT intent_pos, tag, NULL, NULL FROM intents WHERE len(responses) = 0
"""
