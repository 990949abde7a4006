"""Prepare a training corpus: filter, deduplicate, decontaminate and mix the documents table.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; ``run`` writes
every stage's result as Parquet and reads it back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.llm.benchmark_decontamination import find_leaks
from counterdesk.llm.jaccard_join import jaccard_components
from counterdesk.llm.line_dedup import remove_repeated_lines
from counterdesk.llm.quality_rules import judged
from counterdesk.llm.source_mixing import mix_sources, with_size_and_quality
from counterdesk.session import materialize


def _row_key() -> Column:
    """Tells documents apart by id and text, those without an id last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key"))


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("document"), _row_key().alias("key"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return judged(rows).where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages seen in earlier documents, and drop documents that have nothing else."""
    columns = [F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns]
    return remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\t\\n\\x0B\\f\\r]'").select(columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    A document without an id is kept only if no other of its group has one.
    """
    groups = jaccard_components(docs.select(_row_key().alias("doc_id"), "text"))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias("first_key")).distinct()
    kept = _with_key(docs).join(firsts, F.col("key") == F.col("first_key"), "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark questions."""
    keyed = docs.select(_row_key().alias("doc_id"), "text")
    leaks = find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    leaked = leaks.select(F.col("doc_id").alias("leaked_key")).distinct()
    return _with_key(docs).join(leaked, F.col("key") == F.col("leaked_key"), "left_anti").select("document.*")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the mix takes; ``copies`` says how often it takes each.

    Rows that repeat both doc_id and text become one row with all their copies.
    """
    docs = docs.drop("copies")
    mixed = mix_sources(with_size_and_quality(docs.select(_row_key().alias("doc_id"), "source", "text")))
    copies = (
        mixed.where("taken > 0")
        .groupBy(F.col("doc_id").alias("taken_key"))
        .agg(F.sum(F.col("taken") / F.col("size")).cast("int").alias("copies"))
    )
    return (
        _with_key(docs)
        .join(copies, F.col("key") == F.col("taken_key"))
        .dropDuplicates(["key"])
        .select("document.*", "copies")
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
