from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from counterdesk.llm.source_mixing import with_size_and_quality
from counterdesk.session import new_table_path


def test_all_stages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    result = corpus_pipeline.run(spark, sf001)
    assert 0.6 * documents.count() < result.count() < documents.count()
    assert result.columns == [*documents.columns, "copies"]
    assert result.where("text is null or copies is null or copies < 1").isEmpty()


def test_mix_returns_the_taken_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    mixed = corpus_pipeline.mix_to_target_weights(spark, documents, sf001)
    assert mixed.drop("copies").exceptAll(documents).isEmpty()
    assert 0 < mixed.count() < documents.count()
    words = with_size_and_quality(documents).selectExpr("sum(size)").first()[0]
    taken = with_size_and_quality(mixed).selectExpr("sum(copies * size)").first()[0]
    assert abs(taken - words) < 0.02 * words


def test_stages_take_odd_and_empty_tables(spark, sf001, odd_documents, no_documents):
    for table in (odd_documents, no_documents):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, table, sf001)
            assert kept.columns == table.columns
            kept.write.parquet(new_table_path(spark, "kept"))
        corpus_pipeline.STAGES[-1][1](spark, table, sf001).collect()


def test_documents_without_an_id_are_told_apart(spark, sf001):
    question = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy(F.length("text").desc()).first()["text"]
    one, other, third = (" ".join(f"{name}{i}" for i in range(40)) for name in ("a", "b", "c"))
    rows = [(None, question), (None, one), (None, other), (None, other), (1, one), (2, third), (2, third), (2, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, documents, sf001).collect()
    assert Counter(map(tuple, clean)) == Counter(rows[1:])
    distinct = corpus_pipeline.keep_one_of_each_group(spark, documents, sf001).collect()
    assert Counter(map(tuple, distinct)) == Counter([(None, question), (None, other), (1, one), (2, third), (2, None)])
