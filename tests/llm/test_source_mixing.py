from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from counterdesk.llm.source_mixing import mix_sources, source_targets, with_size_and_quality


def shared_out(sizes: list[int], weights: list[int]) -> list[float]:
    """Share by weight, hold what is above its cap, and share the rest again."""
    targets, free, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        share = {i: rest * weights[i] / total for i in free}
        above = {i for i in free if share[i] > 3 * sizes[i]}
        for i in above or free:
            targets[i] = 3.0 * sizes[i] if above else share[i]
        rest -= sum(targets[i] for i in above)
        free = free - above if above else set()
    return targets


@pytest.mark.parametrize("sizes", [[5, 5, 5, 5], [1000, 1, 2, 400, 30], [0, 7, 0], [3], [10, 900, 3, 3, 3, 3, 800]])
def test_targets(spark, sizes):
    names = [None if i == len(sizes) - 1 else f"s{i}" for i in range(len(sizes))]
    table = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(table).collect()}
    expected = shared_out(sizes, [i % 3 + 1 for i in range(len(sizes))])
    assert [found[n] for n in names] == pytest.approx(expected)


def test_taken_words_meet_the_targets_and_repeat(spark):
    documents = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 10 < 7, "big").otherwise(F.concat(F.lit("s"), F.col("id") % 10)).alias("source"),
        (F.col("id") * 7919 % 300).alias("size"),
        F.lit(1.0).alias("quality"),
    )
    mixed = mix_sources(documents)
    rows = mixed.collect()
    assert all(r.taken <= 3 * r["size"] for r in rows)
    sums = mixed.join(documents.select("doc_id", "source"), "doc_id").groupBy("source")
    for row in sums.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.01)
    again = mix_sources(documents.repartition(7)).collect()
    assert sorted(rows) == sorted(again)


def test_good_documents_are_drawn_more_often(spark):
    documents = spark.range(6000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 3000, "a").otherwise("b").alias("source"),
        F.lit(10).alias("size"),
        F.when(F.col("id") % 2 == 0, 1.0).otherwise(0.1).alias("quality"),
    )
    good = F.avg(F.when(F.col("doc_id") % 2 == 0, F.col("taken")))
    poor = F.avg(F.when(F.col("doc_id") % 2 == 1, F.col("taken")))
    row = mix_sources(documents).where("doc_id < 3000").agg(good.alias("good"), poor.alias("poor")).first()
    assert row.good > 2 * row.poor


def test_odd_rows(odd_documents, odd_rows, no_documents):
    assert len(mix_sources(with_size_and_quality(odd_documents)).collect()) == len(odd_rows)
    assert mix_sources(with_size_and_quality(no_documents)).collect() == []
