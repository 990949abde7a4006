"""Ordered lists of distinct values, as shown in replies ("Parkas, Shirts, ...")."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen_list(
    df: DataFrame,
    keys: list[str],
    value: str,
    order: str = "row_pos",
    out: str = "joined",
    count_out: str | None = None,
    sep: str = ", ",
) -> DataFrame:
    """Join the distinct non-NULL ``value``s per ``keys`` by first occurrence.

    Two steps: the first ``order`` of each (keys, value) pair is found with a
    partially aggregated ``groupBy`` (so repeated values shrink before the
    shuffle), then each group's distinct values are sorted by that position
    and joined.  Only distinct values reach the second step.
    """
    firsts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.min(order).alias("_first"))
    )
    entries = F.array_sort(F.collect_list(F.struct(F.col("_first"), F.col(value).alias("v"))))
    aggs = [F.concat_ws(sep, F.transform(entries, lambda e: e["v"])).alias(out)]
    if count_out:
        aggs.append(F.count(F.lit(1)).alias(count_out))
    if keys:
        return firsts.groupBy(*keys).agg(*aggs)
    return firsts.agg(*aggs)
