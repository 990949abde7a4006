"""Mix sources to target weights by weighted sampling of whole documents.

Each source gets a word budget from its weight.  A budget above the source's
size is met by complete epochs first; the rest is drawn without replacement by
Efraimidis-Spirakis sampling: documents are ordered by exponential keys scaled
by their quality weight, and the running sum of words is cut at the budget.

A source may hold most of the corpus, so its running sum is taken in two
levels: within narrow key ranges, and over the sums of the ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.session import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: No source is repeated more often than this.
MAX_EPOCHS = 3
KEY_RANGES = 1024
#: Quality weights are held within these bounds.
LEAST_WEIGHT, MOST_WEIGHT = 0.1, 1.0


def _uniform(seed: int) -> Column:
    """A reproducible number between 0 and 1 for each document id."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)), 11)
    return (bits.cast("double") + 0.5) / float(1 << 53)


def _key_range(key: Column) -> Column:
    """A non-decreasing map of keys to ranges that no single quality weight can crowd."""
    weights = (LEAST_WEIGHT, 0.2, 0.5, MOST_WEIGHT)
    share = sum((1 - F.exp(-key * w) for w in weights), F.lit(0.0)) / len(weights)
    return F.least(F.floor(share * KEY_RANGES), F.lit(KEY_RANGES - 1)).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Share all words among sources by weight, at most ``MAX_EPOCHS`` times a source's size.

    ``sizes`` has one row per source (source, source_size).  Sources in code
    point order, null last, take the weights in turn.  What a source cannot
    take is shared among the others by weight: every target is the smaller of
    the source's cap and ``level * weight``, where one level fits all.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn)).withColumn(
        "cap", F.col("source_size") * float(MAX_EPOCHS)
    )
    by_need = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # Sources that need least per weight reach their cap first.  The level that the
    # others could have rises until the first source below its cap, then falls.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(onward)
    return (
        weighted.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "source_size", F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (1, 2, 3), seed: int = 7) -> DataFrame:
    """Decide how many words the mix takes of each document.

    ``documents`` needs doc_id, source, size (words) and quality (a weight,
    held between 0.1 and 1); other columns are ignored.  Returns one row per
    input row: doc_id, size, source_size, target, and taken, which is the size
    times the number of copies in the mix.  A null source is a source of its
    own; null sizes count as 0 and null weights as 1.  Equal keys, as of rows
    that repeat a doc_id, are ordered by size.  The same input gives the same
    mix, whatever its partitions.
    """
    quality = F.greatest(F.least(F.coalesce("quality", F.lit(1.0)), F.lit(MOST_WEIGHT)), F.lit(LEAST_WEIGHT))
    keyed = materialize(
        documents.select(
            "doc_id",
            "source",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            (-F.log(_uniform(seed)) / quality).alias("key"),
        ).withColumn("key_range", _key_range(F.col("key"))),
        "mixing-keys",
    )
    ranges = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    earlier = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
        .withColumnRenamed("source", "s")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .withColumn("epochs", epochs)
        .select(
            F.col("s").alias("plan_source"),
            F.col("key_range").alias("plan_range"),
            "range_start",
            "source_size",
            "target",
            "epochs",
            (F.col("target") - F.col("epochs") * F.col("source_size")).alias("budget"),
        )
    )
    within = Window.partitionBy("source", "key_range").orderBy("key", "size", "doc_id")
    running = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    drawn = (
        keyed.withColumn("running", running)
        .join(
            plan,
            F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("key_range") == F.col("plan_range")),
        )
        # A document is drawn when more than half of it lies within the budget.
        .withColumn("drawn", F.col("range_start") + F.col("running") - F.col("size") / 2 < F.col("budget"))
    )
    drawn = materialize(drawn, "mixing-draw")
    return _balanced(drawn).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("epochs") + F.col("drawn").cast("int"))).cast("long").alias("taken"),
    )


def _balanced(drawn: DataFrame) -> DataFrame:
    """Add or drop the one document per source that brings its sum nearest to the budget.

    Cutting the running sum can miss a budget by half of a very long document.
    """
    gaps = drawn.groupBy("source").agg(
        (F.max("budget") - F.sum(F.when(F.col("drawn"), F.col("size")).otherwise(0))).alias("gap")
    )
    small = gaps.select(F.col("source").alias("gap_source"), "gap")
    misfit = F.abs(F.abs("gap") - F.col("size"))
    usable = (F.col("drawn") == (F.col("gap") < 0)) & (misfit < F.abs("gap"))
    spread = drawn.join(F.broadcast(small), F.col("source").eqNullSafe(F.col("gap_source"))).where(usable)
    best = spread.groupBy("source").agg(F.min(F.struct(misfit.alias("misfit"), "key", "size", "key_range")).alias("best"))
    change = best.select(
        F.col("source").alias("best_source"),
        F.col("best.key_range").alias("best_range"),
        F.col("best.key").alias("best_key"),
        F.col("best.size").alias("best_size"),
    )
    same = (
        F.col("source").eqNullSafe(F.col("best_source"))
        & (F.col("key_range") == F.col("best_range"))
        & (F.col("key") == F.col("best_key"))
        & (F.col("size") == F.col("best_size"))
    )
    return drawn.join(change, same, "left").withColumn("drawn", F.col("drawn") != F.col("best_key").isNotNull())


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add each text's number of words, and a weight that falls with its symbols per word."""
    text = F.coalesce("text", F.lit(""))
    size = F.regexp_count(text, F.lit(WORD_PATTERN))
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return documents.withColumn("size", size).withColumn("quality", 1 - symbols / F.greatest(size, F.lit(1)))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents; sources weigh 1, 2, 3 in turn and share as many words as the corpus has."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(with_size_and_quality(documents))
