"""Find benchmark questions in documents, also when their numbers or names were changed.

Numbers, units and names within sentences become typed placeholders, and the
windows of the resulting templates are joined with the benchmark's by hash.  A
document that has most windows of an item is a suspect.  The values that stand
in the placeholders then decide: a re-parameterised question replaces each
value by one other value throughout, while texts that only share a form do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.session import materialize

WINDOW_WORDS = 8
#: Fewest ordinary words in a window; a row of placeholders says nothing.
LITERAL_WORDS = 5
#: Share of an item's windows that a document must have.
LEAST_SHARE = 0.5
#: Share of an item's placeholder values that must map to one value each.
LEAST_CONSISTENCY = 0.8
#: Largest number of benchmark windows or suspect documents that is broadcast (some tens of MB).
BROADCAST_ROWS = 500_000

UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb lbs oz ml cl l gal s sec min h hr hrs ms hz khz mhz ghz w kw mw kwh v a "
    "j kj cal kcal k b kb mb gb tb usd eur gbp percent dollars euros cents pounds meters metres kilometers "
    "kilometres miles feet inches grams kilograms liters litres seconds minutes hours days weeks months years degrees"
).split()

NUMBER_SLOT, NAME_SLOT, UNIT_SLOT = "<number>", "<name>", "<unit>"
SLOT = f"{NUMBER_SLOT}|{NAME_SLOT}|{UNIT_SLOT}"
#: Digits with their separators; a capitalised word that continues a sentence; a unit after a number.
NUMBER = r"[0-9][0-9.,:/]*+%?"
NAME = r"\p{Lu}(?<=[\p{Ll},;>] .)\S*+"
UNIT = rf"{NUMBER_SLOT} (?:{'|'.join(UNITS)})(?![^\s.,;:!?])[.,;:!?]*+"


def _let(value: Column, use) -> Column:
    """Evaluate ``value`` once and hand it to ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def template(text: Column) -> Column:
    """The text with typed placeholders, in lower case; it has as many words as the text."""
    named = F.regexp_replace(F.regexp_replace(text, NUMBER, NUMBER_SLOT), NAME, NAME_SLOT)
    return F.lower(F.regexp_replace(named, UNIT, f"{NUMBER_SLOT} {UNIT_SLOT}"))


def _joined(hashes: Column, distance: int) -> Column:
    """Combine each hash with the one that lies ``distance`` further on."""
    later = F.slice(hashes, distance + 1, F.greatest(F.size(hashes) - distance, F.lit(0)))
    return F.transform(later, lambda x, i: F.xxhash64(F.get(hashes, i), x))


def _window_hashes(text: Column) -> Column:
    """Hashes of all template windows, in the order of their first words.

    Hashes of one word are combined into those of two, four and eight.
    """
    words = F.transform(_words(template(text)), lambda w: F.xxhash64(w))
    return _let(words, lambda one: _let(_joined(one, 1), lambda two: _let(_joined(two, 2), lambda four: _joined(four, 4))))


def _runs(words: Column, length: int) -> Column:
    """Hashes of all runs of so many words."""

    def runs(known: Column) -> Column:
        starts = F.slice(known, 1, F.greatest(F.size(known) - length + 1, F.lit(0)))
        return F.transform(starts, lambda _, k: F.xxhash64(F.slice(known, k + 1, length)))

    return _let(words, runs)


def _placed_windows(text: Column, short: list[int]) -> Column:
    """Generate (position, hash) of a document's windows, with those that items of the short lengths have."""
    if not short:
        return F.posexplode(_window_hashes(text)).alias("position", "hash")
    exact = [_runs(_words(F.lower(text)), n) for n in short]
    alike = [_runs(_words(template(text)), n) for n in short if n >= LITERAL_WORDS]
    placed = [
        F.transform(hashes, lambda x, i: F.struct(i.alias("position"), x.alias("hash")))
        for hashes in (_window_hashes(text), *exact, *alike)
    ]
    return F.inline(F.concat(*placed)).alias("position", "hash")


def _item_windows(text: Column) -> Column:
    """Hashes of an item's windows; a short item is one window.

    A short item with few ordinary words has to occur as it is written.
    """
    words = _words(template(text))
    literal = F.size(F.filter(words, lambda w: ~w.rlike(SLOT)))
    whole = F.xxhash64(F.when(literal >= LITERAL_WORDS, words).otherwise(_words(F.lower(text))))
    return F.when(F.size(words).between(1, WINDOW_WORDS - 1), F.array(whole)).otherwise(_window_hashes(text))


def _short_lengths(benchmark: DataFrame) -> list[int]:
    """The numbers of words, below a window's, that items have."""
    lengths = benchmark.where("item_id is not null").select(F.size(_words(F.col("text"))).alias("n"))
    return sorted(row.n for row in lengths.where(F.col("n").between(1, WINDOW_WORDS - 1)).distinct().collect())


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, hash, item_position, n_windows) of the items' telling windows.

    Windows made mostly of placeholders are left out unless an item has no
    others.  An item with fewer words than a window is one window.
    """
    rows = benchmark.where("item_id is not null and text is not null").select(
        "item_id",
        _words(template(F.col("text"))).alias("words"),
        F.posexplode(_item_windows(F.col("text"))).alias("item_position", "hash"),
    )
    slots = F.size(F.filter(F.slice("words", F.col("item_position") + 1, WINDOW_WORDS), lambda w: w.rlike(SLOT)))
    rows = rows.select("item_id", "hash", "item_position", (WINDOW_WORDS - slots >= LITERAL_WORDS).alias("telling"))
    per_item = rows.groupBy("item_id").agg(
        F.max("telling").alias("any_telling"),
        F.count_distinct(F.when(F.col("telling"), F.col("hash"))).alias("telling_windows"),
        F.count_distinct("hash").alias("all_windows"),
    )
    return (
        rows.join(per_item, "item_id")
        .where("telling = any_telling")
        .select(
            "item_id",
            "hash",
            "item_position",
            F.when(F.col("any_telling"), F.col("telling_windows")).otherwise(F.col("all_windows")).alias("n_windows"),
        )
    )


def _small(df: DataFrame) -> DataFrame:
    """Mark a written table for broadcast if its row count allows it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find the benchmark items that documents contain.

    ``documents`` needs doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Returns one row per document and item: doc_id,
    item_id, share (of the item's windows that the document has) and
    consistency (of placeholder values that map to a single value; 1 without
    placeholders).  If a document has an item several times, its most
    consistent occurrence counts.  Null and empty texts match nothing, rows that repeat both
    doc_id and text give one result, and an empty benchmark gives an empty one.
    """
    windows = materialize(benchmark_windows(benchmark), "benchmark-windows")
    short = _short_lengths(benchmark)
    keyed = documents.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    suspects = materialize(
        keyed.select("doc_id", "text_key", _placed_windows(F.col("text"), short))
        .join(_small(windows.select("hash", "item_id", "n_windows").distinct()), "hash")
        .groupBy("doc_id", "text_key", "item_id", "n_windows")
        .agg(F.count_distinct("hash").alias("found"))
        .select("doc_id", "text_key", "item_id", (F.col("found") / F.col("n_windows")).alias("share"))
        .where(F.col("share") >= LEAST_SHARE),
        "leak-suspects",
    )
    return (
        suspects.join(
            _consistency(keyed, benchmark, windows, suspects, short).withColumnRenamed("doc_id", "id"),
            F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")) & (F.col("item_id") == F.col("item")),
            "left",
        )
        .select("doc_id", "item_id", "share", F.coalesce("consistency", F.lit(1.0)).alias("consistency"))
        .where(F.col("consistency") >= LEAST_CONSISTENCY)
    )


def _consistency(
    keyed: DataFrame, benchmark: DataFrame, windows: DataFrame, suspects: DataFrame, short: list[int]
) -> DataFrame:
    """Share of each suspect's placeholder values that are replaced by one value throughout.

    It is taken over each occurrence that has enough of the item's windows in
    line, and over the whole document, as a longer name moves the words after
    it; the highest share counts.
    """
    wanted = suspects.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), F.col("item_id").alias("item"))
    texts = keyed.join(
        _small(wanted.select("id", "key").distinct()),
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
        "left_semi",
    ).dropDuplicates(["doc_id", "text_key"])
    doc_windows = texts.select("doc_id", "text_key", _placed_windows(F.col("text"), short)).withColumnRenamed(
        "position", "doc_position"
    )
    doc_words = texts.select(
        F.col("doc_id").alias("word_id"),
        F.col("text_key").alias("word_key"),
        F.posexplode(_words(F.col("text"))).alias("word_at", "given"),
    )
    item_words = F.arrays_zip(_words(template(F.col("text"))).alias("kind"), _words(F.col("text")).alias("asked"))
    slots = (
        benchmark.select(F.col("item_id").alias("slot_item"), F.posexplode(item_words).alias("slot_at", "word"))
        .select("slot_item", "slot_at", "word.kind", "word.asked")
        .where(F.col("kind").rlike(SLOT))
    )
    occurrence = Window.partitionBy("doc_id", "text_key", "item_id", "offset")
    matched = (
        doc_windows.join(windows, "hash")
        .join(
            wanted,
            F.col("doc_id").eqNullSafe(F.col("id"))
            & (F.col("text_key") == F.col("key"))
            & (F.col("item_id") == F.col("item")),
            "left_semi",
        )
        .withColumn("offset", F.col("doc_position") - F.col("item_position"))
        .withColumn("in_line", F.size(F.collect_set("hash").over(occurrence)) >= LEAST_SHARE * F.col("n_windows"))
        .join(
            slots,
            (F.col("item_id") == F.col("slot_item"))
            & F.col("slot_at").between(F.col("item_position"), F.col("item_position") + WINDOW_WORDS - 1),
        )
        .withColumn("at", F.col("doc_position") + F.col("slot_at") - F.col("item_position"))
        .select("doc_id", "text_key", "item_id", "kind", "asked", "at", "offset", "in_line")
        .distinct()
        # Null stands for the whole document.
        .withColumn("part", F.explode(F.array(F.lit(None), F.when(F.col("in_line"), F.col("offset")))))
    )
    return (
        matched.join(
            doc_words,
            F.col("doc_id").eqNullSafe(F.col("word_id"))
            & (F.col("text_key") == F.col("word_key"))
            & (F.col("at") == F.col("word_at")),
        )
        .groupBy("doc_id", F.col("text_key").alias("key"), F.col("item_id").alias("item"), "part", "kind", "asked")
        .agg(F.count_distinct("given").alias("values"))
        .groupBy("doc_id", "key", "item", "part")
        .agg(F.avg((F.col("values") == 1).cast("int")).alias("consistency"))
        .groupBy("doc_id", "key", "item")
        .agg(F.max("consistency").alias("consistency"))
    )


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that appear in the documents."""
    return find_leaks(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
