"""Collocations: phrases whose words occur together far more often than apart.

Counting works on weighted automata.  Each task turns its texts into sorted runs of
four words and builds a count transducer from them, cuts it at word sequences that
split the whole corpus into even ranges, and sends each piece to its range.  There
the pieces are united and their weights summed; the count of a phrase is the sum over
the range of runs that begin with it.  A frequent run of words is therefore sent once
per task, however often it occurs, and no word or phrase has to fit one task.

The counted phrases are then composed with themselves: every cut of a phrase looks up
the counts of its two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.llm.count_transducers import CountTransducer
from counterdesk.llm.text_hashing import text_bytes
from counterdesk.session import materialize

LONGEST = 4
#: Bytes of text that one range of word runs, and one transducer of a task, stand for.
RANGE_BYTES = 8 << 20
#: Documents that the cuts between ranges are estimated from; they change how even ranges are, not results.
SAMPLED_DOCUMENTS = 2_000
#: Cuts of one part's lookups, so that no task holds all phrases with a very frequent word.
LOOKUP_SHARES = 8

_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x09, 0x20]] = _BLANK
_KIND[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def word_runs(texts: pa.Array, languages: pa.Array) -> CountTransducer:
    """Count the runs of four words that start at each word; runs end early at the end of a piece.

    A path is the language and four words; an empty word stands for the end.
    """
    data, offsets = text_bytes(texts)
    kind = _KIND[data]
    word = kind == _WORD
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    ends = word.copy()
    ends[:-1] &= ~word[1:]
    ends[inner - 1] = word[inner - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    count = len(starts)
    document = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    # Words and the gaps between them lie next to each other, so every second string is a word.
    bounds = np.empty(2 * count + 1, np.int64)
    bounds[0:-1:2], bounds[1::2], bounds[-1] = starts, stops, stops[-1] if count else 0
    strings = pa.Array.from_buffers(
        pa.large_string(), 2 * count, [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[data])]
    )
    names = strings.take(pa.array(np.arange(0, 2 * count, 2))).dictionary_encode()
    tongues = languages.fill_null("und").cast(pa.large_string()).dictionary_encode()
    words = pa.concat_arrays([pa.array([""], pa.large_string()), names.dictionary, tongues.dictionary])

    breaks = np.add.reduceat(kind == _BREAK, starts, dtype=np.int64) if count else np.zeros(0, np.int64)
    piece = np.cumsum(breaks) - breaks + document
    symbol = names.indices.to_numpy().astype(np.uint32) + np.uint32(1)
    paths = np.zeros((LONGEST + 1, count), np.uint32)
    paths[0] = tongues.indices.to_numpy()[document] + 1 + len(names.dictionary)
    for k in range(min(LONGEST, count)):
        same = piece[k:] == piece[: count - k]
        paths[k + 1, : count - k][same] = symbol[k:][same]
    return CountTransducer.build(words.cast(pa.string()), paths, np.ones((1, count), np.int64))


def _by_bytes(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch with texts of about ``limit`` bytes, or one longer text."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = size[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _sampled_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _by_bytes(batch, RANGE_BYTES // 4):
            runs = word_runs(part["text"], part["lang"])
            chosen = runs.paths[:, :: max(1, len(runs.weights[0]) // 5_000)]
            path = [runs.words.take(pa.array(level)) for level in chosen]
            yield pa.record_batch(path, [f"w{i}" for i in range(LONGEST + 1)])


def range_cuts(documents: DataFrame, range_bytes: int = RANGE_BYTES) -> CountTransducer | None:
    """Word runs at which the corpus is cut into ranges; None if one range is enough."""
    size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = -(-(size[1] or 0) // range_bytes)
    if ranges < 2:
        return None
    sample = documents.sample(min(1.0, SAMPLED_DOCUMENTS / size[0]), seed=1)
    runs = sample.mapInArrow(_sampled_runs, ", ".join(f"w{i} string" for i in range(LONGEST + 1))).toArrow()
    runs = runs.sort_by([(name, "ascending") for name in runs.column_names])
    if not runs.num_rows:
        return None
    cuts = runs.take(pa.array(np.unique(np.arange(1, ranges) * runs.num_rows // ranges)))
    words = pa.concat_arrays([column.combine_chunks() for column in cuts.columns])
    paths = np.arange(len(words), dtype=np.uint32).reshape(LONGEST + 1, -1)
    return CountTransducer.build(words, paths, np.zeros((1, paths.shape[1]), np.int64))


_ARCS = "range int, words array<string>, labels array<array<int>>, fans array<array<int>>, weights array<long>"


def _sharded(cuts: CountTransducer | None, range_bytes: int):
    def pieces(grown: list[CountTransducer]) -> Iterator[pa.RecordBatch]:
        marked = [CountTransducer(r.words, r.paths, np.vstack([r.weights, 0 * r.weights])) for r in grown]
        if cuts is not None:
            marked.append(CountTransducer(cuts.words, cuts.paths, np.vstack([cuts.weights, cuts.weights + 1])))
        runs = CountTransducer.union(marked)
        place, counted = np.cumsum(runs.weights[1]), runs.weights[0] > 0
        runs, place = CountTransducer(runs.words, runs.paths[:, counted], runs.weights[:1, counted]), place[counted]
        edges = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        for start, end in zip(edges, [*edges[1:], len(place)], strict=True):
            yield pa.record_batch({"range": pa.array([place[start]], pa.int32()), **runs.part(start, end).arcs()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grown, size = [], 0
        for batch in batches:
            for part in _by_bytes(batch, range_bytes // 4):
                grown.append(word_runs(part["text"], part["lang"]))
                size += grown[-1].paths.shape[1]
                # A run of words takes about six bytes of text.
                if size > range_bytes // 6:
                    yield from pieces(grown)
                    grown, size = [], 0
        if size:
            yield from pieces(grown)

    return run


def _united(least: int):
    def run(table: pa.Table) -> pa.Table:
        rows = zip(*(table[c] for c in ("words", "labels", "fans", "weights")), strict=True)
        runs = CountTransducer.union([CountTransducer.from_arcs(*row) for row in rows])
        found = []
        for depth in range(1, LONGEST + 2):
            at, sums = runs.counts(depth, least if depth > 1 else 1)
            whole = runs.words.take(pa.array(runs.paths[depth - 1, at]))
            there = np.flatnonzero(pc.not_equal(whole, "").to_numpy(zero_copy_only=False))
            at, sums = at[there], sums[there]
            levels = [runs.words.take(pa.array(runs.paths[level, at])) for level in range(depth)]
            phrase = pc.binary_join_element_wise(*levels[1:], " ") if depth > 1 else pa.array([""] * len(at), pa.string())
            size = pa.array(np.full(len(at), depth - 1, np.int32))
            found.append(pa.table({"lang": levels[0], "phrase": phrase, "words": size, "count": sums}))
        return pa.concat_tables(found)

    return run


def phrase_counts(documents: DataFrame, least: int = 30, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Exact counts of all phrases of one to four words that occur at least ``least`` times in a language.

    Returns lang, phrase, words and count.  The empty phrase (0 words) has the
    number of all words of its language.
    """
    documents = documents.select("text", F.col("lang").cast("string").alias("lang"))
    shards = documents.mapInArrow(_sharded(range_cuts(documents, range_bytes), range_bytes), _ARCS)
    partial = shards.groupBy("range").applyInArrow(_united(least), "lang string, phrase string, words int, count long")
    counts = partial.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= least) | (F.col("words") == 0))


def _words(phrase: str, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, length), " ")


def _with_cuts(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """The counts of both parts (l and r) of the cut with the lowest score."""
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", "words", "a", cut)
    parts = F.explode(
        F.array(
            F.struct(F.lit(True).alias("first"), _words("phrase", 1, F.col("cut")).alias("part")),
            F.struct(F.lit(False).alias("first"), _words("phrase", F.col("cut") + 1, F.col("words") - F.col("cut")).alias("part")),
        )
    )
    share = F.pmod(F.xxhash64("phrase"), F.lit(LOOKUP_SHARES)).cast("int").alias("share")
    wanted = cuts.select("lang", "phrase", "a", "cut", share, parts.alias("side")).select("*", "side.*").drop("side")
    known = counts.where(f"words between 1 and {LONGEST - 1}").select(
        "lang", F.col("phrase").alias("part"), "count", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SHARES - 1))).alias("share")
    )
    looked_up = wanted.join(known, ["lang", "part", "share"])
    sides = looked_up.groupBy("lang", "phrase", "a", "cut").agg(
        F.max(F.when(F.col("first"), F.col("count"))).alias("l"), F.max(F.when(~F.col("first"), F.col("count"))).alias("r")
    )
    scored = sides.withColumn("score", F.expr("cast(a as decimal(19)) * 2000000 div (cast(l as decimal(19)) + r)"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def _inside_longer(candidates: DataFrame, percent: int) -> DataFrame:
    """Phrases that a longer candidate holds, if its count reaches ``percent`` of theirs."""
    spans = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> "
        "transform(sequence(1, words - size + 1), start -> struct(start, size))))"
    )
    inner = candidates.where("words > 2").select("lang", "phrase", "a", F.explode(spans).alias("span"))
    longest = inner.groupBy("lang", _words("phrase", F.col("span.start"), F.col("span.size")).alias("phrase")).agg(
        F.max("a").alias("longer")
    )
    held = candidates.join(longest, ["lang", "phrase"])
    return held.where(F.col("longer").cast("decimal(19)") * 100 >= F.col("a").cast("decimal(19)") * percent).select("lang", "phrase")


def collocations(
    documents: DataFrame,
    least: int = 30,
    inside_percent: int = 80,
    best: int = 2000,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """The ``best`` phrases of two to four words of each language.

    ``documents`` needs ``text`` and ``lang``; null texts are empty, a null language
    is ``und``, other columns are ignored, and repeated rows count as often as they
    occur.  A-Z count as a-z.  Phrases lie within pieces between ``.,;:!?`` and line
    ends; words are separated by spaces and tabs.

    A phrase that occurs ``a`` times is cut into two parts, which occur l and r times;
    its score is floor(2,000,000 a / (l + r)) at the cut where that is lowest (of equal
    cuts, the first).  Phrases inside a longer one that occurs at least
    ``inside_percent`` as often are left out.

    Returns lang, rank (from 1, by score, then a, both falling, then phrase), phrase,
    a, l, r, n (all words of the language) and score.  No documents give no rows.
    """
    counts = materialize(phrase_counts(documents, least, range_bytes), "phrase-counts")
    candidates = counts.where("words > 1").withColumnRenamed("count", "a")
    kept = candidates.join(_inside_longer(candidates, inside_percent), ["lang", "phrase"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _with_cuts(kept, counts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in all documents."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
