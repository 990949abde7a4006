"""Similarity join of documents on word n-grams with partition signatures (PartEnum).

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Sets are compared within overlapping size bands.  A band's largest
set bounds how many shingles two linked sets can differ in (``k``), so when the
hash domain is cut into ``k // 2 + 1`` parts, linked sets differ by at most one
shingle in some part; when that part is cut into three, at least two of the
thirds are equal.  Each set therefore gets one signature for every part and
every two of its thirds, and linked sets always share one.

A signature that covers few shingles, or none, says little: unrelated sets share
it.  The domain is therefore cut into some more parts than needed (``spare``), so
linked sets agree in at least ``spare + 1`` of them, and each set leaves out its
weakest signatures, from at most ``spare`` parts.  One shared signature is strong
enough for both sets, so no link is lost.

Sets that share a signature are candidates.  They are not expanded into all
pairs: every set first meets only the smallest set of its bucket, and the confirmed
links are merged into components.  While that finds many links, the smallest set outside
the first one's component becomes the next to meet the others.  Only sets that are
still apart in the end meet each other.  A parity sketch, whose distance
never exceeds the true distance of two sets, discards candidates inside the
join; the survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.llm.components import connected_components
from counterdesk.llm.text_hashing import mix, shingle_sets, slices
from counterdesk.session import materialize

BAND_GROWTH = 1.4
#: Parts beyond those needed, as a share of them.
SPARE_PARTS = 0.15
#: Another round of leaders follows one that adds more than this share of the known links.
MANY_LINKS = 0.02
SKETCH_WORDS = 16
#: Largest number of document ids that is broadcast (a few tens of MB); more are joined by a shuffle.
BROADCAST_IDS = 500_000


@lru_cache(maxsize=4)
def size_bands(percent: int) -> list[tuple[int, int, int]]:
    """(smallest size, largest size, largest difference of two linked sets) per band."""
    bands, high = [], 0
    while high < 1 << 31:
        low = -(-percent * (high + 1) // 100)
        high = max(high + 1, int(high * BAND_GROWTH))
        bands.append((low, high, 2 * high * (100 - percent) // (100 + percent)))
    return bands


@lru_cache(maxsize=64)
def _part_edges(parts: int) -> np.ndarray:
    """Lower ends of equal parts of the 64-bit hash domain."""
    return np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)


def signatures(shingle_set: np.ndarray, percent: int) -> np.ndarray:
    """The partition signatures of one ascending shingle set."""
    size, found = len(shingle_set), []
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(mix(shingle_set), out=sums[1:])
    for number, (low, high, differ) in enumerate(size_bands(percent)):
        if size < low:
            break
        if size > high or not differ:
            continue
        parts = differ // 2 + 1
        spare = int(np.ceil(SPARE_PARTS * parts)) if parts > 2 else 0
        parts += spare
        cuts = np.append(np.searchsorted(shingle_set, _part_edges(3 * parts)), size)
        covered = np.diff(cuts).reshape(parts, 3)
        covered = covered.sum(axis=1)[:, None] - covered
        strong = covered >= np.sort(covered.min(axis=1))[spare]
        thirds = np.diff(sums[cuts]).reshape(parts, 3)
        place = np.arange(3 * parts, dtype=np.uint64).reshape(parts, 3) + np.uint64(number << 40)
        found.append(mix(thirds.sum(axis=1, dtype=np.uint64)[:, None] - thirds + mix(place))[strong])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def set_key(shingle_set: np.ndarray) -> int:
    """A 64-bit key of a whole set: documents with equal sets share it."""
    return int(mix(mix(shingle_set).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def parity_sketch(shingle_set: np.ndarray, percent: int | None = None) -> np.ndarray:
    """One parity bit per hash cell; two sets differ in at least as many shingles as sketch bits.

    With ``percent``, large sets get more cells, in proportion to the
    difference that the threshold allows them.
    """
    cells = 64 * SKETCH_WORDS
    while percent and cells < 16 * len(shingle_set) * (100 - percent) // (100 + percent):
        cells *= 2
    odd = np.bincount((shingle_set & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _describe(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part["text"], words))
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "node": pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                        "coarse": pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64())),
                        "fine": pa.array([parity_sketch(s, percent) for s in sets], pa.list_(pa.int64())),
                    }
                )

    return run


def _sign(percent: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in shingle_sets(part["text"], words) if len(s)]
                if not sets:
                    continue
                found = [signatures(s, percent) for s in sets]
                nodes = np.repeat(np.array([set_key(s) for s in sets], np.int64), [len(x) for x in found])
                yield pa.record_batch({"signature": np.concatenate(found).view(np.int64), "node": nodes})

    return run


def _expand(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s for s in shingle_sets(part["text"], words) if len(s)]
                yield pa.record_batch(
                    {
                        "node": pa.array([set_key(s) for s in sets], pa.int64()),
                        "shingles": pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                    }
                )

    return run


def _within(distance: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets of these sizes together may link at this symmetric difference."""
    return distance * (100 + percent) <= sizes * (100 - percent)


def _coarse_distance(left: str, right: str) -> Column:
    """Differing bits of two coarse sketches, as plain arithmetic that a join condition compiles."""
    return sum(
        (F.bit_count(F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))) for i in range(SKETCH_WORDS)),
        F.lit(0),
    )


def _fine_distance(left: str, right: str) -> Column:
    """Differing bits of two fine sketches; the longer one is folded to the length of the other."""
    words = F.least(F.size(left), F.size(right))

    def folded(sketch: str) -> Column:
        halves = F.zip_with(
            F.slice(sketch, F.lit(1), words), F.slice(sketch, words + 1, words), lambda x, y: x.bitwiseXOR(y)
        )
        return F.when(F.size(sketch) > words, halves).otherwise(F.col(sketch))

    bits = F.zip_with(folded(left), folded(right), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*(F.col(c).alias(f"{prefix}_{c}") for c in df.columns))


def _buckets(texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Sets that share a signature with another set, with the smallest set of the bucket."""
    bucket = Window.partitionBy("signature")
    return (
        texts.select("text")
        .mapInArrow(_sign(percent, words), "signature long, node long")
        .withColumns({"leader": F.min("node").over(bucket), "last": F.max("node").over(bucket)})
        .where("leader < last")
        .select("signature", "node", "leader")
        .distinct()
    )


def _confirmed(texts: DataFrame, pairs: DataFrame, sets: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of the pairs (a, b) whose whole shingle sets reach the threshold."""
    sides = pairs.join(_prefixed(sets, "a"), F.col("a") == F.col("a_node")).join(
        _prefixed(sets, "b"), F.col("b") == F.col("b_node")
    )
    size = F.col("a_size") + F.col("b_size")
    close = materialize(
        sides.where(_within(_fine_distance("a_fine", "b_fine"), size, percent)).select(
            "a", "b", "a_doc_id", "b_doc_id", size.alias("size")
        ),
        "close-pairs",
    )
    wanted = close.select(F.col("a_doc_id").alias("id")).union(close.select("b_doc_id")).distinct()
    if 2 * close.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    shingles = materialize(
        texts.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
        .select("text")
        .mapInArrow(_expand(words), "node long, shingles array<long>")
        .dropDuplicates(["node"]),
        "shingles",
    )
    shared = F.size(F.array_intersect("a_shingles", "b_shingles"))
    return (
        close.join(_prefixed(shingles, "a"), F.col("a") == F.col("a_node"))
        .join(_prefixed(shingles, "b"), F.col("b") == F.col("b_node"))
        .where(shared * (100 + percent) >= F.col("size") * percent)
        .select("a", "b")
    )


def _apart(buckets: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of buckets whose sets are in several components; ``main`` is the one of the smallest set."""
    main = labels.select(F.col("node").alias("leader"), F.col("label").alias("main"))
    rows = (
        buckets.join(labels, "node", "left")
        .join(main, "leader", "left")
        .select("signature", "node", F.coalesce("label", "node").alias("label"), F.coalesce("main", "leader").alias("main"))
    )
    next_leaders = rows.where("label <> main").groupBy("signature").agg(F.min("node").alias("next_leader"))
    rows = rows.join(next_leaders, "signature").join(sets.select("node", "size", "coarse"), "node")
    return materialize(rows, "open-buckets")


def _met(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of one bucket that are in different components and may link by their coarse sketches."""
    met = _prefixed(left, "a").join(
        _prefixed(right, "b"),
        (F.col("a_signature") == F.col("b_signature"))
        & (F.col("a_label") != F.col("b_label"))
        & _within(_coarse_distance("a_coarse", "b_coarse"), F.col("a_size") + F.col("b_size"), percent),
    )
    return met.select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b")).distinct()


def jaccard_components(documents: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents that are linked by shingle similarity.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  A
    document's set holds its distinct runs of ``words`` words; a shorter text
    is one run.  Documents link when 100 * |intersection| >= percent * |union|.

    Returns one row per input row: doc_id, n_shingles, and component_id, the
    smallest doc_id that links reach.  Null, empty and blank texts have no
    shingles, link with nothing and are their own component.  Rows that repeat
    a text, with the same or another doc_id, share a component; a null doc_id
    takes part like any other but is never chosen while another id is there.
    Sets are told apart by 64-bit keys.
    """
    texts = documents.select("doc_id", "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    described = materialize(
        texts.mapInArrow(
            _describe(percent, words),
            f"doc_id {id_type}, n_shingles long, node long, coarse array<long>, fine array<long>",
        ),
        "shingle-sets",
    )
    firsts = described.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))

    buckets = materialize(_buckets(texts, percent, words), "buckets")
    chosen = _prefixed(firsts.join(buckets.select("node").distinct(), "node", "left_semi"), "first")
    sets = materialize(
        described.join(
            chosen,
            (F.col("node") == F.col("first_node")) & F.col("doc_id").eqNullSafe(F.col("first_doc_id")),
            "left_semi",
        )
        .select("node", "doc_id", F.col("n_shingles").alias("size"), "coarse", "fine")
        .dropDuplicates(["node"]),
        "candidate-sets",
    )

    star = buckets.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_confirmed(texts, star, sets, percent, words), "links")
    labels = connected_components(links)
    found = True
    while found:
        apart = _apart(buckets, sets, labels)
        leaders = apart.where("node = next_leader")
        more = materialize(_confirmed(texts, _met(leaders, apart, percent), sets, percent, words), "links")
        before, added = links.count(), more.count()
        if added:
            links = links.union(more)
            labels = connected_components(links)
        found = added > MANY_LINKS * before
    apart = _apart(buckets, sets, labels)
    crossing = _met(apart.where("label <> main"), apart, percent)
    more = materialize(_confirmed(texts, crossing, sets, percent, words), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))

    grouped = materialize(
        firsts.join(labels, "node", "left").select("node", "doc_id", F.coalesce("label", "node").alias("label")),
        "labelled-sets",
    )
    smallest = grouped.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = materialize(grouped.join(smallest, "label").select("node", "component_id"), "set-components")
    linked = described.where("node is not null").join(components, "node")
    alone = described.where("node is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id"]
    return linked.select(columns).union(alone.select(columns))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents whose four-word shingle sets are at least 85 percent alike."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"), percent=85, words=4)
