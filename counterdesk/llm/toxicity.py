"""Toxicity scores from a linear classifier over character n-grams.

Features are the character n-grams that occur in a text, hashed into a table.
Each is scaled by its naive Bayes log-count ratio, and a logistic regression is
fitted on the scaled features.  Ratios are smoothed towards zero, and n-grams
with a ratio near zero are left out, so a model keeps some hundred n-grams and
scoring looks only at those.

The model is fitted on a bounded sample of labelled documents; every document
is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.llm.text_hashing import slices

NGRAM_SIZES = (3, 4, 5)
TABLE_BITS = 18
BLOCK_CHARS = 1 << 19
#: Occurrences, at the overall share of toxic texts, that are added to every n-gram's counts.
SMOOTHING = 20.0
LEAST_RATIO = 1.0
PENALTY = 1.0
STEPS = 300
#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 5_000

_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 63, max(NGRAM_SIZES), dtype=np.uint64) | np.uint64(1)


def ngram_blocks(text: str) -> Iterator[np.ndarray]:
    """Table positions of the text's n-grams in lower case, with repeats, block by block."""
    longest = max(NGRAM_SIZES)
    for start in range(0, max(len(text), 1), BLOCK_CHARS):
        block = text[start : start + BLOCK_CHARS + longest - 1].lower()
        codes = np.frombuffer(f" {block} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        total = np.zeros(len(codes), np.uint64)
        for size in range(1, longest + 1):
            if len(codes) < size:
                break
            total = total[: len(codes) - size + 1] + codes[size - 1 :] * _FACTORS[size - 1]
            if size in NGRAM_SIZES:
                mixed = (total ^ (total >> np.uint64(32)) ^ np.uint64(size)) * np.uint64(0xFF51AFD7ED558CCD)
                yield (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int32)


def distinct_ngrams(text: str | None, among: np.ndarray | None = None) -> np.ndarray:
    """The distinct table positions of a text's n-grams, all or only those marked in ``among``."""
    found = [np.zeros(0, np.int32)]
    for block in ngram_blocks(text or ""):
        found.append(np.unique(block if among is None else block[among[block]]))
    return np.unique(np.concatenate(found))


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per table position (most are zero) and an intercept."""

    weights: np.ndarray
    intercept: float

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Each text's probability of being toxic."""
        used = self.weights != 0
        totals = [self.intercept + float(self.weights[distinct_ngrams(t, used)].sum()) for t in texts]
        return 1 / (1 + np.exp(-np.clip(np.array(totals, np.float64), -500, 500)))


def fit(features: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    """Fit a model on each text's distinct table positions and 0/1 labels.

    With a single class, or no rows, every text gets the (smoothed) share of
    toxic rows as its score.
    """
    rows, positive = len(toxic), float(toxic.sum())
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    share = (positive + 1) / (rows + 2)
    if not 0 < positive < rows:
        return ToxicityModel(weights, float(np.log(share / (1 - share))))
    in_clean, in_toxic = np.zeros((2, len(weights)))
    for found, label in zip(features, toxic, strict=True):
        (in_toxic if label else in_clean)[found] += 1
    prior = positive / rows
    ratio = np.log((in_toxic + SMOOTHING * prior) / positive) - np.log(
        (in_clean + SMOOTHING * (1 - prior)) / (rows - positive)
    )
    kept = np.abs(ratio) >= LEAST_RATIO
    telling = [found[kept[found]] for found in features]
    row = np.repeat(np.arange(rows), [len(found) for found in telling])
    column = (np.cumsum(kept) - 1)[np.concatenate(telling)]
    value, size = ratio[kept][column], int(kept.sum())

    # Accelerated gradient steps, each coefficient scaled by a bound of its curvature.
    per_row = np.bincount(row, minlength=rows)
    curvature = np.bincount(column, weights=value**2 * (per_row[row] + 1), minlength=size) / 4 + PENALTY
    curvature_0 = (per_row.sum() + rows) / 4
    w = ahead = np.zeros(size)
    b = ahead_0 = float(np.log(positive / (rows - positive)))
    momentum = 1.0
    for _ in range(STEPS):
        margin = np.bincount(row, weights=value * ahead[column], minlength=rows) + ahead_0
        error = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - toxic
        slope = np.bincount(column, weights=error[row] * value, minlength=size) + PENALTY * ahead
        next_w, next_b = ahead - slope / curvature, ahead_0 - error.sum() / curvature_0
        following = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        pull = (momentum - 1) / following
        ahead, ahead_0 = next_w + pull * (next_w - w), next_b + pull * (next_b - b)
        w, b, momentum = next_w, next_b, following
    weights[kept] = w * ratio[kept]
    return ToxicityModel(weights, float(b))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            found = [distinct_ngrams(t) for t in part["text"].to_pylist()]
            features = pa.array(found, pa.list_(pa.int32()))
            yield pa.record_batch({"place": part["place"], "features": features, "toxic": part["toxic"]})


def train(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on at most ``training_rows`` of the labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); null labels and ids are left
    out, and an id labelled both ways counts as toxic.  The sample is chosen
    by a hash of the id, so the same tables give the same model.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    place = F.xxhash64(F.col("doc_id").cast("string"))
    sample = known.select("doc_id", F.col("toxic").cast("int").alias("toxic"), place.alias("place"))
    sample = sample.orderBy("place", "doc_id").limit(training_rows)
    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select("place", "text", "toxic")
        .mapInArrow(_features, "place long, features array<int>, toxic int")
        .toArrow()
    )
    toxic = rows["toxic"].to_numpy().astype(float)
    features = rows["features"].combine_chunks()
    flat, ends = features.values.to_numpy(), features.offsets.to_numpy()
    order = np.argsort(rows["place"].to_numpy(), kind="stable")
    return fit([flat[ends[i] : ends[i + 1]] for i in order], toxic[order])


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from a score of 0.5).

    Each input row gives one row; a null text is scored as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                scores = model.scores(part["text"].to_pylist())
                yield pa.record_batch(
                    {"doc_id": part["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype(np.int32)}
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double, predicted int")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; a fifth of the ids is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(documents, labels.where(~held_out))
    return score_documents(documents, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
