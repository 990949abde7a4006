"""Language identification by words first, then by shorter and shorter character n-grams.

A word that the model knows adds the logarithm of its frequency in each language.
A word it does not know adds the mean over its character n-grams, taken at the
greatest length of which the model knows any.  The language with the largest sum
wins; the score is its share of the summed likelihoods.

Frequencies are counted over all training texts.  The model keeps the most
frequent words and n-grams of each language, so its size does not grow with the
corpus.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from counterdesk.llm.text_hashing import slices
from counterdesk.session import materialize

UNDETERMINED = "und"
NGRAM_SIZES = (4, 3, 2, 1)
#: Most words, and most n-grams of each size, that a language brings into the model.
ENTRIES_PER_LANGUAGE = 50_000
#: Most frequencies in a model (entries times languages); with many languages each brings fewer entries.
MODEL_CELLS = 16_000_000
#: Occurrences counted for a word or n-gram that a language lacks.
UNSEEN = 0.5
BLOCK_CHARS = 1 << 20
#: Tokens whose frequencies a worker remembers.
REMEMBERED = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_BLANK = re.compile(r"\s")
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, max(NGRAM_SIZES), dtype=np.uint64) | np.uint64(1)


def token_counts(text: str | None) -> Counter:
    """Counts of a text's lower-case tokens between blanks."""
    text, start, counts = text or "", 0, Counter()
    while start < len(text):
        blank = _BLANK.search(text, start + BLOCK_CHARS)
        end = blank.start() if blank else len(text)
        counts.update(text[start:end].lower().split())
        start = end
    return counts


def words_of(token: str) -> list[str]:
    """The runs of letters in a token."""
    if token.isalpha():
        return [token]
    # Superscript digits and the like match the pattern too.
    return [w for w in _WORD.findall(token) if any(map(str.isalpha, w))]


def ngram_keys(words: list[str], size: int) -> tuple[np.ndarray, np.ndarray, str, np.ndarray]:
    """Keys of all character n-grams of the words, and the word that each lies in.

    Words stand between two blanks, which belong to their n-grams except at size
    1.  Also returned are the joined words and each n-gram's place there.
    """
    text = f" {' '.join(words)} "
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    blank = codes == ord(" ")
    count = max(len(codes) - size + 1, 0)
    keys = sum((codes[k : k + count] * _FACTORS[k] for k in range(size)), np.zeros(count, np.uint64))
    word = np.cumsum(blank)[:count] - 1
    inside = word < len(words)
    for k in range(1, size - 1) if size > 1 else (0,):
        inside &= ~blank[k : k + count]
    at = np.flatnonzero(inside)
    return keys[at], word[at], text, at


@dataclass
class LanguageModel:
    """Log frequencies per language: rows of words by name, and of n-grams by size and key."""

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[int, tuple[np.ndarray, np.ndarray]]
    frequencies: np.ndarray
    _places: dict[str, int] = field(default_factory=dict, repr=False)
    _sums: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)), repr=False)

    def backed_off(self, words: list[str]) -> np.ndarray:
        """Each word's mean log frequency over its longest known n-grams; zeros without any."""
        result, left = np.zeros((len(words), len(self.languages)), np.float32), np.arange(len(words))
        for size in NGRAM_SIZES:
            known, rows = self.ngrams[size]
            if not len(left) or not len(known):
                continue
            keys, word, *_ = ngram_keys([words[i] for i in left], size)
            place = np.minimum(np.searchsorted(known, keys), len(known) - 1)
            found = known[place] == keys
            word, row = word[found], rows[place[found]]
            number = np.bincount(word, minlength=len(left))
            there = number > 0
            for language in range(len(self.languages)):
                summed = np.bincount(word, weights=self.frequencies[row, language], minlength=len(left))
                result[left[there], language] = summed[there] / number[there]
            left = left[~there]
        return result

    def word_frequencies(self, words: list[str]) -> np.ndarray:
        """Log frequencies of known words, and of the n-grams of unknown ones."""
        rows = np.fromiter((self.words.get(w, -1) for w in words), np.int64, len(words))
        result = self.frequencies[rows] if len(self.frequencies) else np.zeros((len(words), len(self.languages)))
        unknown = np.flatnonzero(rows < 0)
        result[unknown] = self.backed_off([words[i] for i in unknown])
        return result

    def _remember(self, texts: list[Counter]) -> None:
        """Make rows of ``_sums`` hold the word frequencies of all tokens; row 0 is for those without a letter."""
        places = self._places
        new = list({token for tokens in texts for token in tokens if token not in places})
        if len(places) + len(new) >= len(self._sums):
            places.clear()
            new = list({token for tokens in texts for token in tokens})
            self._sums = np.zeros((max(REMEMBERED, len(new)) + 1, len(self.languages)), np.float32)
        words = [words_of(token) for token in new]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows = np.where(sizes > 0, len(places) + 1 + np.arange(len(new)), 0)
        found = self.word_frequencies([word for part in words for word in part])
        np.add.at(self._sums, np.repeat(rows, sizes), found)
        places.update(zip(new, rows.tolist(), strict=True))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Languages and scores; undetermined with score 0 without a letter or if nothing was learned."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counted = [token_counts(text) for text in texts]
        self._remember(counted)
        found, scores = [], np.zeros(len(texts))
        for i, tokens in enumerate(counted):
            rows = np.fromiter(map(self._places.__getitem__, tokens), np.int64, len(tokens))
            if not rows.any():
                found.append(UNDETERMINED)
                continue
            total = np.fromiter(tokens.values(), np.float64, len(tokens)) @ self._sums[rows]
            best = int(np.argmax(total))
            found.append(self.languages[best])
            scores[i] = 1 / np.exp(total - total[best]).sum()
        return found, scores


def _counts(size: int, lang: str, entries: list[str], counts: list[int] | np.ndarray) -> pa.RecordBatch:
    columns = [np.full(len(entries), size, np.int32), pa.array([lang] * len(entries), pa.string())]
    return pa.record_batch(
        [*map(pa.array, columns), pa.array(entries, pa.string()), pa.array(counts, pa.int64())],
        ["size", "lang", "entry", "count"],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            tokens[lang].update(token_counts(text.as_py()))
        for lang, found in tokens.items():
            words: Counter = Counter()
            for token, count in found.items():
                for word in words_of(token):
                    words[word] += count
            yield _counts(0, lang, list(words), list(words.values()))


def count_ngrams(words: list[str], counts: np.ndarray) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Size, distinct n-grams and their numbers of occurrences in words that occur ``counts`` times."""
    for size in NGRAM_SIZES:
        keys, word, text, at = ngram_keys(words, size)
        _, first, entry = np.unique(keys, return_index=True, return_inverse=True)
        occurrences = np.bincount(entry, weights=counts[word]).astype(np.int64)
        yield size, [text[i : i + size] for i in at[first]], occurrences


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            rows = batch.filter(pc.equal(batch["lang"], lang))
            for size, entries, counts in count_ngrams(rows["entry"].to_pylist(), rows["count"].to_numpy()):
                yield _counts(size, lang.as_py(), entries, counts)


def train(documents: DataFrame, entries_per_language: int = ENTRIES_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows with a null in either are left out."""
    schema, key = "size int, lang string, entry string, count long", ["size", "lang", "entry"]
    known = documents.select("lang", "text").where("lang is not null and text is not null")
    words = known.mapInArrow(_count_words, schema).groupBy(key).agg(F.sum("count").alias("count"))
    words = materialize(words, "word-counts")
    grams = words.select("lang", "entry", "count").mapInArrow(_count_ngrams, schema)
    counts = materialize(words.union(grams.groupBy(key).agg(F.sum("count").alias("count"))), "entry-counts")

    totals = counts.groupBy("size", "lang").agg(F.sum("count").alias("total")).collect()
    languages = sorted({r.lang for r in totals})
    share = MODEL_CELLS // (len(NGRAM_SIZES) + 1) // max(len(languages), 1) ** 2
    order = Window.partitionBy("size", "lang").orderBy(F.desc("count"), "entry")
    frequent = (
        counts.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= max(1, min(entries_per_language, share)))
        .select("size", "entry")
        .distinct()
    )
    kept = counts.join(frequent, ["size", "entry"], "left_semi").toArrow()

    column = {lang: i for i, lang in enumerate(languages)}
    total = np.ones((max(NGRAM_SIZES) + 1, len(languages)))
    for r in totals:
        total[r.size, column[r.lang]] += r.total
    rows = kept.select(["size", "entry"]).group_by(["size", "entry"]).aggregate([])
    sizes, entries = rows["size"].to_numpy(), rows["entry"].to_pylist()
    row_of = {pair: i for i, pair in enumerate(zip(sizes.tolist(), entries, strict=True))}
    seen = np.full((len(entries), len(languages)), UNSEEN)
    for size, entry, lang, count in zip(*(kept[c].to_pylist() for c in ("size", "entry", "lang", "count")), strict=True):
        seen[row_of[size, entry], column[lang]] = count
    grams = {}
    for size in NGRAM_SIZES:
        at = np.flatnonzero(sizes == size)
        codes = np.frombuffer("".join(entries[i] for i in at).encode("utf-32-le", "surrogatepass"), np.uint32)
        keys = codes.reshape(-1, size).astype(np.uint64) @ _FACTORS[:size]
        order = np.argsort(keys)
        grams[size] = keys[order], at[order]
    words = {entries[i]: int(i) for i in np.flatnonzero(sizes == 0)}
    return LanguageModel(languages, words, grams, np.log(seen / total[sizes]).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each whole text's language: doc_id, lang_pred and score (0 to 1).

    Each input row gives one row, repeated rows too.  Null texts and texts
    without a letter are ``und`` with score 0, and so is every text if nothing
    was learned; of equally likely languages the first by name is taken.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                languages, scores = model.predict(part["text"].to_pylist())
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        "lang_pred": pa.array(languages, pa.string()),
                        "score": scores,
                    }
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; a fifth of the ids is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = train(documents.where(~held_out))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
