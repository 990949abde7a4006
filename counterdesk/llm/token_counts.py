"""Token counts of whole texts, kept in a cache keyed by content and tokenizer version.

Counting tokens is the expensive part, and corpora repeat texts within and
between runs.  Texts are reduced to digests, the digests are looked up in the
cache, and only one copy of each text that the cache lacks is encoded.  New
counts are appended to the cache, so a later run over the same texts encodes
nothing.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.llm.text_hashing import slices
from counterdesk.session import materialize, new_table_path

#: Largest number of text keys that is broadcast (40 bytes each); more are joined by a shuffle.
BROADCAST_KEYS = 200_000
CACHE_SCHEMA = "text_digest binary, tokenizer_digest string, n_tokens long"

#: The split pattern of byte-level BPE tokenizer files whose ByteLevel step uses its own pattern.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _plain_byte_level(spec: dict) -> bool:
    """Whether the file holds plain byte-level BPE whose ids follow the order of its merges."""
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or split.get("type") != "ByteLevel":
        return False
    special = all(a["special"] and not (a["single_word"] or a["lstrip"] or a["rstrip"]) for a in spec["added_tokens"])
    plain = not any(
        (spec.get("normalizer"), spec.get("truncation"), spec.get("padding"), split["add_prefix_space"])
    ) and not any(model.get(k) for k in ("dropout", "unk_token", "end_of_word_suffix", "ignore_merges"))
    merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    return (
        special
        and plain
        and split.get("use_regex", True)
        and all(model["vocab"].get("".join(m)) == 256 + i for i, m in enumerate(merges))
    )


@lru_cache(maxsize=4)
def token_counter(path: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of texts as the tokenizer file's library does.

    ``.model`` files are read by sentencepiece and ``.json`` files by
    tokenizers.  For plain byte-level BPE the same vocabulary is run by
    tiktoken, which gives the same tokens in about a sixth of the time.
    """
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]

    @lru_cache(maxsize=1)
    def tokenizer():
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        loaded = Tokenizer.from_file(path)
        loaded.no_truncation()
        loaded.no_padding()
        return loaded

    def by_library(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer().encode_batch_fast(texts, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    if not _plain_byte_level(spec):
        return by_library

    import tiktoken

    special = {a["content"]: a["id"] for a in spec["added_tokens"]}
    alphabet = _byte_alphabet()
    ranks = {
        bytes(alphabet[c] for c in token): rank
        for token, rank in spec["model"]["vocab"].items()
        if token not in special
    }
    encoding = tiktoken.Encoding(
        "byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special
    )

    def count(text: str) -> int:
        try:
            return len(encoding.encode(text, allowed_special="all"))
        except ValueError:  # hundreds of thousands of white-space characters in a row
            return by_library([text])[0]

    return lambda texts: [count(t) for t in texts]


def tokenizer_digest(path: str) -> str:
    """Digest of the tokenizer file: another version never reuses this one's counts."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 100):
                counts = token_counter(path)(part["text"].to_pylist())
                yield pa.record_batch({"text_digest": part["text_digest"], "n_tokens": pa.array(counts, pa.int64())})

    return run


def _cached(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; none if the cache does not exist yet."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return (
        cache.where(F.col("tokenizer_digest") == version)
        .select("text_digest", "n_tokens")
        .dropDuplicates(["text_digest"])
    )


def _texts_to_encode(texts: DataFrame, keys: DataFrame, cached: DataFrame) -> DataFrame:
    """One row per distinct text that the cache lacks.

    Whole texts are moved between executors only when neither the rows to
    encode nor the rows to leave out are few enough to be broadcast.
    """
    first = (
        keys.groupBy("text_digest")
        .agg(F.min("doc_id").alias("first_id"))
        .join(cached, "text_digest", "left_anti")
        .withColumn("missing", F.lit(True))
    )
    marked = materialize(
        keys.groupBy("doc_id", "text_digest")
        .agg(F.count("*").alias("copies"))
        .join(first, "text_digest", "left")
        .select(
            F.col("doc_id").alias("id"),
            F.col("text_digest").alias("digest"),
            (F.col("missing").isNotNull() & F.col("doc_id").eqNullSafe(F.col("first_id"))).alias("encode"),
            "copies",
        ),
        "text-keys",
    )
    same = (F.col("text_digest") == F.col("digest")) & F.col("doc_id").eqNullSafe(F.col("id"))
    encode, leave = marked.where("encode"), marked.where("not encode")
    if leave.count() <= BROADCAST_KEYS:
        missing = texts.join(F.broadcast(leave), same, "left_anti")
    elif encode.count() <= BROADCAST_KEYS:
        missing = texts.join(F.broadcast(encode), same, "left_semi")
    else:
        missing = texts.join(encode, same, "left_semi")
    if encode.where("copies > 1").isEmpty():
        return missing
    return missing.dropDuplicates(["text_digest"])


def count_tokens(documents: DataFrame, tokenizer_path: str, cache_path: str, limit: int = 1024) -> DataFrame:
    """Count the tokens of every whole text, without begin, end or padding tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns one row per input row: doc_id, n_bytes (UTF-8), n_tokens and
    over_limit (n_tokens above ``limit``).  A null text counts as empty, which
    has no tokens; repeated texts and repeated ids get a row each.  The cache
    at ``cache_path`` is created if missing and otherwise only appended to.
    """
    spark = documents.sparkSession
    version = tokenizer_digest(tokenizer_path)
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_digest", F.unhex(F.sha2("text", 256))
    )
    keys = materialize(texts.select("doc_id", "text_digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    missing = _texts_to_encode(texts, keys, _cached(spark, cache_path, version))
    (
        missing.select("text_digest", "text")
        .mapInArrow(_encode(tokenizer_path), "text_digest binary, n_tokens long")
        .select("text_digest", F.lit(version).alias("tokenizer_digest"), "n_tokens")
        .write.mode("append")
        .parquet(cache_path)
    )
    return keys.join(_cached(spark, cache_path, version), "text_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of all documents with the byte-level vocabulary of 50,257 tokens."""
    return count_tokens(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        new_table_path(spark, "token-counts"),
    )
