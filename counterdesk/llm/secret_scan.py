"""Find secrets in texts by fixed patterns and by how badly a string compresses.

Assignments of credentials, access key ids and long hexadecimal strings are
found by pattern.  Other long strings near a word like "key" or "bearer" are
judged by novelty: zstandard compresses the string with a dictionary made of
the text around it and of common identifiers.  Names and repeated values shrink to
a few bytes there.  A random secret takes as many bytes as any random string of its
length and alphabet, and that is what it is compared with.  Strings made mostly of
pronounceable words, such as paths, are no secrets even where nothing explains them.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from counterdesk.llm.text_hashing import slices

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A word that announces a credential.
SENSITIVE = re.compile(r"key|secret|token|credential|passw|passphrase|bearer|auth|private", re.IGNORECASE | re.ASCII)
LONG_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Long strings that start this soon after such a word, or after another secret, are judged.
NEAR_CHARS = 80
#: Letters that can be spoken: two or more syllables.
WORD = re.compile(r"(?:[b-df-hj-np-tv-xz]{0,3}[aeiouy]{1,2}){2,}[b-df-hj-np-tv-xz]{0,2}")
#: The part of a string that such words make up in a name or path.
WORDY = 0.5
#: Average length of the parts between separators, up to which a string is a name.
PART_CHARS = 6.5
#: Alphabets of encoded secrets, smallest first; strings with other characters count as the last.
ALPHABETS = (
    string.digits,
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567=",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters + "+/",
)
ASSIGN_LENGTH = 6
CONTEXT_CHARS = 2_000
RANDOM_CHARS = 4_096
#: Least bytes that a reported string adds, as a share of what a random string like it adds.
NOVELTY = 0.9

IDENTIFIERS = (
    "access_key secret_key private_key public_key api_key client_id client_secret authorization bearer "
    "password username credentials certificate configuration environment application production development "
    "repository controller connection description implementation abcdefghijklmnopqrstuvwxyz "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 https://www.example.com/index.html "
)

_PLAIN = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
_FRAME_BYTES = len(_PLAIN.compress(b""))


@lru_cache(maxsize=1_000)
def _random_bytes(alphabet: str, length: int) -> float:
    """Compressed size of a random string, the same one on every call; beyond a few thousand it is proportional."""
    if length > RANDOM_CHARS:
        return _random_bytes(alphabet, RANDOM_CHARS) * length / RANDOM_CHARS
    chars = random.Random(length).choices(alphabet, k=length)
    return len(_PLAIN.compress("".join(chars).encode())) - _FRAME_BYTES


def novelty(candidate: str, context: str) -> float:
    """Bytes that the candidate adds to its context when compressed, as a share of those of a random string."""
    dictionary = zstandard.ZstdCompressionDict(
        (IDENTIFIERS + context).encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        level=3, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
    )
    added = len(compressor.compress(candidate.encode())) - _FRAME_BYTES
    used = set(candidate)
    alphabet = next((a for a in ALPHABETS if used <= set(a)), ALPHABETS[-1])
    return added / _random_bytes(alphabet, len(candidate))


def wordy(candidate: str) -> bool:
    """The string is a name or path: mostly pronounceable words, or many short parts.

    Names in capitals have separators; without them the string is an encoding.
    """
    if candidate.isalnum() and candidate.isupper():
        return False
    if len(candidate) <= PART_CHARS * len(re.split(r"[+/_=-]+", candidate)):
        return True
    pieces = re.findall(r"[A-Z]?[a-z]+|[A-Z]+", candidate)
    return sum(len(w) for p in pieces for w in WORD.findall(p.lower())) >= WORDY * len(candidate)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the fixed patterns, leftmost and not overlapping within a kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_LENGTH]
    spans += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return spans


def novel_spans(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Strings in a sensitive context, outside the known spans, that their surroundings don't explain.

    A secret may go on over several lines: what follows one closely is judged too.
    """
    spans = []
    words = (m.end() for m in SENSITIVE.finditer(text))
    word, reach = next(words, None), -1
    taken = sorted((start, end) for start, end, _ in known)
    passed = 0
    for match in LONG_STRING.finditer(text):
        start, end = match.span()
        while word is not None and word <= start:
            reach = max(reach, word + NEAR_CHARS)
            word = next(words, None)
        while passed < len(taken) and taken[passed][1] <= start:
            passed += 1
        overlaps = any(s < end and start < e for s, e in taken[passed : passed + len(KINDS)])
        mixed = any(c.isdigit() for c in match[0]) and any(c.isalpha() for c in match[0])
        if start > reach or overlaps or not mixed or wordy(match[0]):
            continue
        context = text[max(0, start - CONTEXT_CHARS) : start] + text[end : end + CONTEXT_CHARS]
        if novelty(match[0], context) >= NOVELTY:
            spans.append((start, end, "novel"))
            reach = max(reach, end + NEAR_CHARS)
    return spans


def _listed(spans: list[tuple[int, int, str]]) -> str:
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Find secrets in every whole text.

    ``documents`` needs doc_id and text; other columns are ignored.  Each
    input row gives one row: doc_id, the number of spans of each kind
    (n_assign, n_access, n_hex, n_novel), pattern_spans and spans.  Spans are
    written kind:start:end in code points, end exclusive, by start and then
    kind, and joined by commas; a null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                fixed = [pattern_spans(t or "") for t in part["text"].to_pylist()]
                novel = [novel_spans(t or "", known) for t, known in zip(part["text"].to_pylist(), fixed, strict=True)]
                both = [a + b for a, b in zip(fixed, novel, strict=True)]
                counts = {
                    f"n_{kind}": pa.array([sum(s[2] == kind for s in spans) for spans in both], pa.int64())
                    for kind in KINDS
                }
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"],
                        **counts,
                        "pattern_spans": pa.array(map(_listed, fixed), pa.string()),
                        "spans": pa.array(map(_listed, both), pa.string()),
                    }
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    columns = ", ".join(f"n_{kind} long" for kind in KINDS)
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, {columns}, pattern_spans string, spans string"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, with a digest of the spans that the fixed patterns find."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        F.sha2("pattern_spans", 256).alias("base_sha256"),
        "spans",
        "n_novel",
    )
