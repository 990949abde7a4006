"""Word and shingle hashes of whole texts, computed over Arrow buffers with numpy.

A word is a longest run of characters other than space and U+0009 to U+000D;
A-Z count as a-z.  White space is ASCII, so words can be cut from the UTF-8
bytes directly.  Texts are read in blocks of about a megabyte, so the memory
used does not depend on the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20))
#: A random 64-bit value per byte; white space is zero, so it adds nothing to a word's sum.
_BYTE_VALUE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTE_VALUE[_SPACE] = 0
_BYTE_VALUE[ord("A") : ord("Z") + 1] = _BYTE_VALUE[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a one-to-one function)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block needs them."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(self.up):
            self.up, self.down = (
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base)]))
                for base in (_BASE, _BASE_INVERSE)
            )
        return self.up[:size], self.down[:size]


_POWERS = _Powers()


def _blocks(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into blocks that end after white space or at the end."""
    start = 0
    while start < len(data):
        end = min(start + BLOCK_BYTES, len(data))
        while end < len(data):
            tail = np.flatnonzero(_SPACE[data[max(start, end - BLOCK_BYTES) : end]])
            if len(tail):
                end = max(start, end - BLOCK_BYTES) + int(tail[-1]) + 1
                break
            end = min(end + BLOCK_BYTES, len(data))
        yield start, end
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in text order, and the offsets of each text's words."""
    data, offsets = text_bytes(texts)
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for begin, end in _blocks(data):
        block = data[begin:end]
        space = _SPACE[block]
        first = np.empty(len(block), bool)
        first[0] = True
        first[1:] = space[:-1]
        inner = offsets[np.searchsorted(offsets, begin) : np.searchsorted(offsets, end)]
        first[inner - begin] = True
        first &= ~space
        at = np.flatnonzero(first)
        if len(at):
            up, down = _POWERS.upto(len(block))
            sums = np.add.reduceat(_BYTE_VALUE[block] * up, at)
            starts.append(at + begin)
            hashes.append(mix(sums * down[at]))
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, np.uint64)
    for k in range(size):
        total = mix(total * _BASE + words[k : k + count])
    return total


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order; empty without words."""
    words, offsets = word_hashes(texts)
    runs = shingles(words, size)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if end - start >= size:
            yield np.unique(runs[start : end - size + 1])
        else:
            yield shingles(words[start:end], size)


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of a bounded number of rows."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
