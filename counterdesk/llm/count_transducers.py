"""Weighted acyclic automata that map word sequences to counts.

A transducer holds sorted paths of words, each with a weight.  Paths share the
states of their common beginnings: per level there is one arc for every distinct
beginning, with the number of arcs that leave it.  The count of a beginning is
therefore the sum of the weights in its range of sorted paths.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def _paired(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high.astype(np.uint64) << np.uint64(32)) | low


def _ranks(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Ranks of pairs of 32-bit numbers."""
    return np.unique(_paired(high, low), return_inverse=True)[1].astype(np.uint32)


def _beginnings(paths: np.ndarray) -> np.ndarray:
    """Per level, whether a sorted path starts another beginning than the path before it."""
    other = np.ones(paths.shape, bool)
    np.not_equal(paths[:, 1:], paths[:, :-1], out=other[:, 1:])
    return np.logical_or.accumulate(other, axis=0)


@dataclass(frozen=True)
class CountTransducer:
    """Sorted distinct paths (one column each, as positions in the sorted ``words``) and their weights."""

    words: pa.Array
    paths: np.ndarray
    weights: np.ndarray

    @staticmethod
    def build(words: pa.Array, paths: np.ndarray, weights: np.ndarray) -> CountTransducer:
        """Sort paths over any list of words, repeats allowed, and sum the weights of equal ones.

        ``weights`` has one row per kind of weight.  Paths have five levels.
        """
        encoded = words.dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        rank = np.empty(len(order), np.uint32)
        rank[order.to_numpy()] = np.arange(len(order), dtype=np.uint32)
        paths = rank[encoded.indices.to_numpy()][paths]
        key = _paired(_ranks(paths[0], _ranks(paths[1], paths[2])), _ranks(paths[3], paths[4]))
        sequence = np.argsort(key)
        key = key[sequence]
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        summed = np.add.reduceat(weights[:, sequence], first, axis=1) if len(first) else weights
        return CountTransducer(encoded.dictionary.take(order), paths[:, sequence[first]], summed)

    @staticmethod
    def union(parts: Sequence[CountTransducer]) -> CountTransducer:
        """One transducer with the summed weights of all."""
        starts = np.cumsum([0, *(len(p.words) for p in parts[:-1])]).astype(np.uint32)
        paths = np.concatenate([p.paths + start for p, start in zip(parts, starts, strict=True)], axis=1)
        words = pa.concat_arrays([p.words for p in parts])
        return CountTransducer.build(words, paths, np.concatenate([p.weights for p in parts], axis=1))

    def part(self, start: int, end: int) -> CountTransducer:
        """The paths from ``start`` to ``end``, with only their own words."""
        paths = self.paths[:, start:end]
        used, places = np.unique(paths, return_inverse=True)
        return CountTransducer(
            self.words.take(pa.array(used)), places.reshape(paths.shape).astype(np.uint32), self.weights[:, start:end]
        )

    def arcs(self) -> dict[str, pa.Array]:
        """The automaton as one row: words, weights, and per level the arcs' labels and the places they start at."""
        starts = _beginnings(self.paths)
        labels, fans = [], []
        for level, new in enumerate(starts):
            labels.append(self.paths[level, new].astype(np.int32))
            above = starts[level - 1] if level else np.arange(len(new)) == 0
            fans.append(np.diff(np.append(np.cumsum(new)[above] - 1, new.sum())).astype(np.int32))
        levels = pa.list_(pa.list_(pa.int32()))
        return {
            "words": pa.array([self.words], pa.list_(pa.string())),
            "labels": pa.array([labels], levels),
            "fans": pa.array([fans], levels),
            "weights": pa.array([self.weights[0]], pa.list_(pa.int64())),
        }

    @staticmethod
    def from_arcs(words: pa.ListScalar, labels: pa.ListScalar, fans: pa.ListScalar, weights: pa.ListScalar):
        """The transducer that ``arcs`` described."""
        paths: list[np.ndarray] = []
        for label, fan in zip(labels.values, fans.values, strict=True):
            fan = fan.values.to_numpy()
            paths = [np.repeat(p, fan) for p in paths] + [label.values.to_numpy().astype(np.uint32)]
        return CountTransducer(words.values.cast(pa.string()), np.array(paths), weights.values.to_numpy()[None, :])

    def counts(self, depth: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and summed weights of the beginnings of ``depth`` words that reach ``least``.

        The first and the last beginning are always there, as their ranges may go on in other transducers.
        """
        first = np.flatnonzero(_beginnings(self.paths[:depth])[-1])
        sums = np.add.reduceat(self.weights[0], first)
        kept = sums >= least
        kept[[0, -1]] = True
        return first[kept], sums[kept]
