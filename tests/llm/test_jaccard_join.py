from __future__ import annotations

import re

import pytest

from counterdesk.llm.components import connected_components
from counterdesk.llm.jaccard_join import jaccard_components


def shingles(text: str | None, size: int) -> set:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def brute_force(rows: list[tuple], percent: int, size: int) -> list[tuple]:
    """Compare all pairs, then spread the smallest id along the links until nothing changes."""
    sets = [shingles(text, size) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize(("percent", "size"), [(85, 4), (80, 5), (50, 1)])
def test_same_groups_as_comparing_all_pairs(odd_documents, odd_rows, percent, size):
    found = jaccard_components(odd_documents, percent, size).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(odd_rows, percent, size)


def test_empty_table(no_documents):
    assert jaccard_components(no_documents).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(20)]
    star = [(50, i) for i in range(51, 90)]
    edges = spark.createDataFrame([*chain, *star, (7, 7), (51, 50), (200, 200)], "a long, b long")
    labels = {r.node: r.label for r in connected_components(edges).collect()}
    assert labels == {i: 0 for i in range(21)} | {i: 50 for i in range(50, 90)}
