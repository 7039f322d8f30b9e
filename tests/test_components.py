"""Linked groups against a plain search."""

from __future__ import annotations

import numpy as np

from feedprep.operators.components import linked_groups


def test_groups_match_a_plain_search(spark):
    rng = np.random.default_rng(5)
    links = rng.integers(0, 400, (230, 2)).tolist()
    links += [[1000 + i, 1001 + i] for i in range(60)]  # a chain
    links += [[2000, 2001 + i] for i in range(200)] + [[5, 5], [7, 3], [3, 7]]
    root = {n: n for pair in links for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    got = {r.node: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n != r}


def test_no_links(spark):
    assert linked_groups(spark.createDataFrame([], "a long, b long")).collect() == []
