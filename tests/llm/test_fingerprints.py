"""Near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from feedprep.llm.fingerprints import close_groups, drop_near_duplicates, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text, n=3):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def closed(values, links):
    """Smallest member of each value's group, by plain search."""
    low = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def near_pairs(prints, bits=2):
    return [(a, b) for i, a in enumerate(prints) for b in prints[:i] if bin(a ^ b).count("1") <= bits]


def test_groups_match_all_pairs(make_docs):
    rng = np.random.default_rng(3)
    vocab = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choice(vocab, 200)) for _ in range(12)]
    texts = [*base, *base[:4], base[0].upper(), "", None, " \n", "two words", "Two\x0bWords", "é É"]
    for text in base * 5:
        words = text.split()
        words[rng.integers(len(words))] = "changed"
        texts.append(" ".join(words))
    pairs = [*[(i + 10, t) for i, t in enumerate(texts)], (None, base[0]), (11, base[1])]
    got = near_duplicate_groups(make_docs(pairs)).collect()
    prints = {t: plain_fingerprint(t) for _, t in pairs}
    low = closed(set(prints.values()), near_pairs(sorted(set(prints.values()))))
    first = {}
    for i, t in pairs:
        if i is not None:
            first[low[prints[t]]] = min(i, first.get(low[prints[t]], i))
    want = [(i, f"{prints[t]:016x}", first[low[prints[t]]]) for i, t in pairs]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert len({r.component_id for r in got}) < len(set(prints.values()))  # some differ and are linked

    kept = drop_near_duplicates(make_docs(pairs))
    assert kept.columns == make_docs([]).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first.values()))


def test_dense_group_loses_no_link(spark):
    """Many fingerprints within a few bits of each other."""
    rng = np.random.default_rng(5)
    center = int(rng.integers(0, 2**63))
    prints = {center}
    for _ in range(600):
        p = center
        for b in rng.choice(14, rng.integers(1, 7), replace=False):
            p ^= 1 << int(b) * 4 + 7
        prints.add(p)
    signed = [int(np.uint64(p).astype(np.int64)) for p in prints]
    low = closed(signed, near_pairs(signed))
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), 2)
    got = {r.a: r.b for r in close_groups(links).collect()}
    assert {p: got.get(p, p) for p in signed} == low


def test_long_chain_closes(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.b for r in close_groups(chain).collect()} == {0}


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).collect() == []
    assert drop_near_duplicates(make_docs([])).collect() == []
