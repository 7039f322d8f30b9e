"""Packing: every token is placed once, capacities hold, few sequences."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from feedprep.llm.packing import Capacity, best_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def crc(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


def test_pieces_hold_every_token_once(make_docs):
    texts = ["one two  three", "", None, "word " * 700, "a b c\n\n d", "same", "same", "long " * 90]
    tokenizer = Tokenizer.from_file(PATH)
    pairs = [*enumerate(texts), (None, "no id"), (5, "same")]
    got = pack_documents(make_docs(pairs), PATH, Capacity(tokens=64)).collect()
    want = []
    for i, text in pairs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % 64 + 1
        cuts = [0, *range(first, len(ids) + 1, 64)]
        want += [(i, n, a, b - a, crc(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted([tuple(r)[:5] for r in got], key=key) == sorted(want, key=key)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_all_capacities_hold(rule):
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    capacity = Capacity(tokens=100, documents=4, attention=10_000, rule=rule)
    bins, offsets = best_fit(lengths, capacity)
    assert (np.bincount(bins, lengths) <= 100).all()
    assert np.bincount(bins).max() <= 4
    assert ((offsets >= 0) & (offsets + lengths <= 100)).all()


def one_by_one(lengths, capacity):
    """Every piece, longest first, weighed against every open sequence."""
    limits, weights, rooms, places = capacity.limits(), capacity.weights, [], {}
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need = [lengths[piece], 1, lengths[piece] ** 2]
        scores = []
        for at, room in enumerate(rooms):
            if all(r >= n for r, n in zip(room, need, strict=True)):
                parts = zip(weights, room, need, limits, strict=True)
                if capacity.rule == "dot":
                    scores.append((round(-sum(w * r * n / m / m for w, r, n, m in parts), 12), at))
                else:
                    scores.append((round(sum(w * ((r - n) / m) ** 2 for w, r, n, m in parts), 12), at))
        if not scores:
            rooms.append(limits.tolist())
        at = min(scores)[1] if scores else len(rooms) - 1
        places[piece] = at, int(limits[0] - rooms[at][0])
        rooms[at] = [r - n for r, n in zip(rooms[at], need, strict=True)]
    return [places[i] for i in range(len(lengths))]


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_same_places_as_one_by_one(rule):
    for seed in range(60):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(1, 33, rng.integers(1, 60))
        capacity = Capacity(32, [None, 5][seed % 2], 1024, (1.0, 0.31, 0.17), rule)
        bins, offsets = best_fit(lengths, capacity)
        assert list(zip(bins.tolist(), offsets.tolist(), strict=True)) == one_by_one(lengths.tolist(), capacity)


def test_close_to_the_fewest_sequences():
    lengths = np.random.default_rng(2).integers(1, 1025, 20_000)
    bins, _ = best_fit(lengths, Capacity())
    assert bins.max() + 1 <= 1.01 * np.ceil(lengths.sum() / 1024)


def test_empty_table(make_docs):
    assert pack_documents(make_docs([]), PATH).collect() == []


def test_capacity_must_hold_a_full_piece():
    with pytest.raises(ValueError, match="one full piece"):
        Capacity(tokens=10, attention=50).limits()
