"""Context tree: weights against a plain recursion, scores against plain sums."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedprep.llm import context_tree
from feedprep.llm.context_tree import DEPTH, byte_windows, score_texts, score_windows, split_words


def windows_of(text):
    """Each byte of a text with the bytes before it, one by one."""
    stream = b" " * DEPTH + b" ".join(text.lower().split()) + b"\n"
    return [int.from_bytes(stream[i - DEPTH : i + 1], "big") for i in range(DEPTH, len(stream))]


def log10_bytes(spark, texts, wanted):
    """The score of each wanted window after learning from counted texts."""
    counts = Counter(dict.fromkeys(wanted, 0))
    for text, n in texts.items():
        for code in windows_of(text):
            counts[code] += n
    found = score_windows(spark.createDataFrame([(c, 1, n) for c, n in counts.items()], "code long, uses long, n long"))
    scores = {r.code: r.score for r in found.collect()}
    return np.array([scores[c] for c in wanted])


def plain_chance(texts, context, known):
    """Mixed probability that the next bit is one, by the textbook recursion."""
    seen = []
    for text, n in texts.items():
        text = b" " * DEPTH + text + b"\n"
        for i in range(DEPTH, len(text)):
            bits = f"{text[i]:08b}"
            if bits.startswith(known):
                seen.append((text[i - DEPTH : i], int(bits[len(known)]), n))

    def estimate(a, b):
        return math.exp(math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi))

    def weigh(suffix):
        own = [(bit, n) for c, bit, n in seen if c.endswith(suffix)]
        ones, zeros = sum(n for b, n in own if b), sum(n for b, n in own if not b)
        itself = estimate(zeros, ones)
        if len(suffix) == DEPTH:
            return itself, ones, zeros, 1.0
        longer = {c[DEPTH - len(suffix) - 1 :] for c, _, _ in seen if c.endswith(suffix)}
        whole = (itself + math.prod(weigh(s)[0] for s in longer)) / 2
        return whole, ones, zeros, itself / 2 / whole

    chance, left = 0.0, 1.0
    for depth in range(DEPTH + 1):
        suffix = context[DEPTH - depth :]
        _, ones, zeros, stay = weigh(suffix)
        if depth == DEPTH or not any(c.endswith(context[DEPTH - depth - 1 :]) for c, _, _ in seen):
            stay = 1.0
        chance += left * stay * (ones + 0.5) / (ones + zeros + 1)
        left *= 1 - stay
        if not left:
            return chance


def test_weights_match_the_recursion(spark):
    texts = {b"aba": 3, b"abb b": 1, b"b aba": 2, b"": 2}
    cases = ((b"    a", "b"), (b"   ab", "a"), (b"     ", "b"), (b"   ab", "c"), (b"  abz", "a"), (b"  abb", " "), (b"   b ", "a"), (b" abb ", "b"))
    scores = log10_bytes(spark, texts, [int.from_bytes(c + b.encode(), "big") for c, b in cases])
    for (context, byte), score in zip(cases, scores, strict=True):
        bits, want = f"{ord(byte):08b}", 0.0
        for i, bit in enumerate(bits):
            if not any(f"{c:08b}".startswith(bits[:i]) for t in texts for c in t + b"\n"):
                want += math.log10(0.5)
                continue
            one = plain_chance(texts, context, bits[:i])
            want += math.log10(one if bit == "1" else 1 - one)
        assert abs(score - want) < 1e-5


def test_chances_of_all_bytes_sum_to_one(spark):
    contexts = (b"     ", b"  som", b"zzzzz")
    codes = [int.from_bytes(context + bytes([b]), "big") for context in contexts for b in range(256)]
    scores = log10_bytes(spark, {b"some": 5, b"same": 3, b"more": 1}, codes)
    assert np.allclose((10**scores).reshape(3, 256).sum(axis=1), 1, rtol=0, atol=1e-5)


def test_texts_match_plain_sums(spark, make_docs, monkeypatch):
    monkeypatch.setattr(context_tree, "FREQUENT", 20)  # most words are rare here
    rng = np.random.default_rng(0)
    vocab = ["The", "a", "é", "wörd", *["".join(rng.choice(list("abcde"), 5)) for _ in range(60)]]
    texts = {i: " ".join(rng.choice(vocab, 30)) for i in range(80)}
    texts |= {100: None, 101: "", 102: "\x0b new\x1fword the", 103: "word " * 50_000}
    pairs = [*texts.items(), (5, texts[5]), (None, "the a")]
    held = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    got = score_texts(make_docs(pairs), ~held).collect()
    words = {t: [*(t or "").encode().lower().split(), b"\n"] for _, t in pairs}
    counts = Counter(w for i, t in pairs if i is not None and zlib.crc32(str(i).encode()) % 10 for w in words[t])
    total, distinct = sum(counts.values()), len(counts)
    learnt = Counter((t or "").encode() for i, t in pairs if i is not None and zlib.crc32(str(i).encode()) % 10)
    codes = {t: windows_of((t or "").encode()) for _, t in pairs}
    distinct_codes = sorted({c for found in codes.values() for c in found})
    chances = dict(zip(distinct_codes, log10_bytes(spark, learnt, distinct_codes), strict=True))
    want = []
    for i, t in pairs:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words[t])
        score = float(sum(chances[c] for c in codes[t]))
        want.append((i, len(words[t]), sum(counts[w] > 0 for w in words[t]), total, round(base, 3), round(score, 2)))
    rows = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3), round(r.score, 2)) for r in got]
    assert sorted(rows, key=str) == sorted(want, key=str)


def test_windows_in_pieces(monkeypatch):
    monkeypatch.setattr(context_tree, "PIECE", 7)
    texts = [b"Some words  of a text", b"", b"a", b"more words"]
    found = [(t, c) for codes, text in byte_windows([split_words(t) for t in texts]) for c, t in zip(codes, text, strict=True)]
    assert found == [(i, c) for i, t in enumerate(texts) for c in windows_of(t)]


def test_rare_windows_of_a_large_table_count(spark):
    # Only the longest contexts tell which half of the bytes follows.
    context, byte = F.expr("id div 128"), F.expr("id % 128 + 128 * (id div 32768 % 2)")
    windows = spark.range(3_100_000).select((context * (1 << 32) + byte).alias("code"), F.lit(1).alias("uses"), F.lit(1).alias("n"))
    least = score_windows(windows).agg(F.min("score")).first()[0]
    assert least > math.log10(1 / 150)


def test_order_of_words_counts(make_docs):
    learnt = [(i, "one two three four five six") for i in range(20)]
    rows = score_texts(make_docs([*learnt, (98, "one two three four five six"), (99, "six three one five two four")]), F.col("doc_id") < 50).collect()
    score = {r.doc_id: r.score for r in rows}
    assert score[98] > score[99] + 1


def test_nothing_to_learn_from(make_docs):
    assert score_texts(make_docs([]), F.lit(True)).collect() == []
    row = score_texts(make_docs([(1, "ab")]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (2, 0, 0, 0.0)
    assert abs(row.bits_per_byte - 8) < 1e-6
