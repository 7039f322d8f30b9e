"""Source audit against plain sums over whole vocabularies."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from feedprep.llm import source_audit
from feedprep.llm.source_audit import audit_sources

SCHEMA = "text string, lang string, source string, term string, counts int, total int, item int"


def plain_audit(docs, most):
    groups, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        groups[lang or "", source or ""].update(terms)
        seen[lang or ""].update(set(terms))
    rows = []
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= 3]

        def shares(counts, kept=kept):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        sources = {s: c for (x, s), c in groups.items() if x == lang}
        whole = shares(sum(sources.values(), Counter()))
        found = {s: shares(c) for s, c in sources.items()}
        for s, p in found.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o, q in found.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if sources[s][t] and p[t] > whole[t]]
            rows += [(lang, s, "pair", i.decode(), -v, n) for n, (v, i) in enumerate(sorted(pairs), 1)]
            rows += [(lang, s, "term", i.decode(), -v, n) for n, (v, i) in enumerate(sorted(terms)[:most], 1)]
    return rows


def test_same_as_plain_sums(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "TOP_TERMS", 20)
    rng = np.random.default_rng(6)
    vocab = ["The", "the", "É", "é", "naïve", "日本", "\U0001f600", *["".join(rng.choice(list("abCd"), 3)) for _ in range(60)]]
    docs = []
    for _ in range(400):
        source = rng.choice(["a", "b", "web", "", "zz"], p=[0.6, 0.1, 0.1, 0.1, 0.1])
        words = rng.choice(vocab, rng.integers(0, 50), p=(w := rng.random(len(vocab)) ** 3) / w.sum())
        docs.append((str(rng.choice([" ", "-", "1", "\n_"])).join(words), str(rng.choice(["en", "de"])), str(source)))
    docs += [(None, "en", "silent"), ("word", None, None), ("12 3", "xx", "b"), ("once", "xx", None), (None, None, "a"), ("Long " * 100_000, "en", "b"), ("ab", "en", "b")]
    docs += [("the same copy", "de", "a")] * 30
    table = spark.createDataFrame([(*d, "x", 7, 7, 7) for d in docs], SCHEMA)
    assert sorted(map(tuple, audit_sources(table).collect())) == sorted(plain_audit(docs, 20))


def test_empty_table(make_docs):
    assert audit_sources(make_docs([])).collect() == []
