"""Quality rules: counts against plain Python, verdicts on clear cases."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feedprep.llm.quality import judge, keep_good_documents, text_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated), len(lines)


@given(st.text(st.sampled_from("abé |#\n\t\x0b\x1c "), max_size=120))
def test_counts_match_plain_python(text):
    assert text_counts(text) == plain_counts(text)


def prose(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(list(letters), rng.integers(2, 8))) for _ in range(n))


def test_limits_follow_the_group(spark, make_docs):
    """Long words are normal in one language and far outside in another."""
    rng = np.random.default_rng(0)
    short = make_docs([(i, prose(rng, 150)) for i in range(150)], lang="aa")
    long = make_docs([(1000 + i, prose(rng, 150).replace(" ", "").replace("a", "a ")) for i in range(150)], lang="bb")
    odd = [(5000, prose(rng, 150).replace(" ", "").replace("a", "a ")), (5001, prose(rng, 150).replace(" ", " # | "))]
    odd += [(5002, None), (5003, ""), (5004, "too short"), (5005, "the same five words again " * 30)]
    got = {r.doc.doc_id: r for r in judge(short.union(long).union(make_docs(odd, lang="aa"))).collect()}
    assert [i for i in got if i < 5000 and not got[i].kept] == []
    assert not any(got[i].kept for i in range(5000, 5006))
    assert [got[i].base_failed for i in range(5000, 5006)] == [False, False, True, True, True, True]


def test_rows_stay_as_they_are(spark, make_docs):
    rng = np.random.default_rng(1)
    good = prose(rng, 60)
    docs = make_docs([(1, good), (1, good), (None, good), (2, "short")], lang=None, source=None)
    got = keep_good_documents(docs)
    assert got.schema == docs.schema
    assert sorted([r.doc_id for r in got.collect()], key=str) == [1, 1, None]
    assert keep_good_documents(make_docs([])).collect() == []
