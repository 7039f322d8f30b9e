"""Benchmark search against a plain edit-distance table."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feedprep.llm import contamination
from feedprep.llm.contamination import drop_contaminated, edit_distance_ends, find_benchmark_passages


def plain_distance(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, p in enumerate(item):
            new.append(min(row[i] + (p != c), row[i + 1] + 1, new[i] + 1))
        row = new
        best = min(best, row[-1])
    return best


@given(st.text("ab ", min_size=1, max_size=80), st.text("ab c", max_size=120))
def test_bit_parallel_distance(item, text):
    assert edit_distance_ends(item, text)[0] == plain_distance(item, text)


def words(rng, n):
    return " ".join("".join(rng.choice(list("etaoinshr"), rng.integers(2, 9))) for _ in range(n))


def edited(rng, text, edits):
    for _ in range(edits):
        at = int(rng.integers(1, len(text) - 1))
        text = text[:at] + rng.choice(["", "z", text[at] + "z"]) + text[at + 1 :]
    return text


def test_finds_what_is_within_budget(spark, make_docs, monkeypatch):
    monkeypatch.setattr(contamination, "BLOCK_CHARS", 900)  # several blocks
    rng = np.random.default_rng(4)
    items = [words(rng, 25) for _ in range(12)]
    texts = {}
    for i, item in enumerate(items):
        texts[10 * i] = f"{words(rng, 40)}. {item.upper().replace(' ', '!! ')}"
        texts[10 * i + 1] = f"{edited(rng, item, len(item) // 20 - 1)} {words(rng, 30)}"
        texts[10 * i + 2] = f"{words(rng, 30)} {item[: len(item) // 2]} {words(rng, 30)}"
    texts |= {900: None, 901: "", 902: items[0][:40], 903: words(rng, 200_000) + " " + items[3], 904: items[0] + " " + items[1]}
    docs = make_docs([*texts.items(), (None, items[2]), (10, texts[10])])
    rows = [*enumerate(items), (50, None), (51, "short item"), (52, ""), (3, items[3])]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = sorted([(r.doc_id, r.item_id) for r in find_benchmark_passages(docs, benchmark).collect()], key=str)
    want = [(10 * i + k, i) for i in range(12) for k in (0, 1)] + [(903, 3), (904, 0), (904, 1), (None, 2), (10, 1)]
    assert got == sorted(want, key=str)
    clean = drop_contaminated(docs, benchmark)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i in texts if i not in {w[0] for w in want})


def test_short_items_count_unchanged_and_whole(spark, make_docs):
    benchmark = spark.createDataFrame([(1, "What is love?"), (2, "so"), (3, "!?")], "item_id long, text string")
    texts = ["He asked: what is LOVE", "what is lovely", "somewhat is love", "what is live", "so what is love, so", None]
    got = find_benchmark_passages(make_docs(enumerate(texts)), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.distance, r.chars) for r in got) == [(0, 1, 0, 12), (4, 1, 0, 12), (4, 2, 0, 2)]
    assert sorted(r.doc_id for r in drop_contaminated(make_docs(enumerate(texts)), benchmark).collect()) == [1, 2, 3, 5]


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = make_docs([(1, "some text")])
    assert find_benchmark_passages(docs, none).collect() == []
    assert drop_contaminated(docs, none).count() == 1
    assert find_benchmark_passages(make_docs([]), docs.select(docs.doc_id.alias("item_id"), "text")).collect() == []
