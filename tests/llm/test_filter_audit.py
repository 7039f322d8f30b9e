"""Filter audit against filters run one after another in plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np

from feedprep.llm.filter_audit import audit_filters


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    tests = {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words), "C": 100 * capitals > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {name for name, failed in tests.items() if failed}


def run_all_orders(docs, labels):
    found, smallest = defaultdict(list), {}
    for i, text, _ in docs:
        smallest[text or ""] = min(smallest.get(text or "", i), i)
    for i, text, lang in docs:
        found[lang or ""].append((fails(text or "") | ({"E"} if i > smallest[text or ""] else set()), labels.get(i, (0, 0))))
    rows, shapley = {}, Counter()
    for part, members in found.items():
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                redundant = sum(name in m[0] for m in members) - len(gone)
                unique = sum(m[0] == {name} for m in members)
                losses = [sum(m[1][k] for m in gone) for k in (0, 1)]
                rows[part, "".join(order), step] = [len(left), len(gone), redundant, unique, *losses]
                shapley[part, name] += len(gone)
    return {(*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in rows.items()}


def test_same_as_running_every_order(spark):
    rng = np.random.default_rng(4)
    words = ["some", "Word", "THE", "a", "b#c", "é", *[f"w{i}" for i in range(300)]]
    texts = [" ".join(rng.choice(words[: rng.integers(4, 300)], rng.integers(1, 400))) for _ in range(60)]
    texts += [None, "", "  \n", "A" * 300_000, " x\x0bY", "\U0001f600 A " * 250]
    docs = [(i * 7 % 401, texts[int(n)], [None, "", "en", "de"][int(n) % 4]) for i, n in enumerate(rng.integers(0, len(texts), 250))]
    docs += [(9, "copy", "fr"), (9, "copy", "fr"), (12, "copy", "en"), *[(500 + i, "many copies", "fr") for i in range(300)]]
    labels = {i: (int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 600, 2)}
    rows = [(*d, "x", 7, 7) for d in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, part string, failed int, docs long")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(0, 1, 1), (None, 1, 1), (1, None, None)], "doc_id long, quality int, toxic int")
    got = audit_filters(table, marks).collect()
    assert len(got) == 600 * 4
    assert set(map(tuple, got)) == run_all_orders(docs, labels)


def test_missing_ids_and_empty_tables(spark, make_docs):
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(make_docs([]), marks).collect() == []
    rows = audit_filters(make_docs([(None, "x"), (3, "x"), (None, "y")]), marks).where("filter_order = 'EABCD' AND step = 1").collect()
    assert [(r.kept, r.removed) for r in rows] == [(2, 1)]
