"""Language identification: held-out accuracy on made-up languages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedprep.llm.languages import DIMENSIONS, add_language, sequence_counts, train

SYLLABLES = {"aa": ["ba", "ko", "ti", "lu", "men"], "bb": ["schu", "ein", "ver", "ung", "lich"], "cc": ["é", "eau", "ou", "que", "ment"]}


def text(rng, lang, n=60):
    return " ".join("".join(rng.choice(SYLLABLES[lang], rng.integers(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = np.random.default_rng(0)
    rows = [(i, text(rng, lang), lang) for i, lang in enumerate(rng.choice(list(SYLLABLES), 600).tolist())]
    docs = spark.createDataFrame([*rows, (None, "x", "aa"), (1, None, "aa"), (2, "y", None)], "doc_id long, text string, lang string")
    model = train(docs.where("doc_id % 5 > 0 OR doc_id IS NULL"))
    assert set(model.langs) == set(SYLLABLES)
    got = add_language(docs, model).where("doc_id % 5 = 0 AND text IS NOT NULL").collect()
    assert np.mean([r.language.lang_pred == r.lang for r in got]) > 0.99
    odd = [(1, None), (2, ""), (3, "12 34 !"), (4, text(rng, "bb").upper()), (5, "7" * 50 + "Ω"), (6, text(rng, "cc", 400_000))]
    odd = spark.createDataFrame(odd, "doc_id long, text string")
    found = {r.doc_id: r.language for r in add_language(odd, model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (1, 2, 3)] == [("und", 0.0)] * 3
    assert (found[4].lang_pred, found[6].lang_pred) == ("bb", "cc")
    assert found[5].rejected and not found[6].rejected
    assert all(0 <= f.score <= 1 for f in found.values())


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train(empty)
    assert add_language(empty, model).collect() == []
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert add_language(one, model).first().language.lang_pred == "und"


def test_counts_cover_whole_texts():
    counts = sequence_counts(pa.array(["abc", None, "x" * 5_000_000, ""]))
    assert counts.shape == (4, DIMENSIONS)
    assert counts.sum(axis=1)[2] > 4_999_990
