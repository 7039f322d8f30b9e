"""The whole pipeline on a small corpus with one case for every stage."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def prose(rng, n=120):
    return " ".join("".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 9))) for _ in range(n))


def test_each_stage_takes_effect(spark, make_docs, tmp_path):
    rng = np.random.default_rng(7)
    texts = {i: prose(rng) for i in range(40)}
    item = prose(rng, 25)
    # Made-up contact data.
    texts |= {50: "short", 51: None, 52: texts[3], 53: f"{texts[4][:300]} {item} {prose(rng)}", 54: f"{prose(rng)} +1 (609) 555-7713"}
    make_docs([*texts.items(), (5, texts[5])]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, step in corpus_pipeline.STAGES:
        after = step(spark, docs, str(tmp_path))
        after.write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        kept.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
        if name != "packing":
            assert docs.columns == before.columns
        if name == "personal data":
            assert "555-7713" not in docs.where("doc_id = 54").first().text
    clean = [*range(40), 54]
    assert kept[0] == sorted([*clean, 5, 52, 53])
    assert kept[1] == sorted([*clean, 53])
    assert kept[2] == kept[3] == clean
    assert sorted(set(kept[4])) == clean
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(kept[4])


def test_empty_corpus(spark, make_docs, tmp_path):
    make_docs([]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
