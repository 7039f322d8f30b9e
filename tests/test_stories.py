"""Phrases of press titles."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedprep.plans.stories import title_phrases


def test_phrases_of_titles(spark):
    titles = ["Fibre for  all\thomes", "Two words", "a b c a b c", " ", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "i int, title string")
    found = [r[0] for r in df.orderBy("i").select(title_phrases(F.col("title"))).collect()]
    assert found == [["fibre for all", "for all homes"], ["two words"], ["a b c", "b c a", "c a b"], None, None, None]


def test_a_title_is_split_once(spark):
    assert str(title_phrases(F.col("title"))).count("split(") == 1
