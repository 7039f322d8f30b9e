"""Exact vector search against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedprep.errors import FeedError
from feedprep.llm import vector_search
from feedprep.llm.vector_search import largest_products

SCHEMA = "vec_id long, embedding array<float>, vector string, score int, query int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 7, 7) for i, v in vectors], SCHEMA)


def all_products(vectors, k, is_query):
    whole = {}
    for i, v in vectors:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[i] = [math.floor(64 * float(np.float32(x))) for x in v]
    rows = []
    for q in filter(is_query, whole):
        scores = [(-sum(a * b for a, b in zip(whole[q], v, strict=False)), i) for i, v in whole.items() if i != q]
        rows += [(q, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_same_as_all_products(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "QUERIES", 16)
    monkeypatch.setattr(vector_search, "ROWS", 50)
    monkeypatch.setattr(vector_search, "HELD", 500)
    monkeypatch.setattr(vector_search, "QUERY_BYTES", 40 * 24 * 8)
    rng = np.random.default_rng(3)
    points = rng.normal(size=(700, 24)) * np.linspace(1, 0.1, 24) * np.exp(spread * rng.normal(size=(700, 1)))
    vectors = list(enumerate(points.astype("f4").tolist()))
    vectors += [(1000 + i, vectors[5][1]) for i in range(60)]  # many ties
    vectors += [(2000, None), (2001, [None] * 24), (2002, [float("nan")] * 24), (2003, [float("inf")] * 24), (None, [0.5] * 24), (2005, [0.5, 1.0]), (2010, [])]
    vectors += [(2020, [0.0] * 24), (2020, [0.0] * 24)]
    got = largest_products(table(spark, vectors), F.col("vec_id") % 5 == 0, k=7)
    assert sorted(map(tuple, got.collect())) == all_products(vectors, 7, lambda i: i % 5 == 0)


def test_few_and_no_rows(spark):
    few = [(0, [1.0, 0.0]), (20, [0.5, 0.5]), (3, [0.25, -1.0])]
    got = largest_products(table(spark, few), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == all_products(few, 20, lambda i: i % 20 == 0)
    assert largest_products(table(spark, []), F.col("vec_id") % 20 == 0).collect() == []
    assert largest_products(table(spark, few), F.col("vec_id") < 0).collect() == []


def test_products_that_cannot_be_exact(spark):
    with pytest.raises(FeedError, match="exact"):
        largest_products(table(spark, [(1, [1e30])]), F.lit(True))
