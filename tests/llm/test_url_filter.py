"""URL filter: rules against plain Python, classifier on unseen hosts. All
hosts are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedprep.llm.url_filter import RULES, judge_urls, labelled_urls, train_url_classifier


@pytest.fixture(scope="module")
def model(spark):
    return train_url_classifier(labelled_urls(spark))


def plain(url):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[2].translate({c: c + 32 for c in range(65, 91)}), found[3]) if found else ("", "")
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and best.verdict


def test_rules(spark, model):
    urls = ["http://A.Example.com/en/1?x#y", "https://www.example.com/en/", "http://x.www.example.com/en/2", "http://example.com/EN/"]
    urls += ["http://shop.net/es/1", "http://shop.net/fr", "http://net/fr/", "http://com", "com/", None, "", "x://://a.com/", "http://a.org?u=http://b.com/"]
    urls += ["http://notexample.com/en/", "http://a.com\n/b", "É://É.com/É"]
    rows = [(i, u, "h", "r") for i, u in enumerate([*urls, urls[0]])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string")
    got = {r.page.page_id: r for r in judge_urls(pages, model).collect()}
    assert len(got) == len(rows)
    for i, url, _, _ in rows:
        host, path, rule, verdict = plain(url)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule), url
        assert got[i].verdict in ([verdict] if verdict else ["allow", "block"])
        assert got[i].page.url == url
    assert judge_urls(pages.limit(0), model).collect() == []


def test_session_that_observed_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    pages = spark.createDataFrame([(1, "http://poems.example.org/de/9")], "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, train_url_classifier(labelled_urls(spark))).collect()] == ["allow"]


def test_classifier_on_unseen_urls(spark, model):
    bad = ["http://cheap-meds.example.org/en/3", "https://casino-royal-bonus.example.org/x", "http://pills24.example.org/de/9"]
    good = ["http://city-council.example.org/en/3", "https://bird-watching.example.org/notes", "http://poems.example.org/de/9"]
    pages = spark.createDataFrame(list(enumerate(bad + good)), "page_id long, url string")
    got = {r.page.url: r.verdict for r in judge_urls(pages, model).collect()}
    assert [got[u] for u in bad + good] == ["block"] * 3 + ["allow"] * 3
