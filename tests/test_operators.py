"""Table operators: column steps, filters, reshaping, ranking, intervals."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedprep.errors import MissingColumnsError
from feedprep.functions.dates import coerce_timestamp, epoch_ms_of
from feedprep.operators import columns, filters, intervals, ranking, reshape
from feedprep.sources.tables import scan_staged


def test_column_steps(spark):
    df = spark.createDataFrame([(1, None, "x")], "` Channel` long, `Funnel Fact.Package` string, `Probability 90% Date` string")
    assert columns.select_columns(df, ["Probability 90% Date", " Channel"]).columns == ["Probability 90% Date", " Channel"]
    with pytest.raises(MissingColumnsError, match="City"):
        columns.drop_columns(df, ["City"])
    renamed = columns.rename_columns(df, {" Channel": "channel", "absent": "x"})
    assert renamed.columns[0] == "channel"
    assert columns.lowercase_columns(renamed).columns == ["channel", "funnel fact.package", "probability 90% date"]
    with pytest.raises(ValueError):
        columns.lowercase_columns(spark.createDataFrame([(1, 2)], "A long, a_ long").toDF("A", "a"))
    stamped = columns.add_constants(df, {"brand": "Time"})
    assert stamped.first()["brand"] == "Time"
    assert columns.drop_nulls(df, ["Funnel Fact.Package"]).count() == 0
    assert df.select(columns.fill_default("Funnel Fact.Package", "All Products").alias("p")).first()["p"] == "All Products"


def test_filters(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 12, 31), "Active", 1.0), (dt.date(2022, 1, 1), "Active", float("nan")), (dt.date(2022, 1, 2), "active", 0.0), (None, "Active", 2.0)],
        "d date, s string, v double",
    )
    assert filters.filter_since(df, "d", dt.date(2022, 1, 1)).count() == 2
    assert filters.filter_status_since(df, "s", "Active", "d", dt.date(2022, 1, 1)).count() == 1
    assert sorted(r.v for r in filters.filter_positive(df, "v").collect()) == [1.0, 2.0]


def test_coerce_and_staged_scan(spark):
    ms = epoch_ms_of(dt.datetime(2022, 1, 2, 3, 4, 5))
    df = spark.createDataFrame([(ms, "2022-01-02 03:04:05"), (None, None)], "e long, t string")
    got = coerce_timestamp(coerce_timestamp(df, "e"), "t").collect()
    assert got[0].e == got[0].t == dt.datetime(2022, 1, 2, 3, 4, 5) and got[1].e is None
    with pytest.raises(Exception, match="cannot parse"):
        coerce_timestamp(spark.createDataFrame([("soon",)], "t string"), "t").collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    instant = spark.createDataFrame([(ms,)], "e long").select(F.timestamp_millis("e").alias("t"))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert coerce_timestamp(instant, "t").first().t == got[0].e
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    staged = scan_staged(df, lambda d: d.withColumn("x", F.col("e") + 1), lambda d: d.where(F.col("x").isNotNull()))
    assert staged.count() == 1


def test_unpivot_keeps_nulls_and_widens(spark):
    df = spark.createDataFrame([(1, 1.5, None, 3), (2, None, 2.0, None)], "id long, a double, b double, c long")
    long = reshape.unpivot_metrics(df, ["id"])
    assert long.count() == 6 and long.where(F.col("metric_value").isNull()).count() == 3
    mixed = spark.createDataFrame([(1, "x", 2.0)], "id long, a string, b double")
    assert dict(reshape.unpivot_metrics(mixed, ["id"]).select("metric_name", "metric_value").collect()) == {"a": "x", "b": "2.0"}


def test_union_sheets_aligns_by_name(spark):
    a = spark.createDataFrame([(1, "x")], "no long, title string")
    b = spark.createDataFrame([("y", "2", 5.0)], "title string, no string, audience double")
    u = reshape.union_sheets(a, b, a)
    assert u.count() == 3 and set(u.columns) == {"no", "title", "audience"}
    assert sorted(r.no for r in u.collect()) == ["1", "1", "2"]


def test_ranking(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 1.0), ("d", None)], "k string, v double")
    top = ranking.top_n(df, [F.col("v").desc_nulls_last(), F.col("k").asc()], 2).collect()
    assert [(r.rank, r.k) for r in top] == [(1, "a"), (2, "b")]
    assert [r.v for r in ranking.latest_values(df, "v", 5).collect()] == [3.0, 3.0, 1.0]
    grouped = spark.createDataFrame([("g", "a", 1), ("g", "b", 3), ("g", "c", 2), ("h", "a", 1)], "g string, p string, s long")
    per = ranking.top_n_per_group(grouped, ["g"], [F.col("s").desc()], 2).collect()
    assert sorted((r.g, r.rank, r.p) for r in per) == [("g", 1, "b"), ("g", 2, "c"), ("h", 1, "a")]


def _brute_periods(rows):
    out = []
    for cat in {c for c, _, _ in rows}:
        spans = sorted((s, e) for c, s, e in rows if c == cat)
        cur = None
        for s, e in spans:
            if cur and s <= cur[1] + dt.timedelta(days=1):
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    out.append((cat, cur[0], cur[1], cur[2]))
                cur = [s, e, 1]
        out.append((cat, cur[0], cur[1], cur[2]))
    return Counter(out)


def test_merge_periods_and_overlaps_match_brute_force(spark):
    rnd = random.Random(7)
    base = dt.date(2024, 1, 1)
    rows = []
    for _ in range(120):
        s = base + dt.timedelta(days=rnd.randint(0, 90))
        rows.append((rnd.choice(["home", "office"]), s, s + dt.timedelta(days=rnd.randint(0, 4))))
    rows += rows[:10]
    df = spark.createDataFrame(rows, "cat string, s date, e date")
    got = Counter(tuple(r) for r in intervals.merge_periods(df, ["cat"], "s", "e").select("cat", "start", "end", "events").collect())
    assert got == _brute_periods(rows)
    running = {(r.cat, r.day): r.running for r in intervals.daily_running(df, ["cat"], "s", "e").collect()}
    brute = Counter()
    for c, s, e in rows:
        for k in range((e - s).days + 1):
            brute[(c, s + dt.timedelta(days=k))] += 1
    assert running == dict(brute)


def test_duplicate_groups_compare_values_exactly(spark):
    from feedprep.operators.profiles import duplicate_groups

    rows = [
        ("a", "x", None, 0.0), ("b", "x", None, 0.0), ("e", "x", None, -0.0),
        ("c", "x", "", 0.0), ("d", None, "x", 0.0), ("f", None, "x", 0.0), ("g", "y", "z", 2.0),
        # Joined without their lengths, these two would read the same.
        ("h", "1:a", "b", 1.0), ("i", "1", "a1:b", 1.0),
    ]
    df = spark.createDataFrame(rows, "id string, p string, `q.r` string, n double")
    got = sorted((r.kept_id, r.copies, r["q.r"]) for r in duplicate_groups(df, "id", ["q.r"]).collect())
    assert got == [("a", 3, None), ("d", 2, "x")]


def test_overlap_summary_matches_daily_counts(spark):
    rnd = random.Random(11)
    base = dt.date(2024, 1, 1)
    rows = []
    for _ in range(80):
        s = base + dt.timedelta(days=rnd.randint(0, 60))
        rows.append((rnd.choice(["p", "q", "r"]), s, s + dt.timedelta(days=rnd.randint(0, 20))))
    rows += rows[:5] + [("solo", base, base)]
    df = spark.createDataFrame(rows, "g string, s date, e date")
    daily = Counter()
    for g, s, e in rows:
        for k in range((e - s).days + 1):
            daily[(g, s + dt.timedelta(days=k))] += 1
    expected = {}
    for (g, _d), n in daily.items():
        o, m = expected.get(g, (0, 0))
        expected[g] = (o + (1 if n >= 2 else 0), max(m, n))
    got = {r.g: (r.overlap_days, r.max_running) for r in intervals.overlap_summary(df, ["g"], "s", "e").collect()}
    assert got == expected


def test_weekly_running_matches_week_expansion(spark):
    rnd = random.Random(5)
    base = dt.date(2024, 1, 3)
    rows = []
    for _ in range(60):
        s = base + dt.timedelta(days=rnd.randint(0, 80))
        rows.append((rnd.choice(["p", "q"]), rnd.choice(["a", "b", None]), s, s + dt.timedelta(days=rnd.randint(0, 40))))
    df = spark.createDataFrame(rows, "g string, t string, s date, e date")
    brute = Counter()
    for g, t, s, e in rows:
        w = s + dt.timedelta(days=6 - s.weekday())
        last = e + dt.timedelta(days=6 - e.weekday())
        while w <= last:
            brute[(g, t, w)] += 1
            w += dt.timedelta(days=7)
    got = {(r.g, r.t, r.week): r.running for r in intervals.weekly_running(df, ["g", "t"], "s", "e").collect()}
    assert got == dict(brute)


def test_expand_days_and_weeks(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 6), dt.date(2024, 1, 9))], "id long, s date, e date")
    days = [r.day for r in intervals.expand_days(df, "s", "e").collect()]
    assert days == [dt.date(2024, 1, 6) + dt.timedelta(days=k) for k in range(4)]
    weeks = [r.week for r in intervals.expand_weeks(df, "s", "e").collect()]
    assert weeks == [dt.date(2024, 1, 7), dt.date(2024, 1, 14)]


def test_sort_by_date_puts_nulls_last(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 3),), (None,), (dt.date(2024, 1, 1),)], "d date")
    assert [r.d for r in ranking.sort_by_date(df, "d").collect()] == [dt.date(2024, 1, 1), dt.date(2024, 1, 3), None]
