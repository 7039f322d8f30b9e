"""Reports without one SQL statement of their own, checked against DuckDB
pieces or brute force over the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from feedprep.errors import MissingColumnsError
from feedprep.plans import audits, earned_media, events, paid_media, pricing, publish, sales
from feedprep.sources.snapshots import read_snapshot
from feedprep.sources.tables import read_table
from tests.conftest import RAW, duck


@pytest.fixture(scope="module")
def event_dates(spark, sf001):
    """Start and end of every calendar row; the date parser has tests of its own."""
    return {r.row_id: (r.start_date, r.end_date) for r in events.event_date_ranges_all(read_table(spark, sf001, "calendar_rows")).collect()}


def test_column_profiles_against_exact_counts(spark, sf001):
    got = {(r.table, r.column): r for r in audits.column_profiles(spark, sf001).collect()}
    con = duck(sf001)
    for t in RAW:
        cols = [c for c in pq.read_schema(f"{sf001}/{t}.parquet").names]
        for c in cols:
            rows, nulls, distinct = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}") FROM {t}'
            ).fetchone()
            r = got[(t, c)]
            assert (r.rows, r.nulls) == (rows, nulls)
            assert r.distinct == distinct if distinct < 100 else abs(r.distinct - distinct) <= 0.05 * distinct


def test_load_metrics_and_required_columns(spark, sf001):
    con = duck(sf001)
    metrics = {r.table: (r.rows, r.columns) for r in audits.feed_load_metrics(spark, sf001).collect()}
    for t in RAW:
        assert metrics[t] == (con.execute(f"SELECT count(*) FROM {t}").fetchone()[0], len(pq.read_schema(f"{sf001}/{t}.parquet").names))
    report = {r.feed: r.missing for r in audits.required_column_report(spark, sf001).collect()}
    assert set(report) == set(audits.FEED_REQUIREMENTS) and all(m == [] for m in report.values())


def test_required_columns_report_names_missing(spark, sf001):
    root = tempfile.mkdtemp(prefix="feedprep-test-raw-")
    for t in RAW:
        df = read_table(spark, sf001, t)
        if t == "paid_media_rows":
            df = df.drop("month", "year")
        df.write.parquet(f"{root}/{t}.parquet")
    report = {r.feed: r.missing for r in audits.required_column_report(spark, root).collect()}
    assert report["paid_media_feed"] == ["month", "year"]
    with pytest.raises(MissingColumnsError, match="month"):
        publish.publish_all_feeds(spark, root, tempfile.mkdtemp() + "/out", "001", "x")


def test_spend_quantiles_rank_error(spark, sf001):
    feed = paid_media.paid_media_feed(read_table(spark, sf001, "paid_media_rows"), sort=False)
    spends = {}
    for r in feed.where("spend IS NOT NULL").select("media_channel", "spend").collect():
        spends.setdefault(r.media_channel, []).append(r.spend)
    for r in paid_media.spend_quantiles_by_channel(feed).collect():
        values = sorted(spends[r.media_channel])
        n = len(values)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_freshness_matches_sources(spark, sf001, event_dates):
    got = {r.source: r.latest for r in audits.feed_freshness(spark, sf001).collect()}
    con = duck(sf001)
    assert got["funnel_orders"] == con.execute("SELECT max(epoch_ms(funnel_create_date)) FROM funnel_orders").fetchone()[0]
    assert got["paid_media_rows"] == con.execute("SELECT max(date) FROM paid_media_rows").fetchone()[0]
    prices = con.execute("SELECT max(strptime(Date, '%d/%m/%Y')) FROM price_points").fetchone()[0]
    assert got["price_points"] == prices
    latest_end = max(e for _, e in event_dates.values() if e is not None)
    assert got["calendar_rows"] == dt.datetime.combine(latest_end, dt.time())


def test_calendar_reports_match_brute_force(spark, sf001, event_dates):
    rows = pq.read_table(f"{sf001}/calendar_rows.parquet").to_pylist()
    parsed = {r["row_id"]: (r, event_dates[r["row_id"]]) for r in rows}
    report = {r.sheet: (r.status, r.rows, r.kept, r.dropped) for r in events.calendar_sheet_report(read_table(spark, sf001, "calendar_rows")).collect()}
    for sheet in ("2021", "2022", "2023", "2024"):
        mine = [v for v in parsed.values() if v[0]["_sheet"] == sheet]
        kept = sum(1 for _, (s, _e) in mine if s is not None)
        assert report[sheet] == ("read" if mine else "absent", len(mine), kept, len(mine) - kept)
    feed = events.event_feed(events.event_calendar_dates(read_table(spark, sf001, "calendar_rows")))
    days = Counter((r.row_id, r.day) for r in events.event_days(feed).collect())
    brute = Counter()
    for rid, (row, (s, e)) in parsed.items():
        if s is not None and row["_sheet"] in ("2022", "2023", "2024"):
            for k in range((e - s).days + 1):
                brute[(rid, s + dt.timedelta(days=k))] += 1
    assert days == brute


def test_model_panel_adds_up(spark, sf001):
    panel = {r.week: r for r in publish.weekly_model_panel(spark, sf001).collect()}
    assert len(panel) == 147 and min(panel) == dt.date(2022, 1, 2) and max(panel) == dt.date(2024, 10, 20)
    orders = read_table(spark, sf001, "funnel_orders")
    weekly = {r.week: r.orders for r in sales.national_weekly_orders(orders).collect()}
    assert all(panel[w].orders == weekly.get(w, 0) for w in panel)
    offers = Counter()
    for r in pricing.weekly_active_offers(pricing.offers_feed(read_table(spark, sf001, "promo_offers"))).collect():
        offers[r.week] += r.offers
    assert all(panel[w].offers == offers.get(w, 0) for w in panel)
    ad = {
        r.week: r.value
        for r in earned_media.weekly_earned_media(
            earned_media.earned_media_long(earned_media.earned_media_wide(read_table(spark, sf001, "coverage_rows"), report=False))
        ).collect()
        if r.metric_name == "ad_value"
    }
    assert all(abs(panel[w].ad_value - (ad.get(w) or 0.0)) < 1e-6 for w in panel)


def test_publish_all_feeds_manifest(spark, sf001):
    out = tempfile.mkdtemp(prefix="feedprep-test-feeds-") + "/feeds"
    manifest = {r.feed: r for r in publish.publish_all_feeds(spark, sf001, out, "001", "2024-10-22 101500").collect()}
    assert set(manifest) == {
        "weekly_sales", "active_weekly_sales", "paid_media_feed", "publish_paid_media", "event_feed",
        "earned_media_wide", "earned_media_long", "pricing_feed", "offers_feed",
    }
    assert manifest["paid_media_feed"].columns == 15
    assert manifest["earned_media_long"].rows == 3 * manifest["earned_media_wide"].rows
    for name in ("weekly_sales", "pricing_feed"):
        snap = spark.read.parquet(f"{out}/{name}").where("version = '001'")
        assert snap.count() == manifest[name].rows
    again = {r.feed: r.rows for r in publish.publish_all_feeds(spark, sf001, out, "001", "2024-10-22 101500").collect()}
    assert again == {k: v.rows for k, v in manifest.items()}
    assert spark.read.parquet(f"{out}/weekly_sales").count() == manifest["weekly_sales"].rows
    assert read_snapshot(spark, f"{out}/_manifest", publish.MANIFEST_SCHEMA).count() == 9


def _brute_events(sf001, event_dates):
    from feedprep.functions.text import HOME_UNITS, OFFICE_UNIT

    rows = pq.read_table(f"{sf001}/calendar_rows.parquet").to_pylist()
    out = []
    for r in rows:
        if r["_sheet"] not in ("2022", "2023", "2024"):
            continue
        s, e = event_dates[r["row_id"]]
        if s is None:
            continue
        unit = r["business_unit"]
        cat = (
            "Fibre to the Home" if unit in HOME_UNITS
            else "Fibre to the Office" if unit == OFFICE_UNIT
            else "Enterprise, Wholesale, or Public Sector"
        )
        out.append((r["row_id"], cat, s, e))
    return out


def test_weekly_event_activity_and_busy_periods_match_brute_force(spark, sf001, event_dates):
    evs = _brute_events(sf001, event_dates)
    feed = events.event_feed(events.event_calendar_dates(read_table(spark, sf001, "calendar_rows")))
    weekly = {(r.week, r.category): (r.events, r.event_days) for r in events.weekly_event_activity(events.event_days(feed)).collect()}
    brute_days = Counter()
    brute_events = {}
    for rid, cat, s, e in evs:
        for k in range((e - s).days + 1):
            day = s + dt.timedelta(days=k)
            week = day + dt.timedelta(days=6 - day.weekday())
            brute_days[(week, cat)] += 1
            brute_events.setdefault((week, cat), set()).add(rid)
    assert weekly == {k: (len(brute_events[k]), brute_days[k]) for k in brute_days}
    periods = Counter(tuple(r) for r in events.event_busy_periods(feed).collect())
    expected = Counter()
    for cat in {c for _, c, _, _ in evs}:
        spans = sorted((s, e) for _, c, s, e in evs if c == cat)
        cur = None
        for s, e in spans:
            if cur and s <= cur[1] + dt.timedelta(days=1):
                cur = [cur[0], max(cur[1], e), cur[2] + 1]
            else:
                if cur:
                    expected[(cat, cur[0], cur[1], cur[2])] += 1
                cur = [s, e, 1]
        expected[(cat, cur[0], cur[1], cur[2])] += 1
    assert periods == expected
