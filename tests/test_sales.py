"""Sales feeds on small hand-built documents, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedprep import schemas
from feedprep.errors import EmptyInputError, MissingColumnsError
from feedprep.functions.dates import epoch_ms_of
from feedprep.plans import sales


def docs(spark, rows):
    """Funnel documents from (id, key, timestamp, order number, status, months)."""
    out = []
    for i, (key, ts, so_no, status, months) in enumerate(rows):
        ms = None if ts is None else epoch_ms_of(ts)
        out.append((f"id{i:03d}", so_no, key, "ST", "CL", "PKG", months, status, ms, ms, ms, None))
    return spark.createDataFrame(out, schemas.FUNNEL_ORDERS)


EDGE = [
    ("a", dt.datetime(2021, 12, 27), "s1", "Active", 24.0),
    ("a", dt.datetime(2022, 1, 2, 23, 59, 59), "s1", "Active", 24.0),
    ("a", dt.datetime(2022, 1, 17), "s2", "Active", 24.0),
    ("a", None, "s3", "Active", 24.0),
    (None, dt.datetime(2022, 1, 4), "s4", "Active", 24.0),
    ("b", dt.datetime(2022, 1, 4), None, "Active", 24.0),
]


def test_weekly_sales_edge_rows(spark):
    got = sorted((r.channel, r.probability_90_date, r.funnel_so_no) for r in sales.weekly_sales(docs(spark, EDGE)).collect())
    assert got == [("a", dt.date(2022, 1, 2), 2), ("a", dt.date(2022, 1, 23), 1)]


def test_active_weekly_sales_edge_rows(spark):
    got = [(r.channel, r.date, r.quantity) for r in sales.active_weekly_sales(docs(spark, EDGE)).collect()]
    assert sorted(got) == [
        ("A", dt.date(2022, 1, 2), 1),
        ("A", dt.date(2022, 1, 9), 0),
        ("A", dt.date(2022, 1, 16), 0),
        ("A", dt.date(2022, 1, 23), 1),
        ("B", dt.date(2022, 1, 9), 0),
    ]
    assert [r[1] for r in got] == sorted(r[1] for r in got)


def test_active_status_and_labels_are_exact(spark):
    rows = [
        ("ONLINE", dt.datetime(2022, 3, 1), "x", "Active", 12.0),
        ("online", dt.datetime(2022, 3, 1), "y", "Active", 12.0),
        ("online", dt.datetime(2022, 3, 1), "z", "active", 12.0),
        ("online", dt.datetime(2022, 3, 1), "z", "Active ", 12.0),
    ]
    got = sorted((r.channel, r.contract, r.quantity) for r in sales.active_weekly_sales(docs(spark, rows)).collect())
    assert got == [("Online", "12 Months", 1), ("Online", "12 Months", 1)]


def test_weekly_sales_guards(spark):
    with pytest.raises(MissingColumnsError, match="channel"):
        sales.weekly_sales(docs(spark, EDGE).drop("channel"))
    with pytest.raises(EmptyInputError):
        sales.weekly_sales(docs(spark, EDGE).limit(0))
    with pytest.raises(EmptyInputError):
        sales.write_weekly_sales(sales.weekly_sales(docs(spark, EDGE[3:4])), "/nonexistent-never-written")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.integers(min_value=0, max_value=120),
            st.sampled_from(["s1", "s2", None]),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_gap_filling_keeps_counts(spark, rows):
    base = dt.datetime(2021, 11, 1)
    built = [(k, base + dt.timedelta(days=d), so, "Active", 24.0) for k, d, so in rows]
    orders = docs(spark, built)
    filled = sales.weekly_sales_gap_filled(orders).collect()
    plain = sales.weekly_sales_counts(orders).collect()
    assert sum(r.funnel_so_no for r in filled) == sum(r.funnel_so_no for r in plain)
    by_group = {}
    for r in filled:
        by_group.setdefault(r.channel, []).append(r.probability_90_date)
    for weeks in by_group.values():
        weeks.sort()
        assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))


def test_results_survive_repartitioning(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/funnel_orders.parquet")
    a = sorted(sales.weekly_sales(orders).collect())
    b = sorted(sales.weekly_sales(orders.repartition(13, "_id")).collect())
    assert a == b


def test_label_map_and_approx_distinct(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/funnel_orders.parquet")
    labels = {(r.column, r.raw): r.label for r in sales.sales_label_map(orders).collect()}
    assert labels[("channel", "\tOnline")] == "Online"
    exact = {
        (r.week, r.channel): r.n
        for r in orders.where(F.col("funnel_create_date").isNotNull() & F.col("channel").isNotNull())
        .groupBy(sales.week_ending_from_epoch_ms("funnel_create_date").alias("week"), "channel")
        .agg(F.count_distinct("funnel_so_no").alias("n"))
        .collect()
    }
    approx = {(r.week, r.channel): r.orders for r in sales.approx_distinct_orders_weekly(orders).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.05 * n


def test_json_records_round_trip(spark):
    import json

    rows = docs(spark, EDGE)
    recs = {r["_id"]: json.loads(r["record"]) for r in sales.to_json_records(rows).collect()}
    first = recs["id000"]
    assert set(first) == set(schemas.FUNNEL_ORDERS.fieldNames())
    assert first["funn_remarks"] is None and first["funn_monthcontractperiod"] == 24.0
    assert recs["id005"]["funnel_so_no"] is None
    with pytest.raises(EmptyInputError):
        sales.to_json_records(rows.limit(0))


def test_json_records_encode_dates_and_nan(spark):
    import json

    df = spark.createDataFrame(
        [("x", dt.datetime(2022, 1, 2, 3, 4, 5), dt.date(1970, 1, 2), float("nan"))],
        "_id string, ts timestamp_ntz, d date, v double",
    )
    rec = json.loads(sales.to_json_records(df).first()["record"])
    assert rec == {"_id": "x", "ts": epoch_ms_of(dt.datetime(2022, 1, 2, 3, 4, 5)), "d": 86_400_000, "v": None}


def test_feeds_do_not_depend_on_session_time_zone(spark, sf001):
    from feedprep.plans import paid_media

    orders = spark.read.parquet(f"{sf001}/funnel_orders.parquet")
    media = spark.read.parquet(f"{sf001}/paid_media_rows.parquet")
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Kuala_Lumpur", "Pacific/Honolulu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                (
                    sorted(sales.weekly_sales(orders).collect()),
                    sorted(sales.decode_sales_dates(orders).collect()),
                    sorted(paid_media.paid_media_feed(media, sort=False).collect(), key=str),
                )
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]
