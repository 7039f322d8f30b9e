"""Plan shape: filters and columns reach the scan, aggregations shuffle
once, and no Python runs in the feeds."""

from __future__ import annotations

from feedprep.plans import earned_media, events, paid_media, sales
from feedprep.sources.tables import read_table


def plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_weekly_sales_pushes_date_bound_and_shuffles_once(spark, sf001):
    p = plan(sales.weekly_sales(read_table(spark, sf001, "funnel_orders")))
    assert "PushedFilters: [IsNotNull(probability_90_date), GreaterThanOrEqual(probability_90_date," in p
    assert p.count("Exchange hashpartitioning") == 1
    assert "funn_remarks" not in p.split("ReadSchema:")[1]


def test_active_sales_pushes_status_and_date(spark, sf001):
    p = plan(sales.active_weekly_sales(read_table(spark, sf001, "funnel_orders")))
    assert "EqualTo(funn_status,Active)" in p
    assert "GreaterThanOrEqual(funnel_create_date," in p


def test_scan_where_prunes_columns(spark, sf001):
    p = plan(sales.scan_sales_where_job(spark, sf001))
    assert "EqualTo(funn_status,Cancelled)" in p
    # The status column is read only to re-check the pushed filter per row.
    assert "ReadSchema: struct<_id:string,funnel_so_no:string,funn_status:string,funnel_create_date:bigint>" in p


def test_feeds_run_no_python(spark, sf001):
    frames = [
        sales.weekly_sales(read_table(spark, sf001, "funnel_orders")),
        sales.active_weekly_sales(read_table(spark, sf001, "funnel_orders")),
        paid_media.paid_media_feed(read_table(spark, sf001, "paid_media_rows")),
        events.event_feed(events.event_calendar_dates(read_table(spark, sf001, "calendar_rows"))),
        earned_media.earned_media_long(earned_media.earned_media_wide(read_table(spark, sf001, "coverage_rows"), report=False)),
    ]
    for df in frames:
        p = plan(df)
        assert "PythonUDF" not in p and "EvalPython" not in p and "ArrowEvalPython" not in p


def _exchanges(p: str) -> list[str]:
    return [line for line in p.splitlines() if "Exchange hashpartitioning" in line]


def test_newest_order_aggregates_partially_before_its_shuffle(spark, sf001):
    from feedprep.plans.orders import latest_per_order

    p = plan(latest_per_order(read_table(spark, sf001, "funnel_orders")))
    assert "partial_max_by" in p and len(_exchanges(p)) == 1


def test_duplicate_detection_scans_once_and_shuffles_digests(spark, sf001):
    p = plan(sales.duplicate_sales_documents(read_table(spark, sf001, "funnel_orders")))
    assert p.count("FileScan") == 1 and len(_exchanges(p)) == 1
    assert "partial_count" in p and "funn_remarks" not in _exchanges(p)[0]
