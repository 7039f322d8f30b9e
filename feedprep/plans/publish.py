"""Publishing: versioned, run-stamped snapshots of the feeds, the weekly
model panel, and the entry point that builds and publishes every feed.

The version and run stamp are parameters supplied by the caller; the clock
is never read, so a re-run with the same stamp rewrites the same snapshot.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.errors import EmptyInputError, MissingColumnsError
from feedprep.plans import earned_media, events, paid_media, pricing, sales
from feedprep.plans.audits import required_column_report
from feedprep.session import stage, work_path
from feedprep.sources.snapshots import read_snapshot, write_snapshot
from feedprep.sources.tables import read_table

log = logging.getLogger("feedprep")

PANEL_FIRST_WEEK = dt.date(2022, 1, 2)
PANEL_LAST_WEEK = dt.date(2024, 10, 20)
PANEL_SCHEMA = T.StructType(
    [
        T.StructField("week", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("active_orders", T.LongType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("ad_value", T.DoubleType()),
        T.StructField("offers", T.LongType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
    ]
)


def snapshot_weekly_sales(
    spark: SparkSession, orders: DataFrame, out: str, version: str, run_at: str
) -> DataFrame:
    """Publish the flagship feed under a version and run stamp and return
    that snapshot as read back; other snapshots stay untouched."""
    write_snapshot(sales.weekly_sales(orders), out, version, run_at)
    return read_snapshot(spark, out, sales.WEEKLY_SALES_SCHEMA, version, run_at)


def weekly_model_panel(
    spark: SparkSession,
    root: str,
    first_week: dt.date = PANEL_FIRST_WEEK,
    last_week: dt.date = PANEL_LAST_WEEK,
) -> DataFrame:
    """One national row per Sunday week joining every feed's weekly total.

    Each feed is reduced to one row per week before the joins, so every
    join input is bounded by the number of calendar weeks.
    """
    names = ("funnel_orders", "paid_media_rows", "calendar_rows", "coverage_rows", "promo_offers")
    t = {name: read_table(spark, root, name) for name in names}
    weeks = spark.range(1).select(
        F.explode(F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    orders = sales.national_weekly_orders(t["funnel_orders"])
    active = sales.active_order_counts(t["funnel_orders"]).groupBy(F.col("date").alias("week")).agg(
        F.sum("quantity").alias("active_orders")
    )
    media = paid_media.weekly_paid_media(paid_media.paid_media_feed(t["paid_media_rows"], sort=False))
    media = media.groupBy("week").agg(
        F.sum(F.coalesce("spend", F.lit(0.0))).alias("spend"), F.sum("impressions").alias("impressions")
    )
    event_feed = events.event_feed(events.event_calendar_dates(t["calendar_rows"]))
    ev = events.weekly_event_activity(events.event_days(event_feed))
    ev = ev.groupBy("week").agg(F.sum("events").alias("events"))
    earned = earned_media.weekly_earned_media(
        earned_media.earned_media_long(earned_media.earned_media_wide(t["coverage_rows"], report=False))
    )
    ad = earned.where(F.col("metric_name") == "ad_value").select("week", F.col("value").alias("ad_value"))
    offers = pricing.weekly_active_offers(pricing.offers_feed(t["promo_offers"])).groupBy("week").agg(
        F.sum("offers").alias("offers")
    )
    panel = weeks
    for part in (orders, active, media, ev, ad, offers):
        panel = panel.join(part, "week", "left")
    return panel.select(
        "week",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("active_orders", F.lit(0)).cast("long").alias("active_orders"),
        F.coalesce("spend", F.lit(0.0)).cast("double").alias("spend"),
        F.coalesce("impressions", F.lit(0)).cast("long").alias("impressions"),
        F.coalesce("events", F.lit(0)).cast("long").alias("events"),
        F.coalesce("ad_value", F.lit(0.0)).cast("double").alias("ad_value"),
        F.coalesce("offers", F.lit(0)).cast("long").alias("offers"),
    )


def build_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every published feed, built from the raw inputs under ``root``."""
    orders = read_table(spark, root, "funnel_orders")
    media = paid_media.paid_media_feed(read_table(spark, root, "paid_media_rows"), sort=False)
    wide = earned_media.earned_media_wide(read_table(spark, root, "coverage_rows"))
    return {
        "weekly_sales": sales.weekly_sales(orders),
        "active_weekly_sales": sales.active_weekly_sales(orders, sort=False),
        "paid_media_feed": media,
        "publish_paid_media": paid_media.publish_paid_media(media),
        "event_feed": events.event_feed(events.event_calendar_dates(read_table(spark, root, "calendar_rows"))),
        "earned_media_wide": wide,
        "earned_media_long": earned_media.earned_media_long(wide),
        "pricing_feed": pricing.pricing_feed(read_table(spark, root, "price_points")),
        "offers_feed": pricing.offers_feed(read_table(spark, root, "promo_offers")),
    }


def publish_all_feeds(
    spark: SparkSession, root: str, out: str, version: str, run_at: str, parallelism: int = 4
) -> DataFrame:
    """Check every feed's required columns, then publish each feed under
    ``out/<feed>`` with the version and run stamp, then write the manifest.

    A missing column or an empty flagship feed stops the run before anything
    is published. Each feed is
    one Spark write job whose files appear only at job commit, so a failed
    feed leaves no partial snapshot. Row counts are observed while writing.
    """
    report = required_column_report(spark, root).collect()
    problems = {r["feed"]: r["missing"] for r in report if r["missing"]}
    if problems:
        feed, missing = next(iter(problems.items()))
        raise MissingColumnsError(feed, list(missing))
    feeds = build_feeds(spark, root)
    feeds["weekly_sales"] = stage(feeds["weekly_sales"], "weekly_sales_ready")
    if feeds["weekly_sales"].isEmpty():
        raise EmptyInputError("weekly_sales: the feed is empty")

    def publish_one(name: str) -> tuple[str, int, int]:
        rows = write_snapshot(feeds[name], f"{out}/{name}", version, run_at)
        log.info("published %s: %d rows", name, rows)
        return name, rows, len(feeds[name].columns)

    # Feeds are independent Spark jobs; submitting a few at once keeps the
    # cluster busy while small feeds finish.
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        manifest = list(pool.map(publish_one, feeds))
    write_snapshot(spark.createDataFrame(manifest, MANIFEST_SCHEMA), f"{out}/_manifest", version, run_at)
    return read_snapshot(spark, f"{out}/_manifest", MANIFEST_SCHEMA, version, run_at)


def snapshot_weekly_sales_job(
    spark: SparkSession, root: str, version: str = "002", run_at: str = "2024-10-22 101500"
) -> DataFrame:
    out = work_path(spark, "weekly_sales_snapshots")
    return snapshot_weekly_sales(spark, read_table(spark, root, "funnel_orders"), out, version, run_at)


def weekly_model_panel_job(
    spark: SparkSession, root: str, version: str = "001", run_at: str = "2024-10-22 101500"
) -> DataFrame:
    """Build the panel, publish it as a versioned snapshot, return it."""
    out = work_path(spark, "weekly_model_panel")
    write_snapshot(weekly_model_panel(spark, root), out, version, run_at)
    return read_snapshot(spark, out, PANEL_SCHEMA, version, run_at).drop("version", "run_at")


def publish_all_feeds_job(
    spark: SparkSession, root: str, version: str = "001", run_at: str = "2024-10-22 101500"
) -> DataFrame:
    return publish_all_feeds(spark, root, work_path(spark, "feeds"), version, run_at)


# ---------------------------------------------------------------- reference SQL

SNAPSHOT_WEEKLY_SALES_SQL = f"""
SELECT *, '002' AS version, '2024-10-22 101500' AS run_at FROM ({sales.WEEKLY_SALES_SQL})
"""
