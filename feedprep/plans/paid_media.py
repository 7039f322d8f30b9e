"""Paid media: the agency's weekly plan sheet as the model's 15-column feed,
plus the published form and the reports built on the feed.

The feed keeps dated rows only, moves every date back one day, fills a
missing product with the default, cleans geography and campaign labels,
and turns reach and impressions text into whole numbers. Junk in a count
cell fails the feed, but only on rows the feed keeps: undated rows are
dropped before their cells are looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.functions.dates import coerce_timestamp, format_date, shift_days, week_ending
from feedprep.functions.text import (
    clean_campaign,
    count_or_zero,
    is_blank_marker,
    is_number_text,
    normalize_geography,
)
from feedprep.operators.checks import require_columns
from feedprep.operators.columns import drop_columns, fill_default
from feedprep.operators.ranking import sort_by_date, top_n_per_group
from feedprep.schemas import PAID_MEDIA_ROWS
from feedprep.session import stage, work_path
from feedprep.sources.csv import read_csv, write_csv
from feedprep.sources.tables import read_table
from feedprep.sources.workbooks import (
    DATE,
    NUMBER,
    TEXT,
    scan_typed_sheets,
    typed_sheet_rows,
    workbook_files,
)

ROWS = "paid_media_rows"
REQUIRED = [
    "year", "month", "date", "geo_by_state", "geo_by_city_area_town", "campaign", "product", "reach", "impressions",
]
# Constants stamped on every feed row.
CONSTANTS = {"brand": "Time", "geography": "Malaysia", "currency_code": "MYR"}
DEFAULT_PRODUCT = "All Products"
PUBLISHED_DEFAULT_PRODUCT = "All Home Fibre Speeds"

FEED_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("media_channel", T.StringType()),
        T.StructField("geography", T.StringType()),
        T.StructField("geography_breakdown", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("funnel_stage", T.StringType()),
        T.StructField("spend", T.DoubleType()),
        T.StructField("reach", T.LongType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("currency_code", T.StringType()),
    ]
)
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType())] + [f for f in FEED_SCHEMA.fields if f.name != "date"]
)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROWS)


def paid_media_feed(rows: DataFrame, constants: dict = CONSTANTS, sort: bool = True) -> DataFrame:
    """Agency plan rows -> the 15-column paid-media feed, ordered by date."""
    require_columns(rows, REQUIRED, "paid_media_feed")
    kept = drop_columns(rows, ["year", "month", "geo_by_city_area_town"], "paid_media_feed")
    kept = coerce_timestamp(kept.where(F.col("date").isNotNull()), "date")
    feed = kept.select(
        F.to_date(shift_days("date", -1)).alias("date"),
        F.lit(constants["brand"]).alias("brand"),
        F.col("category"),
        fill_default("product", DEFAULT_PRODUCT).alias("product"),
        F.col("channel").alias("media_channel"),
        F.lit(constants["geography"]).alias("geography"),
        normalize_geography("geo_by_state").alias("geography_breakdown"),
        F.col("format"),
        F.col("publisher"),
        clean_campaign("campaign").alias("campaign"),
        F.col("funnel_stage"),
        F.col("spends_rm").cast("double").alias("spend"),
        count_or_zero("reach", "reach").alias("reach"),
        count_or_zero("impressions", "impressions").alias("impressions"),
        F.lit(constants["currency_code"]).alias("currency_code"),
    )
    return sort_by_date(feed, "date") if sort else feed


def publish_paid_media(feed: DataFrame) -> DataFrame:
    """The delivered form of the feed: default product renamed, dates as
    ``d/M/yyyy`` text, spend rounded to ten significant digits."""
    spend = F.when(F.col("spend").isNotNull(), F.format_string("%.10g", F.col("spend")).cast("double"))
    product = F.when(F.col("product") == DEFAULT_PRODUCT, F.lit(PUBLISHED_DEFAULT_PRODUCT)).otherwise(F.col("product"))
    return feed.withColumns({"date": format_date("date", "d/M/yyyy"), "product": product, "spend": spend})


def paid_media_bad_cells(rows: DataFrame) -> DataFrame:
    """Every reach or impressions cell that is neither a number nor a blank
    marker, dated rows or not, so a bad sheet is fixed before the feed runs."""
    cells = rows.select(
        "row_id",
        F.col("date").isNotNull().alias("dated"),
        F.inline(
            F.array(
                F.struct(F.lit("reach").alias("column"), F.col("reach").alias("value")),
                F.struct(F.lit("impressions").alias("column"), F.col("impressions").alias("value")),
            )
        ),
    )
    bad = cells.where(~is_blank_marker("value") & ~is_number_text("value"))
    return bad.select("row_id", "column", "value", "dated")


def paid_media_dropped_rows(rows: DataFrame) -> DataFrame:
    """Plan rows the feed drops for lacking a date."""
    return rows.where(F.col("date").isNull()).select(
        "row_id", "campaign", "publisher", F.col("spends_rm").alias("spend")
    )


def weekly_paid_media(feed: DataFrame) -> DataFrame:
    """Spend, reach and impressions per media channel and Sunday week."""
    return feed.groupBy(week_ending("date").alias("week"), "media_channel").agg(
        F.sum("spend").alias("spend"),
        F.sum("reach").cast("long").alias("reach"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_publishers_by_spend(feed: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` publishers with the most spend in each media channel."""
    rows = feed.where(F.col("media_channel").isNotNull() & F.col("publisher").isNotNull())
    per = rows.groupBy("media_channel", "publisher").agg(F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"))
    ranked = top_n_per_group(per, ["media_channel"], [F.col("spend").desc(), F.col("publisher").asc()], n)
    return ranked.select("media_channel", "rank", "publisher", "spend")


def campaign_flights(feed: DataFrame) -> DataFrame:
    """First and last planned date, number of dates, spend and impressions
    per cleaned campaign name."""
    return feed.groupBy("campaign").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("dates"),
        F.sum("spend").alias("spend"),
        F.sum("impressions").cast("long").alias("impressions"),
    )


def spend_quantiles_by_channel(feed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line spend per channel
    (rank error at most 1/``accuracy`` of the channel's lines)."""
    rows = feed.where(F.col("spend").isNotNull())
    q = F.percentile_approx("spend", [0.5, 0.9, 0.99], accuracy)
    per = rows.groupBy("media_channel").agg(q.alias("__q"), F.count(F.lit(1)).alias("lines"))
    return per.select(
        "media_channel",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p90"),
        F.col("__q")[2].alias("p99"),
        "lines",
    )


def spend_by_state_month(feed: DataFrame) -> DataFrame:
    """Monthly spend per cleaned geography label."""
    return feed.groupBy("geography_breakdown", F.trunc("date", "month").alias("month")).agg(
        F.sum("spend").alias("spend"), F.count(F.lit(1)).alias("lines")
    )


def geography_label_map(rows: DataFrame) -> DataFrame:
    """Every raw state label, its cleaned geography and its row count."""
    counts = rows.groupBy(F.col("geo_by_state").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", normalize_geography("raw").alias("cleaned"), "rows")


def campaign_weekly_spend(feed: DataFrame) -> DataFrame:
    """Spend and impressions per cleaned campaign and Sunday week, the
    campaign-level media input of the model."""
    return feed.groupBy(week_ending("date").alias("week"), "campaign").agg(
        F.sum("spend").alias("spend"),
        F.sum("impressions").cast("long").alias("impressions"),
        F.count(F.lit(1)).alias("lines"),
    )


def weekly_media_efficiency(feed: DataFrame, weekly_orders: DataFrame) -> DataFrame:
    """National weekly paid-media spend against the week's counted orders.

    ``weekly_orders`` holds (week, orders). One row per week with spend or
    orders; missing sides count 0; cost_per_order is null without orders.
    Both inputs are one row per week, so the join is bounded by the calendar.
    """
    spend = feed.groupBy(week_ending("date").alias("week")).agg(
        F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend")
    )
    joined = spend.join(weekly_orders, "week", "full")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("long")
    spent = F.coalesce(F.col("spend"), F.lit(0.0))
    return joined.select(
        "week",
        spent.alias("spend"),
        orders.alias("orders"),
        F.when(orders > 0, spent / orders).alias("cost_per_order"),
    )


PLAN_KINDS = {f.name: TEXT for f in PAID_MEDIA_ROWS.fields if f.name != "row_id"} | {"date": DATE, "spends_rm": NUMBER}


def paid_media_from_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """The feed built from the first sheets of the agency's plan workbooks,
    published as a headed CSV and returned in date order."""
    decoded = stage(scan_typed_sheets(workbook_files(spark, root, "media plan"), PLAN_KINDS), "media_plan")
    path = work_path(spark, "paid_media_from_workbooks")
    write_csv(paid_media_feed(typed_sheet_rows(decoded, "media plan")), path)
    return read_csv(spark, path, FEED_SCHEMA).orderBy("date")


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return paid_media_feed(_rows(spark, root), sort=False)


def paid_media_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return paid_media_feed(_rows(spark, root))


def publish_paid_media_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the delivered form as a headed CSV and return what was written."""
    path = out or work_path(spark, "paid_media_published")
    write_csv(publish_paid_media(paid_media_feed(_rows(spark, root))), path, mode="overwrite")
    return read_csv(spark, path, PUBLISHED_SCHEMA)


def paid_media_bad_cells_job(spark: SparkSession, root: str) -> DataFrame:
    return paid_media_bad_cells(_rows(spark, root))


def paid_media_dropped_rows_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantined rows next to the feed and return them."""
    path = out or work_path(spark, "paid_media_dropped")
    paid_media_dropped_rows(_rows(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def weekly_paid_media_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_paid_media(_feed(spark, root))


def top_publishers_by_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return top_publishers_by_spend(_feed(spark, root))


def campaign_flights_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_flights(_feed(spark, root))


def spend_quantiles_by_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_quantiles_by_channel(_feed(spark, root))


def spend_by_state_month_job(spark: SparkSession, root: str) -> DataFrame:
    return spend_by_state_month(_feed(spark, root))


def geography_label_map_job(spark: SparkSession, root: str) -> DataFrame:
    return geography_label_map(_rows(spark, root))


def campaign_weekly_spend_job(spark: SparkSession, root: str) -> DataFrame:
    return campaign_weekly_spend(_feed(spark, root))


def weekly_media_efficiency_job(spark: SparkSession, root: str) -> DataFrame:
    from feedprep.plans import sales

    orders = sales.national_weekly_orders(read_table(spark, root, "funnel_orders"))
    return weekly_media_efficiency(_feed(spark, root), orders)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables stating what each query returns.

_COUNT_SQL = (
    "CASE WHEN {c} IS NULL OR {c} = '' OR {c} = '-' THEN CAST(0 AS BIGINT) "
    "ELSE CAST(trunc(CAST(trim({c}) AS DOUBLE)) AS BIGINT) END"
)

PAID_MEDIA_FEED_SQL = f"""
SELECT CAST(date - INTERVAL 1 DAY AS DATE) AS date, 'Time' AS brand, category,
       coalesce(product, 'All Products') AS product, channel AS media_channel, 'Malaysia' AS geography,
       replace(replace(geo_by_state, 'Kuala Lumpur and Selangor', 'Kuala Lumpur, Selangor'), 'KL', 'Kuala Lumpur')
         AS geography_breakdown,
       format, publisher, replace(replace(replace(campaign, '''', ''), '*', ''), '_', ' ') AS campaign,
       funnel_stage, spends_rm AS spend, {_COUNT_SQL.format(c="reach")} AS reach,
       {_COUNT_SQL.format(c="impressions")} AS impressions, 'MYR' AS currency_code
FROM paid_media_rows WHERE date IS NOT NULL
"""

PAID_MEDIA_BAD_CELLS_SQL = """
SELECT row_id, col AS column, value, date IS NOT NULL AS dated FROM (
  SELECT row_id, date, 'reach' AS col, reach AS value FROM paid_media_rows
  UNION ALL SELECT row_id, date, 'impressions', impressions FROM paid_media_rows)
WHERE value IS NOT NULL AND value <> '' AND value <> '-'
  AND NOT regexp_full_match(value, '\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*')
"""

PAID_MEDIA_DROPPED_ROWS_SQL = """
SELECT row_id, campaign, publisher, spends_rm AS spend FROM paid_media_rows WHERE date IS NULL
"""

WEEKLY_PAID_MEDIA_SQL = f"""
WITH f AS ({PAID_MEDIA_FEED_SQL})
SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week, media_channel, sum(spend) AS spend,
       CAST(sum(reach) AS BIGINT) AS reach, CAST(sum(impressions) AS BIGINT) AS impressions, count(*) AS lines
FROM f GROUP BY 1, 2
"""

TOP_PUBLISHERS_BY_SPEND_SQL = f"""
WITH f AS ({PAID_MEDIA_FEED_SQL}),
p AS (SELECT media_channel, publisher, coalesce(sum(spend), 0.0) AS spend FROM f
      WHERE media_channel IS NOT NULL AND publisher IS NOT NULL GROUP BY 1, 2),
r AS (SELECT media_channel, CAST(row_number() OVER (PARTITION BY media_channel
             ORDER BY spend DESC, publisher ASC) AS INTEGER) AS rank, publisher, spend FROM p)
SELECT * FROM r WHERE rank <= 3
"""

CAMPAIGN_FLIGHTS_SQL = f"""
WITH f AS ({PAID_MEDIA_FEED_SQL})
SELECT campaign, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS dates,
       sum(spend) AS spend, CAST(sum(impressions) AS BIGINT) AS impressions
FROM f GROUP BY campaign
"""

SPEND_BY_STATE_MONTH_SQL = f"""
WITH f AS ({PAID_MEDIA_FEED_SQL})
SELECT geography_breakdown, CAST(date_trunc('month', date) AS DATE) AS month, sum(spend) AS spend,
       count(*) AS lines
FROM f GROUP BY 1, 2
"""

GEOGRAPHY_LABEL_MAP_SQL = """
SELECT geo_by_state AS raw,
       replace(replace(geo_by_state, 'Kuala Lumpur and Selangor', 'Kuala Lumpur, Selangor'), 'KL', 'Kuala Lumpur')
         AS cleaned, count(*) AS rows
FROM paid_media_rows GROUP BY geo_by_state
"""

PUBLISH_PAID_MEDIA_SQL = f"""
SELECT strftime(date, '%-d/%-m/%Y') AS date, brand, category,
       CASE WHEN product = 'All Products' THEN 'All Home Fibre Speeds' ELSE product END AS product,
       media_channel, geography, geography_breakdown, format, publisher, campaign, funnel_stage,
       CAST(printf('%.10g', spend) AS DOUBLE) AS spend, reach, impressions, currency_code
FROM ({PAID_MEDIA_FEED_SQL})
"""

CAMPAIGN_WEEKLY_SPEND_SQL = f"""
WITH f AS ({PAID_MEDIA_FEED_SQL})
SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week, campaign, sum(spend) AS spend,
       CAST(sum(impressions) AS BIGINT) AS impressions, count(*) AS lines
FROM f GROUP BY 1, 2
"""


def _weekly_media_efficiency_sql() -> str:
    from feedprep.plans.sales import _NATIONAL_WEEKLY_SQL

    return _NATIONAL_WEEKLY_SQL.replace("WITH w AS", f"WITH f AS ({PAID_MEDIA_FEED_SQL}), w AS", 1) + """
, s AS (SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week, coalesce(sum(spend), 0.0) AS spend
        FROM f GROUP BY 1)
SELECT coalesce(s.week, nat.week) AS week, coalesce(s.spend, 0.0) AS spend,
       CAST(coalesce(nat.orders, 0) AS BIGINT) AS orders,
       CASE WHEN coalesce(nat.orders, 0) > 0 THEN coalesce(s.spend, 0.0) / nat.orders END AS cost_per_order
FROM s FULL JOIN nat ON s.week = nat.week
"""


WEEKLY_MEDIA_EFFICIENCY_SQL = _weekly_media_efficiency_sql()
