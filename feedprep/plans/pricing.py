"""Pricing and promotions: typed feeds from the hand-kept price list and
offers sheet, and the weekly price and promotion panels built on them.

The price list is small and fixed in size; promotions grow with the data.
Interval work (weeks and days an offer runs) expands each offer into its
weeks or days and aggregates with a map-side partial step, after folding
identical offers into one weighted row where only counts matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.functions.dates import (
    parse_decimal,
    parse_dmy_date,
    parse_iso_date,
    try_parse_iso_date,
    week_ending,
)
from feedprep.operators.checks import require_columns
from feedprep.operators.intervals import overlap_summary, weekly_running
from feedprep.sources.tables import read_table

PRICES = "price_points"
OFFERS = "promo_offers"
PRICING_COLUMNS = ["Date", "brand", "category", "product", "retail_price", "currency"]
OFFER_COLUMNS = [
    "date", "end_date", "brand", "category", "campaign", "product", "geography", "sales_channel",
    "offer_type", "offer_measure_type", "offer_measure", "offer_value", "currency_code", "additional_notes",
]
# Last day an open-ended promotion is taken to run.
OPEN_END = dt.date(2024, 12, 29)
MONEY = T.DecimalType(12, 2)


def pricing_feed(prices: DataFrame) -> DataFrame:
    """One typed row per price-list row, repeats kept: ``d/M/yyyy`` dates
    and two-decimal prices; extra columns pass through after the six."""
    require_columns(prices, PRICING_COLUMNS, "pricing_feed")
    extras = [c for c in prices.columns if c not in PRICING_COLUMNS]
    return prices.select(
        parse_dmy_date("Date", "price date").alias("Date"),
        "brand",
        "category",
        "product",
        parse_decimal("retail_price", "retail price").alias("retail_price"),
        "currency",
        *extras,
    )


def offers_feed(offers: DataFrame) -> DataFrame:
    """One typed row per promotion, repeats kept, source column order.

    Dates are ISO; an empty or missing end means open-ended; an end before
    its start is kept as given. Unparseable non-empty dates or values fail.
    """
    require_columns(offers, OFFER_COLUMNS, "offers_feed")
    typed = {
        "date": parse_iso_date("date", "offer start"),
        "end_date": parse_iso_date("end_date", "offer end"),
        "offer_value": parse_decimal("offer_value", "offer value"),
    }
    return offers.select(*[typed[c].alias(c) if c in typed else F.col(c) for c in offers.columns])


def listed_prices(feed: DataFrame) -> DataFrame:
    """Per product and listed date, the largest price listed that date."""
    rows = feed.where(F.col("product").isNotNull() & F.col("Date").isNotNull() & F.col("retail_price").isNotNull())
    return rows.groupBy("product", "Date").agg(F.max("retail_price").alias("retail_price"))


def price_conflicts(feed: DataFrame) -> DataFrame:
    """Product-dates listed with two or more different prices."""
    rows = feed.where(F.col("product").isNotNull() & F.col("Date").isNotNull() & F.col("retail_price").isNotNull())
    per = rows.groupBy("product", "Date").agg(
        F.count_distinct("retail_price").alias("prices"),
        F.min("retail_price").alias("min_price"),
        F.max("retail_price").alias("max_price"),
    )
    return per.where(F.col("prices") >= 2)


def price_changes(feed: DataFrame) -> DataFrame:
    """Each listed date whose price differs from the product's previous
    listed date; gaps between listings are not changes."""
    daily = listed_prices(feed)
    prev = F.lag("retail_price").over(Window.partitionBy("product").orderBy("Date"))
    changed = daily.withColumn("old_price", prev)
    return changed.where(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("retail_price"))).select(
        "product", "Date", "old_price", F.col("retail_price").alias("new_price")
    )


def weekly_price_panel(feed: DataFrame) -> DataFrame:
    """Every Sunday from a product's first to last listed week, with the
    price at the latest listing on or before it and whether the week has
    its own listing."""
    daily = listed_prices(feed)
    weekly = daily.groupBy("product", week_ending("Date").alias("week")).agg(
        F.max_by("retail_price", "Date").alias("__price")
    )
    spans = weekly.groupBy("product").agg(F.min("week").alias("__lo"), F.max("week").alias("__hi"))
    weeks = spans.select(
        "product", F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 7 DAYS"))).alias("week")
    )
    panel = weeks.join(weekly, ["product", "week"], "left")
    carried = F.last("__price", ignorenulls=True).over(
        Window.partitionBy("product").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return panel.select(
        "product",
        "week",
        carried.cast(MONEY).alias("retail_price"),
        F.col("__price").isNotNull().alias("listed"),
    )


def valid_offers(feed: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Offers with a product and a start, not ending before they start; an
    open end runs through ``open_end``. Adds ``__end``."""
    rows = feed.where(
        F.col("product").isNotNull()
        & F.col("date").isNotNull()
        & (F.col("end_date").isNull() | (F.col("end_date") >= F.col("date")))
    )
    rows = rows.withColumn("__end", F.coalesce(F.col("end_date"), F.lit(open_end)))
    return rows.where(F.col("__end") >= F.col("date"))


def weekly_active_offers(feed: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Promotions running per product in each Sunday-labelled week: rows
    (repeats count) and distinct offer types."""
    # A sweep per product and offer type: rows exist only for covered weeks,
    # so work is bounded by types times calendar weeks, not offers times weeks.
    running = weekly_running(valid_offers(feed, open_end), ["product", "offer_type"], "date", "__end", "week")
    return running.groupBy("product", "week").agg(
        F.sum("running").cast("long").alias("offers"),
        F.count_if(F.col("offer_type").isNotNull()).alias("offer_types"),
    )


def offer_overlap_days(feed: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Per product: days with two or more promotions running, and the most
    running together on any day."""
    return overlap_summary(valid_offers(feed, open_end), ["product"], "date", "__end")


def price_and_offer_panel(prices_feed: DataFrame, offers: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """The weekly price panel with the number of promotions running."""
    panel = weekly_price_panel(prices_feed)
    active = weekly_active_offers(offers, open_end).select("product", "week", "offers")
    joined = panel.join(active, ["product", "week"], "left")
    return joined.select("product", "week", "retail_price", F.coalesce("offers", F.lit(0)).cast("long").alias("offers"))


def price_at_offer_start(prices_feed: DataFrame, offers: DataFrame) -> DataFrame:
    """Each promotion with its product's list price on its start date.

    The price is the (largest) price at the product's latest listed date on
    or before the start. An as-of join without emitting pairs: listings
    become half-open validity intervals, split by calendar year so the
    range join has an equality on (product, year) and each promotion meets
    at most one year of listings; the last listing of a product, valid
    without end, is joined on product alone.
    """
    daily = listed_prices(prices_feed)
    w = Window.partitionBy("product").orderBy("Date")
    iv = daily.withColumn("__next", F.lead("Date").over(w))
    bounded = iv.where(F.col("__next").isNotNull()).withColumn(
        "__year", F.explode(F.sequence(F.year("Date"), F.year(F.date_sub("__next", 1))))
    )
    last = daily.groupBy("product").agg(
        F.max("Date").alias("__last_date"), F.max_by("retail_price", "Date").alias("__last_price")
    )
    o = offers.select("date", "product", "offer_type", "offer_value").withColumn("__year", F.year("date"))
    b = bounded.select(
        F.col("product").alias("__p"),
        F.col("__year").alias("__y"),
        F.col("Date").alias("__from"),
        "__next",
        F.col("retail_price").alias("__price"),
    )
    cond = (
        (o["product"] == b["__p"]) & (o["__year"] == b["__y"]) & (o["date"] >= b["__from"]) & (o["date"] < b["__next"])
    )
    with_bounded = o.join(b, cond, "left").select("date", "product", "offer_type", "offer_value", "__price")
    l2 = last.withColumnRenamed("product", "__p2")
    cond2 = (with_bounded["product"] == l2["__p2"]) & (with_bounded["date"] >= l2["__last_date"])
    both = with_bounded.join(l2, cond2, "left")
    return both.select(
        "date", "product", "offer_type", "offer_value",
        F.coalesce("__price", "__last_price").cast(MONEY).alias("retail_price"),
    )


def invalid_offer_rows(offers: DataFrame) -> DataFrame:
    """Promotion rows that cannot be placed on a calendar or valued, with
    the first failing check."""
    start = try_parse_iso_date("date")
    end = try_parse_iso_date("end_date")
    value = F.trim(F.col("offer_value")).try_cast("double")
    reason = (
        F.when(F.col("product").isNull() | (F.col("product") == ""), F.lit("no product"))
        .when(start.isNull(), F.lit("no start"))
        .when(end.isNotNull() & (end < start), F.lit("end before start"))
        .when(F.col("offer_value").isNull() | value.isNull(), F.lit("no value"))
    )
    flagged = offers.select("date", "end_date", "product", "offer_type", reason.alias("reason"))
    return flagged.where(F.col("reason").isNotNull())


def _prices(spark: SparkSession, root: str) -> DataFrame:
    return pricing_feed(read_table(spark, root, PRICES))


def _offers(spark: SparkSession, root: str) -> DataFrame:
    return offers_feed(read_table(spark, root, OFFERS))


def pricing_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return _prices(spark, root)


def offers_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return _offers(spark, root)


def price_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return price_conflicts(_prices(spark, root))


def price_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return price_changes(_prices(spark, root))


def weekly_price_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_price_panel(_prices(spark, root))


def weekly_active_offers_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_active_offers(_offers(spark, root))


def offer_overlap_days_job(spark: SparkSession, root: str) -> DataFrame:
    return offer_overlap_days(_offers(spark, root))


def price_and_offer_panel_job(spark: SparkSession, root: str) -> DataFrame:
    return price_and_offer_panel(_prices(spark, root), _offers(spark, root))


def price_at_offer_start_job(spark: SparkSession, root: str) -> DataFrame:
    return price_at_offer_start(_prices(spark, root), _offers(spark, root))


def invalid_offer_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return invalid_offer_rows(read_table(spark, root, OFFERS))


# ---------------------------------------------------------------- reference SQL

_PRICING_SQL = """
SELECT CAST(strptime(Date, '%d/%m/%Y') AS DATE) AS Date, brand, category, product,
       CAST(retail_price AS DECIMAL(12,2)) AS retail_price, currency
FROM price_points
"""
_OFFERS_SQL = """
SELECT CAST(nullif(date, '') AS DATE) AS date, CAST(nullif(end_date, '') AS DATE) AS end_date, brand, category,
       campaign, product, geography, sales_channel, offer_type, offer_measure_type, offer_measure,
       CAST(nullif(trim(offer_value), '') AS DECIMAL(12,2)) AS offer_value, currency_code, additional_notes
FROM promo_offers
"""
_LISTED_SQL = f"""
SELECT product, Date, max(retail_price) AS retail_price FROM ({_PRICING_SQL})
WHERE product IS NOT NULL AND Date IS NOT NULL AND retail_price IS NOT NULL GROUP BY 1, 2
"""
_VALID_OFFERS_SQL = f"""
SELECT *, coalesce(end_date, DATE '2024-12-29') AS eff_end FROM ({_OFFERS_SQL})
WHERE product IS NOT NULL AND date IS NOT NULL AND (end_date IS NULL OR end_date >= date)
  AND coalesce(end_date, DATE '2024-12-29') >= date
"""

PRICING_FEED_SQL = _PRICING_SQL
OFFERS_FEED_SQL = _OFFERS_SQL

PRICE_CONFLICTS_SQL = f"""
SELECT product, Date, count(DISTINCT retail_price) AS prices, min(retail_price) AS min_price,
       max(retail_price) AS max_price
FROM ({_PRICING_SQL}) WHERE product IS NOT NULL AND Date IS NOT NULL AND retail_price IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT retail_price) >= 2
"""

PRICE_CHANGES_SQL = f"""
SELECT product, Date, old_price, new_price FROM (
  SELECT product, Date, lag(retail_price) OVER (PARTITION BY product ORDER BY Date) AS old_price,
         retail_price AS new_price
  FROM ({_LISTED_SQL}))
WHERE old_price IS NOT NULL AND old_price <> new_price
"""

WEEKLY_ACTIVE_OFFERS_SQL = f"""
WITH v AS ({_VALID_OFFERS_SQL}),
w AS (SELECT product, offer_type,
             CAST(unnest(generate_series(CAST(CAST(date_trunc('week', date) AS DATE) + 6 AS TIMESTAMP),
                                         CAST(CAST(date_trunc('week', eff_end) AS DATE) + 6 AS TIMESTAMP),
                                         INTERVAL 7 DAY)) AS DATE) AS week
      FROM v)
SELECT product, week, count(*) AS offers, count(DISTINCT offer_type) AS offer_types FROM w GROUP BY 1, 2
"""

OFFER_OVERLAP_DAYS_SQL = f"""
WITH v AS ({_VALID_OFFERS_SQL}),
d AS (SELECT product, CAST(unnest(generate_series(CAST(date AS TIMESTAMP), CAST(eff_end AS TIMESTAMP),
                                                  INTERVAL 1 DAY)) AS DATE) AS day FROM v),
r AS (SELECT product, day, count(*) AS running FROM d GROUP BY 1, 2)
SELECT product, count_if(running >= 2) AS overlap_days, max(running) AS max_running FROM r GROUP BY product
"""

PRICE_AT_OFFER_START_SQL = f"""
WITH o AS ({_OFFERS_SQL}), p AS ({_LISTED_SQL})
SELECT o.date, o.product, o.offer_type, o.offer_value, p.retail_price
FROM o ASOF LEFT JOIN p ON o.product = p.product AND o.date >= p.Date
"""

_WEEKLY_PRICE_SQL = f"""
WITH d AS ({_LISTED_SQL}),
wk AS (SELECT product, CAST(date_trunc('week', Date) AS DATE) + 6 AS week, arg_max(retail_price, Date) AS price
       FROM d GROUP BY 1, 2),
s AS (SELECT product, min(week) AS lo, max(week) AS hi FROM wk GROUP BY 1),
g AS (SELECT product, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY))
             AS DATE) AS week FROM s),
panel AS (
  SELECT g.product, g.week,
         CAST(last_value(wk.price IGNORE NULLS) OVER (PARTITION BY g.product ORDER BY g.week
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(12,2)) AS retail_price,
         wk.price IS NOT NULL AS listed
  FROM g LEFT JOIN wk ON g.product = wk.product AND g.week = wk.week)
"""

WEEKLY_PRICE_PANEL_SQL = _WEEKLY_PRICE_SQL + "SELECT product, week, retail_price, listed FROM panel"

PRICE_AND_OFFER_PANEL_SQL = (
    _WEEKLY_PRICE_SQL.replace("WITH d AS", f"WITH a AS ({WEEKLY_ACTIVE_OFFERS_SQL}), d AS", 1)
    + """
SELECT panel.product, panel.week, panel.retail_price, CAST(coalesce(a.offers, 0) AS BIGINT) AS offers
FROM panel LEFT JOIN a ON panel.product = a.product AND panel.week = a.week
"""
)

INVALID_OFFER_ROWS_SQL = """
SELECT date, end_date, product, offer_type, reason FROM (
  SELECT date, end_date, product, offer_type,
    CASE WHEN product IS NULL OR product = '' THEN 'no product'
         WHEN NOT regexp_full_match(coalesce(date, ''), '\\d{4}-\\d{2}-\\d{2}') OR TRY_CAST(date AS DATE) IS NULL
           THEN 'no start'
         WHEN regexp_full_match(coalesce(end_date, ''), '\\d{4}-\\d{2}-\\d{2}')
              AND TRY_CAST(end_date AS DATE) IS NOT NULL
              AND TRY_CAST(end_date AS DATE) < TRY_CAST(date AS DATE) THEN 'end before start'
         WHEN offer_value IS NULL OR TRY_CAST(trim(offer_value) AS DOUBLE) IS NULL THEN 'no value'
    END AS reason
  FROM promo_offers)
WHERE reason IS NOT NULL
"""
