"""Declared schemas of the raw inputs.

Readers pass these instead of inferring types, so a stream, a CSV read-back
or a new export always lands with the same column names and types.
"""

from __future__ import annotations

from pyspark.sql import types as T

FUNNEL_ORDERS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("funnel_so_no", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("blk_state", T.StringType()),
        T.StructField("blk_cluster", T.StringType()),
        T.StructField("funnel_fact_package", T.StringType()),
        T.StructField("funn_monthcontractperiod", T.DoubleType()),
        T.StructField("funn_status", T.StringType()),
        T.StructField("funnel_create_date", T.LongType()),
        T.StructField("probability_90_date", T.LongType()),
        T.StructField("funnel_last_modified", T.LongType()),
        T.StructField("funn_remarks", T.StringType()),
    ]
)

PAID_MEDIA_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("year", T.LongType()),
        T.StructField("month", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("geo_by_state", T.StringType()),
        T.StructField("geo_by_city_area_town", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("funnel_stage", T.StringType()),
        T.StructField("buy_type", T.StringType()),
        T.StructField("spends_rm", T.DoubleType()),
        T.StructField("reach", T.StringType()),
        T.StructField("impressions", T.StringType()),
    ]
)

CALENDAR_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("_sheet", T.StringType()),
        T.StructField("no", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("pic", T.StringType()),
        T.StructField("business_unit", T.StringType()),
        T.StructField("projects_events", T.StringType()),
        T.StructField("venue", T.StringType()),
    ]
)

COVERAGE_ROWS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("_sheet", T.StringType()),
        T.StructField("no", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("media_name", T.StringType()),
        T.StructField("link_url", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("ad_value", T.DoubleType()),
        T.StructField("pr_value", T.DoubleType()),
        T.StructField("audience", T.LongType()),
    ]
)

PRICE_POINTS = T.StructType(
    [
        T.StructField("Date", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("retail_price", T.StringType()),
        T.StructField("currency", T.StringType()),
    ]
)

PROMO_OFFERS = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("geography", T.StringType()),
        T.StructField("sales_channel", T.StringType()),
        T.StructField("offer_type", T.StringType()),
        T.StructField("offer_measure_type", T.StringType()),
        T.StructField("offer_measure", T.LongType()),
        T.StructField("offer_value", T.StringType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("additional_notes", T.StringType()),
    ]
)

# Raw inputs by table name, in the order reports list them.
RAW_TABLES = {
    "funnel_orders": FUNNEL_ORDERS,
    "paid_media_rows": PAID_MEDIA_ROWS,
    "calendar_rows": CALENDAR_ROWS,
    "coverage_rows": COVERAGE_ROWS,
    "price_points": PRICE_POINTS,
    "promo_offers": PROMO_OFFERS,
}
