"""Checks and reports across every raw input: freshness, load metrics,
column profiles and required columns per feed.

Each input contributes one single-row aggregate (a partial per task and one
merge), and the per-input rows are unioned; no input is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.functions.dates import from_epoch_ms, try_parse_iso_timestamp
from feedprep.operators.checks import missing_columns
from feedprep.operators.profiles import column_profile
from feedprep.plans import earned_media, events, paid_media, pricing, sales
from feedprep.schemas import RAW_TABLES
from feedprep.sources.tables import read_table

# Required source columns of every feed, by feed name and input table.
FEED_REQUIREMENTS: dict[str, tuple[str, list[str]]] = {
    "weekly_sales": ("funnel_orders", sales.WEEKLY_SALES_REQUIRED),
    "active_weekly_sales": ("funnel_orders", sales.ACTIVE_REQUIRED),
    "paid_media_feed": ("paid_media_rows", paid_media.REQUIRED),
    "event_feed": ("calendar_rows", events.REQUIRED),
    "earned_media_long": ("coverage_rows", earned_media.REQUIRED),
    "pricing_feed": ("price_points", pricing.PRICING_COLUMNS),
    "offers_feed": ("promo_offers", pricing.OFFER_COLUMNS),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Latest date seen in each raw source (dates count as midnight)."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    latest = [
        ("funnel_orders", t("funnel_orders").select(from_epoch_ms(sales.CREATE_DATE).alias("v"))),
        ("paid_media_rows", t("paid_media_rows").select(F.col("date").cast("timestamp_ntz").alias("v"))),
        ("calendar_rows", events.event_date_ranges_all(t("calendar_rows")).select(F.col("end_date").alias("v"))),
        ("coverage_rows", t("coverage_rows").select(try_parse_iso_timestamp("date").alias("v"))),
        ("price_points", pricing.pricing_feed(t("price_points")).select(F.col("Date").alias("v"))),
        ("promo_offers", pricing.offers_feed(t("promo_offers")).select(F.col("date").alias("v"))),
    ]
    rows = [
        df.agg(F.max(F.col("v").cast("timestamp_ntz")).alias("latest")).select(
            F.lit(name).alias("source"), "latest"
        )
        for name, df in latest
    ]
    return _union(rows)


def feed_load_metrics(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(RAW_TABLES)) -> DataFrame:
    """Row and column counts of every raw input."""
    rows = []
    for name in tables:
        df = read_table(spark, root, name)
        rows.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table"), "rows", F.lit(len(df.columns)).cast("int").alias("columns")
            )
        )
    return _union(rows)


def column_profiles(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(RAW_TABLES)) -> DataFrame:
    """Rows, nulls and estimated distinct values of every column of every input."""
    return _union([column_profile(read_table(spark, root, name), name) for name in tables])


def required_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, the required source columns its input lacks (sorted).

    Only table schemas are read; no data is scanned.
    """
    rows = []
    for feed, (table, required) in FEED_REQUIREMENTS.items():
        schema = read_table(spark, root, table).schema
        rows.append((feed, missing_columns(schema, required)))
    return spark.createDataFrame(
        rows,
        T.StructType(
            [T.StructField("feed", T.StringType()), T.StructField("missing", T.ArrayType(T.StringType()))]
        ),
    )


def feed_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_freshness(spark, root)


def feed_load_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return feed_load_metrics(spark, root)


def column_profiles_job(spark: SparkSession, root: str) -> DataFrame:
    return column_profiles(spark, root)


def missing_required_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return required_column_report(spark, root)


# ---------------------------------------------------------------- reference SQL

FEED_LOAD_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table, count(*) AS rows, {len(schema.fields)} AS columns FROM {name}"
    for name, schema in RAW_TABLES.items()
)

MISSING_REQUIRED_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, CAST([] AS VARCHAR[]) AS missing" for feed in FEED_REQUIREMENTS
)
