"""Events calendar: free-text date cells -> typed intervals -> event feed.

``event_calendar_dates`` resolves each calendar row's date text against its
sheet's year and keeps the rows that resolve; ``event_feed`` stamps brand
and company and maps each business unit to a category and product. The
reports expand events to days and weeks, merge them into busy periods and
list what could not be parsed.

The calendar parse is a single projection of native expressions (see
:mod:`feedprep.functions.calendar`): no shuffle, no Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.functions.calendar import parse_date_ranges
from feedprep.functions.dates import week_ending
from feedprep.functions.text import category_to_product, unit_to_category
from feedprep.operators.checks import require_columns
from feedprep.operators.columns import add_constants
from feedprep.operators.intervals import expand_days, merge_periods
from feedprep.schemas import CALENDAR_ROWS
from feedprep.session import stage
from feedprep.sources.tables import read_table
from feedprep.sources.workbooks import (
    NUMBER,
    TEXT,
    scan_typed_sheets,
    typed_sheet_rows,
    workbook_files,
)

ROWS = "calendar_rows"
# Day the calendar was processed: fills the day or month a cell leaves out.
AS_OF = dt.date(2024, 10, 22)
# Year sheets of the calendar workbook that feed the event calendar.
SHEETS = ("2022", "2023", "2024")
CONSTANTS = {"brand": "Time", "company": "Time"}
REQUIRED = ["date", "business_unit"]


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROWS)


def event_date_ranges(rows: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Every calendar row with ``start_date`` and ``end_date`` (null when
    the text does not resolve); the sheet name is the default year."""
    return parse_date_ranges(rows, "date", "_sheet", as_of, "start_date", "end_date")


def event_calendar_dates(
    rows: DataFrame, sheets: tuple[str, ...] | None = SHEETS, as_of: dt.date | None = AS_OF
) -> DataFrame:
    """Rows of the requested sheets whose dates resolve, with the dates."""
    require_columns(rows, ["date", "_sheet"], "event_calendar_dates")
    if sheets is not None:
        rows = rows.where(F.col("_sheet").isin(*sheets))
    ranged = event_date_ranges(rows, as_of)
    return ranged.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())


def event_feed(dated: DataFrame, constants: dict = CONSTANTS) -> DataFrame:
    """Calendar rows plus brand, company, category and product; the business
    unit is matched exactly (``Consumer `` with a space is not ``Consumer``)."""
    require_columns(dated, REQUIRED, "event_feed")
    stamped = add_constants(dated, constants)
    category = unit_to_category("business_unit")
    return stamped.withColumns({"category": category, "product": category_to_product(category)})


def event_date_ranges_all(rows: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """All calendar rows with their typed dates, unparsed ones kept as nulls."""
    return event_date_ranges(rows, as_of).select("row_id", "_sheet", "date", "start_date", "end_date")


def event_date_rejects(rows: DataFrame, as_of: dt.date | None = AS_OF) -> DataFrame:
    """Calendar rows whose date text does not resolve, for review."""
    ranged = event_date_ranges(rows, as_of)
    return ranged.where(F.col("start_date").isNull()).select(
        "row_id", "_sheet", "date", F.col("projects_events").alias("event")
    )


def sheet_report(
    rows: DataFrame, sheets: tuple[str, ...], kept: Column | None = None, count_name: str = "rows"
) -> DataFrame:
    """Per requested sheet: ``read`` or ``absent`` and its row count, plus a
    kept/dropped split when ``kept`` (a row condition) is given.

    The counts are aggregated per requested sheet, so the join's right side
    has at most one row per requested sheet and is broadcast.
    """
    spark = rows.sparkSession
    aggs = [F.count(F.lit(1)).alias(count_name)]
    if kept is not None:
        aggs.append(F.count_if(kept).alias("kept"))
    counts = rows.where(F.col("_sheet").isin(*sheets)).groupBy(F.col("_sheet").alias("sheet")).agg(*aggs)
    requested = spark.createDataFrame([(s,) for s in sheets], "sheet string")
    joined = requested.join(F.broadcast(counts), "sheet", "left")
    status = F.when(F.col(count_name).isNotNull(), F.lit("read")).otherwise(F.lit("absent"))
    total = F.coalesce(F.col(count_name), F.lit(0)).cast("long")
    cols = [F.col("sheet"), status.alias("status"), total.alias(count_name)]
    if kept is not None:
        k = F.coalesce(F.col("kept"), F.lit(0)).cast("long")
        cols += [k.alias("kept"), (F.coalesce(F.col(count_name), F.lit(0)) - k).cast("long").alias("dropped")]
    return joined.select(*cols)


def calendar_sheet_report(
    rows: DataFrame, sheets: tuple[str, ...] = ("2021", "2022", "2023", "2024"), as_of: dt.date | None = AS_OF
) -> DataFrame:
    """Per requested sheet: read or absent, rows, rows kept and dropped by
    the date parse."""
    ranged = event_date_ranges(rows, as_of)
    return sheet_report(ranged, sheets, kept=F.col("start_date").isNotNull())


def business_unit_map(rows: DataFrame) -> DataFrame:
    """Every business-unit spelling with its category, product and rows."""
    counts = rows.groupBy("business_unit").agg(F.count(F.lit(1)).alias("rows"))
    category = unit_to_category("business_unit")
    product = category_to_product(category)
    return counts.select("business_unit", category.alias("category"), product.alias("product"), "rows")


def event_days(feed: DataFrame) -> DataFrame:
    """One row per event row and calendar day it covers."""
    return expand_days(feed, "start_date", "end_date", "day").select("row_id", "day", "category")


def weekly_event_activity(days: DataFrame) -> DataFrame:
    """Per Sunday week and category: events running and event-days."""
    return days.groupBy(week_ending("day").alias("week"), "category").agg(
        F.count_distinct("row_id").alias("events"), F.count(F.lit(1)).alias("event_days")
    )


def event_busy_periods(feed: DataFrame) -> DataFrame:
    """Overlapping or back-to-back events of a category merged into periods."""
    return merge_periods(feed, ["category"], "start_date", "end_date", "start", "end", "events").select(
        "category", "start", "end", "events"
    )


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return event_feed(event_calendar_dates(_rows(spark, root)))


def event_calendar_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return event_calendar_dates(_rows(spark, root))


def event_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return _feed(spark, root)


def event_date_ranges_all_job(spark: SparkSession, root: str) -> DataFrame:
    return event_date_ranges_all(_rows(spark, root))


def event_date_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return event_date_rejects(_rows(spark, root))


def calendar_sheet_report_job(spark: SparkSession, root: str) -> DataFrame:
    return calendar_sheet_report(_rows(spark, root))


def business_unit_map_job(spark: SparkSession, root: str) -> DataFrame:
    return business_unit_map(_rows(spark, root))


def event_days_job(spark: SparkSession, root: str) -> DataFrame:
    return event_days(_feed(spark, root))


def weekly_event_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_event_activity(event_days(_feed(spark, root)))


def event_busy_periods_job(spark: SparkSession, root: str) -> DataFrame:
    return event_busy_periods(_feed(spark, root))


CALENDAR_KINDS = {f.name: TEXT for f in CALENDAR_ROWS.fields if f.name not in ("row_id", "_sheet")} | {"no": NUMBER}


def event_feed_from_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """The events feed built from the year sheets of the calendar workbooks.
    Each row says which file, sheet and sheet row it came from. A sheet without
    a date column has no dated rows, so nothing of it reaches the feed."""
    decoded = stage(scan_typed_sheets(workbook_files(spark, root, "calendar"), CALENDAR_KINDS, SHEETS), "calendar")
    return event_feed(event_calendar_dates(typed_sheet_rows(decoded, "event calendar")))


# ---------------------------------------------------------------- reference SQL

BUSINESS_UNIT_MAP_SQL = """
SELECT business_unit,
       CASE WHEN business_unit IN ('Consumer', 'Retail', 'Retail (Consumer)', 'Consumer & Retail')
              THEN 'Fibre to the Home'
            WHEN business_unit = 'Retail (SME)' THEN 'Fibre to the Office'
            ELSE 'Enterprise, Wholesale, or Public Sector' END AS category,
       CASE WHEN business_unit IN ('Consumer', 'Retail', 'Retail (Consumer)', 'Consumer & Retail')
              THEN 'All Home Fibre Speeds'
            WHEN business_unit = 'Retail (SME)' THEN 'All Business Fibre Speeds'
            ELSE 'Enterprise-grade products' END AS product,
       count(*) AS rows
FROM calendar_rows GROUP BY business_unit
"""
