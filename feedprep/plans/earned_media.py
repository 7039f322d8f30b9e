"""Earned media: monthly press-coverage sheets stacked into one wide table
of clips, then melted into the model's long feed (one row per clip and
metric), plus audits and reports over the clips.

The wide table is a filter on the requested sheets and the long table an
``Expand``; neither shuffles. Reports aggregate once per key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep import schemas
from feedprep.functions.dates import parse_iso_timestamp, try_parse_iso_timestamp, week_ending
from feedprep.functions.text import strip_ws
from feedprep.operators.checks import audit_nulls, require_columns, warn_nulls
from feedprep.operators.columns import add_constants
from feedprep.operators.ranking import top_n
from feedprep.operators.reshape import unpivot_metrics
from feedprep.plans.events import sheet_report
from feedprep.session import stage, work_path
from feedprep.sources.csv import read_csv, scan_csv, write_csv
from feedprep.sources.tables import read_table
from feedprep.sources.workbooks import (
    NUMBER,
    TEXT,
    scan_typed_sheets,
    typed_sheet_rows,
    workbook_files,
)

log = logging.getLogger("feedprep")

ROWS = "coverage_rows"
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
# Monthly sheets stacked into the wide table.
WIDE_SHEETS = MONTHS[:9]
CONSTANTS = {"brand": "Time", "company": "Time"}
REQUIRED = ["date", "no", "channel", "title", "category", "product", "media_name", "link_url", "sentiment"]
ID_COLUMNS = [
    "row_id", "no", "channel", "date", "title", "category", "product",
    "media_name", "link_url", "sentiment", "brand", "company",
]
LONG_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("no", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("media_name", T.StringType()),
        T.StructField("link_url", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("metric_value", T.DoubleType()),
    ]
)


def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ROWS)


def coverage_sheet_report(rows: DataFrame, sheets: tuple[str, ...] = MONTHS) -> DataFrame:
    """Per requested sheet: ``read`` or ``absent`` and its clip count."""
    return sheet_report(rows, sheets, count_name="clips")


def earned_media_wide(rows: DataFrame, sheets: tuple[str, ...] = WIDE_SHEETS, report: bool = True) -> DataFrame:
    """Clips of the requested monthly sheets, all columns unchanged.

    Repeated clips stay. When ``report`` is set, requested sheets that hold
    no clips are logged and skipped (a bounded per-sheet count, not a scan
    of the clips on the driver).
    """
    if report:
        statuses = coverage_sheet_report(rows, sheets).where(F.col("status") == "absent").collect()
        for row in statuses:
            log.warning("earned media: sheet %s is absent and skipped", row["sheet"])
    return rows.where(F.col("_sheet").isin(*sheets))


def _long(wide: DataFrame, constants: dict, keep_sheet: bool) -> DataFrame:
    require_columns(wide, REQUIRED, "earned_media_long")
    dated = wide.withColumn("date", parse_iso_timestamp("date", "earned media date"))
    stamped = add_constants(dated, constants)
    ids = ID_COLUMNS + (["_sheet"] if keep_sheet else [])
    # Columns starting with "_" (sheet name, file and row provenance) are
    # metadata, never metrics.
    metrics = [c for c in stamped.columns if c not in set(ID_COLUMNS) and not c.startswith("_")]
    return unpivot_metrics(stamped.select(*ids, *metrics), ids, metrics)


def earned_media_long(wide: DataFrame, constants: dict = CONSTANTS) -> DataFrame:
    """Stacked clips -> one row per clip and metric, dates parsed.

    Date text must be ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd``; blank gives
    null and the row stays, anything else fails the feed. Every column
    that is not an id and not metadata (``_sheet``, ``_file``, ...) is a
    metric.
    """
    return _long(wide, constants, keep_sheet=False)


def write_earned_media_long(wide: DataFrame, path: str, constants: dict = CONSTANTS) -> int:
    """Write the long feed as a headed CSV and warn about clips without a
    date (counted while writing)."""
    audited, obs = audit_nulls(wide.withColumn("__d", try_parse_iso_timestamp("date")), "__d", "undated_clips")
    write_csv(earned_media_long(audited.drop("__d"), constants), path, mode="overwrite")
    return warn_nulls(obs, "date", "earned media")


def coverage_date_audit(wide: DataFrame) -> DataFrame:
    """Per sheet: clips, and clips whose date is missing or blank."""
    missing = F.col("date").isNull() | (F.trim(F.col("date")) == "")
    return wide.groupBy(F.col("_sheet").alias("sheet")).agg(
        F.count(F.lit(1)).alias("clips"), F.count_if(missing).alias("missing_dates")
    )


def weekly_earned_media(long: DataFrame) -> DataFrame:
    """Value per metric and Sunday week; repeated clips count each time."""
    rows = long.where(F.col("date").isNotNull())
    return rows.groupBy(week_ending("date").alias("week"), "metric_name").agg(
        F.sum("metric_value").alias("value"), F.count(F.lit(1)).alias("clips")
    )


def earned_metric_totals(wide: DataFrame, constants: dict = CONSTANTS) -> DataFrame:
    """Per sheet and metric: total, clips carrying a value, clips lacking one."""
    long = _long(wide, constants, keep_sheet=True)
    return long.groupBy(F.col("_sheet").alias("sheet"), "metric_name").agg(
        F.sum("metric_value").alias("total"),
        F.count("metric_value").alias("filled"),
        F.count_if(F.col("metric_value").isNull()).alias("empty"),
    )


def sentiment_share_by_month(wide: DataFrame) -> DataFrame:
    """Share of clips by sentiment (case and surrounding space ignored) per sheet."""
    counts = wide.groupBy(F.col("_sheet").alias("sheet"), F.lower(strip_ws("sentiment")).alias("sentiment")).agg(
        F.count(F.lit(1)).alias("clips")
    )
    total = F.sum("clips").over(Window.partitionBy("sheet"))
    return counts.withColumn("share", (F.col("clips") / total).cast("double"))


def duplicate_coverage_links(rows: DataFrame) -> DataFrame:
    """Links logged on two or more clips, across all sheets."""
    per = rows.where(F.col("link_url").isNotNull()).groupBy(F.col("link_url").alias("url")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("_sheet").alias("sheets"),
        F.min("row_id").alias("first_row_id"),
    )
    return per.where(F.col("rows") >= 2)


def top_outlets_by_pr_value(wide: DataFrame, n: int = 5) -> DataFrame:
    """Outlets with the highest total PR value; ties by name byte order."""
    per = wide.where(F.col("media_name").isNotNull()).groupBy("media_name").agg(
        F.coalesce(F.sum("pr_value"), F.lit(0.0)).alias("pr_value"), F.count(F.lit(1)).alias("clips")
    )
    ranked = top_n(per, [F.col("pr_value").desc(), F.col("media_name").asc()], n)
    return ranked.select("rank", "media_name", "pr_value", "clips")


def misfiled_coverage_clips(wide: DataFrame) -> DataFrame:
    """Clips whose own date's month is not the month their sheet names."""
    parsed = try_parse_iso_timestamp("date")
    month_name = F.element_at(F.array(*[F.lit(m) for m in MONTHS]), F.month(parsed))
    dated = wide.select("row_id", "_sheet", parsed.alias("__ts"), month_name.alias("__month"))
    return dated.where(F.col("__ts").isNotNull() & (F.col("__month") != F.col("_sheet"))).select(
        "row_id", F.col("_sheet").alias("sheet"), F.to_date("__ts").alias("clip_date")
    )


def _wide(spark: SparkSession, root: str) -> DataFrame:
    return earned_media_wide(_rows(spark, root), report=False)


def earned_media_wide_job(spark: SparkSession, root: str, run_date: str = "2024-10-22") -> DataFrame:
    """Stack the January-September sheets, publish them as a date-stamped
    headed CSV and return what was written."""
    path = work_path(spark, f"earned_media_wide_{run_date}")
    write_csv(earned_media_wide(_rows(spark, root)), path, mode="overwrite")
    return read_csv(spark, path, schemas.COVERAGE_ROWS)


def earned_media_long_job(spark: SparkSession, root: str, run_at: str = "2024-10-22 101500") -> DataFrame:
    """Build the long feed, publish it as a run-stamped headed CSV and
    return what was written."""
    path = work_path(spark, "earned_media_long_" + run_at.replace(" ", "_"))
    write_earned_media_long(_wide(spark, root), path)
    return read_csv(spark, path, LONG_SCHEMA)


def wide_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Stacked clips from a headed CSV: ids and metrics typed, empty cells null.

    A missing or empty file, a missing column and a number that can't be read
    are errors. Text stays as it is, ``NA`` included.
    """
    cells = scan_csv(spark, path)
    require_columns(cells, ["row_id", *REQUIRED], "earned media CSV")
    types = {c: "long" if c in ("row_id", "no") else "string" for c in ["row_id", *REQUIRED]}
    kinds = {c: types.get(c, "string" if c.startswith("_") else "double") for c in cells.columns}
    return cells.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).cast(kind).alias(c) for c, kind in kinds.items()])


def earned_media_from_csv_job(spark: SparkSession, root: str, run_at: str = "2024-10-22 101500") -> DataFrame:
    """The long feed in two steps, as teams hand it over: the stacked clips are
    written as an interim CSV, and the feed is built from that file alone and
    published as a run-stamped CSV."""
    interim = work_path(spark, "interim_earned_media")
    write_csv(earned_media_wide(_rows(spark, root)), interim)
    path = work_path(spark, "earned_media_from_csv_" + run_at.replace(" ", "_"))
    write_earned_media_long(wide_from_csv(spark, interim), path)
    return read_csv(spark, path, LONG_SCHEMA)


COVERAGE_KINDS = {f.name: TEXT for f in schemas.COVERAGE_ROWS.fields if f.name not in ("row_id", "_sheet")} | {
    "no": NUMBER,
    "ad_value": NUMBER,
    "pr_value": NUMBER,
    "audience": NUMBER,
}
ORIGIN = [T.StructField("file_id", T.LongType()), T.StructField("_sheet", T.StringType()), T.StructField("sheet_row", T.LongType())]
SHEET_LONG_SCHEMA = T.StructType(ORIGIN + [f for f in LONG_SCHEMA.fields if f.name != "row_id"])


def earned_media_from_workbooks_job(spark: SparkSession, root: str, run_at: str = "2024-10-22 101500") -> DataFrame:
    """The long feed built from the monthly sheets of the press-coverage
    workbooks, published as a run-stamped headed CSV and read back. Each row
    says which file, sheet and sheet row it came from."""
    files = workbook_files(spark, root, "coverage")
    decoded = stage(scan_typed_sheets(files, COVERAGE_KINDS, WIDE_SHEETS), "coverage")
    clips = typed_sheet_rows(decoded, "press coverage").withColumn("no", F.col("no").cast("long"))
    clips, undated = audit_nulls(add_constants(clips.withColumn("date", parse_iso_timestamp("date")), CONSTANTS), "date", "undated_clips")
    metrics = ["ad_value", "pr_value", "audience"]
    ids = [c for c in SHEET_LONG_SCHEMA.fieldNames() if c not in ("metric_name", "metric_value")]
    path = work_path(spark, "earned_media_from_workbooks_" + run_at.replace(" ", "_"))
    write_csv(unpivot_metrics(clips.select(*ids, *metrics), ids, metrics), path)
    warn_nulls(undated, "date", "press coverage")
    return read_csv(spark, path, SHEET_LONG_SCHEMA)


def coverage_date_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_date_audit(_wide(spark, root))


def coverage_sheet_report_job(spark: SparkSession, root: str) -> DataFrame:
    return coverage_sheet_report(_rows(spark, root))


def weekly_earned_media_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_earned_media(earned_media_long(_wide(spark, root)))


def earned_metric_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return earned_metric_totals(_wide(spark, root))


def sentiment_share_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_share_by_month(_wide(spark, root))


def duplicate_coverage_links_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_coverage_links(_rows(spark, root))


def top_outlets_by_pr_value_job(spark: SparkSession, root: str) -> DataFrame:
    return top_outlets_by_pr_value(_wide(spark, root))


def misfiled_coverage_clips_job(spark: SparkSession, root: str) -> DataFrame:
    return misfiled_coverage_clips(_wide(spark, root))


# ---------------------------------------------------------------- reference SQL

_WIDE_SQL = (
    "SELECT * FROM coverage_rows WHERE _sheet IN ('January', 'February', 'March', 'April', 'May', "
    "'June', 'July', 'August', 'September')"
)
_TS_SQL = "CAST(CASE WHEN trim(coalesce(date, '')) = '' THEN NULL ELSE date END AS TIMESTAMP)"
_LONG_SQL = f"""
SELECT row_id, no, channel, {_TS_SQL} AS date, title, category, product, media_name, link_url, sentiment,
       'Time' AS brand, 'Time' AS company, _sheet, m.name AS metric_name, m.value AS metric_value
FROM ({_WIDE_SQL}) w,
     LATERAL (SELECT unnest([{{'name': 'ad_value', 'value': CAST(w.ad_value AS DOUBLE)}},
                             {{'name': 'pr_value', 'value': CAST(w.pr_value AS DOUBLE)}},
                             {{'name': 'audience', 'value': CAST(w.audience AS DOUBLE)}}], recursive := true)) m
"""

EARNED_MEDIA_WIDE_SQL = _WIDE_SQL

EARNED_MEDIA_LONG_SQL = f"""
SELECT row_id, no, channel, date, title, category, product, media_name, link_url, sentiment, brand, company,
       metric_name, metric_value FROM ({_LONG_SQL})
"""

# An empty cell of a CSV is a missing value.
EARNED_MEDIA_FROM_CSV_SQL = f"""
SELECT row_id, no, nullif(channel, '') AS channel, date, nullif(title, '') AS title, nullif(category, '') AS category,
       nullif(product, '') AS product, nullif(media_name, '') AS media_name, nullif(link_url, '') AS link_url,
       nullif(sentiment, '') AS sentiment, brand, company, metric_name, metric_value FROM ({_LONG_SQL})
"""

COVERAGE_DATE_AUDIT_SQL = f"""
SELECT _sheet AS sheet, count(*) AS clips, count_if(date IS NULL OR trim(date) = '') AS missing_dates
FROM ({_WIDE_SQL}) GROUP BY _sheet
"""

WEEKLY_EARNED_MEDIA_SQL = f"""
SELECT CAST(date_trunc('week', date) AS DATE) + 6 AS week, metric_name, sum(metric_value) AS value,
       count(*) AS clips
FROM ({_LONG_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2
"""

EARNED_METRIC_TOTALS_SQL = f"""
SELECT _sheet AS sheet, metric_name, sum(metric_value) AS total, count(metric_value) AS filled,
       count_if(metric_value IS NULL) AS empty
FROM ({_LONG_SQL}) GROUP BY 1, 2
"""

SENTIMENT_SHARE_BY_MONTH_SQL = f"""
SELECT _sheet AS sheet, lower(trim(sentiment)) AS sentiment, count(*) AS clips,
       count(*) / sum(count(*)) OVER (PARTITION BY _sheet) AS share
FROM ({_WIDE_SQL}) GROUP BY _sheet, lower(trim(sentiment))
"""

DUPLICATE_COVERAGE_LINKS_SQL = """
SELECT link_url AS url, count(*) AS rows, count(DISTINCT _sheet) AS sheets, min(row_id) AS first_row_id
FROM coverage_rows WHERE link_url IS NOT NULL GROUP BY link_url HAVING count(*) >= 2
"""

TOP_OUTLETS_BY_PR_VALUE_SQL = f"""
WITH p AS (SELECT media_name, coalesce(sum(pr_value), 0.0) AS pr_value, count(*) AS clips
           FROM ({_WIDE_SQL}) WHERE media_name IS NOT NULL GROUP BY media_name)
SELECT CAST(row_number() OVER (ORDER BY pr_value DESC, media_name ASC) AS INTEGER) AS rank, media_name,
       pr_value, clips
FROM p ORDER BY pr_value DESC, media_name ASC LIMIT 5
"""

MISFILED_COVERAGE_CLIPS_SQL = f"""
SELECT row_id, _sheet AS sheet, CAST({_TS_SQL} AS DATE) AS clip_date
FROM ({_WIDE_SQL}) WHERE {_TS_SQL} IS NOT NULL AND monthname({_TS_SQL}) <> _sheet
"""

COVERAGE_SHEET_REPORT_SQL = """
WITH s(sheet) AS (VALUES ('January'), ('February'), ('March'), ('April'), ('May'), ('June'), ('July'),
                         ('August'), ('September'), ('October'), ('November'), ('December')),
c AS (SELECT _sheet, count(*) AS n FROM coverage_rows GROUP BY _sheet)
SELECT s.sheet, CASE WHEN c.n IS NULL THEN 'absent' ELSE 'read' END AS status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS clips
FROM s LEFT JOIN c ON c._sheet = s.sheet
"""
