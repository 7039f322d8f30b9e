"""The workbooks of the intake folder in one table, whatever feed they serve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedprep.operators.reshape import union_sheets
from feedprep.plans.earned_media import COVERAGE_KINDS, WIDE_SHEETS
from feedprep.plans.events import CALENDAR_KINDS, SHEETS
from feedprep.plans.orders import EXPORT_KINDS
from feedprep.plans.paid_media import PLAN_KINDS
from feedprep.sources.workbooks import scan_typed_sheets, workbook_files

# Each kind's columns and sheets; without sheets, the first of each workbook.
INTAKE = {
    "sales": (EXPORT_KINDS, None),
    "media plan": (PLAN_KINDS, None),
    "calendar": (CALENDAR_KINDS, SHEETS),
    "coverage": (COVERAGE_KINDS, WIDE_SHEETS),
}


def workbook_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the sheets that the feeds read, stacked by column name.

    ``kind``, ``file_id``, ``_sheet`` and ``sheet_row`` say where a row came
    from. A column that other kinds lack is null there; one that holds dates in
    some kinds and free text in others is text. ``_rejects`` lists a row's cells
    of the wrong type. A file or sheet that can't be read, or that has no
    column to date its rows by, is one row with ``_error``.
    """
    dated = {kind: "date" if "date" in kinds else "funnel_create_date" for kind, (kinds, _) in INTAKE.items()}
    return union_sheets(
        *[
            scan_typed_sheets(workbook_files(spark, root, kind), kinds, sheets, [dated[kind]]).withColumn("kind", F.lit(kind))
            for kind, (kinds, sheets) in INTAKE.items()
        ]
    )
