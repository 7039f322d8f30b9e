"""Row filters the feeds share: date bounds, status matches, positive counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedprep.operators.columns import quoted


def filter_since(df: DataFrame, col: str, start: dt.date | dt.datetime | int) -> DataFrame:
    """Keep rows whose ``col`` is on or after ``start`` (nulls dropped)."""
    return df.where(quoted(col) >= F.lit(start))


def filter_status_since(
    df: DataFrame, status_col: str, status: str, date_col: str, start: dt.date | dt.datetime | int
) -> DataFrame:
    """Exact status match and a date lower bound, both pushed to the scan
    when the columns come straight from it."""
    return df.where((quoted(status_col) == F.lit(status)) & (quoted(date_col) >= F.lit(start)))


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose value is greater than zero; NaN is not positive."""
    c = quoted(col)
    if df.schema[col].dataType.typeName() in ("float", "double"):
        return df.where((c > 0) & ~F.isnan(c))
    return df.where(c > 0)
