"""Weekly counting and gap filling on Sunday week labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weekly_count(
    df: DataFrame, keys: Sequence[str], week: Column, week_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Count non-null ``value_col`` (not distinct) per keys and week.

    A hash aggregate with a map-side partial count, so a hot key is reduced
    to one row per task before the shuffle.
    """
    return df.groupBy(*[F.col(k) for k in keys], week.alias(week_col)).agg(
        F.count(F.col(value_col)).alias(out_col)
    )


def fill_missing_weeks(
    weekly: DataFrame, keys: Sequence[str], week_col: str, value_col: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Add a 0 row for each empty week inside every group's own span.

    ``weekly`` holds one row per keys and week. Each row looks ahead to its
    group's next observed week and emits itself plus one zero row per week
    in between. The window shuffles only the aggregated rows, and a group
    holds at most one row per calendar week, so a hot key cannot make a
    large partition here. ``carry`` columns are functions of the keys and
    are copied onto the added rows.
    """
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(F.col(week_col))
    with_next = weekly.withColumn("__next", F.lead(F.col(week_col)).over(w))
    last_gap = F.coalesce(F.date_sub(F.col("__next"), 7), F.col(week_col))
    weeks = F.sequence(F.col(week_col), last_gap, F.expr("INTERVAL 7 DAYS"))
    exploded = with_next.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in carry],
        F.col(value_col).alias("__value"),
        F.posexplode(weeks).alias("__pos", "__week"),
    )
    return exploded.select(
        *[F.col(k) for k in keys],
        *[F.col(c) for c in carry],
        F.col("__week").alias(week_col),
        F.when(F.col("__pos") == 0, F.col("__value")).otherwise(F.lit(0)).cast("long").alias(value_col),
    )
