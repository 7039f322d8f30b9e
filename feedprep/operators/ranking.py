"""Sorting, top-k and per-group ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_date(df: DataFrame, col: str) -> DataFrame:
    """Ascending sort with nulls last (a range-partitioned global sort)."""
    return df.orderBy(F.col(col).asc_nulls_last())


def latest_values(df: DataFrame, col: str, n: int = 5) -> DataFrame:
    """The ``n`` largest non-null values of one column, duplicates kept.

    Planned as a per-task top-n followed by a merge of ``n`` rows per task
    (``TakeOrderedAndProject``), never a full sort.
    """
    return df.select(col).where(F.col(col).isNotNull()).orderBy(F.col(col).desc()).limit(n)


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their 1-based rank.

    ``limit`` after ``orderBy`` keeps a top-n per task; the rank window then
    runs over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows within each group by ``order`` and keep ranks 1..``n``.

    Meant for aggregated input (one row per group member); Spark plans the
    ``row_number() <= n`` filter as a per-task group limit before the final
    window.
    """
    w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= n)
