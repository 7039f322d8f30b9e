"""Raw input tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``; its Parquet footer gives the schema,
    so required-column checks see exactly what the source holds."""
    return spark.read.parquet(table_path(root, name))


def scan_staged(df: DataFrame, *stages: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ordered stages (derive columns, then filter, ...) to a scan.

    Stages compose into one plan, so filters written after derived columns
    still reach the scan where they only touch stored columns.
    """
    for stage in stages:
        df = df.transform(stage)
    return df
