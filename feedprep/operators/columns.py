"""Column-level table steps: select, drop, rename, constants and nulls.

Column names are passed as parameters and always backtick-quoted, because
source headers hold spaces, dots and percent signs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedprep.operators.checks import require_columns


def quoted(name: str) -> Column:
    """A column by exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_columns(df: DataFrame, cols: Sequence[str], feed: str = "select") -> DataFrame:
    """Keep the listed columns, in that order; an absent one is an error."""
    require_columns(df, cols, feed)
    return df.select(*[quoted(c) for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str], feed: str = "drop") -> DataFrame:
    """Drop the listed columns; unlike ``DataFrame.drop`` an absent one fails."""
    require_columns(df, cols, feed)
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by exact source name; names not present are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every header; two headers that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"lower-casing would merge columns: {df.columns}")
    return df.toDF(*lowered)


def add_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Stamp constant columns (brand, company, country, currency ...)."""
    return df.withColumns({k: F.lit(v) for k, v in values.items()})


def drop_nulls(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop a row when any listed column is null."""
    cond = None
    for c in cols:
        term = quoted(c).isNotNull()
        cond = term if cond is None else cond & term
    return df if cond is None else df.where(cond)


def fill_default(c: Column | str, value: object) -> Column:
    """A missing value becomes ``value``."""
    col = quoted(c) if isinstance(c, str) else c
    return F.coalesce(col, F.lit(value))
