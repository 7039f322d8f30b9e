"""Guards run before a feed: required columns, non-empty input, null audits
and load metrics. Schema checks cost no Spark job; row checks stop at the
first row; audits ride along with the write as observed metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedprep.errors import EmptyInputError, MissingColumnsError

log = logging.getLogger("feedprep")


def missing_columns(schema: StructType | DataFrame, cols: Sequence[str]) -> list[str]:
    """Required names absent from ``schema``, compared exactly, sorted."""
    names = set(schema.columns if isinstance(schema, DataFrame) else schema.fieldNames())
    return sorted({c for c in cols if c not in names})


def require_columns(df: DataFrame, cols: Sequence[str], feed: str) -> DataFrame:
    """Fail naming every required column that ``df`` lacks."""
    missing = missing_columns(df, cols)
    if missing:
        raise MissingColumnsError(feed, missing)
    return df


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Fail when ``df`` has no rows (reads at most one row)."""
    if df.isEmpty():
        raise EmptyInputError(f"{what}: no rows")
    return df


def audit_nulls(df: DataFrame, col: str, name: str = "null_audit") -> tuple[DataFrame, Observation]:
    """Attach a count of null values in ``col``; the count is filled in when
    the returned frame is first written or collected, with no extra pass."""
    obs = Observation(name)
    return df.observe(obs, F.count_if(F.col(col).isNull()).alias("nulls")), obs


def warn_nulls(obs: Observation, col: str, what: str) -> int:
    """Log the null count gathered by :func:`audit_nulls` and return it."""
    nulls = int(obs.get["nulls"])
    if nulls:
        log.warning("%s: %d rows have no %s and are kept", what, nulls, col)
    return nulls


def load_metrics(df: DataFrame) -> dict:
    """Row and column counts of a load (a count over the scan only)."""
    return {"rows": df.count(), "columns": len(df.columns)}
