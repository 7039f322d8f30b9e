"""Wide-to-long and stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def unpivot_metrics(
    df: DataFrame,
    ids: Sequence[str],
    values: Sequence[str] | None = None,
    name_col: str = "metric_name",
    value_col: str = "metric_value",
) -> DataFrame:
    """One row per input row and metric column; null values are kept.

    With no ``values`` every non-id column is a metric. Metrics are cast to
    double when all are numeric, otherwise to text, so mixed sheets do not
    fail. Runs as an ``Expand`` with no shuffle.
    """
    if values is None:
        values = [c for c in df.columns if c not in set(ids)]
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = all(isinstance(types[v], _NUMERIC) for v in values)
    target = "double" if numeric else "string"
    cast = df.select(*ids, *[F.col(v).cast(target).alias(v) for v in values])
    return cast.unpivot(list(ids), list(values), name_col, value_col)


def union_sheets(*dfs: DataFrame) -> DataFrame:
    """UNION ALL aligned by name; absent columns are null and duplicates stay.

    A column whose type differs between inputs is widened to text first, so
    one sheet holding text where another holds numbers does not fail.
    """
    if not dfs:
        raise ValueError("union_sheets needs at least one frame")
    seen: dict[str, T.DataType] = {}
    clash: set[str] = set()
    for df in dfs:
        for f in df.schema.fields:
            if f.name in seen and seen[f.name] != f.dataType:
                clash.add(f.name)
            seen.setdefault(f.name, f.dataType)
    out = None
    for df in dfs:
        fixed = df.withColumns({c: F.col(c).cast("string") for c in clash if c in df.columns}) if clash else df
        out = fixed if out is None else out.unionByName(fixed, allowMissingColumns=True)
    return out
