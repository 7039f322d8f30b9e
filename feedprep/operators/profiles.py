"""Column profiles, null audits and duplicate detection.

Profiles are one aggregate pass per table: per task partial counts and
sketches, one merge. Distinct counts use HyperLogLog sketches, which stay
exact for small cardinalities and within a small relative error above.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.operators.columns import quoted

# log2 of the sketch's bucket count: relative standard error about 0.8%.
HLL_LG_K = 14


def _sketch_input(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        # The sketch skips empty strings, so it is fed a 64-bit hash of
        # every non-null value instead (collisions are negligible).
        return F.when(c.isNotNull(), F.xxhash64(c))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType)):
        return c.cast("int")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # Compare by value: -0.0 equals 0.0.
        return _sketch_input(F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double")).cast("string"), T.StringType())
    return _sketch_input(c.cast("string"), T.StringType())


def approx_distinct(c: Column, dtype: T.DataType) -> Column:
    """Estimated number of distinct non-null values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(c, dtype), HLL_LG_K))


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table, column, rows, nulls, estimated distinct."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(df.schema.fields):
        c = quoted(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"__n{i}"))
        aggs.append(approx_distinct(c, f.dataType).alias(f"__d{i}"))
    one = df.agg(*aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                F.col(f"__n{i}").cast("long").alias("nulls"),
                F.col(f"__d{i}").cast("long").alias("distinct"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return one.select(F.col("__rows").alias("rows"), F.inline(per_col)).select(
        F.lit(table).alias("table"), "column", "rows", "nulls", "distinct"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column, named exactly: nulls and total rows."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(quoted(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)
    ]
    per_col = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.col(f"__n{i}").cast("long").alias("nulls"))
            for i, c in enumerate(df.columns)
        ]
    )
    return df.agg(*aggs).select(F.inline(per_col), F.col("__rows").cast("long").alias("rows"))


def _exact_text(c: Column, dtype: T.DataType) -> Column:
    """Text that equal values share and different values don't."""
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 equals 0.0
    if isinstance(dtype, T.BinaryType):
        return F.hex(c)
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def row_digest(df: DataFrame, names: Sequence[str]) -> Column:
    """SHA-256 of the named columns' values. Each value is written with its
    length before it and null as ``-``, so no two rows share an encoding."""
    texts = [_exact_text(quoted(n), df.schema[n].dataType) for n in names]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def duplicate_groups(df: DataFrame, id_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Groups of two or more rows equal in every column but ``id_col`` (null
    equals null): ``kept_id`` (smallest id), ``copies`` and the columns of
    ``carry``.

    One pass: rows are grouped by a digest of their values, so only the
    digest, the id and the carried columns cross the network, folded per task
    first.
    """
    digest = row_digest(df, [c for c in df.columns if c != id_col]).alias("__digest")
    narrow = df.select(digest, quoted(id_col).alias("__id"), *[quoted(c) for c in carry])
    groups = narrow.groupBy("__digest").agg(
        F.min("__id").alias("kept_id"), F.count(F.lit(1)).alias("copies"), *[F.min(quoted(c)).alias(c) for c in carry]
    )
    return groups.where(F.col("copies") >= 2).drop("__digest")
