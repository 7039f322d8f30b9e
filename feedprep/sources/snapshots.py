"""Tables whose partitions are replaced one at a time, and the versioned,
run-stamped snapshots of a feed kept that way.

Writing uses dynamic partition overwrite, so a repeated write replaces only
its own partition and all others stay untouched. Spark's commit protocol moves
files in at job commit, so a failed write leaves the partition as it was.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that Spark writes as %XX in the folder name of a partition.
_ESCAPED = re.compile("[\x01-\x1f\"#%'*/:=?\\\\\x7f{\\[\\]^]")


def replace_partition(df: DataFrame, root: str, partition: dict[str, str]) -> int:
    """Make ``df`` the whole content of one partition of the table at
    ``root``, even when it has no rows; returns its row count (observed during
    the write, with no second pass over the data)."""
    obs = Observation("partition")
    stamped = df.withColumns({name: F.lit(value) for name, value in partition.items()})
    (
        stamped.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition)
        .parquet(root)
    )
    rows = int(obs.get["rows"])
    if rows == 0:
        # Without a row, the write above names no partition to replace.
        folder = "/".join(f"{k}={_ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', v)}" for k, v in partition.items())
        df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{root.rstrip('/')}/{folder}")
    return rows


def write_snapshot(df: DataFrame, root: str, version: str, run_at: str) -> int:
    """Write ``df`` under ``root/version=../run_at=..``; returns its row count."""
    return replace_partition(df, root, {"version": version, "run_at": run_at})


def read_snapshot(
    spark: SparkSession, root: str, schema: T.StructType, version: str | None = None, run_at: str | None = None
) -> DataFrame:
    """Read snapshots back with ``version`` and ``run_at`` as text (no type
    inference turns ``002`` into 2); filters prune partitions."""
    full = T.StructType(
        list(schema.fields)
        + [T.StructField("version", T.StringType()), T.StructField("run_at", T.StringType())]
    )
    df = spark.read.schema(full).parquet(root)
    if version is not None:
        df = df.where(F.col("version") == version)
    if run_at is not None:
        df = df.where(F.col("run_at") == run_at)
    return df
