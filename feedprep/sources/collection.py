"""A document collection kept as versioned Parquet folders.

Layout under the collection root::

    v000001-5f0c.../  one folder per attempt to write a version
    _commits/         JSON lines, one per finished change

A commit names the folder that holds its version, and readers take the
highest committed version. A refresh writes a whole new folder next to the
live one (the staging copy) and only then commits it, which is the swap: a
failed or refused load never touches what readers see, and what it left
behind is never read nor in the way of the next load. Appends add part files
to the live folder. Nothing here deletes files.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep.errors import EmptyInputError, FeedError

log = logging.getLogger("feedprep")

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("folder", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("columns", T.IntegerType()),
    ]
)


def _live(spark: SparkSession, root: str) -> Row | None:
    """Version and folder of the highest commit, or None without one."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).json(f"{root.rstrip('/')}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    row = commits.agg(F.max(F.struct("version", "folder")).alias("live")).first()
    return row["live"]


def current_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version, or None for a collection never written."""
    live = _live(spark, root)
    return live and live["version"]


def _write_version(df: DataFrame, root: str, version: int, action: str) -> int:
    """Write ``df`` to a folder of its own and commit it; returns its rows."""
    folder = f"v{version:06d}-{uuid.uuid4().hex[:12]}"
    return _write(df, root, Row(version=version, folder=folder), action)


def _write(df: DataFrame, root: str, target: Row, action: str) -> int:
    spark, root = df.sparkSession, root.rstrip("/")
    obs = Observation(action)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(f"{root}/{target['folder']}")
    rows = int(obs.get["rows"])
    entry = spark.createDataFrame([(target["version"], target["folder"], action, rows, len(df.columns))], _COMMIT_SCHEMA)
    entry.coalesce(1).write.mode("append").json(f"{root}/_commits")
    return rows


def read_collection(spark: SparkSession, root: str) -> DataFrame:
    """The live content of the collection."""
    live = _live(spark, root)
    if live is None:
        raise FeedError(f"collection {root} has no committed version")
    return spark.read.parquet(f"{root.rstrip('/')}/{live['folder']}")


def refresh_collection(df: DataFrame, root: str) -> dict:
    """Replace the whole collection with ``df``.

    Fails on empty input before anything is written. The rows become live only
    when the commit entry is written, so the previous content stays intact if
    the load fails.
    """
    if df.isEmpty():
        raise EmptyInputError(f"refusing to replace {root} with an empty load")
    version = (current_version(df.sparkSession, root) or 0) + 1
    rows = _write_version(df, root, version, "refresh")
    log.info("collection %s: version %d holds %d rows, %d columns", root, version, rows, len(df.columns))
    return {"version": version, "rows": rows, "columns": len(df.columns)}


def append_collection(df: DataFrame, root: str) -> int:
    """Append ``df`` to the live version without rewriting existing rows;
    returns the number of rows inserted. A new collection starts at v1."""
    live = _live(df.sparkSession, root)
    rows = _write(df, root, live, "append") if live else _write_version(df, root, 1, "create")
    log.info("collection %s: %d rows inserted", root, rows)
    return rows


def truncate_collection(spark: SparkSession, root: str) -> int:
    """Empty the collection, keeping its schema; returns how many rows it held.

    The empty state is a new version holding a schema-only Parquet file, so
    readers still see every column with its type.
    """
    live = read_collection(spark, root)
    deleted = live.count()
    _write_version(spark.createDataFrame([], live.schema), root, current_version(spark, root) + 1, "truncate")
    log.info("collection %s: %d rows deleted", root, deleted)
    return deleted
