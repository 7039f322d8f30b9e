"""The external document store behind the sales collection.

Any Spark data source can stand in for it: the format and options name the
store (a document-database connector on the classpath, or a folder of JSON
documents by default). Reads pass the declared schema so documents missing
a field still load with every column; writes keep explicit nulls.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedprep.operators.columns import quoted

log = logging.getLogger("feedprep")

#: JSON repeats every field name, so it is kept compressed. A compressed file is
#: read by one task, which the number of documents in it keeps short.
JSON_OPTIONS = {"ignoreNullFields": "false", "compression": "gzip", "maxRecordsPerFile": "500000"}


def read_documents(
    spark: SparkSession, location: str | list[str], schema: StructType, fmt: str = "json", options: dict | None = None
) -> DataFrame:
    """Every document of the store, typed by ``schema``."""
    return spark.read.format(fmt).options(**(options or {})).schema(schema).load(location)


def write_documents(
    df: DataFrame, location: str, fmt: str = "json", mode: str = "append", options: dict | None = None
) -> None:
    """Write rows back to the store as documents (nulls written explicitly)."""
    opts = (JSON_OPTIONS if fmt == "json" else {}) | (options or {})
    df.write.format(fmt).mode(mode).options(**opts).save(location)


def _finished_runs(spark: SparkSession, location: str) -> list[str]:
    """Folders of all finished writes, oldest first."""
    try:
        runs = spark.read.schema("folder string").json(f"{location}/_commits")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return []
        raise
    return [r["folder"] for r in runs.orderBy("folder").collect()]


def write_back(batch: DataFrame, location: str, key: str = "_id") -> dict:
    """Write documents to a JSON store that may hold older states of them.

    A stored document with the same ``key`` is replaced whole, others stay.
    Returns how many were replaced and added, so a repeated run adds nothing.
    Of documents that share a key within the batch, one is written.

    Each run adds a folder of its own, which readers see once it is listed as
    finished: a failed write leaves the store as it was, and of the stored
    documents only the keys are read. Keys are compared before the documents
    are written, so whole documents only move if the batch repeats a key.
    """
    spark, location = batch.sparkSession, location.rstrip("/")
    runs = _finished_runs(spark, location)
    keys = batch.groupBy(quoted(key).alias("key")).agg(F.count("*").alias("documents"))
    if runs:
        held = read_documents(spark, [f"{location}/{r}" for r in runs], StructType([batch.schema[key]]))
        keys = keys.join(held.select(quoted(key).alias("key"), F.lit(True).alias("held")).distinct(), "key", "left")
    else:
        keys = keys.withColumn("held", F.lit(None).cast("boolean"))
    held, repeated = F.col("held").isNotNull(), F.col("documents") > 1
    found = keys.agg(F.count_if(held).alias("replaced"), F.count_if(~held).alias("added"), F.count_if(repeated).alias("repeated")).first()
    folder = f"run-{len(runs) + 1:06d}-{uuid.uuid4().hex[:12]}"
    write_documents(batch.dropDuplicates([key]) if found["repeated"] else batch, f"{location}/{folder}")
    counts = {name: found[name] for name in ("replaced", "added")}
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").json(f"{location}/_commits")
    log.info("documents %s: %d replaced, %d added", location, counts["replaced"], counts["added"])
    return counts


def read_written_back(spark: SparkSession, location: str, schema: StructType, key: str = "_id") -> DataFrame:
    """The newest state of every document that ``write_back`` has stored.

    The last run replaces and is never replaced, so its documents are taken as
    they are; earlier ones are compared with the keys of the runs after them.
    """
    location = location.rstrip("/")
    runs = _finished_runs(spark, location)
    if not runs:
        return spark.createDataFrame([], schema)
    run = F.regexp_extract("_metadata.file_path", r"/run-(\d+)-[0-9a-f]+/[^/]*$", 1).cast("int")
    folders = [f"{location}/{r}" for r in runs]
    last = read_documents(spark, folders[-1], schema)
    if len(runs) == 1:
        return last
    later = read_documents(spark, folders[1:], StructType([schema[key]])).select(quoted(key).alias("__key"), run.alias("__run"))
    later = later.groupBy("__key").agg(F.max("__run").alias("__newest"))
    docs = read_documents(spark, folders[:-1], schema).withColumn("__run", run)
    docs = docs.join(later, quoted(key).eqNullSafe(F.col("__key")), "left").where("__newest IS NULL OR __newest = __run")
    return last.unionByName(docs.select(*[quoted(c) for c in schema.names]))
