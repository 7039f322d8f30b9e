"""Streaming sales feeds and the streamed landing of funnel documents.

Every micro-batch is counted on its own and stored under its number, so no
state is kept between batches, however late a document is. A batch that is
replayed after a failure replaces its own counts; readers sum the batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep import schemas
from feedprep.plans import orders, sales
from feedprep.sources.snapshots import replace_partition


def read_document_stream(
    spark: SparkSession,
    source: str,
    schema: T.StructType = schemas.FUNNEL_ORDERS,
    glob: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """New Parquet files under ``source`` as a stream, typed by ``schema``."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def _exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The result table, or None before its first write; other read
    failures are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def stream_weekly_sales(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    start: dt.date = sales.START,
    available_now: bool = True,
):
    """Keep the flagship weekly counts in ``store`` as documents arrive.

    With ``available_now`` the query processes what has arrived and stops;
    running it again later resumes from the checkpoint.
    """
    docs = read_document_stream(spark, source, glob=glob, files_per_batch=files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        orders.merge_weekly_batch(batch, store, str(batch_id), start)

    return _run(docs.writeStream.foreachBatch(write), checkpoint, available_now)


def read_weekly_sales_table(spark: SparkSession, store: str) -> DataFrame:
    """The streamed flagship feed: non-zero counts in the feed's columns."""
    return orders.read_weekly_store(spark, store)


def finished_batch(spark: SparkSession, checkpoint: str) -> int:
    """Number of the last micro-batch that a stream has finished, -1 for none.
    Spark keeps one file per finished batch, named by its number; these never
    run again."""
    try:
        files = spark.read.format("binaryFile").load(f"{checkpoint.rstrip('/')}/commits").select("path")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return -1
        raise
    return files.agg(F.coalesce(F.max(F.regexp_extract("path", r"/(\d+)$", 1).try_cast("long")), F.lit(-1))).first()[0]


def compact_weekly_sales_store(spark: SparkSession, store: str, checkpoint: str) -> dict:
    """Fold the finished batches of a weekly sales stream in its live store. The
    stream may go on, during the fold and after it."""
    return orders.fold_weekly_store(spark, store, finished_batch(spark, checkpoint))


ACTIVE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("blk_state", T.StringType()),
        T.StructField("blk_cluster", T.StringType()),
        T.StructField("funnel_fact_package", T.StringType()),
        T.StructField("funn_monthcontractperiod", T.DoubleType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("batch_id", T.StringType()),
    ]
)


def stream_active_counts(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    start: dt.date = sales.START,
    available_now: bool = True,
):
    """Keep the active-order counts per raw keys and week in ``store``."""
    docs = read_document_stream(spark, source, glob=glob, files_per_batch=files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_partition(sales.active_order_counts(batch, start), store, {"batch_id": str(batch_id)})

    return _run(docs.writeStream.foreachBatch(write), checkpoint, available_now)


def read_active_weekly_sales(spark: SparkSession, store: str) -> DataFrame:
    """The active-orders feed from the streamed counts: gaps filled, labels
    cleaned, contracts named, ordered by week."""
    batches = spark.read.schema(ACTIVE_COUNT_SCHEMA).parquet(store)
    counts = batches.groupBy(*sales.ACTIVE_KEYS, "date").agg(F.sum("quantity").alias("quantity"))
    return sales.finish_active_weekly_sales(counts)


def arrival_month(c: str = "_id") -> Column:
    """The month of creation that a document id carries in its first eight
    hex digits (seconds since 1970), as yyyy-MM. A replayed document falls in
    the same month, whatever its other columns say."""
    seconds = F.conv(F.substring(c, 1, 8), 16, 10).cast("long")
    month = F.date_from_unix_date((F.coalesce(seconds, F.lit(0)) / 86_400).cast("int"))
    return F.date_format(month, "yyyy-MM")


def ingest_batch(batch: DataFrame, collection: str) -> None:
    """Append the batch's documents whose ``_id`` the collection lacks.

    Documents are de-duplicated by ``_id`` within the batch and compared only
    with the ids of the months that the batch touches, so a replayed file or
    batch lands nothing twice and the cost follows the batch. The ids go first:
    a batch of new documents is then appended as it is, and one that brings
    nothing new isn't read further.
    """
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(arrival_month().alias("_month")).distinct().collect()]
    if not touched:
        return
    schema = T.StructType([*batch.schema.fields, T.StructField("_month", T.StringType())])
    current = _exists(spark, collection, schema)
    ids = batch.groupBy("_id").agg(F.count("*").alias("documents"))
    if current is not None:
        stored = current.where(F.col("_month").isin(*touched)).select("_id")
        ids = ids.join(stored, "_id", "left_anti")
    new = ids.agg(F.count("*").alias("ids"), F.sum("documents").alias("documents")).first()
    if not new["ids"]:
        return
    docs = batch
    if new["documents"] > new["ids"]:
        docs = docs.dropDuplicates(["_id"])
    if current is not None and new["documents"] < batch.count():
        docs = docs.join(stored, "_id", "left_anti")
    docs = docs.withColumn("_month", arrival_month())
    # One file per month where it is small, several where it is large.
    docs = docs.select(*schema.fieldNames()).hint("rebalance", F.col("_month"))
    docs.write.mode("append").partitionBy("_month").parquet(collection)


def stream_into_collection(
    spark: SparkSession,
    source: str,
    collection: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Land streamed funnel documents in ``collection`` exactly once per id."""
    docs = read_document_stream(spark, source, glob=glob, files_per_batch=files_per_batch)

    def write(batch: DataFrame, _batch_id: int) -> None:
        ingest_batch(batch, collection)

    return _run(docs.writeStream.foreachBatch(write), checkpoint, available_now)


def read_ingested(spark: SparkSession, collection: str) -> DataFrame:
    return spark.read.schema(schemas.FUNNEL_ORDERS).parquet(collection).drop("_month")
