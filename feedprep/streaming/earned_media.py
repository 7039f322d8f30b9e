"""The long earned-media feed appended continuously as clips arrive.

Each clip becomes one row per metric with no aggregation, so the stream is
stateless; the Parquet file sink records committed batches in its log,
which makes the appends exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedprep import schemas
from feedprep.plans import earned_media
from feedprep.streaming.sales import read_document_stream


def stream_earned_media_long(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    glob: str | None = None,
    files_per_batch: int | None = None,
    sheets: tuple[str, ...] = earned_media.WIDE_SHEETS,
    available_now: bool = True,
):
    """Append long-feed rows for clips of the requested sheets to ``out``."""
    clips = read_document_stream(spark, source, schemas.COVERAGE_ROWS, glob, files_per_batch)
    wide = earned_media.earned_media_wide(clips, sheets, report=False)
    long = earned_media.earned_media_long(wide)
    writer = long.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    q = writer.outputMode("append").start()
    if available_now:
        q.awaitTermination()
    return q


def read_earned_media_long(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(earned_media.LONG_SCHEMA).parquet(out)
