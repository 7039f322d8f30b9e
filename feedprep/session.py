"""Session helpers: building a session for the command line, and finding
the shared folder where jobs may write scratch output and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from feedprep.errors import FeedError


def build_session(master: str | None = None, app_name: str = "feedprep") -> SparkSession:
    """A session tuned for these jobs; the cluster's own settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def limit_batch_bytes(df: DataFrame) -> DataFrame:
    """``df`` itself, whose long values are about to be handed to Python.

    By default Spark sends ten thousand rows in one batch, which is right for
    short columns. Whole documents and files run to megabytes, so the session
    gets a limit in bytes, unless it has one.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_BYTES))
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    It is read from ``spark.checkpoint.dir`` or the SparkContext. Only a
    local-mode session without one gets a fresh folder of its own; on a
    cluster a missing setting is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:  # sessions without a SparkContext, such as Spark Connect
        raise FeedError("spark.checkpoint.dir must name a shared folder for job output") from exc
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="feedprep-")
        sc.setCheckpointDir(root)
        return root
    raise FeedError("spark.checkpoint.dir must name a shared folder for job output")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df, label: str = "stage"):
    """Write ``df`` to a new Parquet folder under the checkpoint root and
    read it back: a stable copy that cuts the lineage, so a later write may
    replace the files ``df`` was read from, and a lost executor recomputes
    from the copy rather than from the sources."""
    spark = df.sparkSession
    path = work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
