"""Keeping stored sales tables current: the order table merged from new
documents, the weekly feed refreshed from a batch, and the collection
jobs (refresh, append, truncate).

Both tables take a batch as new files and leave the stored ones alone, so a
batch costs what it holds and a failed write changes nothing. Readers put the
batches together (newest document per order, summed counts per week), and a
``compact_*`` job writes that result to a fresh table once in a while.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep import schemas
from feedprep.functions.dates import epoch_ms_of, from_epoch_ms, to_epoch_ms
from feedprep.operators.columns import quoted
from feedprep.plans.sales import ORDER_NO, P90_DATE, SALES_KEYS, START, WEEKLY_SALES_SCHEMA, normalized_status, weekly_sales_counts
from feedprep.session import stage, work_path
from feedprep.sources import collection
from feedprep.sources.snapshots import replace_partition
from feedprep.sources.tables import read_table
from feedprep.sources.workbooks import DATE, NUMBER, TEXT, scan_typed_sheets, typed_sheet_rows, workbook_files

log = logging.getLogger("feedprep")

_LONG_MIN = -(2**63)


def order_key(c: str = ORDER_NO) -> Column:
    """Order number trimmed; blank and ``-`` mean the document has none."""
    k = F.trim(F.col(c))
    return F.when(k.isNotNull() & (k != "") & (k != "-"), k)


def _read_existing(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The stored table, or None when nothing was ever written there; any
    other read failure is raised, never mistaken for an empty table."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _recency(modified_col: str, id_col: str) -> Column:
    """Orders documents of one key: later modified wins (null oldest), then
    the larger id."""
    return F.struct(F.coalesce(F.col(modified_col), F.lit(_LONG_MIN)).alias("modified"), F.col(id_col).alias("id"))


def latest_per_order(docs: DataFrame, modified_col: str = "funnel_last_modified", id_col: str = "_id") -> DataFrame:
    """One document per order key, the newest, with all its columns unchanged.

    ``max_by`` has a map-side partial step, so an order with very many
    revisions is reduced per task before the shuffle.
    """
    keyed = docs.select(order_key().alias("__key"), F.struct(*[quoted(c) for c in docs.columns]).alias("__doc"))
    rank = _recency(f"__doc.{modified_col}", f"__doc.{id_col}")
    newest = keyed.where(F.col("__key").isNotNull()).groupBy("__key").agg(F.max_by("__doc", rank).alias("__doc"))
    return newest.select("__doc.*")


def upsert_latest_orders(
    batch: DataFrame, target: str, modified_col: str = "funnel_last_modified", id_col: str = "_id"
) -> dict:
    """Merge documents into the order table at ``target``.

    The batch's newest document per order is added if it beats what the table
    holds for that order; of the table only key, time and id are read. Returns
    the number of orders inserted and updated. Re-running a batch adds nothing.
    """
    spark = batch.sparkSession
    fresh = latest_per_order(batch, modified_col, id_col).withColumns({"__key": order_key(), "__rank": _recency(modified_col, id_col)})
    existing = _read_existing(spark, target, batch.schema)
    if existing is None:
        fresh = fresh.withColumn("__held", F.lit(None).cast(fresh.schema["__rank"].dataType))
    else:
        # Stored orders that the batch doesn't have are left out before grouping.
        keys = batch.select(order_key().alias("__key")).distinct()
        held = existing.select(order_key().alias("__key"), _recency(modified_col, id_col).alias("__held")).join(keys, "__key", "left_semi")
        held = held.groupBy("__key").agg(F.max("__held").alias("__held"))
        fresh = fresh.join(held, "__key", "left").where(F.col("__held").isNull() | (F.col("__rank") > F.col("__held")))
    obs = Observation("orders")
    new = F.col("__held").isNull()
    counted = fresh.observe(obs, F.count_if(new).alias("inserted"), F.count_if(~new).alias("updated"))
    counted.select(*[quoted(c) for c in batch.columns]).write.mode("append").parquet(target)
    counts = {name: int(obs.get[name]) for name in ("inserted", "updated")}
    log.info("orders %s: %d inserted, %d updated", target, counts["inserted"], counts["updated"])
    return counts


def read_orders(spark: SparkSession, target: str, schema: T.StructType = schemas.FUNNEL_ORDERS) -> DataFrame:
    """The order table: one row per order, its newest document."""
    return latest_per_order(spark.read.schema(schema).parquet(target))


def compact_orders(spark: SparkSession, target: str, into: str, schema: T.StructType = schemas.FUNNEL_ORDERS) -> None:
    """Write the order table without outdated documents to a new folder."""
    read_orders(spark, target, schema).write.parquet(into)


WEEKLY_STORE_SCHEMA = T.StructType([*WEEKLY_SALES_SCHEMA.fields, T.StructField("batch_id", T.StringType())])


def merge_weekly_batch(batch: DataFrame, store: str, batch_id: str, start: dt.date = START) -> int:
    """Fold a batch of documents into the stored weekly feed at ``store``;
    returns the number of keys and weeks that it touches.

    The store keeps each batch's counts in a partition of their own. Running a
    batch again replaces that partition whole, also when it has fewer documents
    than before or none.
    """
    return replace_partition(weekly_sales_counts(batch, start), store, {"batch_id": batch_id})


#: A folded store's rows, with the number of the last batch that they hold.
FOLDED_SCHEMA = T.StructType([*WEEKLY_SALES_SCHEMA.fields, T.StructField("through", T.LongType())])


def _folded_part(store: str) -> str:
    # Spark skips names with an underscore when it lists the store's batches.
    return f"{store.rstrip('/')}/_folded"


def _folded_through(spark: SparkSession, store: str) -> int:
    """Number of the last batch that has been folded, -1 before the first fold."""
    if collection.current_version(spark, _folded_part(store)) is None:
        return -1
    return collection.read_collection(spark, _folded_part(store)).agg(F.max("through")).first()[0]


def stored_weekly_rows(spark: SparkSession, store: str, until: int | None = None) -> DataFrame:
    """The rows of the weekly store as they lie there: those of the last fold and
    those of the batches after it (up to number ``until``)."""
    through, columns = _folded_through(spark, store), WEEKLY_SALES_SCHEMA.fieldNames()
    rows, number = spark.read.schema(WEEKLY_STORE_SCHEMA).parquet(store), F.col("batch_id").try_cast("long")
    if until is not None:
        rows = rows.where(number <= until)
    if through < 0:
        return rows.select(*columns)
    later = rows.where(number.isNull() | (number > through)).select(*columns)
    return collection.read_collection(spark, _folded_part(store)).select(*columns).unionByName(later)


def _summed(rows: DataFrame) -> DataFrame:
    summed = rows.groupBy(*SALES_KEYS, P90_DATE).agg(F.sum(ORDER_NO).cast("long").alias(ORDER_NO))
    return summed.where(F.col(ORDER_NO) > 0).select(*WEEKLY_SALES_SCHEMA.fieldNames())


def read_weekly_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored weekly feed: counts summed over batches, zeros dropped."""
    return _summed(stored_weekly_rows(spark, store))


def fold_weekly_store(spark: SparkSession, store: str, finished: int) -> dict:
    """Sum the numbered batches up to ``finished`` into one row per key and week,
    in the live store; returns its number of rows before and after.

    The sum becomes part of the store with one commit. Up to then readers use
    the batches, from then on the sum in their place, so they get the same counts
    at any moment, also when a fold stops half-way. The files of folded batches
    are emptied by the next fold, when no reader uses them any more.
    """
    through = _folded_through(spark, store)
    before = stored_weekly_rows(spark, store).count()
    number = F.col("batch_id").try_cast("long")
    batches = spark.read.schema(WEEKLY_STORE_SCHEMA).parquet(store).select("batch_id", number.alias("number")).distinct()
    outdated = batches.where(F.col("number") <= through).collect()
    folded = _summed(stored_weekly_rows(spark, store, finished)).withColumn("through", F.lit(finished).cast("long"))
    if not batches.where(F.col("number") > through).where(F.col("number") <= finished).isEmpty() and not folded.isEmpty():
        collection.refresh_collection(folded, _folded_part(store))
    for row in outdated:
        replace_partition(spark.createDataFrame([], WEEKLY_SALES_SCHEMA), store, {"batch_id": row["batch_id"]})
    counts = {"before": before, "after": stored_weekly_rows(spark, store).count()}
    log.info("weekly store %s: %d rows before the fold, %d after", store, counts["before"], counts["after"])
    return counts


def compact_weekly_store(spark: SparkSession, store: str, into: str, batch_id: str = "compacted") -> None:
    """Sum the batches of a store into one, in a new store. The batches must
    be finished: a later re-run of one would count its documents again."""
    replace_partition(read_weekly_store(spark, store), into, {"batch_id": batch_id})


def upsert_sales_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge every funnel document into a new order table and return it."""
    target = work_path(spark, "orders")
    upsert_latest_orders(read_table(spark, root, "funnel_orders"), target)
    return read_orders(spark, target)


def refresh_sales_collection_job(spark: SparkSession, root: str) -> DataFrame:
    """Replace a sales collection with the funnel export and return it."""
    target = work_path(spark, "sales_collection")
    collection.refresh_collection(read_table(spark, root, "funnel_orders"), target)
    return collection.read_collection(spark, target)


def document_store_sync_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the funnel documents to a document store and read them back."""
    from feedprep.sources.documents import read_documents, write_documents

    store = work_path(spark, "document_store")
    write_documents(read_table(spark, root, "funnel_orders"), store)
    return read_documents(spark, store, schemas.FUNNEL_ORDERS)


def order_status_history(docs: DataFrame) -> DataFrame:
    """Each order's statuses in time, one row per stretch of equal status
    (white space and case ignored): so_no, step, status, valid_from, valid_to
    (null for the current one) and documents.

    Both windows hold the revisions of one order.
    """
    revision = Window.partitionBy("so_no").orderBy(F.col("modified").asc_nulls_first(), "id")
    rows = docs.select(
        order_key().alias("so_no"),
        normalized_status().alias("status"),
        F.col("funnel_last_modified").alias("modified"),
        F.col("_id").alias("id"),
    ).where(F.col("so_no").isNotNull())
    changed = F.coalesce(~F.lag("status").over(revision).eqNullSafe(F.col("status")), F.lit(True)) | (F.row_number().over(revision) == 1)
    steps = rows.withColumn("changed", changed).withColumn("step", F.sum(F.col("changed").cast("long")).over(revision))
    # Within a stretch, a null time comes first if there is one.
    first = F.min(F.struct(F.col("modified").isNotNull().alias("known"), "modified")).alias("first")
    stretches = steps.groupBy("so_no", "step", "status").agg(first, F.count("*").alias("documents"))
    start = from_epoch_ms("first.modified")
    return stretches.select(
        "so_no",
        "step",
        "status",
        start.alias("valid_from"),
        F.lead(start).over(Window.partitionBy("so_no").orderBy("step")).alias("valid_to"),
        "documents",
    )


#: Reports before this time are compared with today's.
KNOWN_UNTIL = dt.datetime(2024, 6, 1)


def sales_restatement(docs: DataFrame, known_until: dt.datetime = KNOWN_UNTIL) -> DataFrame:
    """What later revisions changed in weeks already reported: the flagship
    counts as known at ``known_until`` against today's, where they differ."""
    modified = F.col("funnel_last_modified")
    known = docs.where(modified.isNull() | (modified < epoch_ms_of(known_until)))

    def counted(version: DataFrame, then: bool) -> DataFrame:
        counts = weekly_sales_counts(latest_per_order(version)).where(F.col(P90_DATE) < F.lit(known_until.date()))
        n, none = F.col(ORDER_NO), F.lit(0).cast("long")
        return counts.select(*SALES_KEYS, P90_DATE, (n if then else none).alias("orders_then"), (none if then else n).alias("orders_now"))

    both = counted(known, True).unionByName(counted(docs, False)).groupBy(*SALES_KEYS, P90_DATE)
    sums = both.agg(F.sum("orders_then").alias("orders_then"), F.sum("orders_now").alias("orders_now"))
    return sums.where("orders_then <> orders_now")


def order_status_history_job(spark: SparkSession, root: str) -> DataFrame:
    return order_status_history(read_table(spark, root, "funnel_orders"))


def sales_restatement_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_restatement(read_table(spark, root, "funnel_orders"))


EXPORT_KINDS = {f.name: TEXT for f in schemas.FUNNEL_ORDERS.fields if f.name != "_id"} | {
    "funn_monthcontractperiod": NUMBER,
    "funnel_create_date": DATE,
    "probability_90_date": DATE,
    "funnel_last_modified": DATE,
}


def refresh_from_workbooks(files: DataFrame, target: str) -> dict:
    """Replace the sales collection with the funnel exports in ``files``
    (file_id, content), the first sheet of each workbook.

    Date cells become epoch milliseconds. Unreadable files and cells of the
    wrong type are logged; without any row the collection stays untouched.
    """
    rows = typed_sheet_rows(stage(scan_typed_sheets(files, EXPORT_KINDS), "sales_export"), "sales export")
    columns = [to_epoch_ms(c).alias(c) if kind == DATE else F.col(c) for c, kind in EXPORT_KINDS.items()]
    return collection.refresh_collection(rows.select("file_id", "sheet_row", *columns), target)


def refresh_sales_from_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the intake folder's funnel exports into a sales collection."""
    target = work_path(spark, "sales_collection")
    refresh_from_workbooks(workbook_files(spark, root, "sales"), target)
    return collection.read_collection(spark, target)


# ---------------------------------------------------------------- reference SQL

UPSERT_SALES_ORDERS_SQL = """
SELECT _id, funnel_so_no, channel, blk_state, blk_cluster, funnel_fact_package, funn_monthcontractperiod,
       funn_status, funnel_create_date, probability_90_date, funnel_last_modified, funn_remarks
FROM (
  SELECT *, row_number() OVER (PARTITION BY trim(funnel_so_no)
                               ORDER BY funnel_last_modified DESC NULLS LAST, _id DESC) AS rn
  FROM funnel_orders
  WHERE trim(funnel_so_no) IS NOT NULL AND trim(funnel_so_no) NOT IN ('', '-'))
WHERE rn = 1
"""

DOCUMENT_STORE_SYNC_SQL = "SELECT * FROM funnel_orders"

ORDER_STATUS_HISTORY_SQL = """
WITH d AS (
  SELECT trim(funnel_so_no) AS so_no, lower(regexp_replace(funn_status, '^\\s+|\\s+$', '', 'g')) AS status,
         funnel_last_modified AS m,
         row_number() OVER (PARTITION BY trim(funnel_so_no) ORDER BY funnel_last_modified NULLS FIRST, _id) AS rn
  FROM funnel_orders WHERE trim(funnel_so_no) NOT IN ('', '-')),
c AS (SELECT a.*, b.so_no IS NULL OR a.status IS DISTINCT FROM b.status AS changed
      FROM d a LEFT JOIN d b ON a.so_no = b.so_no AND a.rn = b.rn + 1),
s AS (SELECT *, sum(CASE WHEN changed THEN 1 ELSE 0 END) OVER (PARTITION BY so_no ORDER BY rn) AS step FROM c),
g AS (SELECT so_no, step, status, epoch_ms(arg_min(coalesce(m, -1), rn)) AS t, arg_min(m IS NULL, rn) AS unknown,
             count(*) AS documents FROM s GROUP BY so_no, step, status)
SELECT so_no, CAST(step AS BIGINT) AS step, status, CASE WHEN NOT unknown THEN t END AS valid_from,
       lead(CASE WHEN NOT unknown THEN t END) OVER (PARTITION BY so_no ORDER BY step) AS valid_to, documents
FROM g
"""

_NEWEST_COUNTS_SQL = """
SELECT channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod,
       CAST(date_trunc('week', epoch_ms(probability_90_date)) AS DATE) + 6 AS wk, count(*) AS n
FROM (SELECT *, row_number() OVER (PARTITION BY trim(funnel_so_no)
                                   ORDER BY funnel_last_modified DESC NULLS LAST, _id DESC) AS rn
      FROM funnel_orders WHERE trim(funnel_so_no) NOT IN ('', '-') AND {known})
WHERE rn = 1 AND channel IS NOT NULL AND funnel_fact_package IS NOT NULL AND blk_state IS NOT NULL
  AND blk_cluster IS NOT NULL AND funn_monthcontractperiod IS NOT NULL AND probability_90_date IS NOT NULL
GROUP BY ALL HAVING wk >= DATE '2022-01-01' AND wk < DATE '2024-06-01'
"""
SALES_RESTATEMENT_SQL = f"""
SELECT channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod, wk AS probability_90_date,
       CAST(sum(a) AS BIGINT) AS orders_then, CAST(sum(b) AS BIGINT) AS orders_now
FROM (SELECT * EXCLUDE n, n AS a, 0 AS b
      FROM ({_NEWEST_COUNTS_SQL.format(known="(funnel_last_modified IS NULL OR funnel_last_modified < 1717200000000)")})
      UNION ALL SELECT * EXCLUDE n, 0 AS a, n AS b FROM ({_NEWEST_COUNTS_SQL.format(known="true")}))
GROUP BY ALL HAVING sum(a) <> sum(b)
"""
