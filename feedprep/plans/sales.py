"""Sales feeds and reports over the funnel-order documents.

The source collection holds one document per order revision, with epoch-ms
dates in UTC. The feeds count orders per week, where a week runs Monday to
Sunday and is labelled with its Sunday, so every feed lines up with the
paid-media, event and earned-media feeds.

Scale notes: the documents are the largest input. Every feed here is a scan
with pushed-down filters and pruned columns, then one hash aggregation with
a map-side partial step; windows, sorts and joins only ever see aggregated
rows (one per key and week), never raw documents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedprep import schemas
from feedprep.errors import EmptyInputError
from feedprep.functions.dates import (
    epoch_ms_of,
    from_epoch_ms,
    to_epoch_ms,
    week_ending_from_epoch_ms,
    week_start_ms,
)
from feedprep.functions.text import contract_label, strip_ws, title_strip
from feedprep.operators.checks import require_columns, require_rows
from feedprep.operators.columns import drop_nulls, quoted
from feedprep.operators.filters import filter_positive, filter_since, filter_status_since
from feedprep.operators.profiles import approx_distinct, duplicate_groups, null_counts
from feedprep.operators.ranking import latest_values, top_n
from feedprep.operators.weekly import fill_missing_weeks, weekly_count
from feedprep.session import stage, work_path
from feedprep.sources.csv import read_csv, write_csv
from feedprep.sources.tables import read_table, table_path

ORDERS = "funnel_orders"
START = dt.date(2022, 1, 1)

# The five grouping keys of the flagship feed, in output order.
SALES_KEYS = ["channel", "funnel_fact_package", "blk_state", "blk_cluster", "funn_monthcontractperiod"]
FOUR_KEYS = SALES_KEYS[:4]
ORDER_NO = "funnel_so_no"
P90_DATE = "probability_90_date"
CREATE_DATE = "funnel_create_date"
STATUS = "funn_status"

WEEKLY_SALES_REQUIRED = SALES_KEYS + [ORDER_NO, P90_DATE]
ACTIVE_REQUIRED = SALES_KEYS + [ORDER_NO, CREATE_DATE, STATUS]

WEEKLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("funnel_fact_package", T.StringType()),
        T.StructField("blk_state", T.StringType()),
        T.StructField("blk_cluster", T.StringType()),
        T.StructField("funn_monthcontractperiod", T.DoubleType()),
        T.StructField(P90_DATE, T.DateType()),
        T.StructField(ORDER_NO, T.LongType()),
    ]
)


def _orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDERS)


# ---------------------------------------------------------------- flagship


def weekly_sales_counts(
    orders: DataFrame,
    start: dt.date = START,
    keys: list[str] = SALES_KEYS,
    date_col: str = P90_DATE,
) -> DataFrame:
    """Per keys and week: rows with a non-null order number (zeros kept).

    Rows with a null date or key are dropped. The start bound is applied to
    the raw epoch-ms column as the Monday opening the start's week, which
    reaches the Parquet scan and keeps exactly the rows whose week label is
    on or after ``start``.
    """
    rows = filter_since(orders, date_col, week_start_ms(start))
    rows = drop_nulls(rows, keys)
    week = week_ending_from_epoch_ms(date_col)
    return weekly_count(rows, keys, week, date_col, ORDER_NO, ORDER_NO)


def weekly_sales(orders: DataFrame, start: dt.date = START, check_input: bool = True) -> DataFrame:
    """Flagship sales feed: non-zero weekly order counts by channel, package,
    state, cluster and contract, on the 90%-probability date, from ``start``.

    Keys are compared exactly as stored. The week column keeps the date
    column's name and the count keeps the order-number column's name.
    """
    require_columns(orders, WEEKLY_SALES_REQUIRED, "weekly_sales")
    if check_input:
        require_rows(orders, "weekly_sales input")
    return filter_positive(weekly_sales_counts(orders, start), ORDER_NO)


def _gap_filled(orders: DataFrame, keys: list[str], start: dt.date) -> DataFrame:
    rows = drop_nulls(orders.where(F.col(P90_DATE).isNotNull()), keys)
    counts = weekly_count(rows, keys, week_ending_from_epoch_ms(P90_DATE), P90_DATE, ORDER_NO, ORDER_NO)
    filled = fill_missing_weeks(counts, keys, P90_DATE, ORDER_NO)
    return filled.where(F.col(P90_DATE) >= F.lit(start))


def weekly_sales_gap_filled(orders: DataFrame, start: dt.date = START) -> DataFrame:
    """The flagship counts with a 0 row for every empty week inside each
    group's own span (taken over all its weeks, before the start filter)."""
    require_columns(orders, WEEKLY_SALES_REQUIRED, "weekly_sales_gap_filled")
    return _gap_filled(orders, SALES_KEYS, start)


def weekly_sales_four_keys(orders: DataFrame, start: dt.date = START) -> DataFrame:
    """The documented four-key variant (no contract key), empty weeks kept."""
    require_columns(orders, FOUR_KEYS + [ORDER_NO, P90_DATE], "weekly_sales_four_keys")
    return _gap_filled(orders, FOUR_KEYS, start)


ACTIVE_KEYS = ["channel", "blk_state", "blk_cluster", "funnel_fact_package", "funn_monthcontractperiod"]


def active_order_counts(orders: DataFrame, start: dt.date = START, status: str = "Active") -> DataFrame:
    """Active orders per raw keys and creation week (before gap filling).

    The exact status match and the creation-date bound reach the scan.
    """
    rows = filter_status_since(orders, STATUS, status, CREATE_DATE, epoch_ms_of(start))
    rows = drop_nulls(rows, ACTIVE_KEYS)
    return weekly_count(rows, ACTIVE_KEYS, week_ending_from_epoch_ms(CREATE_DATE), "date", ORDER_NO, "quantity")


def finish_active_weekly_sales(counts: DataFrame, sort: bool = True) -> DataFrame:
    """Gap-fill the active counts and clean their labels.

    Groups are counted on raw labels and cleaned afterwards, so two raw
    spellings stay two rows even when their labels match. Labels are cleaned
    once per counted row, before gap filling multiplies the rows.
    """
    labelled = counts.withColumns(
        {
            "__channel": title_strip("channel"),
            "__geography": title_strip("blk_state"),
            "__breakdown": title_strip("blk_cluster"),
            "__contract": contract_label("funn_monthcontractperiod"),
        }
    )
    carry = ["__channel", "__geography", "__breakdown", "__contract"]
    filled = fill_missing_weeks(labelled, ACTIVE_KEYS, "date", "quantity", carry)
    out = filled.select(
        F.col("__channel").alias("channel"),
        F.col("__geography").alias("geography"),
        F.col("__breakdown").alias("geography_breakdown"),
        F.col("funnel_fact_package").alias("product"),
        F.col("__contract").alias("contract"),
        F.col("date"),
        F.col("quantity").cast("long"),
    )
    return out.orderBy(F.col("date").asc()) if sort else out


def active_weekly_sales(
    orders: DataFrame, start: dt.date = START, status: str = "Active", sort: bool = True
) -> DataFrame:
    """Active orders by creation week, empty weeks kept, labels cleaned,
    contracts named, ordered by week."""
    require_columns(orders, ACTIVE_REQUIRED, "active_weekly_sales")
    return finish_active_weekly_sales(active_order_counts(orders, start, status), sort)


def write_weekly_sales(feed: DataFrame, path: str) -> int:
    """Write the feed as a headed CSV folder; returns its rows.

    A feed without rows fails before the folder is touched, so the last good
    one stays.
    """
    ready = stage(feed, "weekly_sales_ready")
    rows = ready.count()
    if rows == 0:
        raise EmptyInputError("weekly_sales: the feed is empty")
    write_csv(ready, path, mode="overwrite")
    return rows


def weekly_sales_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the flagship feed, publish it as CSV and return what was written."""
    path = out or work_path(spark, "weekly_sales")
    write_weekly_sales(weekly_sales(_orders(spark, root)), path)
    return read_csv(spark, path, WEEKLY_SALES_SCHEMA)


def weekly_sales_gap_filled_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_sales_gap_filled(_orders(spark, root))


def weekly_sales_four_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_sales_four_keys(_orders(spark, root))


def active_weekly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return active_weekly_sales(_orders(spark, root))


# ---------------------------------------------------------------- reports


def orders_by(orders: DataFrame, keys: list[str], start: dt.date = START) -> DataFrame:
    """The flagship feed's orders summed by some of its columns, counted in
    one step: the feed's own finer groups would hardly shrink the data."""
    rows = drop_nulls(orders.where(F.col(P90_DATE) >= F.lit(week_start_ms(start))), SALES_KEYS)
    week = rows.withColumn(P90_DATE, week_ending_from_epoch_ms(P90_DATE))
    return week.groupBy(*keys).agg(F.count(ORDER_NO).alias("orders")).where(F.col("orders") > 0)


def national_weekly_orders(orders: DataFrame) -> DataFrame:
    """Counted orders of the flagship feed per week label."""
    return orders_by(orders, [P90_DATE]).withColumnRenamed(P90_DATE, "week")


def rolling_weekly_sales(orders: DataFrame) -> DataFrame:
    """National weekly orders with a trailing four-week total.

    Each week's orders are sent to itself and the three following weeks and
    summed there, then kept for weeks present in the feed: a small shuffle
    of weekly totals instead of a window over one unpartitioned series.
    """
    weekly = national_weekly_orders(orders)
    spread = weekly.select(
        F.explode(F.array(*[F.date_add("week", 7 * k) for k in range(4)])).alias("week"), "orders"
    )
    trailing = spread.groupBy("week").agg(F.sum("orders").cast("long").alias("orders_4wk"))
    return weekly.join(trailing, "week", "left").select("week", "orders", "orders_4wk")


def sales_yoy_weekly(orders: DataFrame) -> DataFrame:
    """Weekly orders against the same week 52 weeks (364 days) earlier."""
    weekly = national_weekly_orders(orders)
    prior = weekly.select(F.date_add("week", 364).alias("week"), F.col("orders").alias("orders_prior"))
    joined = weekly.join(prior, "week", "left")
    ratio = F.when(F.col("orders_prior") != 0, F.col("orders") / F.col("orders_prior"))
    return joined.select("week", "orders", "orders_prior", ratio.cast("double").alias("ratio"))


def top_clusters(orders: DataFrame, n: int = 10) -> DataFrame:
    """Clusters with the most counted orders; ties by cluster byte order."""
    per = orders_by(orders, ["blk_cluster"]).withColumnRenamed("blk_cluster", "cluster")
    ranked = top_n(per, [F.col("orders").desc(), F.col("cluster").asc()], n)
    return ranked.select("rank", "cluster", "orders")


def rolling_weekly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_weekly_sales(_orders(spark, root))


def sales_yoy_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_yoy_weekly(_orders(spark, root))


def top_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return top_clusters(_orders(spark, root))


def normalized_status(c: str = STATUS):
    """Status with surrounding white space removed, lower-cased."""
    return F.lower(strip_ws(c))


def weekly_status_counts(orders: DataFrame) -> DataFrame:
    """Documents and distinct order numbers per creation week and status.

    The distinct count is exact: Spark de-duplicates (week, status, order)
    with a partial aggregate before counting, so no group is collected.
    """
    rows = orders.where(F.col(CREATE_DATE).isNotNull())
    keyed = rows.select(
        week_ending_from_epoch_ms(CREATE_DATE).alias("week"),
        normalized_status().alias("status"),
        F.col(ORDER_NO),
    )
    return keyed.groupBy("week", "status").agg(
        F.count(F.lit(1)).alias("documents"), F.count_distinct(ORDER_NO).alias("orders")
    )


def approx_distinct_orders_weekly(orders: DataFrame) -> DataFrame:
    """Estimated distinct order numbers per channel and creation week.

    A HyperLogLog sketch per group is merged across tasks, so this costs one
    shuffle of sketches rather than of order numbers. Exact below about a
    hundred values, within a fraction of a percent above.
    """
    rows = orders.where(F.col(CREATE_DATE).isNotNull() & F.col("channel").isNotNull())
    keyed = rows.select(week_ending_from_epoch_ms(CREATE_DATE).alias("week"), "channel", ORDER_NO)
    return keyed.groupBy("week", "channel").agg(
        approx_distinct(F.col(ORDER_NO), T.StringType()).cast("long").alias("orders"),
        F.count(F.lit(1)).alias("documents"),
    )


def contract_mix(orders: DataFrame) -> DataFrame:
    """Yearly share of documents by contract label (creation year, UTC)."""
    rows = orders.where(F.col(CREATE_DATE).isNotNull())
    keyed = rows.select(
        F.year(from_epoch_ms(CREATE_DATE)).alias("year"), contract_label("funn_monthcontractperiod").alias("contract")
    )
    counts = keyed.groupBy("year", "contract").agg(F.count(F.lit(1)).alias("documents"))
    total = F.sum("documents").over(Window.partitionBy("year"))
    return counts.withColumn("share", (F.col("documents") / total).cast("double"))


def sales_lead_times(orders: DataFrame) -> DataFrame:
    """Days from creation to 90% probability, per channel."""
    rows = orders.where(
        F.col(CREATE_DATE).isNotNull()
        & F.col(P90_DATE).isNotNull()
        & (F.col(P90_DATE) >= F.col(CREATE_DATE))
    )
    days = (F.col(P90_DATE) - F.col(CREATE_DATE)) / F.lit(86_400_000.0)
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("documents"), F.avg(days).alias("mean_days"), F.max(days).alias("max_days")
    )


def latest_sale_dates(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recent 90%-probability timestamps, duplicates kept."""
    decoded = orders.select(from_epoch_ms(P90_DATE).alias(P90_DATE))
    return latest_values(decoded, P90_DATE, n)


def decode_sales_dates(orders: DataFrame) -> DataFrame:
    """Epoch-ms dates as UTC wall-clock timestamps, whatever the session zone."""
    return orders.select(
        "_id",
        from_epoch_ms(CREATE_DATE).alias("created"),
        from_epoch_ms(P90_DATE).alias("probability_90"),
        from_epoch_ms("funnel_last_modified").alias("modified"),
    )


def sales_label_map(orders: DataFrame, cols: tuple[str, ...] = ("channel", "blk_state", "blk_cluster")) -> DataFrame:
    """Each raw spelling of the label columns and the cleaned label shown.

    One scan: the columns are stacked into (column, raw) pairs and counted
    together; title casing runs only on the distinct spellings.
    """
    stacked = orders.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), quoted(c).alias("raw")) for c in cols]))
    )
    counts = stacked.where(F.col("raw").isNotNull()).groupBy("column", "raw").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("column", "raw", title_strip("raw").alias("label"), "rows")


def sales_quarantine(orders: DataFrame) -> DataFrame:
    """Documents the flagship feed cannot count, with the first reason."""
    no_key = None
    for k in SALES_KEYS:
        term = F.col(k).isNull()
        no_key = term if no_key is None else no_key | term
    reason = F.when(F.col(P90_DATE).isNull(), F.lit("no date")).when(no_key, F.lit("no key"))
    return orders.select("_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_sales_documents(orders: DataFrame) -> DataFrame:
    """Documents inserted more than once: equal in all fields but ``_id``."""
    groups = duplicate_groups(orders, "_id", [ORDER_NO])
    return groups.select("kept_id", "copies", F.col(ORDER_NO).alias("so_no"))


def sales_null_audit(orders: DataFrame) -> DataFrame:
    """Null count of every column (empty strings and ``-`` are values)."""
    return null_counts(orders)


def scan_where(
    spark: SparkSession, path: str, where=None, include: list[str] | None = None, exclude: list[str] | None = None
) -> DataFrame:
    """Filtered retrieval with a projection, both pushed into the scan.

    An empty result is a valid answer, not an error.
    """
    df = spark.read.parquet(path)
    if where is not None:
        df = df.where(where)
    if include is not None:
        df = df.select(*[quoted(c) for c in include])
    elif exclude:
        df = df.drop(*exclude)
    return df


def to_json_records(df: DataFrame, id_col: str = "_id") -> DataFrame:
    """Each row as a JSON object with every column, nulls written as null.

    Numbers keep full precision; date and timestamp columns become epoch
    milliseconds (UTC wall clock), the encoding the document store uses;
    NaN becomes null. Fails on empty input.
    """
    require_rows(df, "json records")

    def encoded(f: T.StructField):
        c = quoted(f.name)
        if isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            c = to_epoch_ms(c.cast("timestamp_ntz"))
        elif isinstance(f.dataType, T.TimestampType):
            c = F.unix_millis(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        return c.alias(f.name)

    record = F.to_json(F.struct(*[encoded(f) for f in df.schema.fields]), {"ignoreNullFields": "false"})
    return df.select(quoted(id_col), record.alias("record"))


def csv_round_trip(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as a headed CSV folder (overwriting) and read it back
    with ``schema``; white space, quotes, newlines, nulls and empty strings
    come back unchanged."""
    write_csv(df, path, mode="overwrite")
    return read_csv(df.sparkSession, path, schema)


def weekly_sales_by_state(orders: DataFrame) -> DataFrame:
    """Weekly orders of the flagship feed per state label (exact text), the
    regional split of the sales input."""
    counts = orders_by(orders, [P90_DATE, "blk_state"])
    return counts.select(F.col(P90_DATE).alias("week"), F.col("blk_state").alias("state"), "orders")


LATE_REVISION_MS = 90 * 86_400_000


def late_revisions_monthly(orders: DataFrame, late_ms: int = LATE_REVISION_MS) -> DataFrame:
    """Per creation month: documents, documents last modified more than
    ``late_ms`` after creation, and their share. It tells how far back an
    incremental refresh must reach to catch revisions."""
    rows = orders.where(F.col(CREATE_DATE).isNotNull() & F.col("funnel_last_modified").isNotNull())
    late = (F.col("funnel_last_modified") - F.col(CREATE_DATE)) > F.lit(late_ms)
    per = rows.groupBy(F.trunc(F.to_date(from_epoch_ms(CREATE_DATE)), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(late).alias("late")
    )
    return per.withColumn("share", (F.col("late") / F.col("documents")).cast("double"))


def order_revision_counts(orders: DataFrame) -> DataFrame:
    """How many order numbers (trimmed; blank and ``-`` excluded) have each
    number of documents: the revision histogram that sizes the order-table
    upsert. Two aggregations, each with a map-side partial step."""
    key = F.trim(F.col(ORDER_NO))
    keyed = orders.where(key.isNotNull() & (key != "") & (key != "-")).select(key.alias("__key"))
    per_order = keyed.groupBy("__key").agg(F.count(F.lit(1)).alias("documents"))
    return per_order.groupBy("documents").agg(F.count(F.lit(1)).alias("orders"))


def weekly_sales_by_state_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_sales_by_state(_orders(spark, root))


def late_revisions_monthly_job(spark: SparkSession, root: str) -> DataFrame:
    return late_revisions_monthly(_orders(spark, root))


def order_revision_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return order_revision_counts(_orders(spark, root))


def weekly_status_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_status_counts(_orders(spark, root))


def approx_distinct_orders_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_orders_weekly(_orders(spark, root))


def contract_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return contract_mix(_orders(spark, root))


def sales_lead_times_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_lead_times(_orders(spark, root))


def latest_sale_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return latest_sale_dates(_orders(spark, root))


def decode_sales_dates_job(spark: SparkSession, root: str) -> DataFrame:
    return decode_sales_dates(_orders(spark, root))


def sales_label_map_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_label_map(_orders(spark, root))


def sales_quarantine_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the quarantine list next to the feed and return what was written."""
    path = out or work_path(spark, "sales_quarantine")
    sales_quarantine(_orders(spark, root)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_sales_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_sales_documents(_orders(spark, root))


def sales_null_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return sales_null_audit(_orders(spark, root))


def scan_sales_where_job(spark: SparkSession, root: str) -> DataFrame:
    """Cancelled documents (exact status) with three columns, at the scan."""
    return scan_where(
        spark,
        table_path(root, ORDERS),
        where=F.col(STATUS) == "Cancelled",
        include=["_id", ORDER_NO, CREATE_DATE],
    )


def sales_json_records_job(spark: SparkSession, root: str) -> DataFrame:
    return to_json_records(_orders(spark, root))


def sales_csv_round_trip_job(spark: SparkSession, root: str) -> DataFrame:
    return csv_round_trip(_orders(spark, root), work_path(spark, "sales_csv"), schemas.FUNNEL_ORDERS)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) stating what each query returns; tests compare the two.

_WEEK_OF_P90 = "(CAST(date_trunc('week', epoch_ms(probability_90_date)) AS DATE) + 6)"
_WEEK_OF_CREATE = "(CAST(date_trunc('week', epoch_ms(funnel_create_date)) AS DATE) + 6)"
_KEYS_PRESENT = (
    "channel IS NOT NULL AND funnel_fact_package IS NOT NULL AND blk_state IS NOT NULL "
    "AND blk_cluster IS NOT NULL AND funn_monthcontractperiod IS NOT NULL"
)

WEEKLY_SALES_SQL = f"""
SELECT * FROM (
  SELECT channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod,
         {_WEEK_OF_P90} AS wk, count(funnel_so_no) AS n
  FROM funnel_orders
  WHERE probability_90_date IS NOT NULL AND {_KEYS_PRESENT}
  GROUP BY ALL) AS c(channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod,
                     probability_90_date, funnel_so_no)
WHERE funnel_so_no > 0 AND probability_90_date >= DATE '2022-01-01'
"""

_GAP_FILL_SQL = """
WITH c AS (
  SELECT {keys}, {week} AS wk, count(funnel_so_no) AS n
  FROM funnel_orders WHERE probability_90_date IS NOT NULL AND {present}
  GROUP BY ALL),
s AS (SELECT {keys}, min(wk) AS lo, max(wk) AS hi FROM c GROUP BY ALL),
g AS (SELECT {keys}, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
             INTERVAL 7 DAY)) AS DATE) AS wk FROM s)
SELECT {gkeys}, g.wk AS probability_90_date, CAST(coalesce(c.n, 0) AS BIGINT) AS funnel_so_no
FROM g LEFT JOIN c ON {on} AND g.wk = c.wk
WHERE g.wk >= DATE '2022-01-01'
"""


def _gap_fill_sql(keys: list[str]) -> str:
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return _GAP_FILL_SQL.format(
        keys=", ".join(keys),
        week=_WEEK_OF_P90,
        present=present,
        gkeys=", ".join(f"g.{k}" for k in keys),
        on=" AND ".join(f"g.{k} = c.{k}" for k in keys),
    )


WEEKLY_SALES_GAP_FILLED_SQL = _gap_fill_sql(SALES_KEYS)
WEEKLY_SALES_FOUR_KEYS_SQL = _gap_fill_sql(FOUR_KEYS)

WEEKLY_STATUS_COUNTS_SQL = f"""
SELECT {_WEEK_OF_CREATE} AS week,
       lower(regexp_replace(funn_status, '^\\s+|\\s+$', '', 'g')) AS status,
       count(*) AS documents, count(DISTINCT funnel_so_no) AS orders
FROM funnel_orders WHERE funnel_create_date IS NOT NULL
GROUP BY ALL
"""

CONTRACT_MIX_SQL = """
WITH c AS (
  SELECT year(epoch_ms(funnel_create_date)) AS year,
         CASE WHEN funn_monthcontractperiod = 24 THEN '24 Months'
              WHEN funn_monthcontractperiod = 12 THEN '12 Months'
              WHEN funn_monthcontractperiod = 0 THEN 'Contractless' ELSE 'Others' END AS contract
  FROM funnel_orders WHERE funnel_create_date IS NOT NULL)
SELECT CAST(year AS INTEGER) AS year, contract, count(*) AS documents,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM c GROUP BY year, contract
"""

_NATIONAL_WEEKLY_SQL = f"""
WITH w AS (
  SELECT {_WEEK_OF_P90} AS week, count(funnel_so_no) AS n
  FROM funnel_orders WHERE probability_90_date IS NOT NULL AND {_KEYS_PRESENT}
  GROUP BY channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod, week),
w2 AS (SELECT * FROM w WHERE n > 0 AND week >= DATE '2022-01-01'),
nat AS (SELECT week, CAST(sum(n) AS BIGINT) AS orders FROM w2 GROUP BY week)
"""

ROLLING_WEEKLY_SALES_SQL = (
    _NATIONAL_WEEKLY_SQL
    + """
SELECT a.week, a.orders, CAST(sum(b.orders) AS BIGINT) AS orders_4wk
FROM nat a JOIN nat b ON b.week BETWEEN a.week - 21 AND a.week
GROUP BY a.week, a.orders
"""
)

SALES_YOY_WEEKLY_SQL = (
    _NATIONAL_WEEKLY_SQL
    + """
SELECT a.week, a.orders, b.orders AS orders_prior,
       CASE WHEN b.orders <> 0 THEN a.orders / b.orders END AS ratio
FROM nat a LEFT JOIN nat b ON b.week = a.week - 364
"""
)

TOP_CLUSTERS_SQL = f"""
WITH w AS (
  SELECT blk_cluster, {_WEEK_OF_P90} AS week, count(funnel_so_no) AS n
  FROM funnel_orders WHERE probability_90_date IS NOT NULL AND {_KEYS_PRESENT}
  GROUP BY channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod, week),
c AS (SELECT blk_cluster AS cluster, CAST(sum(n) AS BIGINT) AS orders FROM w
      WHERE n > 0 AND week >= DATE '2022-01-01' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, cluster ASC) AS INTEGER) AS rank, cluster, orders
FROM c ORDER BY orders DESC, cluster ASC LIMIT 10
"""

SALES_LEAD_TIMES_SQL = """
SELECT channel, count(*) AS documents,
       avg((probability_90_date - funnel_create_date) / 86400000.0) AS mean_days,
       max((probability_90_date - funnel_create_date) / 86400000.0) AS max_days
FROM funnel_orders
WHERE funnel_create_date IS NOT NULL AND probability_90_date IS NOT NULL
  AND probability_90_date >= funnel_create_date
GROUP BY channel
"""

LATEST_SALE_DATES_SQL = """
SELECT epoch_ms(probability_90_date) AS probability_90_date FROM funnel_orders
WHERE probability_90_date IS NOT NULL ORDER BY 1 DESC LIMIT 5
"""

DECODE_SALES_DATES_SQL = """
SELECT _id, epoch_ms(funnel_create_date) AS created, epoch_ms(probability_90_date) AS probability_90,
       epoch_ms(funnel_last_modified) AS modified
FROM funnel_orders
"""

SALES_QUARANTINE_SQL = f"""
SELECT _id, CASE WHEN probability_90_date IS NULL THEN 'no date' ELSE 'no key' END AS reason
FROM funnel_orders WHERE probability_90_date IS NULL OR NOT ({_KEYS_PRESENT})
"""

DUPLICATE_SALES_DOCUMENTS_SQL = """
SELECT min(_id) AS kept_id, count(*) AS copies, funnel_so_no AS so_no
FROM funnel_orders
GROUP BY funnel_so_no, channel, blk_state, blk_cluster, funnel_fact_package, funn_monthcontractperiod,
         funn_status, funnel_create_date, probability_90_date, funnel_last_modified, funn_remarks
HAVING count(*) >= 2
"""

SALES_NULL_AUDIT_SQL = """
SELECT name AS column, nulls, rows FROM (
  SELECT unnest([
    {'name': '_id', 'nulls': count(*) - count(_id)},
    {'name': 'funnel_so_no', 'nulls': count(*) - count(funnel_so_no)},
    {'name': 'channel', 'nulls': count(*) - count(channel)},
    {'name': 'blk_state', 'nulls': count(*) - count(blk_state)},
    {'name': 'blk_cluster', 'nulls': count(*) - count(blk_cluster)},
    {'name': 'funnel_fact_package', 'nulls': count(*) - count(funnel_fact_package)},
    {'name': 'funn_monthcontractperiod', 'nulls': count(*) - count(funn_monthcontractperiod)},
    {'name': 'funn_status', 'nulls': count(*) - count(funn_status)},
    {'name': 'funnel_create_date', 'nulls': count(*) - count(funnel_create_date)},
    {'name': 'probability_90_date', 'nulls': count(*) - count(probability_90_date)},
    {'name': 'funnel_last_modified', 'nulls': count(*) - count(funnel_last_modified)},
    {'name': 'funn_remarks', 'nulls': count(*) - count(funn_remarks)}
  ], recursive := true), count(*) AS rows
  FROM funnel_orders)
"""

SCAN_SALES_WHERE_SQL = """
SELECT _id, funnel_so_no, funnel_create_date FROM funnel_orders WHERE funn_status = 'Cancelled'
"""

SALES_CSV_ROUND_TRIP_SQL = "SELECT * FROM funnel_orders"

WEEKLY_SALES_BY_STATE_SQL = f"""
WITH w AS (
  SELECT blk_state, {_WEEK_OF_P90} AS week, count(funnel_so_no) AS n
  FROM funnel_orders WHERE probability_90_date IS NOT NULL AND {_KEYS_PRESENT}
  GROUP BY channel, funnel_fact_package, blk_state, blk_cluster, funn_monthcontractperiod, week)
SELECT week, blk_state AS state, CAST(sum(n) AS BIGINT) AS orders FROM w
WHERE n > 0 AND week >= DATE '2022-01-01' GROUP BY week, blk_state
"""

LATE_REVISIONS_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', epoch_ms(funnel_create_date)) AS DATE) AS month, count(*) AS documents,
       count_if(funnel_last_modified - funnel_create_date > 7776000000) AS late,
       count_if(funnel_last_modified - funnel_create_date > 7776000000) / count(*) AS share
FROM funnel_orders WHERE funnel_create_date IS NOT NULL AND funnel_last_modified IS NOT NULL
GROUP BY 1
"""

# Title case then strip, in DuckDB: letter runs get an upper first letter and
# lower rest; other runs stay; surrounding white space is removed.
_TITLE_STRIP_SQL = (
    "regexp_replace(array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
    "lambda x: CASE WHEN regexp_matches(x, '^\\p{{L}}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''), "
    "'^\\s+|\\s+$', '', 'g')"
)

SALES_LABEL_MAP_SQL = """
SELECT col AS column, raw, {label} AS label, count(*) AS rows FROM (
  SELECT 'channel' AS col, channel AS raw FROM funnel_orders
  UNION ALL SELECT 'blk_state', blk_state FROM funnel_orders
  UNION ALL SELECT 'blk_cluster', blk_cluster FROM funnel_orders)
WHERE raw IS NOT NULL GROUP BY col, raw
""".format(label=_TITLE_STRIP_SQL.format(c="raw"))

ACTIVE_WEEKLY_SALES_SQL = """
WITH c AS (
  SELECT channel, blk_state, blk_cluster, funnel_fact_package, funn_monthcontractperiod,
         CAST(date_trunc('week', epoch_ms(funnel_create_date)) AS DATE) + 6 AS wk, count(funnel_so_no) AS n
  FROM funnel_orders
  WHERE funn_status = 'Active' AND funnel_create_date >= 1640995200000
    AND channel IS NOT NULL AND blk_state IS NOT NULL AND blk_cluster IS NOT NULL
    AND funnel_fact_package IS NOT NULL AND funn_monthcontractperiod IS NOT NULL
  GROUP BY ALL),
s AS (SELECT channel, blk_state, blk_cluster, funnel_fact_package, funn_monthcontractperiod,
             min(wk) AS lo, max(wk) AS hi FROM c GROUP BY ALL),
g AS (SELECT channel, blk_state, blk_cluster, funnel_fact_package, funn_monthcontractperiod,
             CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS wk
      FROM s)
SELECT {ch} AS channel, {st} AS geography, {cl} AS geography_breakdown, g.funnel_fact_package AS product,
       CASE WHEN g.funn_monthcontractperiod = 24 THEN '24 Months' WHEN g.funn_monthcontractperiod = 12 THEN '12 Months'
            WHEN g.funn_monthcontractperiod = 0 THEN 'Contractless' ELSE 'Others' END AS contract,
       g.wk AS date, CAST(coalesce(c.n, 0) AS BIGINT) AS quantity
FROM g LEFT JOIN c ON g.channel = c.channel AND g.blk_state = c.blk_state AND g.blk_cluster = c.blk_cluster
  AND g.funnel_fact_package = c.funnel_fact_package AND g.funn_monthcontractperiod = c.funn_monthcontractperiod
  AND g.wk = c.wk
""".format(
    ch=_TITLE_STRIP_SQL.format(c="g.channel"),
    st=_TITLE_STRIP_SQL.format(c="g.blk_state"),
    cl=_TITLE_STRIP_SQL.format(c="g.blk_cluster"),
)

ORDER_REVISION_COUNTS_SQL = """
SELECT documents, count(*) AS orders FROM (
  SELECT trim(funnel_so_no) AS k, count(*) AS documents FROM funnel_orders
  WHERE trim(funnel_so_no) IS NOT NULL AND trim(funnel_so_no) NOT IN ('', '-') GROUP BY 1)
GROUP BY documents
"""
