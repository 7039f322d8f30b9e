"""Sinks and stored tables: CSV round trips, collections, snapshots, the
order upsert and the incremental weekly store."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedprep import schemas
from feedprep.errors import EmptyInputError
from feedprep.functions.dates import epoch_ms_of
from feedprep.plans import orders, publish, sales
from feedprep.sources import collection
from feedprep.sources.snapshots import read_snapshot, write_snapshot


def fresh(label: str) -> str:
    return tempfile.mkdtemp(prefix=f"feedprep-test-{label}-") + "/t"


def funnel(spark, rows):
    """Funnel documents from (id, order number, channel, last modified)."""
    out = [
        (i, so, ch, "ST", "CL", "PKG", 24.0, "Active", epoch_ms_of(dt.date(2022, 3, 1)), None, lm, None)
        for i, so, ch, lm in rows
    ]
    return spark.createDataFrame(out, schemas.FUNNEL_ORDERS)


def test_collection_refresh_append_truncate(spark):
    root = fresh("collection")
    docs = funnel(spark, [("a", "S1", "Online", 1), ("b", "S1", "Online", 1)])
    with pytest.raises(EmptyInputError):
        collection.refresh_collection(docs.limit(0), root)
    assert collection.current_version(spark, root) is None
    info = collection.refresh_collection(docs, root)
    assert info == {"version": 1, "rows": 2, "columns": 12}
    assert collection.append_collection(docs, root) == 2
    assert collection.read_collection(spark, root).count() == 4
    with pytest.raises(EmptyInputError):
        collection.refresh_collection(docs.limit(0), root)
    assert collection.read_collection(spark, root).count() == 4
    collection.refresh_collection(docs.limit(1), root)
    assert collection.read_collection(spark, root).count() == 1
    assert collection.truncate_collection(spark, root) == 1
    empty = collection.read_collection(spark, root)
    assert empty.count() == 0 and empty.schema == docs.schema


def test_snapshot_rewrites_only_its_partition(spark):
    root = fresh("snap")
    df = spark.createDataFrame([(1,), (2,)], "n bigint")
    write_snapshot(df, root, "001", "2024-10-22 101500")
    write_snapshot(df, root, "002", "2024-10-22 101500")
    write_snapshot(df, root, "002", "2024-10-22 101500")
    schema = df.schema
    assert read_snapshot(spark, root, schema, "002", "2024-10-22 101500").count() == 2
    assert read_snapshot(spark, root, schema, "001").count() == 2
    assert {r.version for r in read_snapshot(spark, root, schema).collect()} == {"001", "002"}


def test_upsert_latest_wins_whatever_the_batching(spark):
    rows = [
        ("a", " S1", "Online", 5),
        ("b", "S1", "Retail", 7),
        ("c", "S1 ", "Dealer", None),
        ("d", "S2", "Online", None),
        ("e", "S2", "Retail", None),
        ("f", "-", "Online", 9),
        ("g", "", "Online", 9),
        ("h", None, "Online", 9),
    ]
    batch = funnel(spark, rows)
    target_one = fresh("orders1")
    counts = orders.upsert_latest_orders(batch, target_one)
    assert counts == {"inserted": 2, "updated": 0}
    one = sorted(orders.read_orders(spark, target_one).collect())
    assert [(r._id, r.funnel_so_no) for r in one] == [("b", "S1"), ("e", "S2")]
    # Same documents in two batches, newest first, then a re-run.
    target_two = fresh("orders2")
    orders.upsert_latest_orders(funnel(spark, rows[1:2] + rows[4:5]), target_two)
    assert orders.upsert_latest_orders(funnel(spark, rows[:1] + rows[2:4]), target_two) == {
        "inserted": 0,
        "updated": 0,
    }
    assert orders.upsert_latest_orders(batch, target_two) == {"inserted": 0, "updated": 0}
    assert sorted(orders.read_orders(spark, target_two).collect()) == one


def test_upsert_leaves_stored_files_alone(spark):
    target = fresh("orders-files")
    orders.upsert_latest_orders(funnel(spark, [("a", "S1", "Online", 5), ("b", "S2", "Online", 5)]), target)
    before = {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{target}/*.parquet")}
    newer = funnel(spark, [("c", "S1", "Retail", 9), ("d", "S3", "Retail", 1)])
    assert orders.upsert_latest_orders(newer, target) == {"inserted": 1, "updated": 1}
    assert before.items() <= {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{target}/*.parquet")}.items()
    found = sorted(orders.read_orders(spark, target).collect())
    assert [(r._id, r.funnel_so_no) for r in found] == [("b", "S2"), ("c", "S1"), ("d", "S3")]
    orders.compact_orders(spark, target, fresh("orders-compact") + "/new")


def test_smaller_rerun_replaces_the_whole_batch(spark):
    def docs(*days):
        out = funnel(spark, [(str(i), f"S{i}", "Online", 1) for i in range(len(days))]).toPandas()
        out["probability_90_date"] = [epoch_ms_of(d) for d in days]
        return spark.createDataFrame(out.astype(object).where(out.notna(), None), schemas.FUNNEL_ORDERS)

    store = fresh("weekly-rerun")
    weeks = [dt.date(2022, 3, 1), dt.date(2022, 3, 9), dt.date(2022, 3, 16)]
    orders.merge_weekly_batch(docs(*weeks), store, "run-1")
    orders.merge_weekly_batch(docs(weeks[0]), store, "run-2")
    orders.merge_weekly_batch(docs(weeks[1]), store, "run-1")
    found = {r.probability_90_date: r.funnel_so_no for r in orders.read_weekly_store(spark, store).collect()}
    assert found == {dt.date(2022, 3, 6): 1, dt.date(2022, 3, 13): 1}
    orders.merge_weekly_batch(docs(weeks[1]).limit(0), store, "run-1")
    assert orders.read_weekly_store(spark, store).count() == 1
    into = fresh("weekly-compact")
    orders.compact_weekly_store(spark, store, into)
    assert orders.read_weekly_store(spark, into).collect() == orders.read_weekly_store(spark, store).collect()


def test_failed_load_does_not_block_later_ones(spark):
    root = fresh("failed-load")
    docs = funnel(spark, [("a", "S1", "Online", 1), ("b", "S2", "Online", 1)])
    collection.refresh_collection(docs, root)
    # Made up for the test: a load that fails on its second row.
    broken = docs.withColumn("channel", F.when(F.col("_id") == "b", F.raise_error(F.lit("broken row"))).otherwise(F.col("channel")))
    with pytest.raises(Exception, match="broken row"):
        collection.refresh_collection(broken, root)
    assert collection.read_collection(spark, root).count() == 2
    assert collection.refresh_collection(docs.limit(1), root)["rows"] == 1
    with pytest.raises(Exception, match="broken row"):
        collection.refresh_collection(broken, root)
    assert collection.truncate_collection(spark, root) == 1


def test_empty_snapshot_rerun_replaces_the_old_rows(spark):
    root = fresh("snap-empty")
    df = spark.createDataFrame([(1,), (2,)], "n bigint")
    write_snapshot(df, root, "001", "2024-10-22 10:15:00")
    write_snapshot(df, root, "002", "2024-10-22 10:15:00")
    assert write_snapshot(df.limit(0), root, "002", "2024-10-22 10:15:00") == 0
    assert [r.version for r in read_snapshot(spark, root, df.schema).collect()] == ["001", "001"]


def test_incremental_store_equals_full_feed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/funnel_orders.parquet")
    store = fresh("weekly")
    cut = F.col("funnel_last_modified") < F.lit(1717200000000)
    first = docs.where(F.col("funnel_last_modified").isNull() | cut)
    second = docs.where(F.col("funnel_last_modified").isNotNull() & ~cut)
    orders.merge_weekly_batch(first, store, "run-1")
    orders.merge_weekly_batch(second, store, "run-2")
    full = sorted(sales.weekly_sales(docs).collect())
    assert sorted(orders.read_weekly_store(spark, store).collect()) == full
    orders.merge_weekly_batch(second, store, "run-2")
    assert sorted(orders.read_weekly_store(spark, store).collect()) == full


def test_snapshot_weekly_sales_rerun(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/funnel_orders.parquet")
    out = fresh("weekly-snap")
    a = publish.snapshot_weekly_sales(spark, docs, out, "002", "2024-10-22 101500").count()
    b = publish.snapshot_weekly_sales(spark, docs, out, "002", "2024-10-22 101500").count()
    assert a == b == sales.weekly_sales(docs).count()


def test_document_store_round_trip(spark):
    from feedprep.sources.documents import read_documents, write_documents

    docs = funnel(spark, [("a", None, " Online", None), ("b", "", "Retail", 3)])
    store = fresh("docs")
    write_documents(docs, store)
    back = read_documents(spark, store, schemas.FUNNEL_ORDERS)
    assert sorted(back.collect()) == sorted(docs.collect())


def test_work_paths_live_under_the_checkpoint_folder(spark):
    from feedprep.session import checkpoint_root, work_path

    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root + "/x-") and b.startswith(root + "/x-")


def test_refresh_is_idempotent(spark):
    root = fresh("idempotent")
    docs = funnel(spark, [("a", "S1", "Online", 1), ("b", None, None, None), ("b2", None, None, None)])
    collection.refresh_collection(docs, root)
    first = sorted(collection.read_collection(spark, root).collect(), key=str)
    collection.refresh_collection(docs, root)
    assert sorted(collection.read_collection(spark, root).collect(), key=str) == first == sorted(docs.collect(), key=str)
    assert collection.current_version(spark, root) == 2


def test_write_back_replaces_and_adds(spark, tmp_path):
    from feedprep.sources.documents import read_written_back, write_back

    store, schema = str(tmp_path / "store"), "_id string, note string, n double"
    old = spark.createDataFrame([("a", " old ", 1.0), ("b", None, None)], schema)
    new = spark.createDataFrame([("a", None, 2.5), ("c", "x\r\n\"y\"", None)], schema)
    assert read_written_back(spark, store, old.schema).count() == 0
    assert write_back(old, store) == {"replaced": 0, "added": 2}
    assert write_back(new, store) == {"replaced": 1, "added": 1}
    assert write_back(new, store) == {"replaced": 2, "added": 0}
    # A write that fails half way leaves the store as it was.
    with pytest.raises(Exception, match="broken"):
        write_back(new.withColumn("note", F.raise_error(F.lit("broken")).cast("string")), store)
    found = {tuple(r) for r in read_written_back(spark, store, old.schema).collect()}
    assert found == {("a", None, 2.5), ("b", None, None), ("c", "x\r\n\"y\"", None)}


def test_write_back_moves_few_bytes(spark, tmp_path):
    from feedprep.sources.documents import read_written_back, write_back

    store, schema = str(tmp_path / "store"), "_id string, funnel_fact_package string, n long"
    docs = spark.range(5000).selectExpr("string(id) AS _id", "'Fibre' AS funnel_fact_package", "id AS n")
    assert write_back(docs, store) == {"replaced": 0, "added": 5000}
    plain = sum(len(line) + 1 for line in docs.toJSON().collect())
    assert sum(os.path.getsize(p) for p in glob.glob(f"{store}/run-*/part-*")) < plain / 3
    # Keys that repeat within a batch, a null one included, are stored once.
    twice = spark.createDataFrame([("7", "a", 1), ("7", "a", 1), (None, "b", 2), (None, "b", 2)], schema)
    assert write_back(twice, store) == {"replaced": 1, "added": 1}
    assert write_back(twice.where("_id IS NULL"), store) == {"replaced": 0, "added": 1}
    found = read_written_back(spark, store, docs.schema)
    assert found.count() == 5001
    assert sorted(map(tuple, found.where("_id IS NULL OR _id = '7'").collect()), key=str) == [("7", "a", 1), (None, "b", 2)]
