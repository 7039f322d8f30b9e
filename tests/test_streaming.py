"""Streaming feeds: batches arriving over several runs (restarts) and a
replayed batch give the batch result, with nothing counted twice."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.sql import functions as F

from feedprep.plans import earned_media, orders, sales
from feedprep.streaming import earned_media as stream_earned
from feedprep.streaming import sales as stream_sales
from tests.conftest import as_multiset


def arrivals(spark, root, table, parts=3):
    df = spark.read.parquet(f"{root}/{table}.parquet")
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    return df, [df.where(bucket == i) for i in range(parts)]


def test_weekly_and_active_streams_survive_restarts(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full, batches = arrivals(spark, root, "funnel_orders")
    src = tempfile.mkdtemp(prefix="feedprep-test-src-")
    table, cp = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/cp"
    active, acp = tempfile.mkdtemp() + "/a", tempfile.mkdtemp() + "/acp"
    for i, b in enumerate(batches):
        b.write.parquet(f"{src}/part{i}")
        stream_sales.stream_weekly_sales(spark, f"{src}/*", table, cp, files_per_batch=1)
        stream_sales.stream_active_counts(spark, f"{src}/*", active, acp, files_per_batch=1)
    assert as_multiset(stream_sales.read_weekly_sales_table(spark, table).collect()) == as_multiset(
        sales.weekly_sales(full).collect()
    )
    assert as_multiset(stream_sales.read_active_weekly_sales(spark, active).collect()) == as_multiset(
        sales.active_weekly_sales(full).collect()
    )


def test_store_is_folded_between_runs_of_one_stream(spark, data_dir, monkeypatch):
    full, batches = arrivals(spark, f"{data_dir}/odd", "funnel_orders", 4)
    src, store, cp = tempfile.mkdtemp(prefix="feedprep-test-src-"), tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/cp"
    assert stream_sales.finished_batch(spark, cp) == -1
    for i, b in enumerate(batches):
        b.write.parquet(f"{src}/part{i}")
        stream_sales.stream_weekly_sales(spark, f"{src}/*", store, cp, files_per_batch=1)
        if i == 1:
            with monkeypatch.context() as broken:
                broken.setattr(orders.collection, "_write", lambda *args: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    stream_sales.compact_weekly_sales_store(spark, store, cp)
        if i:
            counts = as_multiset(orders.read_weekly_store(spark, store).collect())
            rows = stream_sales.compact_weekly_sales_store(spark, store, cp)
            assert rows["before"] > rows["after"] == sum(counts.values())
            assert as_multiset(orders.stored_weekly_rows(spark, store).collect()) == counts
            again = stream_sales.compact_weekly_sales_store(spark, store, cp)
            assert again == {"before": rows["after"], "after": rows["after"]}
    # A folded batch that is written again changes nothing.
    orders.merge_weekly_batch(full, store, "1")
    assert as_multiset(orders.stored_weekly_rows(spark, store).collect()) == as_multiset(sales.weekly_sales(full).collect())


def test_ingest_stream_lands_each_document_once(spark, data_dir):
    root = f"{data_dir}/odd"
    full, batches = arrivals(spark, root, "funnel_orders")
    src = tempfile.mkdtemp(prefix="feedprep-test-src-")
    coll, cp = tempfile.mkdtemp() + "/c", tempfile.mkdtemp() + "/cp"
    for i, b in enumerate(batches):
        b.write.parquet(f"{src}/part{i}")
    batches[0].write.parquet(f"{src}/replay0")
    stream_sales.stream_into_collection(spark, f"{src}/*", coll, cp, files_per_batch=1)
    got = stream_sales.read_ingested(spark, coll)
    assert as_multiset(got.collect()) == as_multiset(full.collect())


def test_earned_media_stream_appends_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    full, batches = arrivals(spark, root, "coverage_rows")
    src = tempfile.mkdtemp(prefix="feedprep-test-src-")
    out, cp = tempfile.mkdtemp() + "/o", tempfile.mkdtemp() + "/cp"
    for i, b in enumerate(batches):
        b.write.parquet(f"{src}/part{i}")
        stream_earned.stream_earned_media_long(spark, f"{src}/*", out, cp, files_per_batch=1)
    stream_earned.stream_earned_media_long(spark, f"{src}/*", out, cp, files_per_batch=1)
    expected = earned_media.earned_media_long(earned_media.earned_media_wide(full, report=False))
    assert as_multiset(stream_earned.read_earned_media_long(spark, out).collect()) == as_multiset(expected.collect())


def test_weekly_stream_stopped_mid_way_resumes(spark, data_dir):
    import time

    root = f"{data_dir}/sf0.001"
    full, batches = arrivals(spark, root, "funnel_orders", parts=4)
    src = tempfile.mkdtemp(prefix="feedprep-test-src-")
    table, cp = tempfile.mkdtemp() + "/t", tempfile.mkdtemp() + "/cp"
    for i, b in enumerate(batches):
        b.write.parquet(f"{src}/part{i}")
    q = stream_sales.stream_weekly_sales(spark, f"{src}/*", table, cp, files_per_batch=1, available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not (q.lastProgress and q.lastProgress["batchId"] >= 0):
        time.sleep(0.5)
    q.stop()
    stream_sales.stream_weekly_sales(spark, f"{src}/*", table, cp, files_per_batch=1)
    assert as_multiset(stream_sales.read_weekly_sales_table(spark, table).collect()) == as_multiset(
        sales.weekly_sales(full).collect()
    )


def test_ingest_reads_only_the_months_of_the_batch(spark):
    from feedprep import schemas

    def doc(seconds: int, n: int):
        return (f"{seconds:08x}{n:016x}", f"S{n}", "Online", "ST", "CL", "PKG", 24.0, "Active", None, None, None, None)

    coll = tempfile.mkdtemp(prefix="feedprep-test-coll-") + "/c"
    january, june = 1704067200, 1717200000
    first = spark.createDataFrame([doc(january, 1), doc(june, 2)], schemas.FUNNEL_ORDERS)
    stream_sales.ingest_batch(first, coll)
    # A damaged month that the next batch has no part in isn't read.
    for path in glob.glob(f"{coll}/_month=2024-01/*"):
        with open(path, "wb") as f:
            f.write(b"made up for the test: not a Parquet file")
    stream_sales.ingest_batch(spark.createDataFrame([doc(june, 2), doc(june, 3)], schemas.FUNNEL_ORDERS), coll)
    stored = spark.read.parquet(f"{coll}/_month=2024-06")
    assert sorted(r.funnel_so_no for r in stored.collect()) == ["S2", "S3"]
