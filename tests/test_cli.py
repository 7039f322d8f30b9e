"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from feedprep.__main__ import jobs, main


def test_lists_and_runs_a_job(spark, sf001, capsys):
    assert {"weekly_sales", "paid_media_feed", "event_feed", "pricing_feed"} <= set(jobs())
    main(["--list"])
    assert "top_clusters" in capsys.readouterr().out.split()
    out = tempfile.mkdtemp(prefix="feedprep-test-cli-") + "/top"
    main(["top_clusters", "--root", sf001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
