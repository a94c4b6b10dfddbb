"""The command-line runner lists jobs and writes a job's result to a new folder."""

from __future__ import annotations

import os

from eventide.__main__ import available_jobs, main


def test_jobs_are_listed(capsys):
    main(["list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"top_products", "views_per_minute", "dashboard_panels", "stream_views_per_minute"} <= listed
    assert listed == set(available_jobs())


def test_run_writes_the_result(spark, sf001, tmp_path):
    out = str(tmp_path / "top")
    main(["run", "top_products", sf001, "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, 21))
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
