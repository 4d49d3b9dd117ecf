"""The command line lists every job and runs one into a Parquet folder."""

from __future__ import annotations

import os

from shopsight.__main__ import available_jobs, main

from .conftest import data_dir


def test_every_job_is_listed():
    jobs = available_jobs()
    assert {"category_top10", "page_flow_conversion", "ad_blacklist", "validate_actions",
            "session_path_funnel"} <= set(jobs)
    assert "run_running_totals" not in jobs


def test_run_writes_the_result(spark, scratch):
    out = os.path.join(scratch, "top")
    main(["run", "product_top10", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 10
