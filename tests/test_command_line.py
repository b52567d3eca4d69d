"""The command line runs a job by name and saves its result."""

import os

import pytest

from commispark.__main__ import main, run
from commispark.plans.catalog import JOBS
from commispark.plans import clawback_jobs


def test_catalog_names_library_jobs():
    assert JOBS["clawbacks"] is clawback_jobs.clawbacks
    assert all(callable(fn) for fn in JOBS.values())


def test_run_writes_the_job_result(spark, small_root, scratch_dir):
    out = os.path.join(scratch_dir, "claw")
    run(spark, "clawbacks_by_seller_month", small_root, out)
    saved = spark.read.parquet(out)
    expected = clawback_jobs.clawbacks_by_seller_month(spark, small_root)
    assert saved.columns == expected.columns
    assert saved.exceptAll(expected).count() == 0 and expected.exceptAll(saved).count() == 0
    with pytest.raises(Exception):
        run(spark, "clawbacks_by_seller_month", small_root, out)


def test_unknown_job_and_listing(spark, small_root, scratch_dir, capsys):
    with pytest.raises(SystemExit):
        run(spark, "no_such_job", small_root, os.path.join(scratch_dir, "x"))
    main(["--list"])
    assert "clawbacks" in capsys.readouterr().out.split()
