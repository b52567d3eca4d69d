"""Physical-plan properties of the jobs.

* No Python runs inside the jobs (only the workbook decoder uses Python).
* Every window is partitioned: none gathers a whole table in one task.
* Month filters reach the Parquet scan; history reads prune partitions.
"""

import re

import pytest
from pyspark.sql import functions as F

from commispark.plans import (clawback_jobs, commission_jobs, month_close, quality_jobs, report_jobs,
                              scorecard_jobs, table_jobs)
from commispark.sinks import history as hist

JOBS = [
    clawback_jobs.clawbacks, clawback_jobs.clawbacks_by_seller_month, clawback_jobs.clawback_rule_match,
    clawback_jobs.netting_level_counts, commission_jobs.net_sales_movements, commission_jobs.net_packages,
    commission_jobs.allocate_bundles, commission_jobs.sum_addons, commission_jobs.exclude_gross,
    commission_jobs.unit_commissions, commission_jobs.gross_exclusion_by_division, quality_jobs.audit_sales,
    quality_jobs.audit_master_data, report_jobs.top_sellers_by_month, report_jobs.churn_by_seller_month,
    report_jobs.approx_customers_by_seller_month, table_jobs.writeback_clawbacks,
    table_jobs.writeback_sales_enrichment, table_jobs.sales_for_period, scorecard_jobs.scorecard_shared_metrics,
    scorecard_jobs.panel_sections, month_close.month_close_summary, commission_jobs.seller_commission_base,
    commission_jobs.exclusion_rule_hits, clawback_jobs.clawbacks_by_band_month, scorecard_jobs.scorecard_gaps,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_global_window(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    for node in PYTHON_NODES:
        assert node not in plan
    # A window operator prints "Window [functions], [partition keys], [order]".
    for match in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert match.group(1).strip(), "window without partition keys"


def test_month_range_reaches_the_scan(spark, small_root):
    plan = _plan(table_jobs.sales_for_period(spark, small_root, 202406))
    pushed = re.search(r"PushedFilters: \[(.*?)\]", plan).group(1)
    assert "GreaterThanOrEqual(fecha_proceso" in pushed and "LessThan(fecha_proceso" in pushed


def test_month_clawbacks_read_one_month(spark, small_root):
    plan = _plan(table_jobs.deactivations_of_month(spark, small_root, 202406))  # what the netting starts from
    assert "EqualTo(periodo_,202406)" in plan


def test_history_month_read_prunes_partitions(spark, scratch_dir):
    import os
    path = os.path.join(scratch_dir, "h")
    rows = spark.createDataFrame([(1, 202401), (2, 202402)], "id int, periodo_ int")
    for m in (202401, 202402):
        hist.replace_period(rows.where(F.col("periodo_") == m), path, m)
    df = hist.read_history(spark, path).where(F.col("periodo_") == 202402)
    plan = _plan(df)
    assert re.search(r"PartitionFilters: \[.*periodo_.*202402", plan)
    assert [r.id for r in df.collect()] == [2]


def test_projection_is_pruned_at_the_scan(spark, small_root):
    plan = _plan(report_jobs.parent_codes(spark, small_root))
    schema = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"codigo", "line_no"}
