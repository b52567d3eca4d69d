"""Streaming jobs reach the batch answers, and restarts neither lose nor duplicate."""

import os
import shutil

import pytest

from commispark.plans import clawback_jobs, report_jobs
from commispark.sinks import history as hist
from commispark.sinks import versions
from commispark.streaming import jobs as st
from commispark.testing import assert_same_rows, reference_sql, run_reference


@pytest.fixture()
def warehouse(spark, scratch_dir):
    spark.conf.set("commispark.warehouse.dir", os.path.join(scratch_dir, "wh"))
    yield os.path.join(scratch_dir, "wh")
    spark.conf.unset("commispark.warehouse.dir")


@pytest.fixture()
def source(small_root, scratch_dir):
    # A private copy of the input folder, so the test can add files to it.
    folder = os.path.join(scratch_dir, "incoming")
    os.makedirs(folder)
    for name in ("activations", "deactivations", "clawback_rules"):
        shutil.copy(os.path.join(small_root, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_sales_stream_files_every_row_once(spark, source, warehouse):
    first = st.stream_sales_files_to_history(spark, source).collect()
    again = st.stream_sales_files_to_history(spark, source).collect()
    expected = run_reference("""
        SELECT line_no, translate(contrato, '"&' || chr(13), '') AS contrato,
               translate(razon_social, '"&' || chr(13), '') AS razon_social,
               translate(vendedor, '"&' || chr(13), '') AS vendedor,
               translate(estado, '"&' || chr(13), '') AS estado, fecha_proceso,
               CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_,
               translate(source_file, '"&' || chr(13), '') AS source_file
        FROM activations""", source)
    assert_same_rows(first, expected)
    assert_same_rows(again, expected)


def test_seller_gross_stream_counts_new_files_once(spark, source, warehouse):
    st.stream_seller_month_gross(spark, source).collect()
    # A second delivery of the same rows under a new file name doubles every total.
    shutil.copy(os.path.join(source, "activations.parquet"), os.path.join(source, "activations_2.parquet"))
    got = st.stream_seller_month_gross(spark, source)
    batch = report_jobs.seller_month_gross(spark, source)
    doubled = batch.selectExpr("periodo_", "vendedor", "gross * 2 AS gross", "lines * 2 AS lines")
    assert_same_rows(got, doubled)
    assert_same_rows(st.stream_seller_month_gross(spark, source), doubled)


def test_clawback_stream_equals_batch_clawbacks(spark, source, warehouse):
    got = st.stream_clawbacks(spark, source)
    expected = run_reference(reference_sql("clawbacks"), source)
    expected = expected[["periodo_", "line_no", "contrato", "reversion", "tipo_reversion"]]
    assert_same_rows(got, expected)
    assert_same_rows(st.stream_clawbacks(spark, source), expected)


@pytest.mark.parametrize("job", [st.stream_sales_files_to_history, st.stream_seller_month_gross, st.stream_clawbacks])
def test_a_backlog_of_files_is_one_batch(spark, small_root, scratch_dir, warehouse, monkeypatch, job):
    for name in ("activations", "deactivations", "clawback_rules"):
        rows = spark.read.parquet(f"{small_root}/{name}.parquet")
        (rows if name == "clawback_rules" else rows.repartition(3)).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    monkeypatch.setattr(st, "checkpoint_dir", lambda _: f"{scratch_dir}/state")
    assert job(spark, f"{scratch_dir}/in").count() > 0
    (stream,) = os.listdir(f"{scratch_dir}/state/streams")
    commits = [f for f in os.listdir(f"{scratch_dir}/state/streams/{stream}/commits") if f.isdigit()]
    assert commits == ["0"]


def test_stream_reads_a_table_of_part_files(spark, small_root, scratch_dir):
    rows = spark.read.parquet(f"{small_root}/activations.parquet")
    rows.repartition(3).write.parquet(f"{scratch_dir}/activations.parquet")
    query = (st.read_stream(spark, scratch_dir, "activations").writeStream.format("memory").queryName("part_files")
             .option("checkpointLocation", f"{scratch_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("part_files").count() == rows.count()


def test_many_files_share_the_folders_of_their_months(spark, source, warehouse, scratch_dir):
    for number in range(3):
        shutil.copy(os.path.join(source, "activations.parquet"), os.path.join(source, f"activations_{number}.parquet"))
    path = os.path.join(scratch_dir, "wh", "sales")
    st.sales_files_to_history(spark, source, path, os.path.join(scratch_dir, "first")).awaitTermination()
    stored = hist.read_history(spark, path)
    parts = versions.latest(spark, path).parts
    assert len(parts) == stored.select("periodo_").distinct().count()
    # A stream without memory of the files delivers them again; one is new.
    rows = stored.count()
    shutil.copy(os.path.join(source, "activations.parquet"), os.path.join(source, "activations_new.parquet"))
    st.sales_files_to_history(spark, source, path, os.path.join(scratch_dir, "second")).awaitTermination()
    assert hist.read_history(spark, path).count() == rows // 4 * 5
