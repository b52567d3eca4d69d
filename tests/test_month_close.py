"""The month close writes the histories, and a stopped one goes on where it was."""

import os

import pytest

from commispark.plans import clawback_jobs, month_close, quality_jobs
from commispark.session import history_path
from commispark.sinks import history as hist
from commispark.testing import assert_same_rows, reference_sql, run_reference


def test_a_stopped_close_goes_on_and_equals_the_references(spark, small_root, scratch_dir, monkeypatch):
    spark.conf.set("commispark.warehouse.dir", os.path.join(scratch_dir, "wh"))
    try:
        month, ran = 202406, []
        steps = month_close._steps

        def counted(*args):
            return {name: lambda name=name, step=step: ran.append(name) or step() for name, step in steps(*args).items()}

        monkeypatch.setattr(month_close, "_steps", counted)
        with monkeypatch.context() as stopped:
            stopped.setattr(quality_jobs, "export_audit_findings", lambda *_: 1 / 0)  # the close is stopped here
            with pytest.raises(ZeroDivisionError):
                month_close.month_close(spark, small_root, month)
        before = len(ran)
        done = month_close.month_close(spark, small_root, month).collect()
        assert ran[before:] == ["audit_findings", "export_clawbacks"] and len(done) == 9
        assert_same_rows(month_close.month_close(spark, small_root, month), done)  # a complete close starts anew
        assert len(ran) == before + 2 + 9

        sales = hist.read_history(spark, history_path(spark, "sales_history"))
        expected = run_reference(f"""
            SELECT s.periodo_, s.line_no, s.grosscomision, s.comision_unitaria FROM ({reference_sql("export_processed_sales")}) s
            JOIN (SELECT DISTINCT line_no, source_file FROM activations) a ON a.line_no = s.line_no
            WHERE s.periodo_ = {month} AND starts_with(a.source_file, '{month}')""", small_root)
        assert_same_rows(sales.select("periodo_", "line_no", "grosscomision", "comision_unitaria"), expected)
        priced = clawback_jobs.clawbacks(spark, small_root).where(f"periodo_ = {month}").select("line_no", "reversion", "tipo_reversion")
        assert_same_rows(hist.read_history(spark, history_path(spark, "clawbacks")).select("line_no", "reversion", "tipo_reversion"), priced.collect())
        exported = spark.read.option("header", True).csv(os.path.join(scratch_dir, "wh", "exports", f"clawbacks_{month}.csv"))
        assert exported.count() == priced.count() == {r.step: r.rows for r in done}["export_clawbacks"]
        ended = run_reference("""SELECT count(*) AS n FROM employees WHERE codigo_inar IN (
            SELECT vendedor FROM (SELECT *, row_number() OVER (PARTITION BY vendedor ORDER BY row_no) AS rn FROM hierarchy)
            WHERE rn = 1 AND estadovendedor = 'Inactivo')""", small_root)
        assert {r.step: r.rows for r in done}["terminations"] == ended.n[0]
    finally:
        spark.conf.unset("commispark.warehouse.dir")
