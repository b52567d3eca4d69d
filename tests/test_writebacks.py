"""Results stored on history rows: only matching rows change, and a rerun gives the same table."""

import os

import pytest
from pyspark.sql import functions as F

from commispark.plans import writebacks
from commispark.session import history_path
from commispark.sinks import versions
from commispark.testing import assert_same_rows

SALES_JOBS = {
    "accessbolsa": writebacks.allocate_bundles, "accesslicencia": writebacks.sum_addons,
    "comision_unitaria": writebacks.unit_commissions, "accesspaquete": writebacks.net_packages,
}


@pytest.fixture()
def warehouse(spark, scratch_dir):
    spark.conf.set("commispark.warehouse.dir", os.path.join(scratch_dir, "wh"))
    yield
    spark.conf.unset("commispark.warehouse.dir")


def test_sales_take_the_values_of_their_contract(spark, small_root, warehouse):
    before = writebacks.sales_history(spark, small_root).collect()
    expected = {}
    for column, job in SALES_JOBS.items():
        rows = job(spark, small_root)
        order = "line_no" if "line_no" in rows.columns else "contrato"
        expected[column] = {r.contrato: r[column] for r in rows.orderBy(F.desc(order)).collect()}
    after = writebacks.sales_history(spark, small_root).collect()
    want = [r.asDict() | {c: values.get(r.contrato) for c, values in expected.items()} for r in before]
    assert sorted(map(repr, (r.asDict() for r in after))) == sorted(map(repr, want))
    assert all(any(r[c] is not None for r in after) for c in SALES_JOBS)
    writebacks.enrich_sales(spark, small_root)
    assert_same_rows(writebacks.sales_history(spark, small_root), after)


def test_excluded_gross_is_stored_by_time_contract_and_state(spark, small_root, warehouse):
    before = writebacks.sales_history(spark, small_root).collect()
    key = lambda r: (r.fecha_proceso, r.contrato, r.estado)
    excluded = {key(r) for r in writebacks.exclude_gross(spark, small_root).collect()}
    after = writebacks.sales_history(spark, small_root).collect()
    assert len(after) == len(before) and excluded
    changed = [r for r in after if r.grosscomision != r.grosscomercial]
    assert changed and {key(r) for r in changed} <= excluded


def test_clawbacks_are_stored_on_their_deactivations(spark, small_root, warehouse):
    columns = ["line_no", "contrato", "periodo_", "rango_desactivacion", "dias_desactivados", "reversion", "tipo_reversion"]
    rows = writebacks.patch_deactivations(spark, small_root)
    stored = writebacks.deactivation_history(spark, small_root).select(*columns).collect()
    assert_same_rows(rows.select(*columns), stored)
    writebacks.clawbacks(spark, small_root)
    assert_same_rows(writebacks.deactivation_history(spark, small_root).select(*columns), stored)


def test_a_new_history_is_written_once_with_its_results(spark, small_root, warehouse):
    for table, job in {"sales_history": writebacks.unit_commissions, "deactivation_history": writebacks.clawbacks}.items():
        job(spark, small_root)
        assert versions.latest(spark, history_path(spark, table)).version == 1
