"""History-table semantics: month replacement, appends, keyed updates, snapshots."""

import datetime as dt
import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from commispark.plans import table_jobs
from commispark.sinks import history as hist
from commispark.sinks import versions
from commispark.testing import assert_same_rows, run_reference

SCRUB = "translate({c}, '\"&' || chr(13), '')"

LOADED_SALES = """
WITH m AS (SELECT max(year(fecha_proceso) * 100 + month(fecha_proceso)) AS p FROM activations)
SELECT {contrato}, {codigo}, {razon_social}, {telefono}, {estado}, {vendedor}, {plan_tarifario},
       fec_activ,
       coalesce(
           CASE WHEN regexp_full_match(fd, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN try_strptime(fd, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(fd, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN try_strptime(fd, '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(fd, '\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}')
                THEN try_strptime(fd, '%d/%m/%Y %H:%M') END) AS fec_desactiva,
       fecha_proceso, grosscomercial, grosscomercial AS grosscomision, access,
       {gerencia2}, {canaldeventa}, {newsadds}, {ruc_10_20}, {division}, {cedente},
       CASE WHEN {cedente_raw} IS NULL OR {cedente_raw} = 'No Determinado' THEN 'No' ELSE 'Si' END AS portabilidad,
       {zona}, {tipodoc}, {documento}, line_no, CAST(m.p AS INTEGER) AS periodo_
FROM (SELECT *, translate(fec_desactiva, '"&' || chr(13), '') AS fd FROM activations), m
WHERE starts_with(source_file, CAST(m.p AS VARCHAR))
  AND year(fecha_proceso) * 100 + month(fecha_proceso) = m.p
"""


def _sales_sql():
    cols = ["contrato", "codigo", "razon_social", "telefono", "estado", "vendedor", "plan_tarifario",
            "gerencia2", "canaldeventa", "newsadds", "ruc_10_20", "division", "cedente", "zona",
            "tipodoc", "documento"]
    fmt = {c: SCRUB.format(c=c) + f" AS {c}" for c in cols}
    fmt["cedente_raw"] = SCRUB.format(c="cedente")
    return LOADED_SALES.format(**fmt)


@pytest.fixture()
def warehouse(spark, scratch_dir):
    old = spark.conf.get("commispark.warehouse.dir", None)
    spark.conf.set("commispark.warehouse.dir", os.path.join(scratch_dir, "wh"))
    yield os.path.join(scratch_dir, "wh")
    if old is None:
        spark.conf.unset("commispark.warehouse.dir")
    else:
        spark.conf.set("commispark.warehouse.dir", old)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_sales_month_matches_reference_and_reruns(spark, small_root, odd_root, warehouse, which):
    root = small_root if which == "small" else odd_root
    first = table_jobs.load_sales_month(spark, root, load_time=dt.datetime(2025, 1, 2, 3, 4, 5))
    expected = run_reference(_sales_sql(), root)
    assert_same_rows(first.drop("fecha_actualizacion"), expected)
    assert first.select("fecha_actualizacion").distinct().count() <= 1
    first_rows = first.collect()
    # A rerun replaces the month's files; the earlier lazy read is not reused.
    again = table_jobs.load_sales_month(spark, root, load_time=dt.datetime(2025, 1, 2, 3, 4, 5))
    assert_same_rows(again, first_rows)
    quarantine = hist.read_history(spark, os.path.join(warehouse, "sales_quarantine"))
    assert_same_rows(quarantine.select("line_no", "source_file"), run_reference("""
        WITH m AS (SELECT max(year(fecha_proceso) * 100 + month(fecha_proceso)) AS p FROM activations)
        SELECT line_no, source_file FROM activations, m
        WHERE starts_with(source_file, CAST(p AS VARCHAR)) AND year(fecha_proceso) * 100 + month(fecha_proceso) <> p""", root))


def test_load_deactivations_month_copies_the_month(spark, small_root, warehouse):
    got = table_jobs.load_deactivations_month(spark, small_root, load_time=dt.datetime(2025, 1, 1))
    expected = run_reference("""
        SELECT line_no, deac, comision FROM deactivations
        WHERE periodo_ = (SELECT max(periodo_) FROM deactivations)""", small_root)
    assert_same_rows(got.select("line_no", "deac", "comision"), expected)
    assert got.columns == table_jobs.DEACTIVATION_HISTORY_COLUMNS


def test_replace_period_clears_month_on_empty_batch(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(1, "a", 202401), (2, "b", 202402)], "id int, v string, periodo_ int")
    hist.replace_period(rows.where("periodo_ = 202401"), path, 202401)
    hist.replace_period(rows.where("periodo_ = 202402"), path, 202402)
    hist.replace_period(rows.where("periodo_ = 202402"), path, 202402)
    assert sorted(r.id for r in hist.read_history(spark, path).collect()) == [1, 2]
    hist.replace_period(rows.where("false"), path, 202401)
    assert [r.id for r in hist.read_history(spark, path).collect()] == [2]


def test_replace_period_rejects_rows_of_another_month(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([(1, 202401), (2, 202402)], "id int, periodo_ int")
    with pytest.raises(Exception):
        hist.replace_period(rows, path, 202401)


def test_update_by_key_matches_whole_keys_only(spark):
    target = spark.createDataFrame([(1, "a", 10), (1, "b", 20), (2, "b", 30)], "k1 int, k2 string, v int")
    patch = spark.createDataFrame([(1, "a", 11, 1), (1, "a", 12, 2), (2, "b", None, 3), (3, "c", 99, 4)],
                                  "k1 int, k2 string, v int, ord int")
    got = hist.update_by_key(target, patch, ["k1", "k2"], ["v"], "ord").drop("_touched")
    assert sorted(got.collect()) == sorted([(1, "a", 11), (1, "b", 20), (2, "b", None)])


def test_update_by_key_never_matches_null_keys(spark):
    target = spark.createDataFrame([(None, 1), ("x", 2)], "k string, v int")
    patch = spark.createDataFrame([(None, 9), ("x", 8)], "k string, v int")
    got = hist.update_by_key(target, patch, ["k"], ["v"]).drop("_touched")
    assert sorted(got.collect(), key=str) == sorted([(None, 1), ("x", 8)], key=str)


def test_update_by_month_gives_the_same_rows_and_moves_them_once(spark, monkeypatch):
    monkeypatch.setattr(hist, "TASK_ROWS", 3)
    target = spark.createDataFrame([(k, m, f"note {i}", 0.5) for i in range(3) for m in (202401, 202402, None) for k in ("a", "b", None)],
                                   "k string, periodo_ int, note string, v double")
    patch = spark.createDataFrame([("a", 2, 9.0, "x"), ("a", 1, None, "y"), ("c", 1, 7.0, "z"), (None, 1, 8.0, "z")],
                                  "k string, ord int, v double, w string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = hist.update_by_month(target, patch, ["k"], ["v", "w"], "ord")
        plan = got._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        assert len(re.findall(r"\) Exchange\s+Input[^\n]*\bnote#", plan)) == 1
        expected = hist.update_by_key(target, patch, ["k"], ["v", "w"], "ord").drop("_touched")
        assert got.columns == expected.columns
        assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_patch_rewrites_only_the_months_it_touches(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.createDataFrame([("c1", 1.0, 202401), ("c2", 2.0, 202402)], "contrato string, x double, periodo_ int")
    for m in (202401, 202402):
        hist.replace_period(rows.where(f"periodo_ = {m}"), path, m)
    before = versions.latest(spark, path).parts
    patch = spark.createDataFrame([("c2", 5.0)], "contrato string, x double")
    assert hist.patch_table(spark, path, patch, ["contrato"], ["x"]) == [202402]
    after = versions.latest(spark, path).parts
    assert [month for month, _ in before if before[month, "month"] != after[month, "month"]] == ["202402"]
    got = {r.contrato: r.x for r in hist.read_history(spark, path).collect()}
    assert got == {"c1": 1.0, "c2": 5.0}


def test_replace_table_swaps_whole_snapshot(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    hist.replace_table(spark.createDataFrame([(1,), (2,)], "id int"), path)
    reader = hist.read_history(spark, path)
    hist.replace_table(spark.createDataFrame([(3,)], "id int"), path)
    assert [r.id for r in hist.read_history(spark, path).collect()] == [3]
    assert sorted(r.id for r in reader.collect()) == [1, 2]  # a reader keeps the version it started with
    assert len(versions.unused_folders(spark, path, keep_versions=1)) == 1
    assert versions.unused_folders(spark, path) == []


def test_jobs_that_write_together_keep_each_others_work(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = spark.range(200).selectExpr("id AS contrato", "cast(202401 + id % 3 AS int) AS periodo_")
    hist.create_table(rows, path)
    assert hist.create_table(rows, path) is None
    patches = {name: spark.range(0, 200, step).selectExpr("id AS contrato", f"id + {step} AS {name}")
               for name, step in (("a", 1), ("b", 2), ("c", 5))}
    with ThreadPoolExecutor(4) as pool:
        runs = [pool.submit(hist.patch_table, spark, path, patch, ["contrato"], [name]) for name, patch in patches.items()]
        runs.append(pool.submit(hist.append_rows, rows.where("contrato < 3"), path, "late"))
        for run in runs:
            run.result()
    stored = hist.read_history(spark, path).collect()
    assert len(stored) == 203
    first = {}
    for r in stored:
        first.setdefault(r.contrato, []).append(r)
    for name, step in (("a", 1), ("b", 2), ("c", 5)):
        assert all(any(r[name] == (r.contrato + step if r.contrato % step == 0 else None) for r in rows) for rows in first.values())


def test_rows_appended_again_under_a_name_are_replaced(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    rows = lambda *values: spark.createDataFrame(list(values), "id int, periodo_ int")
    hist.replace_period(rows((1, 202401)), path, 202401)
    for _ in range(2):
        assert hist.append_rows(rows((2, 202401), (3, 202402)), path, "late") == {"202401": 1, "202402": 1}
    assert sorted(r.id for r in hist.read_history(spark, path).collect()) == [1, 2, 3]
    hist.append_rows(rows((4, 202402)), path, "late")
    assert sorted(r.id for r in hist.read_history(spark, path).collect()) == [1, 4]


def test_late_sales_are_added_once(spark, small_root, warehouse):
    from commispark.plans import writebacks
    from commispark.sinks import run_log
    on_time = writebacks.sales_history(spark, small_root).count()
    late = table_jobs.append_late_sales(spark, small_root).count()
    table_jobs.append_late_sales(spark, small_root)
    total = spark.read.parquet(os.path.join(small_root, "activations.parquet")).count()
    assert late and on_time + late == total == writebacks.sales_history(spark, small_root).count()
    logged = run_log.read(spark).where("job = 'append_late_sales'").groupBy("logged_at").agg(F.sum("rows").alias("n")).collect()
    assert [r.n for r in logged] == [late, late]


def test_files_named_by_month_hold_their_rows_once(spark, scratch_dir):
    rows = spark.range(1000).selectExpr("cast(if(id % 10 = 0, 202402, 202401) AS int) AS periodo_", "concat(id, ',\n\"') AS t")
    paths = lambda month: os.path.join(scratch_dir, "out", f"sales_{month}.csv")
    for _ in range(2):  # a second export takes the place of the first
        assert hist.export_csv_by(rows, "periodo_", paths) == {202401: 900, 202402: 100}
    assert sorted(n for n in os.listdir(os.path.join(scratch_dir, "out")) if not n.startswith(".")) == ["sales_202401.csv", "sales_202402.csv"]
    read = spark.read.option("header", True).option("multiLine", True).schema(rows.schema).csv(os.path.join(scratch_dir, "out"))
    assert_same_rows(read, rows)


def test_export_clawbacks_writes_month_csv(spark, small_root, warehouse):
    rows = table_jobs.export_clawbacks_csv(spark, small_root)
    month = rows.first()["periodo_"]
    written = spark.read.option("header", True).csv(os.path.join(warehouse, "exports", f"clawbacks_{month}.csv"))
    assert written.count() == rows.count()
    assert written.columns == rows.columns
    assert os.path.isfile(os.path.join(warehouse, "exports", f"clawbacks_{month}.csv"))


def test_audit_export_counts_match_findings(spark, small_root, warehouse):
    from commispark.plans import quality_jobs
    counts = {r.check_id: r.findings for r in quality_jobs.export_audit_findings(spark, small_root).collect()}
    sales = quality_jobs.audit_sales(spark, small_root).groupBy("check_id").count().collect()
    for r in sales:
        assert counts[r.check_id] == r["count"]
    written = spark.read.parquet(os.path.join(warehouse, "audit_findings", "sales"))
    assert written.count() == sum(r["count"] for r in sales)


def test_rejected_batch_leaves_the_old_month(spark, scratch_dir):
    path = f"{scratch_dir}/months"
    rows = lambda *months: spark.createDataFrame([(i, m) for i, m in enumerate(months)], "id int, periodo_ int")
    assert hist.replace_period(rows(202401, 202401), path, 202401) == 2
    with pytest.raises(Exception, match="row outside month 202401"):
        hist.replace_period(rows(202401, 202402), path, 202401)
    assert hist.read_history(spark, path).count() == 2
    assert hist.replace_period(rows(), path, 202401) == 0
    assert hist.read_history(spark, path, "id int, periodo_ int").count() == 0


def test_export_without_findings(spark, scratch_dir):
    none = spark.createDataFrame([], "check_id string, row int")
    assert hist.export_findings(none, f"{scratch_dir}/findings") == {}
