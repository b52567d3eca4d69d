"""Hand-worked cases of the commission operators."""

import dataclasses

import pytest
from pyspark.sql import functions as F

from commispark.functions.dates import BAND_UP_TO_240, BAND_UP_TO_360
from commispark.operators import clawbacks as cb
from commispark.operators import commissions as cm
from commispark.operators import ranking
from commispark.operators.netting import NettingSpec, net_movements
from commispark.operators.rules import matches_any_rule, rules_array
from commispark.session import cut_lineage

SPEC = NettingSpec(sign="s", levels=("phone", "parent", "seller"), period="p",
                   order=(("s", False), ("phone", True), ("id", True)))


def _netting_rows(spark):
    return spark.createDataFrame([
        (1, "p1", "1.1", "A", 1), (2, "p1", "1.2", "B", -1), (3, "p2", "1.2", "A", 1),
        (4, "p3", "1.2", "A", -1), (5, "p4", "1.3", "A", 1), (6, "p5", "1.3", "A", 1),
        (7, "p6", "1.4", "A", -1), (8, "p7", "1.5", "B", 1), (9, "p8", "1.6", "C", -1)],
        "id int, phone string, parent string, seller string, s int").withColumn("p", F.lit(1))


def test_netting_levels_run_on_survivors(spark):
    kept = sorted(r.id for r in net_movements(_netting_rows(spark), SPEC).collect())
    # Row 8 survives only because row 2 was already cancelled at the phone level.
    assert kept == [5, 8]


def test_netting_reads_its_rows_once(spark, scratch_dir, monkeypatch):
    # Levels that each read the rows again would double the work with every level.
    path, plans = f"{scratch_dir}/rows", []
    _netting_rows(spark).write.parquet(path)

    def store(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return cut_lineage(df)

    monkeypatch.setattr(ranking, "cut_lineage", store)
    kept = net_movements(spark.read.parquet(path), SPEC)
    assert sorted(r.id for r in kept.collect()) == sorted(r.id for r in net_movements(_netting_rows(spark), SPEC).collect())
    assert plans[0].count("FileScan parquet") == 1


def test_levels_with_few_values_cancel_alike(spark):
    rows = _netting_rows(spark).withColumn("phone", F.when(F.col("id") > 2, F.col("phone")))
    broad = dataclasses.replace(SPEC, broad=("phone", "parent"))
    kept = [sorted(r.id for r in net_movements(rows, spec).collect()) for spec in (SPEC, broad)]
    assert kept[0] == kept[1] != []


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_netting_does_not_depend_on_partitioning(spark, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        rows = _netting_rows(spark).repartition(int(partitions))
        kept = sorted(r.id for r in net_movements(rows, SPEC).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert kept == [5, 8]


def test_bundle_allocation(spark):
    bundles = spark.createDataFrame([
        ("acc", "c1", 500.0, 0.1, 0.0, 0.0, 1), ("acc", "c1", 1000.0, 0.1, 100.0, None, 2),
        ("acc", "c2", 100.0, 0.1, 0.0, 200.0, 3), ("acc", "c3", 1000.0, 0.1, None, 0.0, 4)],
        "cuenta string, contrato string, total_min double, precio double, cant_min_desact double, "
        "cant_min_anter double, line_no long")
    got = {r.contrato: r.accessbolsa for r in cm.allocate_bundles(bundles).collect()}
    assert got == {"c1": 30.0, "c3": None}


def test_unit_commission_skips_zero_then_takes_last(spark):
    rows = spark.createDataFrame([("k", 5.0, 1), ("k", 7.0, 2), ("k", 0.0, 3), ("n", None, 1)],
                                 "contrato string, comision_unitaria double, line_no long")
    got = {r.contrato: r.comision_unitaria for r in cm.unit_commissions(rows).collect()}
    assert got == {"k": 7.0, "n": None}


RULES = ("rule_order int, state_rule string, posicion_empl string, rango_desactivacion string, "
         "pack_chip string, portabilidad string, categoria_motivo_deac string, "
         "categoria_tecnologiaequipo string, tipo_reversion string, factor_reversion double, peso_captura double")


def _rules(spark, extra=()):
    return spark.createDataFrame([
        (1, "active", "POS_0", None, None, None, None, None, "ACCESS", 1.0, 0.5),
        (2, "active", "POS_0", BAND_UP_TO_240, "Pack", None, None, None, "COMISION_UNITARIA", 1.0, 0.8),
        (3, "active", "POS_1", BAND_UP_TO_240, None, None, None, None, "ACCESS", 1.0, 0.6),
        (4, "active", "POS_2", BAND_UP_TO_360, None, None, None, None, "COMISION_UNITARIA", 0.5, 0.6),
        (5, "inactive", "POS_3", None, None, None, None, None, "BONO", 1.0, 1.0), *extra], RULES)


def _deactivation(i, position, days, comision=5.0, flag=0):
    from datetime import datetime, timedelta
    proc = datetime(2024, 6, 15, 12, 0, 0)
    activ = None if days is None else proc - timedelta(days=days)
    return (f"c{i}", f"5.{i}.{i:012d}", f"9000000{i:02d}", activ, proc, 1, f"S{i}", position, "Pack", "No",
            None, None, 10.0, 100.0, 2.0, 0.5, comision, flag, 202400 + i, i)


DEACS = ("contrato string, codigo string, telefono string, fec_activ timestamp_ntz, fecha_proceso timestamp_ntz, "
         "deac int, vendedor_activacion string, posicion_empl string, pack_chip string, portabilidad string, "
         "categoria_motivo_deac string, categoria_tecnologiaequipo string, comision_unitaria double, access double, "
         "access_ejecutivo double, factor_mesa_precios double, comision double, tiene_factor_mesa_p_menor18m int, "
         "periodo_ int, line_no long")


def test_clawback_pricing_grid(spark):
    rows = [_deactivation(1, "POS_0", 240), _deactivation(2, "POS_0", 241), _deactivation(3, "POS_2", 360),
            _deactivation(4, "POS_2", 361), _deactivation(5, "POS_1", -5), _deactivation(6, "POS_1", None),
            _deactivation(7, "POS_0", 10, comision=0.0), _deactivation(8, "POS_0", 10, comision=0.0, flag=1),
            _deactivation(9, "POS_3", 10)]
    got = {r.line_no: (r.reversion, r.tipo_reversion)
           for r in cb.compute_clawbacks(spark.createDataFrame(rows, DEACS), _rules(spark)).collect()}
    assert got == {
        1: (-16.0, "REVERSION COMISION UNITARIA"), 2: (-25.0, "REVERSION ACCESS PURO"),
        3: (pytest.approx(-6.0), "REVERSION COMISION UNITARIA"), 4: (0.0, None),
        5: (-30.0, "REVERSION ACCESS PURO"), 6: (0.0, None), 7: (0.0, "No comisiono"),
        8: (0.0, "Factor MP < 18M")}


def test_unknown_active_rule_type_fails(spark):
    rules = _rules(spark, extra=[(6, "active", "POS_9", None, None, None, None, None, "BONO", 1.0, 1.0)])
    deacs = spark.createDataFrame([_deactivation(1, "POS_0", 240)], DEACS)
    with pytest.raises(Exception):
        cb.compute_clawbacks(deacs, rules).collect()


def test_rule_values_swapped_between_columns_do_not_match(spark):
    rules = spark.createDataFrame([(1, "x", "y")], "rule_id long, gerencia2 string, canaldeventa string")
    sales = spark.createDataFrame([("y", "x"), ("x", "y")], "gerencia2 string, canaldeventa string")
    arr = rules_array(rules, "rule_id", ["gerencia2", "canaldeventa"])
    criteria = {"gerencia2": F.col("gerencia2"), "canaldeventa": F.col("canaldeventa")}
    with_rules = sales.withColumn("_r", arr)
    exact = [r.m for r in with_rules.select(matches_any_rule(F.col("_r"), criteria).alias("m")).collect()]
    loose = [r.m for r in with_rules.select(matches_any_rule(F.col("_r"), criteria, any_value=True).alias("m")).collect()]
    assert exact == [False, True]
    assert loose == [True, True]


def test_legend_scope_keeps_matching_empty_and_header_rows(spark):
    from commispark.operators.reports import legend_for_reports
    legend = spark.createDataFrame([
        ("ITEM", "GERENCIA2", "ZONA", "KAM", "ESQUEMA"), ("1", "G1", "Z1", "KAM A", "E1"),
        ("2", "G2", "Z2", "KAM B", "E2"), ("3", None, "Z3", "KAM A", "E3")],
        "item string, gerencia2 string, zona string, kam string, esquema string")
    control = spark.createDataFrame([
        (1, "G1", 1, "R_G1", 2, None), (1, "x", 1, "R_KAM_A", 4, "KAM A"), (0, "G2", 1, "OFF", 2, None)],
        "genflag int, scope string, fileid int, nombre_archivo_destino string, scope_column_id int, "
        "canal_leyenda string")
    got = sorted((r.report, r.item) for r in legend_for_reports(legend, control, 202412).collect())
    assert got == [("202412_R_G1", "1"), ("202412_R_G1", "3"), ("202412_R_G1", "ITEM"),
                   ("202412_R_KAM_A", "1"), ("202412_R_KAM_A", "3"), ("202412_R_KAM_A", "ITEM")]


def test_netting_moves_only_the_wanted_columns(spark, small_root):
    deacs = spark.read.parquet(f"{small_root}/deactivations.parquet")
    every, some = cb.net_deactivations(deacs), cb.net_deactivations(deacs, ["contrato"])
    assert set(some.columns) == {*cb.CLAWBACK_NETTING.columns(), "contrato"}
    assert sorted(map(str, some.collect())) == sorted(map(str, every.select(*some.columns).collect()))


def test_priced_clawbacks_leave_out_the_levels_that_nobody_wants(spark, small_root):
    deacs, rules = (spark.read.parquet(f"{small_root}/{name}.parquet") for name in ("deactivations", "clawback_rules"))
    every, some = cb.compute_clawbacks(deacs, rules), cb.compute_clawbacks(deacs, rules, ["reversion"])
    assert "codigo_padre" not in some.columns
    assert "codigo_padre" in cb.compute_clawbacks(deacs, rules, ["codigo_padre"]).columns
    assert sorted(map(str, some.collect())) == sorted(map(str, every.select(*some.columns).collect()))
