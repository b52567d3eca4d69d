"""Scorecard building blocks on small hand-built tables."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from commispark.operators import scorecard as sc
from commispark.operators.ranking import fill_down, position_in_group

LEGEND = "item string, esquema string, captura_1 string, captura_2 string, captura_3 string, " \
         "gestion_1 string, gestion_2 string, desarrollo_1 string, row_no long"
PANEL = "file_name string, sheet_name string, row_no long, datos string, dic_24 string"


def _legend(spark):
    return spark.createDataFrame([
        ("ITEM", "ESQUEMA", "CAPTURA_1", None, None, None, None, None, 0),
        ("1", "REP", "SALES", None, None, None, None, None, 1),
        (None, None, None, None, None, None, None, None, 2),
        ("2500", "PESOS", "0.4", None, None, None, None, None, 3),
    ], LEGEND)


def test_legend_slots_drop_headers_and_footers(spark):
    rows = sc.legend_slots(_legend(spark)).collect()
    assert [(r.item, r.esquema, r.metrica, r.slot, r.familia) for r in rows] == [(1, "REP", "SALES", "captura_1", 1)]


def test_worked_scorecard_case(spark):
    # Invented panel: U1X is an alias of U1, REP is a scheme label, BOSS a donor.
    roster = spark.createDataFrame([("U1", "REP", "KAM NORTH", 0), ("U2", "REP", "KAM NORTH", 1),
                                    ("U3", "REP", None, 2)], "login string, esquema string, kam string, row_no long")
    panel = spark.createDataFrame([
        ("t.xlsx", "CUOTAS", 0, "SALES", None), ("t.xlsx", "CUOTAS", 1, "U1X", "100"),
        ("t.xlsx", "CUOTAS", 2, "REP", "80"),
        ("a.xlsx", "RESULTADOS", 3, "SALES", None), ("a.xlsx", "RESULTADOS", 4, "U1", "90"),
        ("a.xlsx", "RESULTADOS", 5, "U1", "95"), ("a.xlsx", "RESULTADOS", 6, "U2", "#DIV/0!"),
        ("a.xlsx", "RESULTADOS", 7, "BOSS", "70")], PANEL)
    aliases = spark.createDataFrame([("U1X", "U1")], "login_equivalente string, login_real string")
    slots = sc.legend_slots(_legend(spark))
    sections = sc.panel_sections(panel, slots)
    resolved = sc.resolve_aliases(sections, aliases, "datos")
    values = sc.first_values(resolved, "dic_24")
    donors = spark.createDataFrame([("U1", "BOSS"), ("U2", "BOSS")], "login string, donor string")
    long = sc.scorecard_values(roster, slots, values, donors)
    got = {(r.login, r.tipo): r.valor for r in long.collect()}
    assert got == {("U1", "target"): 100.0, ("U1", "actual"): 90.0,
                   ("U2", "target"): 80.0, ("U2", "actual"): 70.0,
                   ("U3", "target"): 80.0, ("U3", "actual"): None}
    wide = sc.pivot_scorecard(long, roster.withColumns(
        {"gerencia2": F.lit(None).cast("string"), "zona": F.lit(None).cast("string"),
         "departamento": F.lit(None).cast("string")}), slots)
    assert [r.login for r in wide.collect()] == ["U1", "U2", "U3"]
    assert "target_1_captura_1" in wide.columns and "actual_1_captura_1" in wide.columns


def test_conflicting_aliases_are_rejected(spark):
    panel = spark.createDataFrame([("A",)], "datos string")
    aliases = spark.createDataFrame([("A", "X"), ("A", "Y")], "login_equivalente string, login_real string")
    with pytest.raises(Exception):
        sc.resolve_aliases(panel, aliases, "datos").collect()


@pytest.mark.parametrize("label,target,clean", [
    ("Gross Adds Obj.", True, "Gross Adds"),
    ("Objetivo Venta TP", True, "Ventas Totales"),
    ("CUOTA Portabilidad - ", True, "Portabilidad"),
    ("Portabilidad (obj)", True, "Portabilidad"),
    ("Objetivos Churn", False, "Objetivos Churn"),
    ("Venta TC", False, "Ventas Totales"),
    ("  Calidad  ", False, "Calidad"),
    ("Recaudo ob. mes", True, "Recaudo  mes"),
])
def test_classify_label(spark, label, target, clean):
    is_target, name = sc.classify_label(F.col("datos"))
    row = spark.createDataFrame([(label,)], "datos string").select(is_target.alias("t"), name.alias("n")).first()
    assert (row.t, row.n) == (target, clean)


def test_headcount_block(spark):
    roster = spark.createDataFrame([("a", "CONSULTOR", "N"), ("b", "CONSULTOR", "N"), ("c", "KAM", "N"),
                                    ("d", "CONSULTOR", None), ("e", "CONSULTOR ", "S")],
                                   "login string, posicion string, kam string")
    got = sorted((r.datos, r.cantidad) for r in sc.headcount(roster, 202412).collect())
    assert got == [("Cantidad de Consultores", None), ("KAM N", 2)]


def test_fill_down_matches_plain_window_when_groups_are_split(spark):
    rows = [("s", i, f"h{i}" if i % 7 == 0 else None) for i in range(1, 400)] + \
           [("t", i, "x" if i == 3 else None) for i in range(1, 10)]
    df = spark.createDataFrame(rows, "g string, o long, v string").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        safe = {(r.g, r.o): r.f for r in fill_down(df, ["g"], "o", "v", "f").collect()}
        plain = {(r.g, r.o): r.f for r in df.withColumn("f", F.last("v", ignorenulls=True).over(
            Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0))).collect()}
        ranked = {(r.g, r.o): r.p for r in position_in_group(df, ["g"], [F.col("o").desc()], "p").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert safe == plain
    assert ranked[("s", 399)] == 1 and ranked[("s", 1)] == 399 and ranked[("t", 9)] == 1


RULES = "rule_order int, nombres string, variable string, metrica string, variable_dato string, " \
        "tipo string, status string, area string"


def test_shared_metric_rules_fill_only_missing_values(spark):
    # Invented roster, panel and rules for the test.
    roster = spark.createDataFrame([("U1", "REP", "KAM NORTH", 0), ("U2", "REP", "KAM NORTH", 1),
                                    ("U3", "REP", "KAM SOUTH", 2)],
                                   "login string, esquema string, kam string, row_no long")
    panel = spark.createDataFrame([
        ("a.xlsx", "RESULTADOS", 1, "SALES", None), ("a.xlsx", "RESULTADOS", 2, "U1", "90"),
        ("a.xlsx", "RESULTADOS", 3, "BOSS", "70"), ("a.xlsx", "RESULTADOS", 4, "CHIEF", "60"),
        ("a.xlsx", "RESULTADOS", 5, "EMPTY", "-")], PANEL)
    rules = spark.createDataFrame([
        (1, "BOSS", "KAM", "SALES", "KAM NORTH", "actual", "Activo", "VD"),
        (2, "CHIEF", "KAM", "SALES", "KAM NORTH", "actual", "Activo", "VD"),
        (3, "EMPTY", "KAM", "SALES", "KAM NORTH", "actual", "Activo", "VD"),
        (4, "BOSS", "ESQUEMA", "SALES", "REP", "actual", "Inactivo", "VD"),
        (5, "BOSS", "KAM", "SALES", "KAM SOUTH", "actual", "Activo", "OTRA")], RULES)
    slots = sc.legend_slots(_legend(spark))
    values = sc.first_values(sc.panel_sections(panel, slots), "dic_24")
    donors = sc.shared_rule_donors(roster, rules, "VD")
    got = {(r.login, r.tipo): r.valor for r in sc.scorecard_with_rules(roster, slots, values, donors).collect()}
    # U1 keeps its own value; U2 takes the last active rule with a value (CHIEF);
    # U3's only rule is in another area; targets have no rule.
    assert got == {("U1", "actual"): 90.0, ("U2", "actual"): 60.0, ("U3", "actual"): None,
                   ("U1", "target"): None, ("U2", "target"): None, ("U3", "target"): None}
    sup = {r.nombres: r.valor for r in sc.lookup_supervisor(values, rules, "VD").collect()}
    assert sup == {"BOSS": 70.0, "CHIEF": 60.0, "EMPTY": None}


def test_scorecard_csv_round_trip_is_exact(spark, small_root, scratch_dir):
    from commispark.plans import scorecard_jobs
    spark.conf.set("commispark.warehouse.dir", scratch_dir)
    try:
        exported = scorecard_jobs.export_scorecard_csv(spark, small_root)
        wide = scorecard_jobs.scorecard_wide(spark, small_root)
        assert exported.columns == wide.columns
        assert exported.count() == wide.count()
        assert exported.exceptAll(wide).count() == 0 and wide.exceptAll(exported).count() == 0
    finally:
        spark.conf.unset("commispark.warehouse.dir")
