"""Clawback of commission after an early deactivation.

For each month the deactivations are netted (a reactivation cancels a
deactivation of the same phone, customer or seller), the survivors that
belong to a position named by some active rule are banded by tenure, and
each is priced by the last active rule (in ``rule_order``) whose non-blank
criteria all match. Exemptions come first:

==========================================  ======  ===============================
condition                                   amount  type
==========================================  ======  ===============================
short-term pricing-desk flag = 1            0       'Factor MP < 18M'
commission = 0 (null is not 0)              0       'No comisiono'
rule type COMISION_UNITARIA                 -unit commission x executive access x f
rule type ACCESS                            -access x f x pricing-desk factor
no rule                                     0       null
==========================================  ======  ===============================

``f`` is the rule's reversal factor times its capture weight; a null operand
gives a null amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.functions.codes import parent_code
from commispark.functions.dates import elapsed_days, tenure_band
from commispark.operators.netting import NettingSpec, net_movements, ranked_survivors, survivors
from commispark.operators.rows import fold_by_key
from commispark.operators.rules import active_rules, last_matching_rule, rules_array

# Clawback rule types and the label each one writes.
UNIT_COMMISSION = "COMISION_UNITARIA"
ACCESS = "ACCESS"
RULE_TYPES = [UNIT_COMMISSION, ACCESS]
LABEL_UNIT = "REVERSION COMISION UNITARIA"
LABEL_ACCESS = "REVERSION ACCESS PURO"
LABEL_SHORT_TERM = "Factor MP < 18M"
LABEL_NO_COMMISSION = "No comisiono"

# Rule columns compared with the deactivation (rule column -> fact column).
CRITERIA = {
    "posicion_empl": "posicion_empl",
    "rango_desactivacion": "rango_desactivacion",
    "pack_chip": "pack_chip",
    "portabilidad": "portabilidad",
    "categoria_motivo_deac": "categoria_motivo_deac",
    "categoria_tecnologiaequipo": "categoria_tecnologiaequipo",
}

# Deactivation columns that the price depends on.
PRICE_COLUMNS = ["fec_activ", "fecha_proceso", *(c for c in CRITERIA.values() if c != "rango_desactivacion"),
                 "tiene_factor_mesa_p_menor18m", "comision", "comision_unitaria", "access_ejecutivo", "access",
                 "factor_mesa_precios"]

CLAWBACK_NETTING = NettingSpec(
    sign="deac",
    levels=("telefono", "codigo_padre", "vendedor_activacion"),
    period="periodo_",
    order=(("deac", False), ("telefono", True), ("line_no", True)),
)


def checked_rules(rules: DataFrame) -> DataFrame:
    """Active clawback rules, failing the query on an unknown rule type."""
    act = active_rules(rules)
    bad = ~F.coalesce(F.col("tipo_reversion").isin(*RULE_TYPES), F.lit(False))
    return act.withColumn("tipo_reversion", F.when(
        bad, F.raise_error(F.concat(F.lit("unknown clawback rule type: "),
                                    F.coalesce(F.col("tipo_reversion"), F.lit("null")))))
        .otherwise(F.col("tipo_reversion")))


def clawback_rules_column(rules: DataFrame) -> Column:
    """The checked active rules as one ordered array (see ``operators.rules``)."""
    prepared = checked_rules(rules).withColumn(
        "factor", F.col("factor_reversion") * F.col("peso_captura"))
    return rules_array(prepared, "rule_order", [*CRITERIA, "tipo_reversion", "factor"])


def with_tenure(df: DataFrame) -> DataFrame:
    """Add ``dias_desactivados`` and ``rango_desactivacion``."""
    days = elapsed_days(F.col("fec_activ"), F.col("fecha_proceso"))
    return (df.withColumn("dias_desactivados", days)
            .withColumn("rango_desactivacion", tenure_band(F.col("dias_desactivados"))))


def with_matched_rule(df: DataFrame, rules: Column, name: str = "_rule") -> DataFrame:
    """Add the last matching rule struct (or null) as column ``name``."""
    criteria = {rule_col: F.col(fact_col) for rule_col, fact_col in CRITERIA.items()}
    return df.withColumn(name, last_matching_rule(rules, criteria))


def price(df: DataFrame, rule: Column) -> DataFrame:
    """Add ``reversion`` and ``tipo_reversion`` from the matched rule and exemptions."""
    f = rule["factor"]
    kind = rule["tipo_reversion"]
    short_term = F.col("tiene_factor_mesa_p_menor18m") == 1
    no_commission = F.col("comision") == 0
    unit_amount = -F.col("comision_unitaria") * F.col("access_ejecutivo") * f
    access_amount = -F.col("access") * f * F.col("factor_mesa_precios")
    amount = (F.when(short_term, F.lit(0.0))
              .when(no_commission, F.lit(0.0))
              .when(kind == UNIT_COMMISSION, unit_amount)
              .when(kind == ACCESS, access_amount)
              .otherwise(F.lit(0.0)))
    label = (F.when(short_term, F.lit(LABEL_SHORT_TERM))
             .when(no_commission, F.lit(LABEL_NO_COMMISSION))
             .when(kind == UNIT_COMMISSION, F.lit(LABEL_UNIT))
             .when(kind == ACCESS, F.lit(LABEL_ACCESS))
             .otherwise(F.lit(None).cast("string")))
    return df.withColumns({"reversion": amount, "tipo_reversion": label})


def net_deactivations(deactivations: DataFrame, columns: list[str] | None = None, keep_levels: bool = True) -> DataFrame:
    """Deactivations that survive netting, with ``codigo_padre``."""
    return net_movements(deactivations.withColumn("codigo_padre", parent_code(F.col("codigo"))),
                         CLAWBACK_NETTING, columns, keep_levels)


def netting_counts(deactivations: DataFrame) -> DataFrame:
    """Rows per month that survive each level of netting, and the seller's cap."""
    spec = CLAWBACK_NETTING
    rows = deactivations.withColumn("codigo_padre", parent_code(F.col("codigo"))).select(*spec.columns())
    first = survivors(rows.select(spec.period, spec.levels[0], spec.sign), spec, 1).groupBy(spec.period).agg(
        F.count(F.lit(1)).alias("after_phone"))
    # The rows that are ranked for the cap tell the other counts.
    others = ranked_survivors(rows, spec).groupBy(spec.period).agg(
        F.count(F.lit(1)).alias("after_parent"), F.count_if(F.col("_net") != 0).alias("after_seller"),
        F.count_if(F.col("_pos") <= F.col("_net")).alias("after_cap"))
    return fold_by_key([first, others], [spec.period])


def compute_clawbacks(deactivations: DataFrame, rules: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Priced clawback rows: the netted deactivations of ruled positions.

    Returns every input column plus ``codigo_padre``, ``dias_desactivados``,
    ``rango_desactivacion``, ``reversion``, ``tipo_reversion`` and ``factor``.
    If ``columns`` names the wanted ones, only these and those that netting of
    sellers uses are returned. A price depends on its own row alone, so all rows are priced
    first: netting then moves the results, not everything they follow from.
    """
    rules_col = F.col("_rules")
    listed = with_tenure(deactivations).withColumn("_rules", clawback_rules_column(rules))
    ruled = F.exists(rules_col, lambda r: r["posicion_empl"] == F.col("posicion_empl"))
    priced = price(with_matched_rule(listed.withColumn("_ruled", ruled), rules_col), F.col("_rule"))
    priced = priced.withColumn("factor", F.col("_rule")["factor"]).drop("_rule", "_rules")
    return net_deactivations(priced, columns if columns is None else [*columns, "_ruled"], keep_levels=False).where("_ruled").drop("_ruled")
