"""Commission building blocks over the monthly facts.

* :func:`net_sales` - activations netted against reversals per month.
* :func:`net_packages` - package movements netted per month, fee rounded.
* :func:`allocate_bundles` - value of added bundle minutes spread over the
  contracts of an account.
* :func:`sum_addons` - add-on license fee total per contract.
* :func:`flag_gross_exclusions` - commissionable gross zeroed by exclusion rules.
* :func:`gross_rule_hits` - which exclusion rules matched which sales.
* :func:`unit_commissions` - the unit commission to use per contract.
* :func:`prepare_sales_facts` - period, commissionable gross, portability and
  parsed deactivation date stamped on sales before they are stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.functions.codes import movement_sign, parent_code, portability_flag
from commispark.functions.dates import parse_any_date, period_key
from commispark.functions.money import round_half_even
from commispark.operators.netting import NettingSpec, net_movements
from commispark.operators.rows import keep_last
from commispark.operators.rules import active_rules, matches_any_rule, matching_rules, rules_array

SALES_NETTING = NettingSpec(
    sign="signo",
    levels=("telefono", "codigo_padre", "vendedor"),
    period="periodo_",
    order=(("signo", False), ("telefono", True), ("line_no", True)),
)

PACKAGE_NETTING = NettingSpec(
    sign="signo",
    levels=("service", "phonenumber", "codigo_padre", "ganadoporvoz"),
    period="periodo_",
    order=(("signo", False), ("phonenumber", True), ("line_no", True)),
    broad=("service",),
)

# Sales columns compared with the gross exclusion rules.
GROSS_CRITERIA = ["gerencia2", "canaldeventa", "newsadds", "ruc_10_20", "division"]


def net_sales(activations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Activations surviving netting, with ``periodo_``, ``codigo_padre`` and ``signo``; of the others all or ``columns``."""
    prepared = activations.withColumns({
        "periodo_": period_key(F.col("fecha_proceso")),
        "codigo_padre": parent_code(F.col("codigo")),
        "signo": movement_sign(F.col("estado")),
    })
    return net_movements(prepared, SALES_NETTING, columns)


def net_packages(packages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Package movements surviving netting, ``accesspaquete`` rounded to cents; of the other columns all or ``columns``."""
    columns = columns if columns is None else [*columns, "accesspaquete"]
    prepared = packages.withColumns({
        "periodo_": period_key(F.col("action_date")),
        "codigo_padre": parent_code(F.col("codigo")),
        "signo": movement_sign(F.col("estado")),
    })
    netted = net_movements(prepared, PACKAGE_NETTING, columns)
    return netted.withColumn("accesspaquete", round_half_even(F.col("accesspaquete")))


def allocate_bundles(bundles: DataFrame) -> DataFrame:
    """``(contrato, cuenta, accessbolsa)`` per surviving contract.

    The last row of a contract (by ``line_no``) supersedes earlier ones. The
    bundle value ``precio * (total_min - previous - deactivated minutes)`` is
    divided by the account's number of contracts and rounded last; amounts
    <= 0 are dropped (they still count in the divisor) and null amounts kept.
    """
    latest = keep_last(bundles, ["contrato"], "line_no",
                       ["cuenta", "total_min", "precio", "cant_min_desact", "cant_min_anter"])
    per_account = latest.groupBy("cuenta").agg(F.count(F.lit(1)).alias("_contracts"))
    joined = latest.join(per_account, latest["cuenta"].eqNullSafe(per_account["cuenta"]), "inner") \
        .select(latest["*"], per_account["_contracts"])
    minutes = F.col("total_min") - F.coalesce(F.col("cant_min_anter"), F.lit(0.0)) - F.col("cant_min_desact")
    amount = F.col("precio") * minutes / F.col("_contracts")
    return (joined.withColumn("_amount", amount)
            .where(F.col("_amount").isNull() | (F.col("_amount") > 0))
            .select("contrato", "cuenta", round_half_even(F.col("_amount")).alias("accessbolsa")))


def sum_addons(addons: DataFrame) -> DataFrame:
    """``(contrato, accesslicencia)``: rounded add-on fee total per contract.

    Summed as decimals so the total does not depend on how rows are split
    across tasks; an all-null contract totals 0.
    """
    total = F.sum(F.col("accessreal").cast("decimal(38,12)"))
    return (addons.where(F.col("contrato").isNotNull())
            .groupBy("contrato")
            .agg(F.coalesce(total.cast("double"), F.lit(0.0)).alias("_total"))
            .select("contrato", round_half_even(F.col("_total")).alias("accesslicencia")))


def flag_gross_exclusions(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``excluido`` (some active rule matches) and ``grosscomision``."""
    arr = rules_array(active_rules(rules), "rule_id", GROSS_CRITERIA)
    criteria = {c: F.col(c) for c in GROSS_CRITERIA}
    flagged = sales.withColumn("_rules", arr).withColumn(
        "excluido", matches_any_rule(F.col("_rules"), criteria)).drop("_rules")
    return flagged.withColumn(
        "grosscomision", F.when(F.col("excluido"), F.lit(0)).otherwise(F.col("grosscomercial")))


def gross_rule_hits(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per (sale, active exclusion rule it matches), with ``rule_id``.

    A sale matched by several rules appears once per rule; the rules travel
    as one array, so the sales are neither joined nor shuffled here.
    """
    arr = rules_array(active_rules(rules), "rule_id", GROSS_CRITERIA)
    criteria = {c: F.col(c) for c in GROSS_CRITERIA}
    hits = sales.withColumn("_rules", arr).withColumn(
        "_hit", F.explode(matching_rules(F.col("_rules"), criteria))).drop("_rules")
    return hits.withColumn("rule_id", F.col("_hit")["rule_id"]).drop("_hit")


def excluded_gross(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Sales whose commissionable gross differs from the commercial one."""
    flagged = flag_gross_exclusions(sales, rules)
    differs = F.col("grosscomercial").isNull() | (F.col("grosscomision") != F.col("grosscomercial"))
    return flagged.where(differs)


def unit_commissions(deactivations: DataFrame) -> DataFrame:
    """``(contrato, comision_unitaria)``: zero commissions dropped, then the last row."""
    kept = deactivations.where(~F.col("comision_unitaria").eqNullSafe(F.lit(0.0)))
    return keep_last(kept, ["contrato"], "line_no", ["comision_unitaria"])


def prepare_sales_facts(activations: DataFrame) -> DataFrame:
    """Stamp period, commissionable gross, portability and parsed deactivation date."""
    return activations.withColumns({
        "periodo_": period_key(F.col("fecha_proceso")),
        "grosscomision": F.col("grosscomercial"),
        "portabilidad": portability_flag(F.col("cedente")),
        "fec_desactiva_ts": parse_any_date(F.col("fec_desactiva")),
    })
