"""Around the clawbacks: their input from sales, what is still to come, and what each rule does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.codes import POSITIVE_STATUSES, portability_flag
from commispark.functions.dates import period_key
from commispark.operators import clawbacks as cb
from commispark.operators.asof import latest_before
from commispark.operators.rows import keep_last
from commispark.operators.rules import matching_rules
from commispark.plans import clawback_jobs
from commispark.session import cut_lineage, history_path
from commispark.sinks import history as hist
from commispark.sinks import run_log
from commispark.sources.tables import read_table


def sales_behind_deactivations(deactivations: DataFrame, activations: DataFrame, employees: DataFrame) -> DataFrame:
    """Every deactivation with the sale it undoes: the latest sale of its contract up to then.

    The sale brings its seller, fee and portability, and the seller's position in
    the employee master. Without a sale these are null.
    """
    sales = activations.where(F.col("estado").isin(*POSITIVE_STATUSES)).select(
        "contrato", "fecha_proceso", F.col("line_no").alias("sale_line_no"), "vendedor", "access",
        portability_flag(F.col("cedente")).alias("portabilidad"))
    rows = latest_before(deactivations.select("line_no", "contrato", "periodo_", "fecha_proceso"), sales,
                         "contrato", "fecha_proceso", "sale_line_no", "sale")
    positions = keep_last(employees.where(F.col("codigo_inar").isNotNull()), ["codigo_inar"], "id_empl", ["posicion_empl"])
    return (rows.join(positions, F.col("sale.vendedor") == F.col("codigo_inar"), "left")
            .select("line_no", "contrato", "periodo_", "sale.sale_line_no", F.col("sale.vendedor").alias("vendedor_activacion"),
                    "posicion_empl", "sale.access", "sale.portabilidad"))


def clawback_input_from_sales(spark: SparkSession, root: str) -> DataFrame:
    """The clawback job's input, found in the sales and stored as the ``clawback_input`` table."""
    rows = sales_behind_deactivations(*(read_table(spark, root, t) for t in ("deactivations", "activations", "employees")))
    path = history_path(spark, "clawback_input")
    run_log.record(spark, "clawback_input_from_sales", "clawback_input", hist.replace_table(rows, path, hist.PERIOD))
    return hist.read_history(spark, path)


def _months_between(first, last):
    """Calendar months from one yyyymm to another."""
    index = lambda month: F.floor(month / 100) * 12 + month % 100
    return (index(last) - index(first)).cast("int")


def provision(clawbacks: DataFrame, first: int, last: int) -> DataFrame:
    """Per month of sale, the clawback charged up to ``last`` and the one to expect in the end.

    Earlier months of sale tell by which factor the total grows at each age (in
    months); what a month of sale has been charged grows by the factors of the
    ages it has yet to reach. The provision is the difference.
    """
    end = F.lit(last)
    counted = clawbacks.withColumn("cohorte", period_key(F.col("fec_activ"))).where(F.col("cohorte").between(first, last))
    age = F.greatest(_months_between(F.col("cohorte"), F.col("periodo_")), F.lit(0))
    added = counted.groupBy("cohorte", age.alias("age")).agg(F.sum(-F.coalesce("reversion", F.lit(0.0))).alias("amount"))
    # From here on there is one row per month of sale: its amounts by age, then their running totals.
    oldest = _months_between(F.col("cohorte"), end)
    by_age = added.groupBy("cohorte").agg(F.collect_list(F.struct("age", "amount")).alias("amounts"))
    totals = by_age.select("cohorte", oldest.alias("k"), F.transform(F.sequence(F.lit(0), oldest), lambda a: F.aggregate(
        "amounts", F.lit(0.0), lambda total, at: total + F.when(at["age"] <= a, at["amount"]).otherwise(0.0))).alias("paid"))
    totals = cut_lineage(totals)
    steps = totals.select("k", F.posexplode("paid").alias("age", "paid"), F.col("paid").alias("all")).where("age > 0")
    growth = steps.groupBy("age").agg(F.try_divide(F.sum("paid"), F.sum(F.get("all", F.col("age") - 1))).alias("factor"))
    factors = growth.select(F.collect_list(F.struct("age", F.coalesce("factor", F.lit(1.0)).alias("factor")))).scalar()
    charged = F.element_at("paid", -1)
    return totals.withColumn("factors", factors).select("cohorte", charged.alias("charged"), F.aggregate(
        F.filter("factors", lambda f: f["age"] > F.col("k")), charged, lambda total, f: total * f["factor"]).alias("expected"))


def clawback_provision(spark: SparkSession, root: str) -> DataFrame:
    """Clawback charged and expected per month of sale, for the provision in the accounts."""
    span = read_table(spark, root, "deactivations").agg(F.min("periodo_"), F.max("periodo_")).first()
    return provision(clawback_jobs.clawback_rows(spark, root, ["fec_activ", "reversion"]), span[0] or 0, span[1] or 0)


def rule_effect(clawbacks: DataFrame, rules: DataFrame) -> DataFrame:
    """Per active rule, the clawback lines it matches and prices, and the total with and without it.

    Without a rule its lines are priced by their next matching rule. Lines whose
    position only this rule names are then no clawbacks at all. ``clawbacks`` is
    read twice.
    """
    amount = lambda c: F.coalesce(c, F.lit(0.0))
    listed = clawbacks.withColumn("_rules", cb.clawback_rules_column(rules))
    criteria = {rule: F.col(fact) for rule, fact in cb.CRITERIA.items()}
    lines = listed.withColumn("_hits", F.array_sort(matching_rules(F.col("_rules"), criteria)))
    lines = lines.withColumn("_naming", F.filter("_rules", lambda r: r["posicion_empl"] == F.col("posicion_empl")))
    # Priced again by the last rule but one.
    lines = lines.withColumn("_now", amount(F.col("reversion")))
    lines = cb.price(lines, F.get("_hits", F.size("_hits") - 2)).withColumn("_next", amount(F.col("reversion")))
    last = F.get("_hits", F.size("_hits") - 1)["rule_order"]
    sole = F.when(F.size("_naming") == 1, F.get("_naming", F.lit(0))["rule_order"])

    def effect(order):
        chosen = order.eqNullSafe(last)
        lost = F.when(order.eqNullSafe(sole), F.col("_now")).when(chosen, F.col("_now") - F.col("_next")).otherwise(0.0)
        return F.struct(order.alias("rule_order"), F.exists("_hits", lambda h: h["rule_order"] == order).alias("matched"),
                        chosen.alias("chosen"), lost.alias("lost"))

    orders = F.array_union(F.transform("_hits", lambda h: h["rule_order"]),
                           F.when(sole.isNotNull(), F.array(sole)).otherwise(F.array().cast("array<int>")))
    per_rule = lines.select(F.explode(F.transform(orders, effect)).alias("e")).groupBy("e.rule_order").agg(
        F.count_if("e.matched").alias("lines_matched"), F.count_if("e.chosen").alias("lines_chosen"), F.sum("e.lost").alias("lost"))
    total = clawbacks.select(amount(F.sum("reversion"))).scalar()
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return (cb.checked_rules(rules).select("rule_order").join(per_rule, "rule_order", "left").withColumn("reversion_now", total)
            .select("rule_order", zero("lines_matched"), zero("lines_chosen"), "reversion_now",
                    (F.col("reversion_now") - amount(F.col("lost"))).alias("reversion_without")))


def clawback_rule_effect(spark: SparkSession, root: str) -> DataFrame:
    """What each active clawback rule matches, prices and adds to the total."""
    columns = [*cb.PRICE_COLUMNS, "rango_desactivacion", "reversion"]
    return rule_effect(cut_lineage(clawback_jobs.clawback_rows(spark, root, columns)), read_table(spark, root, "clawback_rules"))
