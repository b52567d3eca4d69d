"""Clawback jobs: priced clawbacks, per-seller and per-band totals, rule matches, tenure, netting monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.money import exact_total
from commispark.operators import clawbacks as cb
from commispark.sources.tables import read_table

CLAWBACK_COLUMNS = ["periodo_", "line_no", "contrato", "vendedor_activacion", "posicion_empl",
                    "dias_desactivados", "rango_desactivacion", "reversion", "tipo_reversion"]


def clawback_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Priced clawback rows with ``columns`` and those that netting uses."""
    return cb.compute_clawbacks(read_table(spark, root, "deactivations"),
                                read_table(spark, root, "clawback_rules"), columns)


def clawbacks(spark: SparkSession, root: str) -> DataFrame:
    """Net each month's deactivations, band by tenure, price by the last matching rule."""
    return clawback_rows(spark, root, CLAWBACK_COLUMNS).select(*CLAWBACK_COLUMNS)


def clawbacks_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Clawback total, line count and priced lines per month and activating seller."""
    rows = clawback_rows(spark, root, ["tipo_reversion", "reversion"])
    return (rows.groupBy("periodo_", "vendedor_activacion")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.coalesce(F.col("tipo_reversion").startswith("REVERSION"), F.lit(False)))
                 .alias("priced_lines"),
                 F.coalesce(F.sum("reversion"), F.lit(0.0)).alias("reversion_total")))


def clawbacks_by_band_month(spark: SparkSession, root: str) -> DataFrame:
    """Clawback lines and amount per month, tenure band and clawback type.

    Shows how much of a month's clawback comes from early deactivations and
    which pricing (unit commission, access, exemption, no rule) applied; the
    type is null for lines no rule priced.
    """
    rows = clawback_rows(spark, root, ["rango_desactivacion", "tipo_reversion", "reversion"])
    return (rows.groupBy("periodo_", "rango_desactivacion", "tipo_reversion")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(exact_total(F.col("reversion")), F.lit(0.0)).alias("reversion_total")))


def clawback_rule_match(spark: SparkSession, root: str) -> DataFrame:
    """For every deactivation, the last matching active rule before any netting."""
    deacs = cb.with_tenure(read_table(spark, root, "deactivations"))
    arr = cb.clawback_rules_column(read_table(spark, root, "clawback_rules"))
    matched = cb.with_matched_rule(deacs.withColumn("_rules", arr), F.col("_rules"))
    return matched.select("line_no", "rango_desactivacion",
                          F.col("_rule")["rule_order"].alias("rule_order"),
                          F.col("_rule")["tipo_reversion"].alias("tipo_reversion"),
                          F.col("_rule")["factor"].alias("factor"))


def tenure_bands(spark: SparkSession, root: str) -> DataFrame:
    """Whole days from activation to process and the tenure band of each deactivation."""
    deacs = cb.with_tenure(read_table(spark, root, "deactivations"))
    return deacs.select("line_no", F.col("dias_desactivados").alias("dias"), "rango_desactivacion")


def netting_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows surviving each clawback netting level, per month (for monitoring)."""
    deactivations = read_table(spark, root, "deactivations")
    names = ["after_phone", "after_parent", "after_seller", "after_cap"]
    out = deactivations.select("periodo_").distinct().join(cb.netting_counts(deactivations), "periodo_", "left")
    return out.select("periodo_", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
