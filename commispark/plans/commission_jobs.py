"""Commission jobs: netting, bundles, add-ons, gross exclusions, unit commissions,
and the per-seller commission base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.dates import period_key
from commispark.functions.money import exact_total
from commispark.operators import clawbacks as cb
from commispark.operators import commissions as cm
from commispark.operators.rows import fold_by_key
from commispark.sources.tables import read_table


def net_sales_movements(spark: SparkSession, root: str) -> DataFrame:
    """Activations netted per month by phone, parent code and seller."""
    netted = cm.net_sales(read_table(spark, root, "activations"), ["contrato"])
    return netted.select("periodo_", "line_no", "contrato", "telefono", "codigo_padre", "vendedor", "signo")


def net_packages(spark: SparkSession, root: str) -> DataFrame:
    """Package movements netted per month by service, phone, parent code and credited seller."""
    netted = cm.net_packages(read_table(spark, root, "packages"), ["contrato"])
    return netted.select("periodo_", "line_no", "contrato", "service", "ganadoporvoz", "accesspaquete")


def allocate_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Bundle minutes value spread evenly over each account's contracts."""
    return cm.allocate_bundles(read_table(spark, root, "bundles"))


def sum_addons(spark: SparkSession, root: str) -> DataFrame:
    """Rounded add-on license fee total per contract."""
    return cm.sum_addons(read_table(spark, root, "addons"))


def exclude_gross(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose commissionable gross an active exclusion rule set to zero."""
    rows = cm.excluded_gross(read_table(spark, root, "activations"), read_table(spark, root, "gross_rules"))
    return rows.select("line_no", "contrato", "estado", "fecha_proceso", "grosscomercial", "grosscomision")


def unit_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Unit commission per contract: last non-zero row in input order."""
    return cm.unit_commissions(read_table(spark, root, "deactivations"))


def prepare_sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Sales stamped with period, commissionable gross, portability and parsed date."""
    rows = cm.prepare_sales_facts(read_table(spark, root, "activations"))
    return rows.select("line_no", "contrato", "periodo_", "grosscomision", "portabilidad", "fec_desactiva_ts")


def package_net_by_service_month(spark: SparkSession, root: str) -> DataFrame:
    """Net package lines and rounded fee per service and month."""
    rows = net_packages(spark, root)
    return (rows.groupBy("periodo_", "service")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.col("accesspaquete").cast("decimal(38,2)")).cast("double"),
                            F.lit(0.0)).alias("fee")))


def bundle_value_by_account(spark: SparkSession, root: str) -> DataFrame:
    """Allocated bundle value and contract count per account."""
    rows = allocate_bundles(spark, root)
    return (rows.groupBy("cuenta")
            .agg(F.count(F.lit(1)).alias("contracts"),
                 F.coalesce(F.sum(F.col("accessbolsa").cast("decimal(38,2)")).cast("double"),
                            F.lit(0.0)).alias("total")))


def gross_exclusion_by_division(spark: SparkSession, root: str) -> DataFrame:
    """Commercial versus commissionable gross per division and month."""
    flagged = cm.flag_gross_exclusions(read_table(spark, root, "activations"),
                                       read_table(spark, root, "gross_rules"))
    return (flagged.withColumn("periodo_", period_key(F.col("fecha_proceso")))
            .groupBy("periodo_", "division")
            .agg(F.coalesce(F.sum("grosscomercial"), F.lit(0)).cast("long").alias("comercial"),
                 F.coalesce(F.sum("grosscomision"), F.lit(0)).cast("long").alias("comisionable"),
                 F.count_if(F.col("excluido")).alias("excluded")))



def exclusion_rule_hits(spark: SparkSession, root: str) -> DataFrame:
    """Sales and commercial gross matched per month and active exclusion rule.

    For reviewing the rule table: how many sales of each process month every
    active rule matches and how much commercial gross it zeroes. A sale
    matched by several rules counts under each of them.
    """
    hits = cm.gross_rule_hits(read_table(spark, root, "activations"), read_table(spark, root, "gross_rules"))
    return (hits.groupBy(period_key(F.col("fecha_proceso")).alias("periodo_"), "rule_id")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.coalesce(F.sum("grosscomercial"), F.lit(0)).cast("long").alias("gross_comercial")))

# Output columns of the seller commission base, after ``periodo_`` and ``vendedor``.
SELLER_BASE_COLUMNS = ["net_sales_lines", "gross_comisionable", "access_total", "package_lines",
                       "package_fee", "clawback_lines", "clawback_total"]
_SELLER_BASE_AMOUNTS = {"access_total", "package_fee", "clawback_total"}


def seller_commission_base(spark: SparkSession, root: str) -> DataFrame:
    """Per month and seller, what the commission is computed from.

    * sales credited to ``vendedor`` after netting: lines, commissionable
      gross (exclusion rules applied) and monthly fee total;
    * package movements credited to ``ganadoporvoz`` after netting: lines and
      rounded fee total;
    * priced clawbacks charged to ``vendedor_activacion``: lines and amount.

    Rows without a seller are left out. Each part is aggregated per
    ``(month, seller)`` with map-side combining and the parts are folded into
    one row per seller and month; a seller missing from a part shows 0 there.
    """
    sales = cm.net_sales(cm.flag_gross_exclusions(read_table(spark, root, "activations"), read_table(spark, root, "gross_rules")),
                         ["grosscomision", "access"])
    sales_part = (sales.where(F.col("vendedor").isNotNull())
                  .groupBy("periodo_", "vendedor")
                  .agg(F.count(F.lit(1)).alias("net_sales_lines"),
                       F.sum("grosscomision").alias("gross_comisionable"),
                       exact_total(F.col("access")).alias("access_total")))
    package_part = (cm.net_packages(read_table(spark, root, "packages"), [])
                    .where(F.col("ganadoporvoz").isNotNull())
                    .groupBy("periodo_", F.col("ganadoporvoz").alias("vendedor"))
                    .agg(F.count(F.lit(1)).alias("package_lines"),
                         exact_total(F.col("accesspaquete")).alias("package_fee")))
    clawback_part = (cb.compute_clawbacks(read_table(spark, root, "deactivations"),
                                          read_table(spark, root, "clawback_rules"), ["reversion"])
                     .where(F.col("vendedor_activacion").isNotNull())
                     .groupBy("periodo_", F.col("vendedor_activacion").alias("vendedor"))
                     .agg(F.count(F.lit(1)).alias("clawback_lines"),
                          exact_total(F.col("reversion")).alias("clawback_total")))
    folded = fold_by_key([sales_part, package_part, clawback_part], ["periodo_", "vendedor"])

    def out(c: str) -> Column:
        if c in _SELLER_BASE_AMOUNTS:
            return F.coalesce(F.col(c), F.lit(0.0)).alias(c)
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return folded.select("periodo_", "vendedor", *[out(c) for c in SELLER_BASE_COLUMNS])
