"""Reporting jobs over the sales, deactivation, add-on and employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.codes import parent_code
from commispark.functions.dates import month_label, period_key
from commispark.functions.text import owner_label
from commispark.operators import sales_metrics as sm
from commispark.sources.tables import read_table


def parent_codes(spark: SparkSession, root: str) -> DataFrame:
    """Parent customer code of every sales row."""
    sales = read_table(spark, root, "activations")
    return sales.select("line_no", "codigo", parent_code(F.col("codigo")).alias("codigo_padre"))


def month_labels(spark: SparkSession, root: str) -> DataFrame:
    """Spanish label of every process month present in sales."""
    periods = read_table(spark, root, "activations").select(
        period_key(F.col("fecha_proceso")).alias("periodo_")).distinct()
    return periods.select("periodo_", month_label(F.col("periodo_")).alias("etiqueta"))


def owner_labels(spark: SparkSession, root: str) -> DataFrame:
    """Owner tag of each employee: first-name initial and first surname."""
    emp = read_table(spark, root, "employees")
    return emp.select("id_empl", owner_label(F.col("nombres"), F.col("apellido_paterno")).alias("etiqueta"))


def seller_month_gross(spark: SparkSession, root: str) -> DataFrame:
    """Signed gross count and fee total per month and seller."""
    return sm.seller_month_gross(read_table(spark, root, "activations"))


def top_sellers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Ten sellers with the highest net gross each month."""
    return sm.top_sellers(seller_month_gross(spark, root), 10)


def churn_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Deactivations against sales per activating seller and month."""
    return sm.churn_by_seller_month(read_table(spark, root, "activations"),
                                    read_table(spark, root, "deactivations"))


def late_rows_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Rows and late rows per delivered sales file."""
    return sm.late_rows_by_file(read_table(spark, root, "activations"))


def repeated_sales_rows(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows delivered more than once."""
    return sm.repeated_rows(read_table(spark, root, "activations"))


def addon_revenue_by_service_month(spark: SparkSession, root: str) -> DataFrame:
    """Add-on fee total, rows and distinct contracts per service and month."""
    return sm.addon_revenue_by_service_month(read_table(spark, root, "addons"))


def approx_customers_by_seller_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per seller and month."""
    return sm.approx_customers_by_seller_month(read_table(spark, root, "activations"))


def approx_access_quantiles_by_plan(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of the monthly fee per rate plan."""
    return sm.approx_fee_quantiles_by_plan(read_table(spark, root, "activations"))
