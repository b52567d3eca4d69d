"""Monthly sales metrics per seller, service and file."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commispark.functions.codes import movement_sign, parent_code
from commispark.functions.dates import parse_any_date, period_key


def seller_month_gross(sales: DataFrame) -> DataFrame:
    """Signed gross, row count and fee total per (month, seller); null sellers dropped."""
    return (sales.where(F.col("vendedor").isNotNull())
            .withColumn("periodo_", period_key(F.col("fecha_proceso")))
            .groupBy("periodo_", "vendedor")
            .agg(F.sum(movement_sign(F.col("estado"))).cast("long").alias("gross"),
                 F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.col("access").cast("decimal(38,12)")).cast("double"),
                            F.lit(0.0)).alias("access_total")))


def top_sellers(gross: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest gross each month (ties: seller ascending).

    ``gross`` has one row per (month, seller), so each month's window holds at
    most its sellers; Spark also applies the ``rank <= k`` limit per task
    before the shuffle.
    """
    w = Window.partitionBy("periodo_").orderBy(F.col("gross").desc(), F.col("vendedor").asc())
    return (gross.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("periodo_", F.col("rank").cast("int"), "vendedor", "gross"))


def churn_by_seller_month(sales: DataFrame, deactivations: DataFrame) -> DataFrame:
    """Deactivations against signed sales per (month, activating seller)."""
    s = (sales.where(F.col("vendedor").isNotNull())
         .groupBy(period_key(F.col("fecha_proceso")).alias("periodo_"), "vendedor")
         .agg(F.sum(movement_sign(F.col("estado"))).cast("long").alias("sales")))
    d = (deactivations.where(F.col("vendedor_activacion").isNotNull())
         .groupBy("periodo_", F.col("vendedor_activacion").alias("vendedor"))
         .agg(F.coalesce(F.sum("deac"), F.lit(0)).cast("long").alias("deacs")))
    joined = s.join(d, ["periodo_", "vendedor"], "full_outer")
    sales_n = F.coalesce(F.col("sales"), F.lit(0)).cast("long")
    deacs_n = F.coalesce(F.col("deacs"), F.lit(0)).cast("long")
    return joined.select(
        "periodo_", "vendedor", sales_n.alias("sales"), deacs_n.alias("deacs"),
        F.when(sales_n != 0, deacs_n.cast("double") / sales_n.cast("double")).alias("ratio"))


def file_month(source_file: str = "source_file"):
    """yyyymm of a delivered file from its first six characters."""
    return F.substring(F.col(source_file), 1, 6).try_cast("int")


def late_rows_by_file(sales: DataFrame) -> DataFrame:
    """Rows and late rows (process month before the file month) per delivered file."""
    late = period_key(F.col("fecha_proceso")) < file_month()
    return sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late"))


def repeated_rows(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Keys delivered more than once, with their number of copies."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def addon_revenue_by_service_month(addons: DataFrame) -> DataFrame:
    """Fee total, rows and distinct contracts per (month, service)."""
    return (addons.groupBy(period_key(F.col("action_date")).alias("periodo_"), "service")
            .agg(F.coalesce(F.sum(F.col("accessreal").cast("decimal(38,12)")).cast("double"),
                            F.lit(0.0)).alias("total"),
                 F.count(F.lit(1)).alias("rows"),
                 F.countDistinct("contrato").alias("contracts")))


def approx_customers_by_seller_month(sales: DataFrame, log2_registers: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct parent customers per (month, seller).

    The sketch of a group grows with its customers, up to ``2 ** log2_registers``
    registers (a standard error of 0.7%), so many small groups take little memory.
    """
    # Sketches leave out empty text, but an empty code is a customer as well.
    customer = F.concat(F.lit("="), parent_code(F.col("codigo")))
    return (sales.where(F.col("vendedor").isNotNull())
            .groupBy(period_key(F.col("fecha_proceso")).alias("periodo_"), "vendedor")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(customer, log2_registers)).alias("customers")))


def approx_fee_quantiles_by_plan(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the monthly fee per rate plan.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the data, with rank error at most ``n / accuracy``.
    """
    q = F.percentile_approx("access", [0.5, 0.9], accuracy)
    return (sales.where(F.col("plan_tarifario").isNotNull() & F.col("access").isNotNull())
            .groupBy("plan_tarifario")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
            .select("plan_tarifario", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "n"))


def bad_date_rows(sales: DataFrame, column: str = "fec_desactiva") -> DataFrame:
    """Rows whose non-empty date text parses under none of the accepted forms."""
    text = F.col(column)
    return sales.where(text.isNotNull() & (F.trim(text) != "") & parse_any_date(text).isNull())
