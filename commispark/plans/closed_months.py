"""Closed months: what late rows change, the payout files, and filling the histories from all deliveries."""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.codes import movement_sign, parent_code
from commispark.functions.dates import period_key
from commispark.functions.money import exact_total, round_half_even
from commispark.functions.text import INGEST_STRIP, scrub_string_columns
from commispark.operators import commissions as cm
from commispark.operators.netting import net_movements
from commispark.plans import table_jobs
from commispark.session import cut_lineage, history_path, warehouse_dir
from commispark.sinks import history as hist
from commispark.sinks import run_log
from commispark.sinks.versions import BATCH
from commispark.sources.tables import read_table

CLOSED, NOW = "closed", "now"
# Sales of this unit are paid on access and package fee only.
UNIT_WITHOUT_EXTRAS = "GERENCIA PYMES"


def restate_closed_months(spark: SparkSession, root: str) -> DataFrame:
    """Per month and seller, the netted sales as the month was closed and as they are known now.

    Rows delivered late count only now. A late reversal can therefore remove a
    line that was already paid. Both states are netted in one pass: a row takes
    part once for each state it belongs to, and the state is part of the month.
    """
    sales = read_table(spark, root, "activations")
    late = F.coalesce(table_jobs.is_late(), F.lit(False))
    states = F.when(late, F.array(F.lit(NOW))).otherwise(F.array(F.lit(CLOSED), F.lit(NOW)))
    rows = sales.select(
        "telefono", "vendedor", "line_no", "access", parent_code(F.col("codigo")).alias("codigo_padre"),
        movement_sign(F.col("estado")).alias("signo"), period_key(F.col("fecha_proceso")).alias("_month"),
        F.explode(states).alias("_state")).withColumn("periodo_", F.struct("_month", "_state"))
    kept = net_movements(rows, cm.SALES_NETTING, ["access"])
    of = lambda state: F.col("periodo_._state") == state
    total = lambda state: F.coalesce(exact_total(F.when(of(state), F.col("access"))), F.lit(0.0))
    return kept.groupBy(F.col("periodo_._month").alias("periodo_"), "vendedor").agg(
        F.count_if(of(CLOSED)).alias("lines_closed"), F.count_if(of(NOW)).alias("lines_now"),
        total(CLOSED).alias("access_closed"), total(NOW).alias("access_now"))


def processed_sales(sales: DataFrame, rules: DataFrame, patches: dict[str, DataFrame]) -> DataFrame:
    """Sales with commissionable gross, unit commission, total fee and the rows of their contract in the month."""
    periods = sales.withColumn("periodo_", period_key(F.col("fecha_proceso")))
    enriched = table_jobs.enrich_sales(cm.flag_gross_exclusions(periods, rules), patches)
    value = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    extras = F.when(F.col("gerencia2").eqNullSafe(UNIT_WITHOUT_EXTRAS), F.lit(0.0)).otherwise(
        value("accessbolsa") + value("accesslicencia"))
    per_contract = periods.groupBy("contrato", "periodo_").agg(F.count(F.lit(1)).alias("contract_rows"))
    return enriched.join(per_contract, ["contrato", "periodo_"]).select(
        "periodo_", "line_no", "contrato", "vendedor", "grosscomision", "comision_unitaria",
        (value("access") + value("accesspaquete") + extras).alias("access_total"), "contract_rows")


def export_processed_sales(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """The closed sales of every month (or one), written as ``processed_sales_<month>.csv`` for the payout sheets."""
    sales = read_table(spark, root, "activations")
    if month:
        sales = sales.where(period_key(F.col("fecha_proceso")) == month)
    rows = cut_lineage(processed_sales(sales, read_table(spark, root, "gross_rules"),
                                       table_jobs.sales_enrichment_patches(spark, root)))
    folder = posixpath.join(warehouse_dir(spark), "exports")
    written = hist.export_csv_by(rows, "periodo_", lambda m: posixpath.join(folder, f"processed_sales_{m}.csv"))
    run_log.record(spark, "export_processed_sales", "processed_sales", written)
    return rows


def backfill_histories(spark: SparkSession, root: str) -> DataFrame:
    """Set up the sales, deactivation, package and add-on histories from all months delivered so far.

    Each history appears whole or not at all, and takes the place of what it held
    before, so a rerun gives the same. Returns the run log, which is also stored
    as ``backfill_log``: rows per history and month, those of them that came late,
    and repeated rows.
    """
    cleaned = lambda name: scrub_string_columns(read_table(spark, root, name), INGEST_STRIP)
    month_of = lambda c: period_key(F.col(c))
    came = F.when(table_jobs.is_late(), F.lit(table_jobs.LATE_BATCH)).otherwise(F.lit(hist.MONTH_BATCH))
    loads = {
        "ventas": ("sales_history", table_jobs.stamp_sales(read_table(spark, root, "activations")).withColumn(BATCH, came)
                   .select(*table_jobs.SALES_HISTORY_COLUMNS, BATCH)),
        "deacs": ("deactivation_history", cleaned("deactivations").withColumn("fecha_actualizacion", F.localtimestamp())),
        "paquetes": ("package_history", cleaned("packages").withColumns({
            "accesspaquete": round_half_even(F.col("accesspaquete")), "periodo_": month_of("action_date")})
            .select(*table_jobs.PACKAGE_HISTORY_COLUMNS)),
        "ventas_ssaa": ("addon_history", cleaned("addons").withColumn("periodo_", month_of("action_date"))
                        .select(*table_jobs.ADDON_HISTORY_COLUMNS)),
    }
    logs = []
    for name, (table, rows) in loads.items():
        path = history_path(spark, table)
        run_log.record(spark, "backfill_histories", table, hist.replace_table(rows, path, hist.PERIOD))
        stored = hist.read_history(spark, path, with_batch=True)
        logs.append(stored.groupBy(F.lit(name).alias("tabla"), "periodo_").agg(
            F.count(F.lit(1)).alias("rows_written"), F.count_if(F.col(BATCH) == table_jobs.LATE_BATCH).alias("rows_late"),
            (F.count(F.lit(1)) - F.count_distinct("line_no")).alias("rows_repeated")))
    path = history_path(spark, "backfill_log")
    hist.replace_table(reduce(DataFrame.unionByName, logs), path)
    return hist.read_history(spark, path)
