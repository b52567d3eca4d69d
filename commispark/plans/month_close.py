"""The month close: every monthly step in order, writing the history tables.

1. Load the month's sales, deactivations, package movements and add-ons
   (each replaces its month in its history table).
2. Set termination dates in the employee master from the sales hierarchy.
3. Store bundle value, add-on license total, unit commission and package fee on
   the month's sales, and a commissionable gross of 0 where an exclusion rule matches.
4. Price the month's clawbacks, keep them in ``clawbacks`` and store their columns
   on the month's deactivations.
5. Write the sales and master-data audit findings, partitioned by check.
6. Export the month's clawbacks as CSV.

Every finished step is logged, so a close that was stopped goes on with the step it
was at. Once a close is complete, the next one starts anew; every step replaces what
it wrote before, so that gives the same tables.

:func:`month_close_summary` is the read-only companion used to reconcile a
close: for every month present in the facts it gives the rows and amounts
each step starts from and ends with.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.dates import format_timestamp, period_key
from commispark.functions.money import exact_total
from commispark.functions.text import INGEST_STRIP, scrub_string_columns
from commispark.operators import clawbacks as cb
from commispark.operators import commissions as cm
from commispark.operators.rows import fold_by_key
from commispark.plans import quality_jobs, table_jobs
from commispark.session import cut_lineage, history_path, warehouse_dir
from commispark.sinks import fs
from commispark.sinks import history as hist
from commispark.sources.tables import latest_month, read_table

# Output columns of the close summary, after ``periodo_``; every one is 0 for
# a month a step has no rows in.
SUMMARY_COLUMNS = ["sales_rows", "net_sales_lines", "gross_comercial", "gross_comisionable",
                   "excluded_sales", "deactivation_rows", "clawback_lines", "clawback_total",
                   "package_rows", "net_package_lines", "net_package_fee", "addon_rows", "addon_fee"]
_AMOUNT_COLUMNS = {"clawback_total", "net_package_fee", "addon_fee"}


def _terminations(spark: SparkSession, root: str) -> int:
    path = history_path(spark, "employee_master")
    employees = hist.read_history(spark, path) if hist.table_exists(spark, path) else read_table(spark, root, "employees")
    updated = cut_lineage(hist.update_by_key(employees, table_jobs.termination_patch(read_table(spark, root, "hierarchy")),
                                             ["codigo_inar"], ["fecha_cese"]))
    hist.replace_table(updated.drop("_touched"), path)
    return updated.where("_touched").count()


def _close_sales(spark: SparkSession, root: str, month: int) -> int:
    columns = list(table_jobs.ENRICHMENT_COLUMNS)
    patch = cut_lineage(scrub_string_columns(table_jobs.combine_patches(table_jobs.sales_enrichment_patches(spark, root)), INGEST_STRIP))
    rules = read_table(spark, root, "gross_rules")

    def rebuild(rows: DataFrame) -> DataFrame:
        enriched = hist.update_by_key(rows.drop(*columns), patch, ["contrato"], columns).drop("_touched", "grosscomision")
        return cm.flag_gross_exclusions(enriched, rules).drop("excluido")

    return hist.rewrite_month(spark, history_path(spark, "sales_history"), month, rebuild)


def _clawbacks(spark: SparkSession, root: str, month: int) -> int:
    path = history_path(spark, "deactivation_history")
    deacs = hist.read_history(spark, path).where(F.col("periodo_") == month)
    columns = list(dict.fromkeys(["periodo_", "line_no", "contrato", "fecha_proceso", *table_jobs.CLAWBACK_WRITEBACK_COLUMNS]))
    priced = cut_lineage(cb.compute_clawbacks(deacs, read_table(spark, root, "clawback_rules"), columns).select(*columns))
    hist.rewrite_month(spark, path, month, lambda rows: hist.update_by_key(
        rows, priced, ["contrato"], table_jobs.CLAWBACK_WRITEBACK_COLUMNS, "line_no").drop("_touched"))
    return hist.replace_period(priced, history_path(spark, "clawbacks"), month)


def _export_clawbacks(spark: SparkSession, month: int) -> int:
    rows = hist.read_history(spark, history_path(spark, "clawbacks")).where(F.col("periodo_") == month).select(
        "periodo_", "line_no", "contrato", "reversion", "tipo_reversion", format_timestamp(F.col("fecha_proceso")).alias("fecha_proceso"))
    return hist.export_csv(rows, posixpath.join(warehouse_dir(spark), "exports", f"clawbacks_{month}.csv"))


def _steps(spark: SparkSession, root: str, month: int, load_time: dt.datetime) -> dict[str, Callable[[], int]]:
    """The steps of a close in their order; each returns the rows it wrote."""
    return {
        "load_sales": lambda: table_jobs.load_sales_month(spark, root, month, load_time).count(),
        "load_deactivations": lambda: table_jobs.load_deactivations_month(spark, root, month, load_time).count(),
        "load_packages": lambda: table_jobs.load_packages_month(spark, root, month).count(),
        "load_addons": lambda: table_jobs.load_addons_month(spark, root, month).count(),
        "terminations": lambda: _terminations(spark, root),
        "close_sales": lambda: _close_sales(spark, root, month),
        "clawbacks": lambda: _clawbacks(spark, root, month),
        "audit_findings": lambda: int(quality_jobs.export_audit_findings(spark, root).agg(F.sum("findings")).first()[0] or 0),
        "export_clawbacks": lambda: _export_clawbacks(spark, month),
    }


def month_close(spark: SparkSession, root: str, month: int | None = None,
                load_time: dt.datetime | None = None) -> DataFrame:
    """Run or resume the close of ``month`` (default: the latest sales month); returns the rows that each step wrote."""
    month = month or latest_month(read_table(spark, root, "activations"), period_key(F.col("fecha_proceso")))
    steps = _steps(spark, root, month, load_time or dt.datetime.now().replace(microsecond=0))
    log = history_path(spark, f"month_close_log/{month}")
    runs = sorted(fs.list_dir(spark, log)) if fs.exists(spark, log) else []
    finished = {p.rsplit("/", 1)[-1]: p for p in fs.list_dir(spark, runs[-1])} if runs else {}
    if not runs or finished.keys() >= steps.keys():
        run, finished = f"{log}/{len(runs):06d}", {}
    else:
        run = runs[-1]
    counts = []
    for step, write in steps.items():
        if step in finished:
            rows = int(fs.read_text(spark, finished[step]))
        else:
            rows = write()
            fs.create_once(spark, f"{run}/{step}", str(rows))
        counts.append((month, step, rows))
    return spark.createDataFrame(counts, "periodo_ int, step string, rows long")


def month_close_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the rows and totals each close step starts from and produces.

    Sales (by process month): rows, lines surviving netting, commercial and
    commissionable gross after the exclusion rules, excluded rows.
    Deactivations (by ``periodo_``): rows, priced clawback lines and their
    total. Packages and add-ons (by action month): rows, net package lines and
    rounded fee, add-on fee total.

    Each step is aggregated per month with map-side combining; the per-month
    partials (one row per month and step) are stacked and folded into one row
    per month, so no wide join runs.
    """
    sales = read_table(spark, root, "activations")
    flagged = cm.flag_gross_exclusions(sales, read_table(spark, root, "gross_rules"))
    sales_month = (flagged.groupBy(period_key(F.col("fecha_proceso")).alias("periodo_"))
                   .agg(F.count(F.lit(1)).alias("sales_rows"),
                        F.sum("grosscomercial").alias("gross_comercial"),
                        F.sum("grosscomision").alias("gross_comisionable"),
                        F.count_if(F.col("excluido")).alias("excluded_sales")))
    net_sales = (cm.net_sales(sales, []).groupBy("periodo_")
                 .agg(F.count(F.lit(1)).alias("net_sales_lines")))

    deacs = read_table(spark, root, "deactivations")
    deac_month = deacs.groupBy("periodo_").agg(F.count(F.lit(1)).alias("deactivation_rows"))
    clawbacks = (cb.compute_clawbacks(deacs, read_table(spark, root, "clawback_rules"), ["reversion"])
                 .groupBy("periodo_")
                 .agg(F.count(F.lit(1)).alias("clawback_lines"),
                      exact_total(F.col("reversion")).alias("clawback_total")))

    packages = read_table(spark, root, "packages")
    package_month = (packages.groupBy(period_key(F.col("action_date")).alias("periodo_"))
                     .agg(F.count(F.lit(1)).alias("package_rows")))
    net_packages = (cm.net_packages(packages, []).groupBy("periodo_")
                    .agg(F.count(F.lit(1)).alias("net_package_lines"),
                         exact_total(F.col("accesspaquete")).alias("net_package_fee")))

    addon_month = (read_table(spark, root, "addons")
                   .groupBy(period_key(F.col("action_date")).alias("periodo_"))
                   .agg(F.count(F.lit(1)).alias("addon_rows"),
                        exact_total(F.col("accessreal")).alias("addon_fee")))

    folded = fold_by_key([sales_month, net_sales, deac_month, clawbacks, package_month, net_packages,
                          addon_month], ["periodo_"])

    def out(c: str) -> Column:
        if c in _AMOUNT_COLUMNS:
            return F.coalesce(F.col(c), F.lit(0.0)).alias(c)
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return folded.select("periodo_", *[out(c) for c in SUMMARY_COLUMNS])
