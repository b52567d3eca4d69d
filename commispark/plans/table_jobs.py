"""Jobs that load, read and patch the period-partitioned history tables.

History tables live under the warehouse folder
(:func:`commispark.session.history_path`): ``sales_history``,
``deactivation_history``, ``package_history``, ``addon_history``,
``clawback_input_snapshot`` and the quarantine of late or invalid rows.
``month`` arguments are yyyymm integers; left out, the latest month present
in the input is used. Loads, appends and exports note their row counts in the
run log (:mod:`commispark.sinks.run_log`).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.codes import portability_flag
from commispark.functions.dates import format_timestamp, parse_any_date, period_key
from commispark.functions.money import round_half_even
from commispark.functions.text import INGEST_STRIP, scrub_string_columns
from commispark.operators import commissions as cm
from commispark.operators import sales_metrics as sm
from commispark.operators.rows import fold_by_key, keep_first
from commispark.plans import clawback_jobs
from commispark.sinks import history as hist
from commispark.sinks import run_log
from commispark.session import cut_lineage, history_path, warehouse_dir
from commispark.sources.tables import add_months, latest_month, read_table, scan_period, scan_since

SALES_HISTORY_COLUMNS = [
    "contrato", "codigo", "razon_social", "telefono", "estado", "vendedor", "plan_tarifario",
    "fec_activ", "fec_desactiva", "fecha_proceso", "grosscomercial", "grosscomision", "access",
    "gerencia2", "canaldeventa", "newsadds", "ruc_10_20", "division", "cedente", "portabilidad",
    "zona", "tipodoc", "documento", "line_no", "periodo_", "fecha_actualizacion"]

DEACTIVATION_HISTORY_COLUMNS = [
    "contrato", "codigo", "razon_social", "telefono", "fec_activ", "fec_desactiva", "fecha_proceso",
    "estado", "deac", "vendedor", "vendedor_activacion", "posicion_empl", "pack_chip", "portabilidad",
    "categoria_motivo_deac", "categoria_tecnologiaequipo", "comision_unitaria", "access",
    "access_ejecutivo", "factor_mesa_precios", "comision", "tiene_factor_mesa_p_menor18m", "line_no",
    "periodo_", "fecha_actualizacion"]

PACKAGE_HISTORY_COLUMNS = [
    "contrato", "codigo", "razon_social", "service", "accesspaquete", "action_date", "phonenumber",
    "estado", "vendedor", "ganadoporvoz", "fechaactivacion", "ruc", "line_no", "periodo_"]

ADDON_HISTORY_COLUMNS = ["contrato", "service", "action_date", "accessreal", "estado", "vendedor",
                         "line_no", "periodo_"]


def _load_time(load_time):
    return F.localtimestamp() if load_time is None else F.lit(load_time).cast("timestamp_ntz")


def _file_month() -> F.Column:
    """The month (yyyymm) that a row's file starts with, or null."""
    return F.when(F.col("source_file").rlike("^[0-9]{4}(0[1-9]|1[0-2])"), F.substring(F.col("source_file"), 1, 6).cast("int"))


def replace_month(spark: SparkSession, job: str, table: str, rows: DataFrame, month: int) -> DataFrame:
    """Replace a month of the history ``table``, log its row count and return the month as stored."""
    path = history_path(spark, table)
    run_log.record(spark, job, table, {month: hist.replace_period(rows, path, month)})
    return hist.read_history(spark, path).where(F.col("periodo_") == month).select(*rows.columns)


def default_sales_month(sales: DataFrame) -> int:
    return latest_month(sales, period_key(F.col("fecha_proceso")))


def stamp_sales(rows: DataFrame, load_time=None) -> DataFrame:
    """Ingest clean-up and stamps of sales rows bound for the history."""
    scrubbed = scrub_string_columns(rows, INGEST_STRIP)
    return scrubbed.withColumns({
        "fec_desactiva": parse_any_date(F.col("fec_desactiva")),
        "periodo_": period_key(F.col("fecha_proceso")),
        "grosscomision": F.col("grosscomercial"),
        "portabilidad": portability_flag(F.col("cedente")),
        "fecha_actualizacion": _load_time(load_time),
    })


def load_sales_month(spark: SparkSession, root: str, month: int | None = None, load_time=None) -> DataFrame:
    """Load month ``month``'s sales extract into the sales history.

    The rows delivered in the month's files are cleaned and stamped; rows of
    another process month are quarantined with their file name instead.
    Partition ``month`` of the history is then replaced by the clean rows and
    returned as read back.
    """
    sales = read_table(spark, root, "activations")
    month = month or default_sales_month(sales)
    delivered = sales.where(F.col("source_file").startswith(str(month)))
    in_month = period_key(F.col("fecha_proceso")) == F.lit(month)
    stamped = stamp_sales(delivered.where(in_month), load_time)
    late = delivered.where(~in_month).withColumn("periodo_", F.lit(month))
    replace_month(spark, "load_sales_month", "sales_quarantine",
                  late.select("line_no", "contrato", "source_file", "fecha_proceso", "periodo_"), month)
    return replace_month(spark, "load_sales_month", "sales_history", stamped.select(*SALES_HISTORY_COLUMNS), month)


def load_deactivations_month(spark: SparkSession, root: str, month: int | None = None,
                             load_time=None) -> DataFrame:
    """Replace month ``month`` of the deactivation history with that month's rows."""
    deacs = read_table(spark, root, "deactivations")
    month = month or latest_month(deacs, F.col("periodo_"))
    rows = scrub_string_columns(deacs.where(F.col("periodo_") == month), INGEST_STRIP)
    rows = rows.withColumn("fecha_actualizacion", _load_time(load_time))
    # The history keeps every extract column; the job returns the load's view.
    return replace_month(spark, "load_deactivations_month", "deactivation_history", rows, month) \
        .select(*DEACTIVATION_HISTORY_COLUMNS)


def load_packages_month(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Replace month ``month`` of the package history, fee rounded to cents."""
    packages = read_table(spark, root, "packages")
    month = month or latest_month(packages, period_key(F.col("action_date")))
    rows = scrub_string_columns(scan_period(packages, "action_date", month), INGEST_STRIP)
    rows = rows.withColumns({"accesspaquete": round_half_even(F.col("accesspaquete")),
                             "periodo_": F.lit(month)})
    return replace_month(spark, "load_packages_month", "package_history", rows.select(*PACKAGE_HISTORY_COLUMNS), month)


def load_addons_month(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Replace month ``month`` of the add-on history with that month's rows."""
    addons = read_table(spark, root, "addons")
    month = month or latest_month(addons, period_key(F.col("action_date")))
    rows = scrub_string_columns(scan_period(addons, "action_date", month), INGEST_STRIP)
    rows = rows.withColumn("periodo_", F.lit(month))
    return replace_month(spark, "load_addons_month", "addon_history", rows.select(*ADDON_HISTORY_COLUMNS), month)


def sales_for_period(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Sales of one process month (the month's timestamp range reaches the scan)."""
    sales = read_table(spark, root, "activations")
    month = month or default_sales_month(sales)
    return scan_period(sales, "fecha_proceso", month).select(
        "line_no", "contrato", "vendedor", "estado", "fecha_proceso", F.lit(month).alias("periodo_"))


def sales_since_period(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Sales from a process month onward (default: the latest six months)."""
    sales = read_table(spark, root, "activations")
    month = month or add_months(default_sales_month(sales), -5)
    return scan_since(sales, "fecha_proceso", month).select(
        "line_no", "contrato", "fecha_proceso", period_key(F.col("fecha_proceso")).alias("periodo_"))


def is_late() -> F.Column:
    """Whether a sale came in the file of a later month than its process month; null if the file names no month."""
    return _file_month() > period_key(F.col("fecha_proceso"))


def late_sales(sales: DataFrame) -> DataFrame:
    """Sales delivered in a file of a later month than their process month."""
    return (sales.withColumns({"periodo_": period_key(F.col("fecha_proceso")), "file_periodo": _file_month()})
            .where(F.col("file_periodo") > F.col("periodo_")))


LATE_BATCH = "late"


def append_late_sales(spark: SparkSession, root: str) -> DataFrame:
    """Append late sales to their own months of the sales history, deleting nothing.

    A rerun takes the place of the late rows added before, so none is there twice.
    """
    late = late_sales(read_table(spark, root, "activations"))
    added = hist.append_rows(stamp_sales(late.drop("periodo_", "file_periodo")).select(*SALES_HISTORY_COLUMNS),
                             history_path(spark, "sales_history"), LATE_BATCH)
    run_log.record(spark, "append_late_sales", "sales_history", added)
    return late.select("line_no", "contrato", "periodo_", "file_periodo", "source_file")


def clawback_patch(spark: SparkSession, root: str) -> DataFrame:
    columns = ["contrato", "line_no", "rango_desactivacion", "dias_desactivados", "reversion", "tipo_reversion",
               "portabilidad", "cedente", "penalidad", "comision_unitaria", "factor_mesa_precios"]
    return clawback_jobs.clawback_rows(spark, root, columns).select(*columns)


def deactivations_with_clawbacks(deactivations: DataFrame, patch: DataFrame) -> DataFrame:
    target = deactivations.select("line_no", "contrato", "periodo_")
    cols = ["rango_desactivacion", "dias_desactivados", "reversion", "tipo_reversion"]
    return hist.update_by_key(target, patch, ["contrato"], cols, "line_no").drop("_touched")


def writeback_clawbacks(spark: SparkSession, root: str) -> DataFrame:
    """Deactivations with the clawback columns of their contract's first clawback row."""
    return deactivations_with_clawbacks(read_table(spark, root, "deactivations"), clawback_patch(spark, root))


# Columns a clawback result writes back onto the deactivation history.
CLAWBACK_WRITEBACK_COLUMNS = ["rango_desactivacion", "cedente", "portabilidad", "dias_desactivados",
                              "reversion", "penalidad", "comision_unitaria", "tipo_reversion",
                              "factor_mesa_precios"]


# What a contract's bundles, add-ons, deactivations and packages add to its sales.
ENRICHMENT_COLUMNS = ("accessbolsa", "accesslicencia", "comision_unitaria", "accesspaquete")


def sales_enrichment_patches(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """One row per contract for each value written onto the sales history."""
    packages = cm.net_packages(read_table(spark, root, "packages"), ["contrato"])
    return {
        "accessbolsa": cm.allocate_bundles(read_table(spark, root, "bundles")).select("contrato", "accessbolsa"),
        "accesslicencia": cm.sum_addons(read_table(spark, root, "addons")),
        "comision_unitaria": cm.unit_commissions(read_table(spark, root, "deactivations")),
        "accesspaquete": keep_first(packages, ["contrato"], "line_no", ["accesspaquete"]),
    }


def combine_patches(patches: dict[str, DataFrame], key: str = "contrato") -> DataFrame:
    """One row per key holding every patch column (null where a patch lacks the key).

    The patches (one row per key each) are folded with a single aggregate, so
    the target is joined once instead of once per patch.
    """
    return fold_by_key([patch.select(key, F.col(name).cast("double").alias(name))
                        for name, patch in patches.items()], [key])


def enrich_sales(sales: DataFrame, patches: dict[str, DataFrame]) -> DataFrame:
    """Sales with each patch column set from its contract (null when absent)."""
    combined = combine_patches(patches)
    return hist.update_by_key(sales, combined, ["contrato"], list(patches)).drop("_touched")


def writeback_sales_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows with bundle value, add-on total, unit commission and package fee."""
    sales = read_table(spark, root, "activations").select("line_no", "contrato")
    return enrich_sales(sales, sales_enrichment_patches(spark, root)).select(
        "line_no", "contrato", "accessbolsa", "accesslicencia", "comision_unitaria", "accesspaquete")


# Termination date written for sellers whose hierarchy status is inactive.
TERMINATION_DATE = "2024-12-31 00:00:00"
INACTIVE_STATUS = "Inactivo"


def termination_patch(hierarchy: DataFrame, effective: str = TERMINATION_DATE) -> DataFrame:
    """``(codigo_inar, fecha_cese)`` for sellers whose first hierarchy row is inactive."""
    first = keep_first(hierarchy.where(F.col("vendedor").isNotNull()), ["vendedor"], "row_no",
                       ["estadovendedor"])
    return first.where(F.col("estadovendedor") == INACTIVE_STATUS).select(
        F.col("vendedor").alias("codigo_inar"), F.lit(effective).cast("timestamp_ntz").alias("fecha_cese"))


def apply_termination_patch(spark: SparkSession, root: str) -> DataFrame:
    """Employees with termination dates set from hierarchy status, never inserting anyone."""
    employees = read_table(spark, root, "employees")
    patch = termination_patch(read_table(spark, root, "hierarchy"))
    updated = hist.update_by_key(employees, patch, ["codigo_inar"], ["fecha_cese"])
    return updated.select("id_empl", "codigo_inar", "fecha_cese")


def snapshot_clawback_input(spark: SparkSession, root: str) -> DataFrame:
    """Replace the clawback-input snapshot with all deactivations, as one swap."""
    target = history_path(spark, "clawback_input_snapshot")
    hist.replace_table(read_table(spark, root, "deactivations"), target, "periodo_")
    return hist.read_history(spark, target).select("line_no", "contrato", "periodo_", "deac")


def deactivations_of_month(spark: SparkSession, root: str, month: int) -> DataFrame:
    return read_table(spark, root, "deactivations").where(F.col("periodo_") == month)


def clawbacks_for_month(spark: SparkSession, root: str, month: int) -> DataFrame:
    """Clawback rows of one month; netting is per month, so only that month is read."""
    from commispark.operators import clawbacks as cb
    return cb.compute_clawbacks(deactivations_of_month(spark, root, month), read_table(spark, root, "clawback_rules"),
                                ["contrato", "reversion", "tipo_reversion", "fecha_proceso"])


def export_clawbacks_csv(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Export one month's clawbacks as ``clawbacks_<month>.csv`` with a header."""
    deacs = read_table(spark, root, "deactivations")
    month = month or latest_month(deacs, F.col("periodo_"))
    rows = clawbacks_for_month(spark, root, month).select(
        "periodo_", "line_no", "contrato", "reversion", "tipo_reversion",
        format_timestamp(F.col("fecha_proceso")).alias("fecha_proceso"))
    rows = cut_lineage(rows)
    exported = hist.export_csv(rows, posixpath.join(warehouse_dir(spark), "exports", f"clawbacks_{month}.csv"))
    run_log.record(spark, "export_clawbacks_csv", f"clawbacks_{month}.csv", {month: exported})
    return rows


def quarantine_bad_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows with invalid deactivation-date text, stored in the quarantine table with their file."""
    path = history_path(spark, "bad_date_quarantine")
    stored = hist.replace_table(sm.bad_date_rows(read_table(spark, root, "activations")).select(
        "line_no", "source_file", "fec_desactiva"), path)
    run_log.record(spark, "quarantine_bad_dates", "bad_date_quarantine", stored)
    return hist.read_history(spark, path)
