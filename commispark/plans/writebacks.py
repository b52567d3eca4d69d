"""Jobs that compute a monthly result and store it in the history it belongs to.

Each job returns its rows. Before, it sets the result's columns on the history
rows with the same key: other rows, columns and months stay as they are, and a
rerun gives the same table. A history that does not exist yet is first filled
with all months of its extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commispark.functions.text import INGEST_STRIP, scrub_string_columns
from commispark.plans import clawback_jobs, commission_jobs, table_jobs
from commispark.session import cut_lineage, history_path
from commispark.sinks import history as hist
from commispark.sources.tables import read_table

# Columns that the jobs below add to what the extracts deliver.
SALES_RESULTS = "accessbolsa double, accesslicencia double, comision_unitaria double, accesspaquete double"
DEACTIVATION_RESULTS = "rango_desactivacion string, dias_desactivados int, reversion double, tipo_reversion string"


def _read(spark: SparkSession, table: str, extract: DataFrame, results: str) -> DataFrame:
    """The history ``table`` with its result columns, which are null in months that no job has patched."""
    path = history_path(spark, table)
    if not hist.table_exists(spark, path):
        hist.create_table(extract, path)
    schema = StructType([*extract.schema.fields, *StructType.fromDDL(results).fields])
    return hist.read_history(spark, path, schema)


def _sales_extract(spark: SparkSession, root: str) -> DataFrame:
    sales = read_table(spark, root, "activations")
    on_time = sales.where(~F.coalesce(table_jobs.is_late(), F.lit(False)))
    return table_jobs.stamp_sales(on_time).select(*table_jobs.SALES_HISTORY_COLUMNS).where(F.col(hist.PERIOD).isNotNull())


def _deactivation_extract(spark: SparkSession, root: str) -> DataFrame:
    return scrub_string_columns(read_table(spark, root, "deactivations"), INGEST_STRIP).withColumn(
        "fecha_actualizacion", F.localtimestamp()).where(F.col(hist.PERIOD).isNotNull())


def sales_history(spark: SparkSession, root: str) -> DataFrame:
    """Sales of all loaded months with bundle value, add-on total, unit commission and package fee.

    A new history starts without late rows, which are appended by a job of their own.
    """
    return _read(spark, "sales_history", _sales_extract(spark, root), SALES_RESULTS)


def deactivation_history(spark: SparkSession, root: str) -> DataFrame:
    """Deactivations of all loaded months with their clawback columns."""
    return _read(spark, "deactivation_history", _deactivation_extract(spark, root), DEACTIVATION_RESULTS)


def _patch(spark: SparkSession, table: str, extract: DataFrame, patch: DataFrame, keys: list[str], columns: list[str],
           order: str | None = None) -> None:
    """Set ``columns`` on the history ``table``; a new one is stored with them, so its rows are written once."""
    path = history_path(spark, table)
    patch = scrub_string_columns(patch, INGEST_STRIP)  # histories hold cleaned text, so keys are cleaned alike
    if not hist.table_exists(spark, path):
        if hist.create_table(hist.update_by_month(extract, patch, keys, columns, order), path, laid_out=True) is not None:
            return
    hist.patch_table(spark, path, patch, keys, columns, order)


def _store(spark: SparkSession, root: str, rows: DataFrame, columns: list[str], keys: tuple[str, ...] = ("contrato",),
           order: str | None = None) -> DataFrame:
    """Compute ``rows`` once, set ``columns`` on the sales of the same keys and return the rows."""
    rows = cut_lineage(rows)
    _patch(spark, "sales_history", _sales_extract(spark, root), rows, list(keys), columns, order)
    return rows


def allocate_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Bundle value per contract, stored on its sales."""
    return _store(spark, root, commission_jobs.allocate_bundles(spark, root), ["accessbolsa"])


def sum_addons(spark: SparkSession, root: str) -> DataFrame:
    """Add-on fee total per contract, stored on its sales."""
    return _store(spark, root, commission_jobs.sum_addons(spark, root), ["accesslicencia"])


def unit_commissions(spark: SparkSession, root: str) -> DataFrame:
    """Unit commission per contract, stored on its sales."""
    return _store(spark, root, commission_jobs.unit_commissions(spark, root), ["comision_unitaria"])


def net_packages(spark: SparkSession, root: str) -> DataFrame:
    """Netted package movements; the fee of a contract's first one is stored on its sales."""
    return _store(spark, root, commission_jobs.net_packages(spark, root), ["accesspaquete"], order="line_no")


def exclude_gross(spark: SparkSession, root: str) -> DataFrame:
    """Sales with an excluded gross, stored by process time, contract and state."""
    return _store(spark, root, commission_jobs.exclude_gross(spark, root), ["grosscomision"],
                  ("fecha_proceso", "contrato", "estado"), "line_no")


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales with all four values of their contract, stored in one pass."""
    columns = list(table_jobs.ENRICHMENT_COLUMNS)
    patch = _store(spark, root, table_jobs.combine_patches(table_jobs.sales_enrichment_patches(spark, root)), columns)
    sales = read_table(spark, root, "activations").select("line_no", "contrato")
    return hist.update_by_key(sales, patch, ["contrato"], columns).select("line_no", "contrato", *columns)


def _store_clawbacks(spark: SparkSession, root: str) -> DataFrame:
    columns = list(dict.fromkeys([*clawback_jobs.CLAWBACK_COLUMNS, *table_jobs.CLAWBACK_WRITEBACK_COLUMNS]))
    rows = cut_lineage(clawback_jobs.clawback_rows(spark, root, columns).select(*columns))
    _patch(spark, "deactivation_history", _deactivation_extract(spark, root), rows, ["contrato"],
           table_jobs.CLAWBACK_WRITEBACK_COLUMNS, "line_no")
    return rows


def clawbacks(spark: SparkSession, root: str) -> DataFrame:
    """Priced clawbacks, stored on the deactivations of their contracts."""
    return _store_clawbacks(spark, root).select(*clawback_jobs.CLAWBACK_COLUMNS)


def patch_deactivations(spark: SparkSession, root: str) -> DataFrame:
    """All deactivations with the clawback columns that are stored on them."""
    return table_jobs.deactivations_with_clawbacks(read_table(spark, root, "deactivations"), _store_clawbacks(spark, root))
