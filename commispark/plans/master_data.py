"""Keeping the employee master up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.session import cut_lineage, history_path
from commispark.sinks import history as hist
from commispark.sinks import run_log


def refresh_employees(spark: SparkSession, employees: DataFrame, patch: DataFrame) -> DataFrame:
    """Bring positions up to date by document number and add the people that the master lacks.

    ``patch`` has ``dni``, ``codigo_inar``, ``posicion_empl``, ``fecha_ingreso`` and
    ``row_no``; of several rows with one document number, the first counts. Rehired
    people have several rows, and all take the new position. The result is stored as
    the ``employee_master`` table, and the run log says how many positions changed
    and how many people were added. Applying a patch again changes nothing.
    """
    before = employees.withColumn("_before", F.col("posicion_empl"))
    merged = cut_lineage(hist.merge_by_key(before, patch, ["dni"], ["posicion_empl"], "row_no"))
    counts = merged.agg(F.count_if(~F.col("_added") & ~F.col("posicion_empl").eqNullSafe(F.col("_before"))), F.count_if("_added")).first()
    path = history_path(spark, "employee_master")
    hist.replace_table(merged.select(*employees.columns), path)
    for what, rows in zip(("updated", "added"), counts):
        run_log.record(spark, "refresh_employee_master", f"employee_master, {what}", rows)
    return hist.read_history(spark, path)
