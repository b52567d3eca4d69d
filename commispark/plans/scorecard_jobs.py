"""Scorecard jobs over the KPI legend, the month panels and the roster."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.dates import period_key
from commispark.operators import scorecard as sc
from commispark.session import warehouse_dir
from commispark.sinks import history as hist
from commispark.sinks import run_log
from commispark.sources.schemas import MONTH_COLUMNS
from commispark.sources.tables import latest_month, read_table

# Month column of the panels used when none is given.
DEFAULT_MONTH_COLUMN = "dic_24"

SCORECARD_COLUMNS = ["login", "esquema", "item", "slot", "metrica", "tipo", "valor"]


def legend_slots(spark: SparkSession, root: str) -> DataFrame:
    """The stacked legend reduced to one row per item and filled slot."""
    return sc.legend_slots(read_table(spark, root, "kpi_legend"))


def panel_month_values(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """Every panel row with the text of the run month's column."""
    return sc.panel_month(read_table(spark, root, "kpi_panel"), month_col)


def panel_history(spark: SparkSession, root: str) -> DataFrame:
    """The whole panel as a long monthly series."""
    long = sc.panel_long(read_table(spark, root, "kpi_panel"), MONTH_COLUMNS)
    return long.select("row_no", "datos", "periodo_", "valor")


def labelled_panel(spark: SparkSession, root: str) -> DataFrame:
    """All columns of the panel's label rows, with their KPI and kind."""
    return sc.panel_sections(read_table(spark, root, "kpi_panel"), legend_slots(spark, root))


def panel_sections(spark: SparkSession, root: str) -> DataFrame:
    """Panel label rows with the KPI heading above them and target/actual kind."""
    return labelled_panel(spark, root).select("row_no", "datos", "metrica", "tipo")


def panel_values(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """First numeric value per (label, metric, kind) for the run month."""
    return sc.first_values(labelled_panel(spark, root), month_col)


def scorecard_direct(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """Long scorecard per roster person: own value, else the scheme's."""
    long = sc.scorecard_values(read_table(spark, root, "roster"), legend_slots(spark, root),
                               panel_values(spark, root, month_col))
    return long.select(*SCORECARD_COLUMNS)


def scorecard_attainment(spark: SparkSession, root: str) -> DataFrame:
    """How far each roster person reached the target of every KPI of their scheme, month by month."""
    return sc.attainment(read_table(spark, root, "roster"), legend_slots(spark, root), labelled_panel(spark, root), MONTH_COLUMNS)


def scorecard_shared_metrics(spark: SparkSession, root: str,
                             month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """Long scorecard with a last fallback to the account manager's donor row."""
    roster = read_table(spark, root, "roster")
    long = sc.scorecard_values(roster, legend_slots(spark, root), panel_values(spark, root, month_col),
                               donors=sc.manager_donors(roster))
    return long.select(*SCORECARD_COLUMNS)


def scorecard_gaps(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """Per roster person, scheme and kind: how many scorecard cells have their
    own value, fall back to the scheme's and stay empty, for the run month.

    Lets the team chase missing panel rows before the scorecard is sent.
    """
    sources = sc.value_sources(read_table(spark, root, "roster"), legend_slots(spark, root),
                               panel_values(spark, root, month_col))
    return sc.coverage(sources)


def scorecard_wide(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """The direct scorecard pivoted to one row per roster person and item, in roster order."""
    roster = read_table(spark, root, "roster")
    slots = legend_slots(spark, root)
    return sc.pivot_scorecard(sc.scorecard_values(roster, slots, panel_values(spark, root, month_col)), roster, slots)


def export_scorecard_csv(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """Write the month's wide scorecard as ``scorecard_<month>.csv`` and return the exported rows read back from it."""
    wide = scorecard_wide(spark, root, month_col)
    path = posixpath.join(warehouse_dir(spark), "exports", f"scorecard_{month_col}.csv")
    run_log.record(spark, "export_scorecard_csv", f"scorecard_{month_col}.csv", hist.export_csv(wide, path))
    return spark.read.schema(wide.schema).option("header", True).csv(path)


def headcount_kpi(spark: SparkSession, root: str, month: int | None = None) -> DataFrame:
    """Consultants per account manager as a KPI block named by period."""
    roster = read_table(spark, root, "roster")
    month = month or latest_month(roster, period_key(F.col("fecha_de_pago")))
    return sc.headcount(roster, month)


def kpi_label_classify(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct panel label: is it a target, and its canonical KPI name."""
    labels = read_table(spark, root, "kpi_panel").select("datos").distinct()
    is_target, name = sc.classify_label(F.col("datos"))
    return labels.select("datos", is_target.alias("es_objetivo"), name.alias("limpio"))


def combine_kpis(spark: SparkSession, root: str, month_col: str = DEFAULT_MONTH_COLUMN) -> DataFrame:
    """Gross Adds and Portabilidad summed per label and kind as 'Gross Regiones'."""
    return sc.combine_kpis(panel_values(spark, root, month_col))
