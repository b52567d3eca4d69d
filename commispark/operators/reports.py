"""Per-team report bursting and the monthly delivery schedule.

**Bursting**: a control table says, for each report to generate
(``genflag = 1``), which result (``fileid``) to split, which column
(``scope_column_id``, 1-based) to look at and which value (``scope``) to
keep; the kept rows go to the report ``<period>_<nombre_archivo_destino>``.
A row can reach several reports. Instead of filtering once per report, each
result row is exploded into ``(column number, value)`` pairs for only the
column numbers the control table uses, and one equi-join with the control
table routes every row to all its reports at once; the reports are written
in one pass, one folder per report.

**Delivery schedule**: people marked ``SI`` on a delivery list become dated
calendar events of a month, summarised as their base id plus an owner tag.
An impossible day (31 February) fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commispark.functions.text import owner_label
from commispark.sinks.history import write_by_value

# Value of the generate flag that enables a report, and of the delivery-list
# mark that includes a person.
GENERATE = 1
MARKED = "SI"


def route_rows(result: DataFrame, control: DataFrame, file_id: int, period: int) -> DataFrame:
    """Rows of ``result`` tagged with every enabled report they belong to.

    Adds ``report`` (``<period>_<destination name>``). Scope values compare as
    text, exactly.
    """
    enabled = control.where((F.col("genflag") == GENERATE) & (F.col("fileid") == file_id))
    ordinals = sorted({int(r[0]) for r in enabled.select("scope_column_id").distinct().collect()
                       if r[0] is not None})
    bad = [k for k in ordinals if not 1 <= k <= len(result.columns)]
    if bad:
        raise ValueError(f"scope column numbers out of range: {bad}")
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(result.columns[k - 1]).cast("string").alias("v"))
                      for k in ordinals])
    exploded = result.withColumn("_scope", F.explode(pairs)) if ordinals else result.withColumn(
        "_scope", F.lit(None).cast("struct<k:int,v:string>")).where(F.lit(False))
    routes = enabled.select(F.col("scope_column_id").alias("_k"), F.col("scope").cast("string").alias("_v"),
                            F.concat(F.lit(f"{period}_"), F.col("nombre_archivo_destino")).alias("report"))
    joined = exploded.join(routes, (exploded["_scope"]["k"] == routes["_k"])
                           & (exploded["_scope"]["v"] == routes["_v"]), "inner")
    return joined.drop("_scope", "_k", "_v")


# Legend column numbers (1-based) whose reports are scoped by the control
# row's legend channel instead of its scope value.
CHANNEL_SCOPED_COLUMNS = [4, 5, 6]


def legend_for_reports(legend: DataFrame, control: DataFrame, period: int) -> DataFrame:
    """Legend rows of every enabled report, tagged with ``report``.

    A legend row belongs to a report when its cell in the report's scope
    column equals the scope (the legend channel for columns 4 to 6), is
    empty, or repeats the column's header text. Matching rows come from an
    equi-join on (column, value); empty and header cells from an equi-join on
    the column alone.
    """
    enabled = control.where(F.col("genflag") == GENERATE)
    ordinals = sorted({int(r[0]) for r in enabled.select("scope_column_id").distinct().collect()
                       if r[0] is not None})
    if not ordinals:
        return legend.withColumn("report", F.lit(None).cast("string")).where(F.lit(False))
    pairs = F.array(*[F.struct(F.lit(k).alias("k"), F.col(legend.columns[k - 1]).cast("string").alias("v"),
                               F.lit(legend.columns[k - 1].upper()).alias("h")) for k in ordinals])
    cells = legend.withColumn("_c", F.explode(pairs))
    scope = F.when(F.col("scope_column_id").isin(*CHANNEL_SCOPED_COLUMNS), F.col("canal_leyenda")) \
        .otherwise(F.col("scope")).cast("string")
    routes = enabled.select(F.col("scope_column_id").alias("_k"), scope.alias("_v"),
                            F.concat(F.lit(f"{period}_"), F.col("nombre_archivo_destino")).alias("report"))
    exact = cells.join(routes, (cells["_c"]["k"] == routes["_k"]) & (cells["_c"]["v"] == routes["_v"]))
    loose = cells.where(F.col("_c")["v"].isNull() | (F.col("_c")["v"] == F.col("_c")["h"]))
    broad = loose.join(routes, loose["_c"]["k"] == routes["_k"])
    cols = [*legend.columns, "report"]
    return exact.select(*cols).unionByName(broad.select(*cols))


def check_file_ids(control: DataFrame, known: list[int]) -> None:
    """Fail when an enabled control row names an unknown result."""
    unknown = (control.where((F.col("genflag") == GENERATE) & ~F.col("fileid").isin(*known))
               .select("fileid").distinct().limit(5).collect())
    if unknown:
        raise ValueError(f"unknown result ids in the report control table: {[r[0] for r in unknown]}")


def write_reports(routed: DataFrame, path: str) -> dict[str, int]:
    """Write one folder per report and return the rows per report."""
    write_by_value(routed, path, "report")
    counts = routed.sparkSession.read.schema(routed.schema).parquet(path).groupBy("report").count().collect()
    return {r[0]: int(r[1]) for r in counts}


def delivery_schedule(people: DataFrame, year: int, month: int) -> DataFrame:
    """Calendar events ``(resumen, fecha)`` of the marked people for one month."""
    marked = people.where(F.col("considerar") == MARKED)
    first_surname = F.split_part(F.coalesce(F.col("apellidos"), F.lit("")), F.lit(" "), F.lit(1))
    summary = F.concat(F.col("base_id").cast("string"), owner_label(F.col("nombres"), first_surname))
    day = F.make_date(F.lit(int(year)), F.lit(int(month)), F.col("dia").cast("int"))
    return marked.select(summary.alias("resumen"), day.alias("fecha"))
