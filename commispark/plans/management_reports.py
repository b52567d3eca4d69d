"""Reports across sales, hierarchy, panels and customers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commispark.functions.codes import PARENT_SUFFIX, movement_sign, parent_code
from commispark.functions.dates import label_to_period, period_key
from commispark.functions.money import exact_total
from commispark.operators.groups import connected
from commispark.operators.rows import fold_by_key, keep_first
from commispark.plans import clawback_jobs, scorecard_jobs
from commispark.sources.schemas import MONTH_COLUMNS
from commispark.sources.tables import read_table

# Units of the sales hierarchy, from the top.
LEVELS = ["gerencia1", "gerencia2", "zonaventa", "departamento", "supervisorkam"]


def sales_by_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Sales, fees, active sellers and clawbacks per month for every unit, with totals at each level.

    Level 0 is the whole company, level n groups by the first n units. Sales are
    summed per seller first, so only these small rows are counted once a level.
    """
    sales = read_table(spark, root, "activations").groupBy(period_key(F.col("fecha_proceso")).alias("periodo_"), "vendedor").agg(
        F.sum(movement_sign(F.col("estado"))).cast("long").alias("gross"), exact_total(F.col("access")).alias("access"))
    charged = clawback_jobs.clawbacks(spark, root).groupBy("periodo_", F.col("vendedor_activacion").alias("vendedor")).agg(
        exact_total(F.col("reversion")).alias("reversion"))
    per_seller = sales.withColumn("active", F.col("vendedor").isNotNull()).unionByName(charged, allowMissingColumns=True)
    hierarchy = read_table(spark, root, "hierarchy").where(F.col("vendedor").isNotNull())
    placed = per_seller.join(keep_first(hierarchy, ["vendedor"], "row_no", LEVELS), "vendedor", "left")
    unit = lambda n: F.struct(F.lit(n).alias("nivel"), *[
        (F.col(c) if i < n else F.lit(None).cast("string")).alias(c) for i, c in enumerate(LEVELS)])
    units = placed.withColumn("unit", F.explode(F.array(*[unit(n) for n in range(len(LEVELS) + 1)])))
    total = lambda c, name: F.coalesce(exact_total(F.col(c)), F.lit(0.0)).alias(name)
    return units.groupBy("periodo_", "unit").agg(
        F.coalesce(F.sum("gross"), F.lit(0)).alias("gross"), total("access", "access_total"),
        F.count_if("active").alias("sellers"), total("reversion", "reversion_total")).select(
        "periodo_", "unit.*", "gross", "access_total", "sellers", "reversion_total")


def customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Parent customer codes that belong to one customer, with the group's smallest code and size.

    Codes belong together when they share a contract or a document number, in
    sales or deactivations, also over further codes. Short codes are left out,
    because unrelated customers share them. Each code is linked with one code of
    every contract and document, never with all others.
    """
    rows = read_table(spark, root, "activations").select("codigo", "contrato", "documento").union(
        read_table(spark, root, "deactivations").select("codigo", "contrato", "documento"))
    code = F.col("codigo")
    own = rows.where(code.startswith("1") | (F.char_length(code) > PARENT_SUFFIX)).withColumn("code", parent_code(code))
    kind = lambda c, name: F.struct(F.lit(name).alias("kind"), F.col(c).alias("value"))
    shared = own.select("code", F.explode(F.array(kind("contrato", "contract"), kind("documento", "document"))).alias("shared"))
    shared = shared.where((F.trim("shared.value") != "") | ((F.col("shared.kind") == "contract") & F.col("shared.value").isNotNull())).distinct()
    first = shared.groupBy("shared").agg(F.min("code").alias("first"))
    links = shared.join(first, "shared").where("code <> first").select(F.col("code").alias("a"), F.col("first").alias("b")).distinct()
    labels = connected(links)
    codes = own.select("code").distinct().join(labels.withColumnRenamed("node", "code"), "code", "left").select(
        "code", F.coalesce("label", "code").alias("label"))
    groups = codes.groupBy("label").agg(F.min("code").alias("grupo"), F.count(F.lit(1)).alias("codes"))
    return codes.join(groups, "label").select(F.col("code").alias("codigo_padre"), "grupo", "codes")


def _person(label: Column) -> Column:
    return F.upper(F.trim(label))


def check_panel_actuals(spark: SparkSession, root: str) -> DataFrame:
    """The delivered Gross Adds results beside the signed sales, per roster person and month.

    Case and padding of labels and logins don't matter. Differences show panels to
    correct before commissions are paid on them.
    """
    sections = scorecard_jobs.labelled_panel(spark, root).where("metrica = 'Gross Adds' AND tipo = 'actual'")
    months = F.array(*[F.struct(label_to_period(F.lit(c)).alias("periodo_"), F.col(c).try_cast("double").alias("panel_value"))
                       for c in MONTH_COLUMNS])
    first = keep_first(sections.select(_person(F.col("datos")).alias("login"), "row_no", months.alias("months")), ["login"], "row_no", ["months"])
    panel = first.select("login", F.inline("months")).where("panel_value IS NOT NULL")
    sales = read_table(spark, root, "activations").groupBy(
        _person(F.col("vendedor")).alias("login"), period_key(F.col("fecha_proceso")).alias("periodo_")).agg(
        F.sum(movement_sign(F.col("estado"))).cast("long").alias("gross"))
    span = [label_to_period(F.lit(MONTH_COLUMNS[i])) for i in (0, -1)]
    people = read_table(spark, root, "roster").select(_person(F.col("login")).alias("login")).distinct()
    both = fold_by_key([panel, sales.where(F.col("periodo_").between(*span))], ["login", "periodo_"]).join(people, "login", "left_semi")
    gross = F.coalesce("gross", F.lit(0))
    return both.select("periodo_", "login", "panel_value", gross.alias("gross"),
                       (F.coalesce("panel_value", F.lit(0.0)) - gross).alias("difference"))
