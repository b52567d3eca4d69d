"""Target-versus-actual KPI scorecards.

Inputs:

* the **legend**: stacked sub-tables mapping an item (an org path and a pay
  scheme) to up to six KPI slots (``captura_1..3``, ``gestion_1..2``,
  ``desarrollo_1``); repeated header rows, blank separators and a weights
  row (item 2500) are mixed in;
* **panels**: sectioned sheets where a KPI heading row is followed by label
  rows (seller logins, scheme names, donor names) with one text value per
  month column;
* the **roster** of commission earners with their scheme.

The scorecard expands every roster person into their scheme's slots and both
kinds (target, actual) and attaches the person's own panel value, else the
value of the panel row labelled with their scheme, else (optionally) a named
donor's value under a shared-metric rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.functions.codes import kpi_family
from commispark.functions.dates import label_to_period
from commispark.operators.ranking import fill_down
from commispark.operators.rows import keep_first

# Legend slot columns, in scorecard order.
SLOT_COLUMNS = ["captura_1", "captura_2", "captura_3", "gestion_1", "gestion_2", "desarrollo_1"]
# Items at or above this number are legend footers (weights, caps), not items.
ITEM_LIMIT = 2000
# Panel sheets and the kind of value they hold.
SHEET_KINDS = {"CUOTAS": "target", "RESULTADOS": "actual"}
KINDS = ["target", "actual"]
# Heading row and label prefix of the headcount KPI block.
HEADCOUNT_HEADING = "Cantidad de Consultores"
HEADCOUNT_PREFIX = "KAM "
HEADCOUNT_POSITION = "CONSULTOR"
# Shared-metric donors: people whose account manager is 'KAM X' inherit from
# the panel label 'JEFE_X'.
MANAGER_PREFIX = "KAM "
DONOR_PREFIX = "JEFE_"
# KPIs summed into the combined regional gross KPI, and its name.
COMBINED_METRICS = ["Gross Adds", "Portabilidad"]
COMBINED_NAME = "Gross Regiones"


def legend_slots(legend: DataFrame) -> DataFrame:
    """``(item, esquema, metrica, slot, familia)`` per legend item and filled slot."""
    items = legend.where(F.col("item").try_cast("double") < ITEM_LIMIT)
    long = items.select(F.col("item").try_cast("double").cast("int").alias("item"), "esquema",
                        *SLOT_COLUMNS).unpivot(["item", "esquema"], SLOT_COLUMNS, "slot", "metrica")
    return (long.where(F.col("esquema").isNotNull() & F.col("metrica").isNotNull())
            .select("item", "esquema", "metrica", "slot", kpi_family(F.col("slot")).alias("familia")))


def panel_month(panel: DataFrame, month_col: str) -> DataFrame:
    """Panel rows with the text of one month column as ``valor``."""
    return panel.select("file_name", "sheet_name", "row_no", "datos",
                        label_to_period(F.lit(month_col)).alias("periodo_"),
                        F.col(month_col).alias("valor"))


def panel_long(panel: DataFrame, month_cols: list[str]) -> DataFrame:
    """One row per panel row and month column: ``(row_no, datos, periodo_, valor)``."""
    long = panel.unpivot(["file_name", "sheet_name", "row_no", "datos"], month_cols, "_label", "valor")
    return long.select("file_name", "sheet_name", "row_no", "datos",
                       label_to_period(F.col("_label")).alias("periodo_"), "valor")


def metric_names(slots: DataFrame) -> DataFrame:
    return slots.select(F.col("metrica").alias("_heading")).distinct()


def panel_sections(panel: DataFrame, slots: DataFrame) -> DataFrame:
    """Label rows of the panel with the KPI heading above them and their kind.

    A row whose label exactly equals a legend metric is a heading; the latest
    heading of the same file and sheet applies to the rows below it. Rows
    above the first heading are left out, as are the headings themselves.
    """
    headings = metric_names(slots)
    marked = panel.join(headings, panel["datos"] == headings["_heading"], "left")
    filled = fill_down(marked, ["file_name", "sheet_name"], "row_no", "_heading", "metrica")
    kind = F.try_element_at(F.create_map(*[x for k, v in SHEET_KINDS.items() for x in (F.lit(k), F.lit(v))]),
                            F.col("sheet_name"))
    return (filled.where(F.col("_heading").isNull() & F.col("metrica").isNotNull())
            .withColumn("tipo", kind).drop("_heading"))


def first_values(sections: DataFrame, value_col: str) -> DataFrame:
    """``(datos, metrica, tipo, valor)``: the first row's numeric value per label, metric, kind.

    Non-numeric text (spreadsheet errors, '-') reads as null; the first row
    counts even when its value is null.
    """
    numeric = sections.withColumn("valor", F.col(value_col).try_cast("double"))
    return keep_first(numeric, ["datos", "metrica", "tipo"], "row_no", ["valor"])


def scorecard_grid(roster: DataFrame, slots: DataFrame) -> DataFrame:
    """Distinct (login, scheme) x the scheme's slots x both kinds."""
    people = roster.select("login", "esquema").distinct()
    per_scheme = slots.select(F.col("esquema").alias("_scheme"), "item", "slot", "metrica", "familia")
    grid = people.join(per_scheme, people["esquema"] == per_scheme["_scheme"], "inner").drop("_scheme")
    return grid.withColumn("tipo", F.explode(F.array(*[F.lit(k) for k in KINDS])))


def _attach(grid: DataFrame, values: DataFrame, label: Column, name: str) -> DataFrame:
    v = values.select(F.col("datos").alias(f"_{name}_label"), F.col("metrica").alias(f"_{name}_metric"),
                      F.col("tipo").alias(f"_{name}_kind"), F.col("valor").alias(name))
    cond = ((label == v[f"_{name}_label"]) & (grid["metrica"] == v[f"_{name}_metric"])
            & (grid["tipo"] == v[f"_{name}_kind"]))
    return grid.join(v, cond, "left").drop(f"_{name}_label", f"_{name}_metric", f"_{name}_kind")


def scorecard_values(roster: DataFrame, slots: DataFrame, values: DataFrame,
                     donors: DataFrame | None = None) -> DataFrame:
    """Long scorecard: own value, else the scheme row's, else the donor's.

    ``values`` is :func:`first_values` of the panel. ``donors`` maps
    ``(login, esquema, donor)``, or ``(login, donor)`` for all schemes; a donor's value is read from the panel only, so
    inheritance never chains.
    """
    grid = scorecard_grid(roster, slots)
    grid = _attach(grid, values, grid["login"], "_own")
    grid = _attach(grid, values, grid["esquema"], "_scheme")
    fallbacks = [F.col("_own"), F.col("_scheme")]
    if donors is not None:
        keys = [c for c in ("login", "esquema") if c in donors.columns]
        grid = grid.join(donors.select(*keys, F.col("donor").alias("_donor")).distinct(), keys, "left")
        grid = _attach(grid, values, grid["_donor"], "_from_donor")
        fallbacks.append(F.col("_from_donor"))
    return grid.select("login", "esquema", "item", "slot", "metrica", "tipo",
                       F.coalesce(*fallbacks).alias("valor"), "familia")


def first_months(sections: DataFrame, month_cols: list[str]) -> DataFrame:
    """``(datos, metrica, target, actual)``: the first row's values per label, metric and kind, as one array of all months.

    Arrays let the scorecard of many months do with the joins of one.
    """
    values = F.array(*[F.col(c).try_cast("double") for c in month_cols])
    row = lambda kind: F.when(F.col("tipo") == kind, F.col("row_no"))
    return sections.withColumn("_values", values).groupBy("datos", "metrica").agg(*[F.min_by("_values", row(k)).alias(k) for k in KINDS])


def attainment(roster: DataFrame, slots: DataFrame, panel: DataFrame, month_cols: list[str]) -> DataFrame:
    """Per month, person, scheme and KPI slot: target, actual and their ratio.

    A month without an own value takes that of the scheme's row, for each kind on
    its own. The ratio is null without both values or with a target of 0.
    """
    months = first_months(panel, month_cols)
    grid = scorecard_grid(roster, slots).where(F.col("tipo") == KINDS[0]).drop("tipo", "familia")
    for label, name in (("login", "own"), ("esquema", "scheme")):
        of = months.select(F.col("datos").alias(label), "metrica", *[F.col(k).alias(f"_{name}_{k}") for k in KINDS])
        grid = grid.join(of, [label, "metrica"], "left")
    long = grid.select("*", F.posexplode(F.array(*[label_to_period(F.lit(c)) for c in month_cols])).alias("_i", "periodo_"))
    value = lambda kind: F.coalesce(F.get(f"_own_{kind}", F.col("_i")), F.get(f"_scheme_{kind}", F.col("_i"))).alias(kind)
    return long.select("periodo_", "login", "esquema", "item", "slot", "metrica", *map(value, KINDS)).withColumn(
        "attainment", F.try_divide("actual", "target"))


def value_sources(roster: DataFrame, slots: DataFrame, values: DataFrame) -> DataFrame:
    """The scorecard grid with where each cell's value comes from.

    ``source`` is 'own' when the person's panel row has a value, 'scheme'
    when only the row labelled with the scheme has one, null when neither
    does (the cell stays empty).
    """
    grid = scorecard_grid(roster, slots)
    grid = _attach(grid, values, grid["login"], "_own")
    grid = _attach(grid, values, grid["esquema"], "_scheme")
    source = (F.when(F.col("_own").isNotNull(), F.lit("own"))
              .when(F.col("_scheme").isNotNull(), F.lit("scheme")))
    return grid.select("login", "esquema", "item", "slot", "metrica", "tipo", source.alias("source"))


def coverage(sources: DataFrame) -> DataFrame:
    """Per person, scheme and kind: grid cells, cells with own values, with the
    scheme's value and empty."""
    return (sources.groupBy("login", "esquema", "tipo")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count_if(F.col("source") == "own").alias("own"),
                 F.count_if(F.col("source") == "scheme").alias("from_scheme"),
                 F.count_if(F.col("source").isNull()).alias("missing")))


def manager_donors(roster: DataFrame) -> DataFrame:
    """Shared-metric rules from the roster: 'KAM X' people inherit from 'JEFE_X'.

    Someone listed under several managers in one scheme inherits from the first by name."""
    rest = F.substring(F.col("kam"), F.lit(len(MANAGER_PREFIX) + 1), F.char_length(F.col("kam")))
    return (roster.where(F.col("kam").startswith(MANAGER_PREFIX))
            .groupBy("login", "esquema").agg(F.min(F.concat(F.lit(DONOR_PREFIX), rest)).alias("donor")))


def pivot_scorecard(long: DataFrame, roster: DataFrame, slots: DataFrame) -> DataFrame:
    """One row per roster person and legend item, one column per kind, family and slot.

    Columns are named ``<kind>_<family>_<slot>`` and come from the legend, so
    an all-null column is kept. Every roster person appears, in roster order,
    even without any slot.
    """
    names = sorted({(k, r["familia"], r["slot"]) for r in slots.select("familia", "slot").distinct().collect()
                    for k in KINDS}, key=lambda t: (KINDS.index(t[0]), t[1], SLOT_COLUMNS.index(t[2])))
    labels = [f"{k}_{f}_{s}" for k, f, s in names]
    keyed = long.withColumn("_col", F.concat_ws("_", "tipo", F.col("familia").cast("string"), "slot"))
    wide = keyed.groupBy("login", "esquema", "item").pivot("_col", labels).agg(F.first("valor"))
    people = roster.select("row_no", "login", "esquema", "kam", "gerencia2", "zona", "departamento")
    joined = people.join(wide, ["login", "esquema"], "left")
    return joined.orderBy("row_no", "item")


def headcount(roster: DataFrame, period: int) -> DataFrame:
    """Consultant count per account manager as a panel block under one heading row."""
    counts = (roster.where((F.col("posicion") == HEADCOUNT_POSITION) & F.col("kam").isNotNull())
              .groupBy("kam").agg(F.count(F.lit(1)).alias("cantidad"))
              .select(F.concat(F.lit(HEADCOUNT_PREFIX), F.col("kam")).alias("datos"), "cantidad"))
    heading = roster.sparkSession.range(1).select(F.lit(HEADCOUNT_HEADING).alias("datos"),
                                                  F.lit(None).cast("long").alias("cantidad"))
    return heading.unionByName(counts).select("datos", F.lit(int(period)).alias("periodo_"), "cantidad")


def combine_kpis(values: DataFrame, metrics: list[str] | None = None, name: str = COMBINED_NAME) -> DataFrame:
    """Sum chosen metrics per label and kind into one combined KPI."""
    chosen = values.where(F.col("metrica").isin(*(metrics or COMBINED_METRICS)))
    return chosen.groupBy("datos", "tipo").agg(F.sum("valor").alias("valor")).select(
        "datos", "tipo", F.lit(name).alias("metrica"), "valor")


# Target markers of a KPI label, matched as whole words ignoring case; the
# dot of the abbreviations is literal.
TARGET_MARKERS = ["objetivo", "cuota", "obj.", "ob.", "obj"]
# Labels that all mean the company's total sales KPI.
TOTAL_SALES_LABELS = ["Venta TPF", "Venta TP", "Venta TC", "Venta Islas"]
TOTAL_SALES = "Ventas Totales"


def _marker_regex() -> str:
    alternatives = "|".join(m.replace(".", "\\.") for m in TARGET_MARKERS)
    return f"(?iu)(?<![\\p{{L}}\\p{{N}}_])(?:{alternatives})(?![\\p{{L}}\\p{{N}}_])"


def classify_label(label: Column) -> tuple[Column, Column]:
    """(is target, cleaned KPI name) of a panel label."""
    regex = _marker_regex()
    is_target = F.coalesce(label.rlike(regex), F.lit(False))
    cleaned = F.regexp_replace(label, regex, "")
    cleaned = F.regexp_replace(cleaned, "-.?$", "")
    cleaned = F.regexp_replace(cleaned, "\\(\\.?\\)", "")
    trimmed = F.trim(cleaned)
    canonical = F.when(trimmed.isin(*TOTAL_SALES_LABELS), F.lit(TOTAL_SALES)).otherwise(trimmed)
    return is_target, canonical


def platform_sections(panel: DataFrame, people: DataFrame, slots: DataFrame, value_col: str) -> DataFrame:
    """Mixed panel -> ``(datos, metrica, tipo, valor, row_no)``.

    In a mixed panel a person heading (a roster login) is followed by KPI
    rows whose labels say whether they are a target. Person headings are
    carried down, the KPI label is classified and cleaned, and rows whose
    cleaned label is not a legend metric are left out.
    """
    logins = people.select(F.col("login").alias("_person")).distinct()
    marked = panel.join(logins, panel["datos"] == logins["_person"], "left")
    filled = fill_down(marked, ["file_name", "sheet_name"], "row_no", "_person", "_owner")
    is_target, metric = classify_label(F.col("datos"))
    rows = (filled.where(F.col("_person").isNull() & F.col("_owner").isNotNull())
            .withColumns({"tipo": F.when(is_target, F.lit("target")).otherwise(F.lit("actual")),
                          "metrica": metric}))
    known = metric_names(slots)
    rows = rows.join(known, rows["metrica"] == known["_heading"], "left_semi")
    return rows.select(F.col("_owner").alias("datos"), "metrica", "tipo", F.col(value_col).alias("valor_texto"),
                       "row_no")


def resolve_aliases(df: DataFrame, aliases: DataFrame, label_col: str,
                    alias_col: str = "login_equivalente", real_col: str = "login_real") -> DataFrame:
    """Replace labels listed as aliases by the real login (one hop).

    An alias mapped to two different real logins fails the query.
    """
    per_alias = aliases.groupBy(alias_col).agg(
        F.min(real_col).alias("_real"), F.count_distinct(real_col).alias("_n"))
    checked = per_alias.where(F.when(F.col("_n") <= 1, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("conflicting alias: "), F.col(alias_col)))))
    a = checked.select(F.col(alias_col).alias("_alias"), "_real")
    joined = df.join(a, df[label_col] == a["_alias"], "left")
    return joined.withColumn(label_col, F.coalesce(F.col("_real"), F.col(label_col))).drop("_alias", "_real")


def stack(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def platform_scorecard(panel: DataFrame, roster: DataFrame, slots: DataFrame, value_col: str) -> DataFrame:
    """Long scorecard from a mixed panel (person headings above KPI rows)."""
    sections = platform_sections(panel, roster, slots, value_col)
    values = first_values(sections, "valor_texto")
    return scorecard_values(roster, slots, values)


# Shared-metric rules apply when active and in the scorecard's area; the
# person attributes a rule can select on.
RULE_ACTIVE = "Activo"
RULE_ATTRIBUTES = {"KAM": "kam", "ESQUEMA": "esquema"}


def shared_rule_donors(roster: DataFrame, rules: DataFrame, area: str) -> DataFrame:
    """``(login, metrica, tipo, donor, rule_order)`` from shared-metric rules.

    A rule says: people whose attribute ``variable`` (KAM or ESQUEMA) equals
    ``variable_dato`` inherit metric ``metrica`` of kind ``tipo`` from the
    panel label ``nombres``. Only active rules of ``area`` apply. People are
    matched through one equi-join on (attribute, value) pairs.
    """
    active = rules.where((F.col("status") == RULE_ACTIVE) & (F.col("area") == area))
    pairs = roster.select("login", F.explode(F.array(*[
        F.struct(F.lit(name).alias("attr"), F.col(col).alias("value")) for name, col in RULE_ATTRIBUTES.items()
    ])).alias("_p")).select("login", F.col("_p.attr").alias("_attr"), F.col("_p.value").alias("_value"))
    joined = pairs.join(active, (pairs["_attr"] == active["variable"]) & (pairs["_value"] == active["variable_dato"]))
    return joined.select("login", "metrica", "tipo", F.col("nombres").alias("donor"), "rule_order").distinct()


def donor_values(donors: DataFrame, values: DataFrame) -> DataFrame:
    """``(login, metrica, tipo, valor)``: the last rule's donor value that is not null.

    Donor values come from the panel only, so inheritance never chains.
    """
    v = values.select(F.col("datos").alias("_donor"), F.col("metrica").alias("_m"), F.col("tipo").alias("_t"),
                      F.col("valor").alias("_v"))
    cand = donors.join(v, (donors["donor"] == v["_donor"]) & (donors["metrica"] == v["_m"])
                       & (donors["tipo"] == v["_t"]), "inner").where(F.col("_v").isNotNull())
    return cand.groupBy("login", "metrica", "tipo").agg(F.max_by("_v", "rule_order").alias("valor"))


def scorecard_with_rules(roster: DataFrame, slots: DataFrame, values: DataFrame, donors: DataFrame) -> DataFrame:
    """Long scorecard: own value, else the scheme row's, else the shared-metric rules' donor value."""
    base = scorecard_values(roster, slots, values)
    inherited = donor_values(donors, values).select(
        F.col("login").alias("_l"), F.col("metrica").alias("_m"), F.col("tipo").alias("_t"),
        F.col("valor").alias("_inherited"))
    joined = base.join(inherited, (base["login"] == inherited["_l"]) & (base["metrica"] == inherited["_m"])
                       & (base["tipo"] == inherited["_t"]), "left")
    return joined.select("login", "esquema", "item", "slot", "metrica", "tipo",
                         F.coalesce(F.col("valor"), F.col("_inherited")).alias("valor"), "familia")


def lookup_supervisor(values: DataFrame, rules: DataFrame, area: str) -> DataFrame:
    """An area's shared-metric rules with the donor's panel value attached (or null)."""
    active = rules.where((F.col("status") == RULE_ACTIVE) & (F.col("area") == area))
    v = values.select(F.col("datos").alias("_d"), F.col("metrica").alias("_m"), F.col("tipo").alias("_t"), "valor")
    joined = active.join(v, (active["nombres"] == v["_d"]) & (active["metrica"] == v["_m"])
                         & (active["tipo"] == v["_t"]), "left")
    return joined.select("nombres", "variable", "variable_dato", "metrica", "tipo", "valor")


def stack_targets_actuals(targets: DataFrame, actuals: DataFrame, value_col: str = "valor") -> DataFrame:
    """Tag two panels as target and actual and stack them by column name.

    Spreadsheet errors and other non-numeric text in the value column read as null.
    """
    tagged = [df.withColumn("tipo", F.lit(kind)) for df, kind in ((targets, "target"), (actuals, "actual"))]
    stacked = tagged[0].unionByName(tagged[1], allowMissingColumns=True)
    return stacked.withColumn(value_col, F.col(value_col).try_cast("double"))
