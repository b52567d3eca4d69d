"""Data-quality checks on sales and master data.

Each check returns the offending rows; the ``audit_*`` functions stack the
checks with a ``check_id`` label so one sale appears once per finding.
Literal business values (excluded status and seller, document type,
position markers, the active hierarchy's channel, status and divisions) are
module constants passed as default arguments.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commispark.functions.text import AUDIT_STRIP, repair_enye, scrub_string_columns, strip_chars
from commispark.operators.rows import keep_first

# Sales excluded from the audit: deactivation movements and the generic
# service seller.
EXCLUDED_STATUS = "DEAC"
EXCLUDED_SELLER = "SERVICIO_GENERAL1"
# Document type of a company customer.
COMPANY_DOCUMENT = "RUC"
# Plan text markers: prepaid plans and machine-to-machine data plans.
PREPAID_MARKER = "Prepago"
M2M_MARKER = "M2M"
# Positions allowed to sell machine-to-machine plans.
BUSINESS_SOLUTIONS_MARKER = "SOLUCIONES DE NEGOCIO"
# The active sales hierarchy: in-house executive channel, status 'Activo'
# and one of the six sales divisions.
ACTIVE_CHANNEL = "EJECUTIVO INTERNO"
ACTIVE_STATUS = "Activo"
ACTIVE_DIVISIONS = ["DIVISION NORTE", "DIVISION SUR", "DIVISION LIMA",
                    "DIVISION ORIENTE", "DIVISION CENTRO", "DIVISION GOBIERNO"]
# Roster positions compared with the hierarchy.
FIELD_POSITIONS = ["CONSULTOR", "EJECUTIVO"]

SALES_FINDING_COLUMNS = ["line_no", "contrato", "vendedor", "razon_social"]


def _contains(c: Column, text: str) -> Column:
    """Case-sensitive containment where null text contains nothing."""
    return F.coalesce(c.contains(text), F.lit(False))


def _differs(a: Column, b: Column) -> Column:
    """Inequality where any comparison with a null counts as different."""
    return F.coalesce(a != b, F.lit(True))


def scrub_names(df: DataFrame) -> DataFrame:
    """Audit clean-up of ``razon_social`` and ``vendedor`` only."""
    return df.withColumns({c: repair_enye(strip_chars(F.col(c), AUDIT_STRIP))
                           for c in ("razon_social", "vendedor")})


def audit_base(sales: DataFrame) -> DataFrame:
    """Sales as the audit sees them: every string scrubbed, names repaired,
    deactivation movements and the generic seller left out (nulls kept)."""
    scrubbed = scrub_string_columns(sales, AUDIT_STRIP)
    repaired = scrubbed.withColumns({c: repair_enye(F.col(c)) for c in ("vendedor", "razon_social")})
    return repaired.where(~F.col("estado").eqNullSafe(F.lit(EXCLUDED_STATUS))
                          & ~F.col("vendedor").eqNullSafe(F.lit(EXCLUDED_SELLER)))


def company_sales(base: DataFrame) -> DataFrame:
    """Audit base restricted to company documents (or no document type)."""
    return base.where(F.col("tipodoc").isNull() | (F.col("tipodoc") == COMPANY_DOCUMENT))


def check_missing_document(base: DataFrame) -> DataFrame:
    """No document type on a plan that is not prepaid."""
    return base.where(F.col("tipodoc").isNull() & ~_contains(F.col("plan_tarifario"), PREPAID_MARKER))


def check_missing_seller_zone(base: DataFrame) -> DataFrame:
    """Seller or zone missing."""
    return company_sales(base).where(F.col("vendedor").isNull() | F.col("zona").isNull())


def check_seller_not_in_hierarchy(base: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Seller absent from the hierarchy, or its first hierarchy row has no unit."""
    first = keep_first(hierarchy, ["vendedor"], "row_no", ["gerencia2"])
    known = first.where(F.col("gerencia2").isNotNull()).select(F.col("vendedor").alias("_known"))
    sales = company_sales(base)
    return sales.join(known, sales["vendedor"] == known["_known"], "left_anti")


def _with_employee(sales: DataFrame, employees: DataFrame) -> DataFrame:
    emp = employees.select(F.col("codigo_inar").alias("_code"), "id_empl", "posicion_empl", "fecha_cese")
    return sales.join(emp, sales["vendedor"] == emp["_code"], "inner").drop("_code")


def check_voice_seller_data_plan(base: DataFrame, employees: DataFrame) -> DataFrame:
    """Machine-to-machine plan sold by an employed seller outside business solutions."""
    joined = _with_employee(company_sales(base).drop("posicion_empl"), employees)
    return joined.where(_contains(F.col("plan_tarifario"), M2M_MARKER)
                        & F.col("fecha_cese").isNull()
                        & ~_contains(F.col("posicion_empl"), BUSINESS_SOLUTIONS_MARKER))


def check_terminated_seller(base: DataFrame, employees: DataFrame) -> DataFrame:
    """The seller has a termination date, whatever the sale date."""
    joined = _with_employee(company_sales(base), employees)
    return joined.where(F.col("fecha_cese").isNotNull())


def audit_sales(sales: DataFrame, hierarchy: DataFrame, employees: DataFrame) -> DataFrame:
    """All sales findings stacked with their ``check_id``.

    Equal to the union of the five checks, computed in two passes instead of
    five: the checks on the sale alone (and the known-seller lookup, one row
    per seller) flag each sale and explode into one row per failed check; the
    checks that pair a sale with its employee rows share one join.
    """
    base = audit_base(sales)
    company = F.col("tipodoc").isNull() | (F.col("tipodoc") == COMPANY_DOCUMENT)
    first = keep_first(hierarchy, ["vendedor"], "row_no", ["gerencia2"])
    known = first.where(F.col("gerencia2").isNotNull()).select(F.col("vendedor").alias("_known"))
    flagged = base.join(known, base["vendedor"] == known["_known"], "left")
    own_checks = F.array(
        F.when(F.col("tipodoc").isNull() & ~_contains(F.col("plan_tarifario"), PREPAID_MARKER),
               F.lit("check_missing_document")),
        F.when(company & (F.col("vendedor").isNull() | F.col("zona").isNull()),
               F.lit("check_missing_seller_zone")),
        F.when(company & F.col("_known").isNull(), F.lit("check_seller_not_in_hierarchy")))
    single = flagged.select(F.explode(F.filter(own_checks, lambda c: c.isNotNull())).alias("check_id"),
                            *SALES_FINDING_COLUMNS)
    pairs = _with_employee(company_sales(base), employees)
    pair_checks = F.array(
        F.when(_contains(F.col("plan_tarifario"), M2M_MARKER) & F.col("fecha_cese").isNull()
               & ~_contains(F.col("posicion_empl"), BUSINESS_SOLUTIONS_MARKER),
               F.lit("check_voice_seller_data_plan")),
        F.when(F.col("fecha_cese").isNotNull(), F.lit("check_terminated_seller")))
    paired = pairs.select(F.explode(F.filter(pair_checks, lambda c: c.isNotNull())).alias("check_id"),
                          *SALES_FINDING_COLUMNS)
    return single.unionByName(paired)


def active_hierarchy(hierarchy: DataFrame) -> DataFrame:
    """Hierarchy rows of active in-house executives in a sales division."""
    return hierarchy.where((F.col("canalvistanegocio") == ACTIVE_CHANNEL)
                           & (F.col("estadovendedor") == ACTIVE_STATUS)
                           & F.col("vendedor_division").isin(*ACTIVE_DIVISIONS))


def check_terminated_still_active(hierarchy: DataFrame, employees: DataFrame) -> DataFrame:
    """An active hierarchy seller is a terminated employee."""
    act = active_hierarchy(hierarchy).select("row_no", "vendedor")
    emp = employees.select(F.col("codigo_inar").alias("_code"), "id_empl", "fecha_cese")
    joined = act.join(emp, act["vendedor"] == emp["_code"], "inner")
    return joined.where(F.col("fecha_cese").isNotNull()).select("row_no", "vendedor", "id_empl", "fecha_cese")


def check_org_mismatch(roster: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """A consultant or executive differs from the active hierarchy, or is absent from it."""
    field = roster.where(reduce(lambda a, b: a | b,
                                [_contains(F.col("posicion"), p) for p in FIELD_POSITIONS]))
    r = field.select(F.col("row_no").alias("roster_row_no"), "login",
                     F.col("gerencia2").alias("_r_unit"), F.col("zona").alias("_r_zone"),
                     F.col("departamento").alias("departamento_roster"))
    h = active_hierarchy(hierarchy).select(
        F.col("row_no").alias("hierarchy_row_no"), F.col("vendedor").alias("_h_seller"),
        F.col("gerencia2").alias("_h_unit"), F.col("zonaventa").alias("_h_zone"),
        F.col("departamento").alias("departamento_hierarchy"))
    joined = r.join(h, r["login"] == h["_h_seller"], "left")
    finding = (F.col("hierarchy_row_no").isNull()
               | _differs(F.col("_r_unit"), F.col("_h_unit"))
               | _differs(F.col("_r_zone"), F.col("_h_zone"))
               | _differs(F.col("departamento_roster"), F.col("departamento_hierarchy")))
    return joined.where(finding).select("roster_row_no", "login", "hierarchy_row_no",
                                        "departamento_roster", "departamento_hierarchy")


def check_missing_employee_code(hierarchy: DataFrame, employees: DataFrame) -> DataFrame:
    """An active hierarchy seller has no employee row."""
    act = active_hierarchy(hierarchy).select("row_no", "vendedor")
    codes = employees.select(F.col("codigo_inar").alias("_code"))
    return act.join(codes, act["vendedor"] == codes["_code"], "left_anti")


def check_position_mismatch(roster: DataFrame, employees: DataFrame) -> DataFrame:
    """Roster position differs from the employee master position."""
    r = roster.select(F.col("row_no").alias("roster_row_no"), "login", "posicion")
    emp = employees.select(F.col("codigo_inar").alias("_code"), "id_empl", "posicion_empl")
    joined = r.join(emp, r["login"] == emp["_code"], "inner")
    return (joined.where(_differs(F.col("posicion"), F.col("posicion_empl")))
            .select("roster_row_no", "login", "id_empl", "posicion", "posicion_empl"))


def audit_master_data(hierarchy: DataFrame, employees: DataFrame, roster: DataFrame) -> DataFrame:
    """All master-data findings stacked with ``check_id`` and the seller or login."""
    parts = [
        check_terminated_still_active(hierarchy, employees)
        .select(F.lit("check_terminated_still_active").alias("check_id"), F.col("vendedor").alias("seller")),
        check_org_mismatch(roster, hierarchy)
        .select(F.lit("check_org_mismatch").alias("check_id"), F.col("login").alias("seller")),
        check_missing_employee_code(hierarchy, employees)
        .select(F.lit("check_missing_employee_code").alias("check_id"), F.col("vendedor").alias("seller")),
        check_position_mismatch(roster, employees)
        .select(F.lit("check_position_mismatch").alias("check_id"), F.col("login").alias("seller")),
    ]
    return reduce(DataFrame.unionByName, parts)
