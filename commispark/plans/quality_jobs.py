"""Audit jobs: sales findings, master-data findings and the name clean-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from commispark.operators import quality as q
from commispark.sources.tables import read_table


def _base(spark: SparkSession, root: str) -> DataFrame:
    return q.audit_base(read_table(spark, root, "activations"))


def check_missing_document(spark: SparkSession, root: str) -> DataFrame:
    """Sales without document type on a plan that is not prepaid."""
    return q.check_missing_document(_base(spark, root)).select(*q.SALES_FINDING_COLUMNS)


def check_missing_seller_zone(spark: SparkSession, root: str) -> DataFrame:
    """Company sales with seller or zone missing."""
    return q.check_missing_seller_zone(_base(spark, root)).select(*q.SALES_FINDING_COLUMNS, "zona")


def check_seller_not_in_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Company sales whose seller is not a known hierarchy seller with a unit."""
    rows = q.check_seller_not_in_hierarchy(_base(spark, root), read_table(spark, root, "hierarchy"))
    return rows.select(*q.SALES_FINDING_COLUMNS)


def check_voice_seller_data_plan(spark: SparkSession, root: str) -> DataFrame:
    """Machine-to-machine plans sold by employed sellers outside business solutions."""
    rows = q.check_voice_seller_data_plan(_base(spark, root), read_table(spark, root, "employees"))
    return rows.select(*q.SALES_FINDING_COLUMNS, "id_empl", "posicion_empl")


def check_terminated_seller(spark: SparkSession, root: str) -> DataFrame:
    """Company sales whose seller has a termination date."""
    rows = q.check_terminated_seller(_base(spark, root), read_table(spark, root, "employees"))
    return rows.select(*q.SALES_FINDING_COLUMNS, "id_empl", "fecha_cese")


def audit_sales(spark: SparkSession, root: str) -> DataFrame:
    """All sales findings with their check label."""
    return q.audit_sales(read_table(spark, root, "activations"), read_table(spark, root, "hierarchy"),
                         read_table(spark, root, "employees"))


def check_terminated_still_active(spark: SparkSession, root: str) -> DataFrame:
    """Active hierarchy sellers who are terminated employees."""
    return q.check_terminated_still_active(read_table(spark, root, "hierarchy"),
                                           read_table(spark, root, "employees"))


def check_org_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Roster consultants and executives out of line with the active hierarchy."""
    return q.check_org_mismatch(read_table(spark, root, "roster"), read_table(spark, root, "hierarchy"))


def check_missing_employee_code(spark: SparkSession, root: str) -> DataFrame:
    """Active hierarchy sellers without an employee row."""
    return q.check_missing_employee_code(read_table(spark, root, "hierarchy"),
                                         read_table(spark, root, "employees"))


def check_position_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Roster positions that differ from the employee master."""
    return q.check_position_mismatch(read_table(spark, root, "roster"), read_table(spark, root, "employees"))


def audit_master_data(spark: SparkSession, root: str) -> DataFrame:
    """All master-data findings with their check label."""
    return q.audit_master_data(read_table(spark, root, "hierarchy"), read_table(spark, root, "employees"),
                               read_table(spark, root, "roster"))


def scrub_company_names(spark: SparkSession, root: str) -> DataFrame:
    """Company and seller names with audit punctuation removed and the broken Ñ repaired."""
    return q.scrub_names(read_table(spark, root, "activations")).select("line_no", "razon_social", "vendedor")


def export_audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """Write sales and master-data findings partitioned by check; count per check.

    Findings land in ``audit_findings/sales`` and ``audit_findings/master``
    under the warehouse, replacing the previous audit.
    """
    import posixpath

    from commispark.session import warehouse_dir
    from commispark.sinks import history as hist

    base = posixpath.join(warehouse_dir(spark), "audit_findings")
    counts = {**hist.export_findings(audit_sales(spark, root), posixpath.join(base, "sales")),
              **hist.export_findings(audit_master_data(spark, root), posixpath.join(base, "master"))}
    return spark.createDataFrame(sorted(counts.items()), "check_id string, findings long")
