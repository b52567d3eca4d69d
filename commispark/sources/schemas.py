"""Explicit schemas of the input tables.

Reading with a declared schema skips footer inference across thousands of
files and fails fast when an extract changes shape.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONTH_COLUMNS = [f"{m}_{y}" for y in ("23", "24") for m in (
    "ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "set", "oct", "nov", "dic")]

_DDL = {
    "activations": (
        "contrato string, codigo string, razon_social string, telefono string, estado string, "
        "vendedor string, plan_tarifario string, fec_activ timestamp_ntz, fec_desactiva string, "
        "fecha_proceso timestamp_ntz, grosscomercial int, access double, gerencia2 string, "
        "canaldeventa string, newsadds string, ruc_10_20 string, division string, cedente string, "
        "zona string, tipodoc string, documento string, source_file string, line_no bigint"),
    "deactivations": (
        "contrato string, codigo string, razon_social string, telefono string, "
        "fec_activ timestamp_ntz, fec_desactiva timestamp_ntz, fecha_proceso timestamp_ntz, "
        "estado string, deac int, vendedor string, vendedor_activacion string, "
        "posicion_empl string, modelo string, pack_chip string, tmcode string, "
        "plan_tarifario string, motivo_deac string, categoria_motivo_deac string, "
        "categoria_tecnologiaequipo string, portabilidad string, cedente string, "
        "documento string, codigo_inar string, periodo_ int, comision_unitaria double, "
        "access double, access_ejecutivo double, factor_mesa_precios double, comision double, "
        "tiene_factor_mesa_p_menor18m int, penalidad double, line_no bigint"),
    "packages": (
        "contrato string, codigo string, razon_social string, service string, "
        "accesspaquete double, action_date timestamp_ntz, phonenumber string, estado string, "
        "vendedor string, ganadoporvoz string, fechaactivacion timestamp_ntz, ruc string, "
        "line_no bigint"),
    "addons": (
        "contrato string, service string, action_date timestamp_ntz, accessreal double, "
        "estado string, vendedor string, line_no bigint"),
    "bundles": (
        "cuenta string, razon_social string, contrato string, total_min double, precio double, "
        "cant_min_desact double, cant_min_anter double, line_no bigint"),
    "employees": (
        "id_empl bigint, codigo_inar string, dni string, apellido_paterno string, "
        "apellido_materno string, nombres string, posicion_empl string, "
        "fecha_ingreso timestamp_ntz, fecha_cese timestamp_ntz, "
        "fecha_actualizacion timestamp_ntz, periodo_activacion int"),
    "hierarchy": (
        "row_no bigint, vendedor string, nombrevendedor string, estadovendedor string, "
        "canalvistanegocio string, gerencia1 string, gerencia2 string, canaldeventa string, "
        "zonaventa string, supervisorkam string, departamento string, "
        "vendedor_division string, departamentogross string"),
    "roster": (
        "login string, gerencia2 string, zona string, departamento string, kam string, "
        "esquema string, nombres string, dni string, posicion string, "
        "fecha_de_pago timestamp_ntz, fecha_de_ingreso timestamp_ntz, row_no bigint"),
    "kpi_legend": (
        "item string, gerencia2 string, zona string, departamento string, kam string, "
        "esquema string, captura_1 string, captura_2 string, captura_3 string, "
        "gestion_1 string, gestion_2 string, desarrollo_1 string, row_no bigint"),
    "kpi_panel": (
        "file_name string, sheet_name string, row_no bigint, datos string, "
        + ", ".join(f"{c} string" for c in MONTH_COLUMNS)),
    "gross_rules": (
        "rule_id bigint, state_rule string, gerencia2 string, canaldeventa string, "
        "newsadds string, ruc_10_20 string, division string, created_by string"),
    "clawback_rules": (
        "rule_order int, state_rule string, posicion_empl string, rango_desactivacion string, "
        "pack_chip string, portabilidad string, categoria_motivo_deac string, "
        "categoria_tecnologiaequipo string, tipo_reversion string, factor_reversion double, "
        "peso_captura double"),
}

# DDL text is accepted directly by ``DataFrameReader.schema``.
SCHEMAS: dict[str, str] = dict(_DDL)


def schema_of(table: str) -> StructType:
    """The schema of ``table`` as a ``StructType`` (needs an active session)."""
    return StructType.fromDDL(SCHEMAS[table])
