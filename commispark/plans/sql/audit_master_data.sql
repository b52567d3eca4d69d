-- All master-data findings stacked with their check label.
WITH active AS (
    SELECT * FROM hierarchy
    WHERE canalvistanegocio = 'EJECUTIVO INTERNO' AND estadovendedor = 'Activo'
      AND vendedor_division IN ('DIVISION NORTE', 'DIVISION SUR', 'DIVISION LIMA',
                                'DIVISION ORIENTE', 'DIVISION CENTRO', 'DIVISION GOBIERNO')
),
check_terminated_still_active AS (
    SELECT a.row_no, a.vendedor, e.id_empl, e.fecha_cese
    FROM active a JOIN employees e ON a.vendedor = e.codigo_inar
    WHERE e.fecha_cese IS NOT NULL
),
check_org_mismatch AS (
    SELECT r.row_no AS roster_row_no, r.login, a.row_no AS hierarchy_row_no,
           r.departamento AS departamento_roster, a.departamento AS departamento_hierarchy
    FROM (SELECT * FROM roster
          WHERE coalesce(contains(posicion, 'CONSULTOR'), false)
             OR coalesce(contains(posicion, 'EJECUTIVO'), false)) r
    LEFT JOIN active a ON r.login = a.vendedor
    WHERE a.row_no IS NULL
       OR coalesce(r.gerencia2 <> a.gerencia2, true)
       OR coalesce(r.zona <> a.zonaventa, true)
       OR coalesce(r.departamento <> a.departamento, true)
),
check_missing_employee_code AS (
    SELECT a.row_no, a.vendedor FROM active a
    WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.codigo_inar = a.vendedor)
),
check_position_mismatch AS (
    SELECT r.row_no AS roster_row_no, r.login, e.id_empl, r.posicion, e.posicion_empl
    FROM roster r JOIN employees e ON r.login = e.codigo_inar
    WHERE coalesce(r.posicion <> e.posicion_empl, true)
)
SELECT 'check_terminated_still_active' AS check_id, vendedor AS seller FROM check_terminated_still_active
UNION ALL
SELECT 'check_org_mismatch' AS check_id, login AS seller FROM check_org_mismatch
UNION ALL
SELECT 'check_missing_employee_code' AS check_id, vendedor AS seller FROM check_missing_employee_code
UNION ALL
SELECT 'check_position_mismatch' AS check_id, login AS seller FROM check_position_mismatch
