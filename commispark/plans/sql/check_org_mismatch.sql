-- Roster consultants and executives out of line with the active hierarchy.
WITH active AS (
    SELECT * FROM hierarchy
    WHERE canalvistanegocio = 'EJECUTIVO INTERNO' AND estadovendedor = 'Activo'
      AND vendedor_division IN ('DIVISION NORTE', 'DIVISION SUR', 'DIVISION LIMA',
                                'DIVISION ORIENTE', 'DIVISION CENTRO', 'DIVISION GOBIERNO')
)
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
