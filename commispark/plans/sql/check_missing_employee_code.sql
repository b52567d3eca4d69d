-- Active hierarchy sellers without an employee row.
WITH active AS (
    SELECT * FROM hierarchy
    WHERE canalvistanegocio = 'EJECUTIVO INTERNO' AND estadovendedor = 'Activo'
      AND vendedor_division IN ('DIVISION NORTE', 'DIVISION SUR', 'DIVISION LIMA',
                                'DIVISION ORIENTE', 'DIVISION CENTRO', 'DIVISION GOBIERNO')
)
SELECT a.row_no, a.vendedor FROM active a
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.codigo_inar = a.vendedor)
