-- Active hierarchy sellers who are terminated employees.
WITH active AS (
    SELECT * FROM hierarchy
    WHERE canalvistanegocio = 'EJECUTIVO INTERNO' AND estadovendedor = 'Activo'
      AND vendedor_division IN ('DIVISION NORTE', 'DIVISION SUR', 'DIVISION LIMA',
                                'DIVISION ORIENTE', 'DIVISION CENTRO', 'DIVISION GOBIERNO')
)
SELECT a.row_no, a.vendedor, e.id_empl, e.fecha_cese
FROM active a JOIN employees e ON a.vendedor = e.codigo_inar
WHERE e.fecha_cese IS NOT NULL
