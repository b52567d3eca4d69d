-- Roster positions that differ from the employee master.
WITH active AS (
    SELECT * FROM hierarchy
    WHERE canalvistanegocio = 'EJECUTIVO INTERNO' AND estadovendedor = 'Activo'
      AND vendedor_division IN ('DIVISION NORTE', 'DIVISION SUR', 'DIVISION LIMA',
                                'DIVISION ORIENTE', 'DIVISION CENTRO', 'DIVISION GOBIERNO')
)
SELECT r.row_no AS roster_row_no, r.login, e.id_empl, r.posicion, e.posicion_empl
FROM roster r JOIN employees e ON r.login = e.codigo_inar
WHERE coalesce(r.posicion <> e.posicion_empl, true)
