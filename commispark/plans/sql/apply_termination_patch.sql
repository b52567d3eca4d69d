-- Employees whose seller login's first hierarchy row is inactive get the
-- fixed termination date; everyone else keeps theirs.
WITH first AS (
    SELECT vendedor, estadovendedor FROM (
        SELECT *, row_number() OVER (PARTITION BY vendedor ORDER BY row_no) AS rn
        FROM hierarchy WHERE vendedor IS NOT NULL)
    WHERE rn = 1
), patch AS (
    SELECT vendedor AS codigo_inar, TIMESTAMP '2024-12-31 00:00:00' AS fecha_cese
    FROM first WHERE estadovendedor = 'Inactivo'
)
SELECT e.id_empl, e.codigo_inar, CASE WHEN p.codigo_inar IS NOT NULL THEN p.fecha_cese ELSE e.fecha_cese END AS fecha_cese
FROM employees e LEFT JOIN patch p ON e.codigo_inar = p.codigo_inar
