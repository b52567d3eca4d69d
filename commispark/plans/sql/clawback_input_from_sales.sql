-- Every deactivation with the latest sale of its contract that is not after it,
-- and the position of that sale's seller.
WITH deacs AS (
    SELECT row_number() OVER () AS rid, line_no, contrato, periodo_, fecha_proceso FROM deactivations
), sales AS (
    SELECT DISTINCT contrato, fecha_proceso, line_no, vendedor, access, cedente
    FROM activations WHERE estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC')
), found AS (
    SELECT d.rid, d.line_no, d.contrato, d.periodo_, s.line_no AS sale_line_no, s.vendedor, s.access,
           CASE WHEN s.line_no IS NULL THEN NULL
                WHEN s.cedente IS NULL OR s.cedente = 'No Determinado' THEN 'No' ELSE 'Si' END AS portabilidad,
           row_number() OVER (PARTITION BY d.rid ORDER BY s.fecha_proceso DESC NULLS LAST, s.line_no DESC NULLS LAST) AS rn
    FROM deacs d LEFT JOIN sales s ON s.contrato = d.contrato AND s.fecha_proceso <= d.fecha_proceso
), positions AS (
    SELECT codigo_inar, posicion_empl FROM (
        SELECT *, row_number() OVER (PARTITION BY codigo_inar ORDER BY id_empl DESC) AS rn FROM employees)
    WHERE rn = 1
)
SELECT f.line_no, f.contrato, f.periodo_, f.sale_line_no, f.vendedor AS vendedor_activacion, p.posicion_empl,
       f.access, f.portabilidad
FROM found f LEFT JOIN positions p ON p.codigo_inar = f.vendedor WHERE f.rn = 1
