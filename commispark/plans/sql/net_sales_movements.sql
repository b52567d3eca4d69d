-- Activations netted per month: per level (phone, parent code, seller) drop
-- groups whose signs cancel, then keep each seller's first n rows, n being
-- its positive net.
WITH base AS (
    SELECT *,
           CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_,
           CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
                ELSE substr(codigo, 1, length(codigo) - 13) END AS codigo_padre,
           CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END AS signo
    FROM activations
), l1 AS (
    SELECT * EXCLUDE (t) FROM (
        SELECT *, sum(signo) OVER (PARTITION BY periodo_, telefono) AS t FROM base) WHERE t <> 0
), l2 AS (
    SELECT * EXCLUDE (t) FROM (
        SELECT *, sum(signo) OVER (PARTITION BY periodo_, codigo_padre) AS t FROM l1) WHERE t <> 0
), l3 AS (
    SELECT *, sum(signo) OVER (PARTITION BY periodo_, vendedor) AS t,
           row_number() OVER (PARTITION BY periodo_, vendedor
                              ORDER BY signo DESC, telefono ASC NULLS FIRST, line_no ASC) AS pos
    FROM l2
)
SELECT periodo_, line_no, contrato, telefono, codigo_padre, vendedor, signo
FROM l3 WHERE t > 0 AND pos <= t
