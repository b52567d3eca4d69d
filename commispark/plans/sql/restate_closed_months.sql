-- Netted sales per month and seller, without the rows that came late and with them.
WITH marked AS (
    SELECT *, CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS month_,
           coalesce(regexp_matches(source_file, '^[0-9]{4}(0[1-9]|1[0-2])')
                    AND TRY_CAST(left(source_file, 6) AS INTEGER) > year(fecha_proceso) * 100 + month(fecha_proceso), false) AS late,
           CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
                ELSE substr(codigo, 1, length(codigo) - 13) END AS codigo_padre,
           CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END AS signo
    FROM activations
), base AS (
    SELECT *, 'now' AS state FROM marked UNION ALL SELECT *, 'closed' FROM marked WHERE NOT late
), l1 AS (
    SELECT * EXCLUDE (t) FROM (
        SELECT *, sum(signo) OVER (PARTITION BY state, month_, telefono) AS t FROM base) WHERE t <> 0
), l2 AS (
    SELECT * EXCLUDE (t) FROM (
        SELECT *, sum(signo) OVER (PARTITION BY state, month_, codigo_padre) AS t FROM l1) WHERE t <> 0
), l3 AS (
    SELECT *, sum(signo) OVER (PARTITION BY state, month_, vendedor) AS t,
           row_number() OVER (PARTITION BY state, month_, vendedor
                              ORDER BY signo DESC, telefono ASC NULLS FIRST, line_no ASC) AS pos
    FROM l2
)
SELECT month_ AS periodo_, vendedor, count(*) FILTER (state = 'closed') AS lines_closed, count(*) FILTER (state = 'now') AS lines_now,
       coalesce(sum(access) FILTER (state = 'closed'), 0.0) AS access_closed,
       coalesce(sum(access) FILTER (state = 'now'), 0.0) AS access_now
FROM l3 WHERE t > 0 AND pos <= t GROUP BY 1, 2
