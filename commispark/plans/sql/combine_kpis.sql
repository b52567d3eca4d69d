-- Gross Adds and Portabilidad summed per label and kind.
WITH slots AS (
    SELECT CAST(CAST(item AS DOUBLE) AS INTEGER) AS item, esquema, metrica, slot,
           CASE upper(substr(slot, 1, length(slot) - 2))
                WHEN 'CAPTURA' THEN 1 WHEN 'GESTION' THEN 2 WHEN 'DESARROLLO' THEN 3 END AS familia
    FROM (UNPIVOT (SELECT item, esquema, captura_1, captura_2, captura_3, gestion_1, gestion_2, desarrollo_1
                   FROM kpi_legend WHERE TRY_CAST(item AS DOUBLE) < 2000)
          ON captura_1, captura_2, captura_3, gestion_1, gestion_2, desarrollo_1
          INTO NAME slot VALUE metrica)
    WHERE esquema IS NOT NULL AND metrica IS NOT NULL
),
sections AS (
    SELECT * FROM (
        SELECT p.*, h.metrica AS heading,
               last_value(h.metrica IGNORE NULLS) OVER (
                   PARTITION BY p.file_name, p.sheet_name ORDER BY p.row_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS metrica,
               CASE p.sheet_name WHEN 'CUOTAS' THEN 'target' WHEN 'RESULTADOS' THEN 'actual' END AS tipo
        FROM kpi_panel p LEFT JOIN (SELECT DISTINCT metrica FROM slots) h ON p.datos = h.metrica)
    WHERE heading IS NULL AND metrica IS NOT NULL
),
vals AS (
    SELECT datos, metrica, tipo, valor FROM (
        SELECT datos, metrica, tipo, TRY_CAST(dic_24 AS DOUBLE) AS valor,
               row_number() OVER (PARTITION BY datos, metrica, tipo ORDER BY row_no) AS rn
        FROM sections)
    WHERE rn = 1
)
SELECT datos, tipo, 'Gross Regiones' AS metrica, sum(valor) AS valor
FROM vals WHERE metrica IN ('Gross Adds', 'Portabilidad') GROUP BY datos, tipo
