-- Per roster person, scheme and kind: scorecard cells, cells with their own
-- panel value, cells taking the scheme row's value and empty cells.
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
),
grid AS (
    SELECT p.login, p.esquema, s.item, s.slot, s.metrica, k.tipo
    FROM (SELECT DISTINCT login, esquema FROM roster) p
    JOIN slots s ON p.esquema = s.esquema
    CROSS JOIN (VALUES ('target'), ('actual')) k(tipo)
),
sources AS (
    SELECT g.login, g.esquema, g.tipo,
           CASE WHEN o.valor IS NOT NULL THEN 'own' WHEN s.valor IS NOT NULL THEN 'scheme' END AS source
    FROM grid g
    LEFT JOIN vals o ON o.datos = g.login AND o.metrica = g.metrica AND o.tipo = g.tipo
    LEFT JOIN vals s ON s.datos = g.esquema AND s.metrica = g.metrica AND s.tipo = g.tipo
)
SELECT login, esquema, tipo, count(*) AS cells,
       count(*) FILTER (WHERE source = 'own') AS own,
       count(*) FILTER (WHERE source = 'scheme') AS from_scheme,
       count(*) FILTER (WHERE source IS NULL) AS missing
FROM sources
GROUP BY login, esquema, tipo
