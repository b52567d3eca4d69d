-- The stacked legend reduced to one row per item and filled slot.
WITH slots AS (
    SELECT CAST(CAST(item AS DOUBLE) AS INTEGER) AS item, esquema, metrica, slot,
           CASE upper(substr(slot, 1, length(slot) - 2))
                WHEN 'CAPTURA' THEN 1 WHEN 'GESTION' THEN 2 WHEN 'DESARROLLO' THEN 3 END AS familia
    FROM (UNPIVOT (SELECT item, esquema, captura_1, captura_2, captura_3, gestion_1, gestion_2, desarrollo_1
                   FROM kpi_legend WHERE TRY_CAST(item AS DOUBLE) < 2000)
          ON captura_1, captura_2, captura_3, gestion_1, gestion_2, desarrollo_1
          INTO NAME slot VALUE metrica)
    WHERE esquema IS NOT NULL AND metrica IS NOT NULL
)
SELECT * FROM slots
