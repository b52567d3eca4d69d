-- Consultants per account manager under one heading row, for the latest pay month.
WITH m AS (SELECT CAST(max(year(fecha_de_pago) * 100 + month(fecha_de_pago)) AS INTEGER) AS p FROM roster)
SELECT 'Cantidad de Consultores' AS datos, m.p AS periodo_, CAST(NULL AS BIGINT) AS cantidad FROM m
UNION ALL
SELECT 'KAM ' || kam AS datos, m.p AS periodo_, count(*) AS cantidad
FROM roster, m WHERE posicion = 'CONSULTOR' AND kam IS NOT NULL GROUP BY kam, m.p
