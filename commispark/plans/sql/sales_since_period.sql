-- Sales of the latest six process months.
WITH m AS (SELECT (SELECT max(year(fecha_proceso) * 100 + month(fecha_proceso)) FROM activations) AS p),
s AS (SELECT ((p // 100) * 12 + p % 100 - 1 - 5) // 12 * 100
             + ((p // 100) * 12 + p % 100 - 1 - 5) % 12 + 1 AS since FROM m)
SELECT line_no, contrato, fecha_proceso,
       CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_
FROM activations, s
WHERE year(fecha_proceso) * 100 + month(fecha_proceso) >= s.since
