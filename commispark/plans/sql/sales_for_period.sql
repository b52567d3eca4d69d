-- Sales of the latest process month.
SELECT line_no, contrato, vendedor, estado, fecha_proceso,
       CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_
FROM activations
WHERE year(fecha_proceso) * 100 + month(fecha_proceso) = (SELECT max(year(fecha_proceso) * 100 + month(fecha_proceso)) FROM activations)
