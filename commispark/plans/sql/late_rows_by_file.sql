-- Rows and late rows per delivered sales file.
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE year(fecha_proceso) * 100 + month(fecha_proceso)
                              < TRY_CAST(substr(source_file, 1, 6) AS INTEGER)) AS late
FROM activations GROUP BY source_file
