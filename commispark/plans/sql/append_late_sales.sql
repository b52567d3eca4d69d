-- Sales delivered in a file of a later month than their process month.
SELECT line_no, contrato, periodo_, file_periodo, source_file FROM (
    SELECT *, CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_,
           TRY_CAST(substr(source_file, 1, 6) AS INTEGER) AS file_periodo
    FROM activations)
WHERE file_periodo > periodo_
