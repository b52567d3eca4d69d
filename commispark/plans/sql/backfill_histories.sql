-- Rows per history and month, how many of them came late, and how many repeat another.
WITH loaded AS (
    SELECT 'ventas' AS tabla, year(fecha_proceso) * 100 + month(fecha_proceso) AS m, line_no,
           CASE WHEN regexp_matches(source_file, '^[0-9]{4}(0[1-9]|1[0-2])') THEN CAST(left(source_file, 6) AS INTEGER) END AS file_month
    FROM activations
    UNION ALL SELECT 'deacs', periodo_, line_no, NULL FROM deactivations
    UNION ALL SELECT 'paquetes', year(action_date) * 100 + month(action_date), line_no, NULL FROM packages
    UNION ALL SELECT 'ventas_ssaa', year(action_date) * 100 + month(action_date), line_no, NULL FROM addons
)
SELECT tabla, CAST(m AS INTEGER) AS periodo_, count(*) AS rows_written, count(*) FILTER (file_month > m) AS rows_late,
       count(*) - count(DISTINCT line_no) AS rows_repeated
FROM loaded GROUP BY 1, 2
