-- Delivered Gross Adds results against the signed sales, per roster person and month.
WITH people AS (
    SELECT DISTINCT upper(trim(login)) AS login FROM roster
), firsts AS (
    SELECT upper(trim(s.datos)) AS login, p.* EXCLUDE (datos), row_number() OVER (PARTITION BY upper(trim(s.datos)) ORDER BY s.row_no) AS rn
    FROM ({{panel_sections}}) s JOIN kpi_panel p ON p.row_no = s.row_no WHERE s.metrica = 'Gross Adds' AND s.tipo = 'actual'
), panel AS (
    SELECT login, (2000 + CAST(right(label, 2) AS INTEGER)) * 100
           + list_position(['ene','feb','mar','abr','may','jun','jul','ago','set','oct','nov','dic'], left(label, 3)) AS periodo_,
           TRY_CAST(text AS DOUBLE) AS panel_value
    FROM (UNPIVOT (SELECT * EXCLUDE (file_name, sheet_name, row_no, rn) FROM firsts WHERE rn = 1)
          ON COLUMNS(* EXCLUDE (login)) INTO NAME label VALUE text)
), sales AS (
    SELECT upper(trim(vendedor)) AS login, year(fecha_proceso) * 100 + month(fecha_proceso) AS periodo_,
           sum(CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END) AS gross
    FROM activations WHERE year(fecha_proceso) BETWEEN 2023 AND 2024 GROUP BY 1, 2
)
SELECT CAST(coalesce(p.periodo_, s.periodo_) AS INTEGER) AS periodo_, login, p.panel_value,
       CAST(coalesce(s.gross, 0) AS BIGINT) AS gross, coalesce(p.panel_value, 0) - coalesce(s.gross, 0) AS difference
FROM (SELECT * FROM panel WHERE panel_value IS NOT NULL) p FULL JOIN sales s USING (login, periodo_)
WHERE login IN (SELECT login FROM people)
