-- Commercial versus commissionable gross and excluded rows per month and division.
WITH rules AS (SELECT * FROM gross_rules WHERE state_rule = 'active'),
flagged AS (
    SELECT a.*, EXISTS (
        SELECT 1 FROM rules r
        WHERE (r.gerencia2 IS NULL OR r.gerencia2 = a.gerencia2)
          AND (r.canaldeventa IS NULL OR r.canaldeventa = a.canaldeventa)
          AND (r.newsadds IS NULL OR r.newsadds = a.newsadds)
          AND (r.ruc_10_20 IS NULL OR r.ruc_10_20 = a.ruc_10_20)
          AND (r.division IS NULL OR r.division = a.division)) AS excluido
    FROM activations a
)
SELECT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_, division,
       CAST(coalesce(sum(grosscomercial), 0) AS BIGINT) AS comercial,
       CAST(coalesce(sum(CASE WHEN excluido THEN 0 ELSE grosscomercial END), 0) AS BIGINT) AS comisionable,
       count(*) FILTER (WHERE excluido) AS excluded
FROM flagged GROUP BY 1, 2
