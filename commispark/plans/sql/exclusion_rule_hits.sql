-- Sales and commercial gross matched per process month and active exclusion
-- rule; a sale matched by several rules counts under each of them.
SELECT CAST(year(a.fecha_proceso) * 100 + month(a.fecha_proceso) AS INTEGER) AS periodo_,
       r.rule_id,
       count(*) AS sales,
       coalesce(sum(a.grosscomercial), 0) AS gross_comercial
FROM activations a
JOIN gross_rules r
  ON r.state_rule = 'active'
 AND (r.gerencia2 IS NULL OR r.gerencia2 = a.gerencia2)
 AND (r.canaldeventa IS NULL OR r.canaldeventa = a.canaldeventa)
 AND (r.newsadds IS NULL OR r.newsadds = a.newsadds)
 AND (r.ruc_10_20 IS NULL OR r.ruc_10_20 = a.ruc_10_20)
 AND (r.division IS NULL OR r.division = a.division)
GROUP BY 1, 2
