-- Sales matched by an active exclusion rule get commissionable gross 0;
-- rows whose commissionable gross differs from the commercial one.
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
SELECT line_no, contrato, estado, fecha_proceso, grosscomercial,
       CASE WHEN excluido THEN 0 ELSE grosscomercial END AS grosscomision
FROM flagged
WHERE grosscomercial IS NULL OR (CASE WHEN excluido THEN 0 ELSE grosscomercial END) <> grosscomercial
