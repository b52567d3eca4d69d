-- Sales of every month with commissionable gross, unit commission, total fee and the rows of their contract.
WITH excluded AS (
    SELECT DISTINCT a.line_no FROM activations a JOIN gross_rules r
      ON r.state_rule = 'active'
     AND (r.gerencia2 IS NULL OR r.gerencia2 = a.gerencia2) AND (r.canaldeventa IS NULL OR r.canaldeventa = a.canaldeventa)
     AND (r.newsadds IS NULL OR r.newsadds = a.newsadds) AND (r.ruc_10_20 IS NULL OR r.ruc_10_20 = a.ruc_10_20)
     AND (r.division IS NULL OR r.division = a.division)
), enriched AS (
    SELECT DISTINCT * FROM ({{writeback_sales_enrichment}})
)
SELECT CAST(year(a.fecha_proceso) * 100 + month(a.fecha_proceso) AS INTEGER) AS periodo_, a.line_no, a.contrato, a.vendedor,
       CASE WHEN x.line_no IS NOT NULL THEN 0 ELSE a.grosscomercial END AS grosscomision, e.comision_unitaria,
       coalesce(a.access, 0) + coalesce(e.accesspaquete, 0)
         + CASE WHEN a.gerencia2 IS NOT DISTINCT FROM 'GERENCIA PYMES' THEN 0
                ELSE coalesce(e.accessbolsa, 0) + coalesce(e.accesslicencia, 0) END AS access_total,
       count(*) OVER (PARTITION BY a.contrato, year(a.fecha_proceso), month(a.fecha_proceso)) AS contract_rows
FROM activations a JOIN enriched e ON e.line_no = a.line_no LEFT JOIN excluded x ON x.line_no = a.line_no
