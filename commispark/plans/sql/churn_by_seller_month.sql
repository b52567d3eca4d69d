-- Deactivations against signed sales per month and activating seller.
WITH s AS (
    SELECT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_, vendedor,
           sum(CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END) AS sales
    FROM activations WHERE vendedor IS NOT NULL GROUP BY 1, 2
), d AS (
    SELECT periodo_, vendedor_activacion AS vendedor, sum(deac) AS deacs
    FROM deactivations WHERE vendedor_activacion IS NOT NULL GROUP BY 1, 2
)
SELECT coalesce(s.periodo_, d.periodo_) AS periodo_, coalesce(s.vendedor, d.vendedor) AS vendedor,
       CAST(coalesce(s.sales, 0) AS BIGINT) AS sales, CAST(coalesce(d.deacs, 0) AS BIGINT) AS deacs,
       CASE WHEN coalesce(s.sales, 0) <> 0 THEN coalesce(d.deacs, 0) / coalesce(s.sales, 0) END AS ratio
FROM s FULL OUTER JOIN d ON s.periodo_ = d.periodo_ AND s.vendedor = d.vendedor
