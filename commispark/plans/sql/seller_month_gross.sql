-- Signed gross, rows and fee total per month and non-null seller.
SELECT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_, vendedor,
       CAST(sum(CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END) AS BIGINT) AS gross,
       count(*) AS lines, coalesce(sum(access), 0.0) AS access_total
FROM activations WHERE vendedor IS NOT NULL GROUP BY 1, 2
