-- Ten sellers with the highest net gross each month, ties by seller.
WITH g AS (
    SELECT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_, vendedor,
           CAST(sum(CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END) AS BIGINT) AS gross
    FROM activations WHERE vendedor IS NOT NULL GROUP BY 1, 2
)
SELECT periodo_, CAST(rank AS INTEGER) AS rank, vendedor, gross FROM (
    SELECT *, row_number() OVER (PARTITION BY periodo_ ORDER BY gross DESC, vendedor ASC) AS rank FROM g)
WHERE rank <= 10
