-- Sales, fees, active sellers and clawbacks per month and unit, at every level of the hierarchy.
WITH places AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY vendedor ORDER BY row_no) AS rn FROM hierarchy WHERE vendedor IS NOT NULL)
    WHERE rn = 1
), facts AS (
    SELECT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_, vendedor,
           CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END AS sign, access, vendedor AS active, NULL AS reversion
    FROM activations
    UNION ALL SELECT periodo_, vendedor_activacion, 0, NULL, NULL, reversion FROM ({{clawbacks}})
), placed AS (
    SELECT f.*, p.gerencia1, p.gerencia2, p.zonaventa, p.departamento, p.supervisorkam
    FROM facts f LEFT JOIN places p ON p.vendedor = f.vendedor
)
SELECT periodo_, CAST(nivel AS INTEGER) AS nivel, CASE WHEN nivel >= 1 THEN gerencia1 END AS gerencia1, CASE WHEN nivel >= 2 THEN gerencia2 END AS gerencia2,
       CASE WHEN nivel >= 3 THEN zonaventa END AS zonaventa, CASE WHEN nivel >= 4 THEN departamento END AS departamento,
       CASE WHEN nivel >= 5 THEN supervisorkam END AS supervisorkam, CAST(sum(sign) AS BIGINT) AS gross,
       coalesce(sum(access), 0.0) AS access_total, count(DISTINCT active) AS sellers, coalesce(sum(reversion), 0.0) AS reversion_total
FROM placed, range(0, 6) n(nivel) GROUP BY 1, 2, 3, 4, 5, 6, 7
