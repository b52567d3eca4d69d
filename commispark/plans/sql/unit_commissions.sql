-- Per contract, the unit commission of the last row (by line_no) after
-- dropping zero commissions; null values are kept.
SELECT contrato, comision_unitaria FROM (
    SELECT contrato, comision_unitaria,
           row_number() OVER (PARTITION BY contrato ORDER BY line_no DESC) AS rn
    FROM deactivations WHERE comision_unitaria IS NULL OR comision_unitaria <> 0)
WHERE rn = 1
