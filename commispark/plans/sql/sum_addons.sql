-- Rounded add-on license fee total per non-null contract.
SELECT contrato, round_even(coalesce(sum(accessreal), 0) * 100, 0) / 100 + 0.0 AS accesslicencia
FROM addons WHERE contrato IS NOT NULL GROUP BY contrato
