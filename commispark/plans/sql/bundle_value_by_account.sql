-- Allocated bundle value and contract count per account.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY contrato ORDER BY line_no DESC) AS rn FROM bundles)
    WHERE rn = 1
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY cuenta) AS n FROM latest
), valued AS (
    SELECT contrato, cuenta,
           precio * (total_min - coalesce(cant_min_anter, 0) - cant_min_desact) / n AS amount
    FROM counted
), kept AS (
    SELECT contrato, cuenta, round_even(amount * 100, 0) / 100 AS accessbolsa
    FROM valued WHERE amount IS NULL OR amount > 0
)
SELECT cuenta, count(*) AS contracts, coalesce(sum(accessbolsa), 0.0) AS total
FROM kept GROUP BY cuenta
