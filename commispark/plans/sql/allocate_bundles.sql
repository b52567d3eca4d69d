-- Last row per contract, then the bundle value divided by the account's
-- contract count, rounded half-even after the division; non-positive
-- amounts dropped, null amounts kept.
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
)
SELECT contrato, cuenta, round_even(amount * 100, 0) / 100 + 0.0 AS accessbolsa
FROM valued WHERE amount IS NULL OR amount > 0
