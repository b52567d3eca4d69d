-- Sales with bundle value, add-on total, unit commission and first netted
-- package fee of their contract (null where the contract has none).
WITH bundles_p AS (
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
), addons_p AS (
    SELECT contrato, round_even(coalesce(sum(accessreal), 0) * 100, 0) / 100 + 0.0 AS accesslicencia
    FROM addons WHERE contrato IS NOT NULL GROUP BY contrato
), unit_p AS (
    SELECT contrato, comision_unitaria FROM (
        SELECT contrato, comision_unitaria,
               row_number() OVER (PARTITION BY contrato ORDER BY line_no DESC) AS rn
        FROM deactivations WHERE comision_unitaria IS NULL OR comision_unitaria <> 0)
    WHERE rn = 1
), packages_n AS (
    WITH base AS (
        SELECT *,
               CAST(year(action_date) * 100 + month(action_date) AS INTEGER) AS periodo_,
               CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
                    ELSE substr(codigo, 1, length(codigo) - 13) END AS codigo_padre,
               CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END AS signo
        FROM packages
    ), l1 AS (
        SELECT * EXCLUDE (t) FROM (
            SELECT *, sum(signo) OVER (PARTITION BY periodo_, service) AS t FROM base) WHERE t <> 0
    ), l2 AS (
        SELECT * EXCLUDE (t) FROM (
            SELECT *, sum(signo) OVER (PARTITION BY periodo_, phonenumber) AS t FROM l1) WHERE t <> 0
    ), l3 AS (
        SELECT * EXCLUDE (t) FROM (
            SELECT *, sum(signo) OVER (PARTITION BY periodo_, codigo_padre) AS t FROM l2) WHERE t <> 0
    ), l4 AS (
        SELECT *, sum(signo) OVER (PARTITION BY periodo_, ganadoporvoz) AS t,
               row_number() OVER (PARTITION BY periodo_, ganadoporvoz
                                  ORDER BY signo DESC, phonenumber ASC NULLS FIRST, line_no ASC) AS pos
        FROM l3
    )
    SELECT periodo_, line_no, contrato, service, ganadoporvoz,
           round_even(accesspaquete * 100, 0) / 100 + 0.0 AS accesspaquete
    FROM l4 WHERE t > 0 AND pos <= t
), packages_p AS (
    SELECT contrato, accesspaquete FROM (
        SELECT *, row_number() OVER (PARTITION BY contrato ORDER BY line_no) AS rn FROM packages_n)
    WHERE rn = 1
)
SELECT a.line_no, a.contrato, b.accessbolsa, s.accesslicencia, u.comision_unitaria, p.accesspaquete
FROM activations a
LEFT JOIN bundles_p b ON a.contrato = b.contrato
LEFT JOIN addons_p s ON a.contrato = s.contrato
LEFT JOIN unit_p u ON a.contrato = u.contrato
LEFT JOIN packages_p p ON a.contrato = p.contrato
