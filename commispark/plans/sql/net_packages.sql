-- Package movements netted per month by service, phone, parent code and
-- credited seller; survivors' fee rounded half-even to cents.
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
