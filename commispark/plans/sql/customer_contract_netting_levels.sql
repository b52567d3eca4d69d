-- Rows surviving each clawback netting level per month.
WITH base AS (
    SELECT *,
           CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
                ELSE substr(codigo, 1, length(codigo) - 13) END AS codigo_padre
    FROM deactivations
), l1 AS (
    SELECT * EXCLUDE (t) FROM (
        SELECT *, sum(deac) OVER (PARTITION BY periodo_, telefono) AS t FROM base) WHERE t <> 0
), l2 AS (
    SELECT * EXCLUDE (t) FROM (
        SELECT *, sum(deac) OVER (PARTITION BY periodo_, codigo_padre) AS t FROM l1) WHERE t <> 0
), l3 AS (
    SELECT *, sum(deac) OVER (PARTITION BY periodo_, vendedor_activacion) AS t,
           row_number() OVER (PARTITION BY periodo_, vendedor_activacion
                              ORDER BY deac DESC, telefono ASC NULLS FIRST, line_no ASC) AS pos
    FROM l2
), months AS (SELECT DISTINCT periodo_ FROM deactivations)
SELECT m.periodo_,
       (SELECT count(*) FROM l1 WHERE l1.periodo_ = m.periodo_) AS after_phone,
       (SELECT count(*) FROM l2 WHERE l2.periodo_ = m.periodo_) AS after_parent,
       (SELECT count(*) FROM l3 WHERE l3.periodo_ = m.periodo_ AND t <> 0) AS after_seller,
       (SELECT count(*) FROM l3 WHERE l3.periodo_ = m.periodo_ AND t > 0 AND pos <= t) AS after_cap
FROM months m
