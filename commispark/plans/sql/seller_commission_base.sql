-- Per month and seller, what the commission is computed from: netted sales
-- credited to the seller (lines, commissionable gross after the exclusion
-- rules, fee total), netted package movements credited to the seller (lines,
-- rounded fee total) and priced clawbacks charged to the activating seller
-- (lines, amount). Rows without a seller are left out; a seller missing from
-- a part shows 0 there.
WITH net_sales AS (
    WITH base AS (
        SELECT *,
               CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_,
               CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
                    ELSE substr(codigo, 1, length(codigo) - 13) END AS codigo_padre,
               CASE WHEN estado IN ('ADDS', 'NEWS', 'DEOF', 'REAC') THEN 1 ELSE -1 END AS signo
        FROM activations
    ), l1 AS (
        SELECT * EXCLUDE (t) FROM (
            SELECT *, sum(signo) OVER (PARTITION BY periodo_, telefono) AS t FROM base) WHERE t <> 0
    ), l2 AS (
        SELECT * EXCLUDE (t) FROM (
            SELECT *, sum(signo) OVER (PARTITION BY periodo_, codigo_padre) AS t FROM l1) WHERE t <> 0
    ), l3 AS (
        SELECT *, sum(signo) OVER (PARTITION BY periodo_, vendedor) AS t,
               row_number() OVER (PARTITION BY periodo_, vendedor
                                  ORDER BY signo DESC, telefono ASC NULLS FIRST, line_no ASC) AS pos
        FROM l2
    )
    SELECT * EXCLUDE (t, pos)
    FROM l3 WHERE t > 0 AND pos <= t
), net_package_rows AS (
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
), clawback_rows AS (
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
    ), netted AS (
        SELECT * EXCLUDE (t, pos) FROM l3 WHERE t > 0 AND pos <= t
    ), rules AS (
        SELECT *, factor_reversion * peso_captura AS factor
        FROM clawback_rules WHERE state_rule = 'active'
    ), ruled AS (
        SELECT row_number() OVER () AS rid, *,
               CAST(floor((epoch_us(fecha_proceso) - epoch_us(fec_activ)) / 86400000000.0) AS INTEGER)
                   AS dias_desactivados
        FROM netted
        WHERE posicion_empl IN (SELECT posicion_empl FROM rules WHERE posicion_empl IS NOT NULL)
    ), banded AS (
        SELECT *, CASE WHEN dias_desactivados < 241 THEN 'Entre 0 y 240 dias'
                       WHEN dias_desactivados < 361 THEN 'Entre 241 y 360 dias'
                       ELSE 'Mayor a 360 dias' END AS rango_desactivacion
        FROM ruled
    ), best AS (
        SELECT b.rid, max(r.rule_order) AS rule_order
        FROM banded b JOIN rules r
          ON (r.posicion_empl IS NULL OR r.posicion_empl = b.posicion_empl)
         AND (r.rango_desactivacion IS NULL OR r.rango_desactivacion = b.rango_desactivacion)
         AND (r.pack_chip IS NULL OR r.pack_chip = b.pack_chip)
         AND (r.portabilidad IS NULL OR r.portabilidad = b.portabilidad)
         AND (r.categoria_motivo_deac IS NULL OR r.categoria_motivo_deac = b.categoria_motivo_deac)
         AND (r.categoria_tecnologiaequipo IS NULL
              OR r.categoria_tecnologiaequipo = b.categoria_tecnologiaequipo)
        GROUP BY b.rid
    ), priced AS (
        SELECT b.*, r.tipo_reversion AS rule_type, r.factor
        FROM banded b LEFT JOIN best m ON b.rid = m.rid LEFT JOIN rules r ON r.rule_order = m.rule_order
    )
    SELECT periodo_, line_no, contrato, vendedor_activacion, posicion_empl, dias_desactivados,
           rango_desactivacion,
           CASE WHEN tiene_factor_mesa_p_menor18m = 1 THEN 0.0
                WHEN comision = 0 THEN 0.0
                WHEN rule_type = 'COMISION_UNITARIA' THEN -comision_unitaria * access_ejecutivo * factor
                WHEN rule_type = 'ACCESS' THEN -access * factor * factor_mesa_precios
                ELSE 0.0 END AS reversion,
           CASE WHEN tiene_factor_mesa_p_menor18m = 1 THEN 'Factor MP < 18M'
                WHEN comision = 0 THEN 'No comisiono'
                WHEN rule_type = 'COMISION_UNITARIA' THEN 'REVERSION COMISION UNITARIA'
                WHEN rule_type = 'ACCESS' THEN 'REVERSION ACCESS PURO'
                ELSE NULL END AS tipo_reversion
    FROM priced
), gross_active AS (
    SELECT * FROM gross_rules WHERE state_rule = 'active'
), flagged AS (
    SELECT s.*, EXISTS (
        SELECT 1 FROM gross_active r
        WHERE (r.gerencia2 IS NULL OR r.gerencia2 = s.gerencia2)
          AND (r.canaldeventa IS NULL OR r.canaldeventa = s.canaldeventa)
          AND (r.newsadds IS NULL OR r.newsadds = s.newsadds)
          AND (r.ruc_10_20 IS NULL OR r.ruc_10_20 = s.ruc_10_20)
          AND (r.division IS NULL OR r.division = s.division)) AS excluido
    FROM net_sales s
), sales_part AS (
    SELECT periodo_, vendedor, count(*) AS net_sales_lines,
           sum(CASE WHEN excluido THEN 0 ELSE grosscomercial END) AS gross_comisionable,
           sum(access) AS access_total
    FROM flagged WHERE vendedor IS NOT NULL GROUP BY 1, 2
), package_part AS (
    SELECT periodo_, ganadoporvoz AS vendedor, count(*) AS package_lines,
           sum(accesspaquete) AS package_fee
    FROM net_package_rows WHERE ganadoporvoz IS NOT NULL GROUP BY 1, 2
), clawback_part AS (
    SELECT periodo_, vendedor_activacion AS vendedor, count(*) AS clawback_lines,
           sum(reversion) AS clawback_total
    FROM clawback_rows WHERE vendedor_activacion IS NOT NULL GROUP BY 1, 2
), sellers AS (
    SELECT periodo_, vendedor FROM sales_part
    UNION SELECT periodo_, vendedor FROM package_part
    UNION SELECT periodo_, vendedor FROM clawback_part
)
SELECT k.periodo_, k.vendedor,
       coalesce(s.net_sales_lines, 0) AS net_sales_lines,
       coalesce(s.gross_comisionable, 0) AS gross_comisionable,
       coalesce(s.access_total, 0.0) AS access_total,
       coalesce(p.package_lines, 0) AS package_lines,
       coalesce(p.package_fee, 0.0) AS package_fee,
       coalesce(c.clawback_lines, 0) AS clawback_lines,
       coalesce(c.clawback_total, 0.0) AS clawback_total
FROM sellers k
LEFT JOIN sales_part s ON s.periodo_ = k.periodo_ AND s.vendedor = k.vendedor
LEFT JOIN package_part p ON p.periodo_ = k.periodo_ AND p.vendedor = k.vendedor
LEFT JOIN clawback_part c ON c.periodo_ = k.periodo_ AND c.vendedor = k.vendedor
