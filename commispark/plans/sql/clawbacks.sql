-- Priced clawbacks: deactivations netted per month by phone, parent code and
-- activating seller, capped per seller at its positive net, restricted to
-- positions named by an active rule, banded by tenure and priced by the last
-- matching active rule after the exemptions.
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
