-- Per active clawback rule: lines it matches and prices, and the clawback total with and without it.
WITH rules AS (
    SELECT *, factor_reversion * peso_captura AS factor FROM clawback_rules WHERE state_rule = 'active'
), facts AS (
    SELECT DISTINCT line_no, pack_chip, portabilidad, categoria_motivo_deac, categoria_tecnologiaequipo, comision,
           tiene_factor_mesa_p_menor18m, comision_unitaria, access, access_ejecutivo, factor_mesa_precios FROM deactivations
), lines AS (
    SELECT row_number() OVER () AS rid, c.posicion_empl, c.rango_desactivacion, c.reversion, f.*
    FROM ({{clawbacks}}) c JOIN facts f ON f.line_no = c.line_no
), hits AS (
    SELECT l.rid, r.rule_order, r.tipo_reversion, r.factor, row_number() OVER (PARTITION BY l.rid ORDER BY r.rule_order DESC) AS place
    FROM lines l JOIN rules r
      ON (r.posicion_empl IS NULL OR r.posicion_empl = l.posicion_empl)
     AND (r.rango_desactivacion IS NULL OR r.rango_desactivacion = l.rango_desactivacion)
     AND (r.pack_chip IS NULL OR r.pack_chip = l.pack_chip) AND (r.portabilidad IS NULL OR r.portabilidad = l.portabilidad)
     AND (r.categoria_motivo_deac IS NULL OR r.categoria_motivo_deac = l.categoria_motivo_deac)
     AND (r.categoria_tecnologiaequipo IS NULL OR r.categoria_tecnologiaequipo = l.categoria_tecnologiaequipo)
), without AS (
    SELECT w.rule_order, sum(CASE
        WHEN NOT EXISTS (SELECT 1 FROM rules o WHERE o.rule_order <> w.rule_order AND o.posicion_empl = l.posicion_empl) THEN 0
        WHEN l.tiene_factor_mesa_p_menor18m = 1 OR l.comision = 0 THEN 0
        WHEN h.tipo_reversion = 'COMISION_UNITARIA' THEN -l.comision_unitaria * l.access_ejecutivo * h.factor
        WHEN h.tipo_reversion = 'ACCESS' THEN -l.access * h.factor * l.factor_mesa_precios ELSE 0 END) AS total
    FROM rules w CROSS JOIN lines l LEFT JOIN hits first_hit ON first_hit.rid = l.rid AND first_hit.place = 1
    LEFT JOIN hits h ON h.rid = l.rid AND h.place = CASE WHEN first_hit.rule_order = w.rule_order THEN 2 ELSE 1 END
    GROUP BY 1
)
SELECT r.rule_order, (SELECT count(*) FROM hits WHERE rule_order = r.rule_order) AS lines_matched,
       (SELECT count(*) FROM hits WHERE rule_order = r.rule_order AND place = 1) AS lines_chosen,
       (SELECT coalesce(sum(reversion), 0.0) FROM lines) AS reversion_now, coalesce(w.total, 0.0) AS reversion_without
FROM rules r LEFT JOIN without w ON w.rule_order = r.rule_order
