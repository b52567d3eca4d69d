-- For every deactivation, before netting, the last active rule whose
-- non-blank criteria all equal the row's values, with its factor.
WITH rules AS (
    SELECT *, factor_reversion * peso_captura AS factor
    FROM clawback_rules WHERE state_rule = 'active'
), banded AS (
    SELECT row_number() OVER () AS rid, *,
           CASE WHEN d < 241 THEN 'Entre 0 y 240 dias'
                WHEN d < 361 THEN 'Entre 241 y 360 dias'
                ELSE 'Mayor a 360 dias' END AS rango_desactivacion
    FROM (SELECT *, floor((epoch_us(fecha_proceso) - epoch_us(fec_activ)) / 86400000000.0) AS d
          FROM deactivations)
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
)
SELECT b.line_no, b.rango_desactivacion, r.rule_order, r.tipo_reversion, r.factor
FROM banded b LEFT JOIN best m ON b.rid = m.rid LEFT JOIN rules r ON r.rule_order = m.rule_order
