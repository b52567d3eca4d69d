-- Whole days from activation to process and the tenure band of each deactivation.
SELECT line_no, CAST(d AS INTEGER) AS dias,
       CASE WHEN d < 241 THEN 'Entre 0 y 240 dias'
            WHEN d < 361 THEN 'Entre 241 y 360 dias'
            ELSE 'Mayor a 360 dias' END AS rango_desactivacion
FROM (SELECT line_no, floor((epoch_us(fecha_proceso) - epoch_us(fec_activ)) / 86400000000.0) AS d
      FROM deactivations)
