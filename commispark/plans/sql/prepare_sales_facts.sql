-- Sales stamped with period, commissionable gross, portability flag and
-- the deactivation date parsed from one of the accepted text forms.
SELECT line_no, contrato,
       CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_,
       grosscomercial AS grosscomision,
       CASE WHEN cedente IS NULL OR cedente = 'No Determinado' THEN 'No' ELSE 'Si' END AS portabilidad,
       coalesce(
           CASE WHEN regexp_full_match(fec_desactiva, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(fec_desactiva, '%Y-%m-%d %H:%M:%S') END,
           CASE WHEN regexp_full_match(fec_desactiva, '\d{1,2}/\d{1,2}/\d{4}')
                THEN try_strptime(fec_desactiva, '%d/%m/%Y') END,
           CASE WHEN regexp_full_match(fec_desactiva, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
                THEN try_strptime(fec_desactiva, '%d/%m/%Y %H:%M') END) AS fec_desactiva_ts
FROM activations
