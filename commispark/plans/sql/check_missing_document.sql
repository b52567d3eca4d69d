-- Sales without document type on a plan that is not prepaid.
WITH scrubbed AS (
    SELECT * REPLACE (
           translate(contrato, ',' || chr(13) || '"' || chr(145), '') AS contrato,
           translate(codigo, ',' || chr(13) || '"' || chr(145), '') AS codigo,
           replace(translate(razon_social, ',' || chr(13) || '"' || chr(145), ''), 'Ã', 'Ñ') AS razon_social,
           translate(telefono, ',' || chr(13) || '"' || chr(145), '') AS telefono,
           translate(estado, ',' || chr(13) || '"' || chr(145), '') AS estado,
           replace(translate(vendedor, ',' || chr(13) || '"' || chr(145), ''), 'Ã', 'Ñ') AS vendedor,
           translate(plan_tarifario, ',' || chr(13) || '"' || chr(145), '') AS plan_tarifario,
           translate(fec_desactiva, ',' || chr(13) || '"' || chr(145), '') AS fec_desactiva,
           translate(gerencia2, ',' || chr(13) || '"' || chr(145), '') AS gerencia2,
           translate(canaldeventa, ',' || chr(13) || '"' || chr(145), '') AS canaldeventa,
           translate(newsadds, ',' || chr(13) || '"' || chr(145), '') AS newsadds,
           translate(ruc_10_20, ',' || chr(13) || '"' || chr(145), '') AS ruc_10_20,
           translate(division, ',' || chr(13) || '"' || chr(145), '') AS division,
           translate(cedente, ',' || chr(13) || '"' || chr(145), '') AS cedente,
           translate(zona, ',' || chr(13) || '"' || chr(145), '') AS zona,
           translate(tipodoc, ',' || chr(13) || '"' || chr(145), '') AS tipodoc,
           translate(documento, ',' || chr(13) || '"' || chr(145), '') AS documento,
           translate(source_file, ',' || chr(13) || '"' || chr(145), '') AS source_file)
    FROM activations
), base AS (
    SELECT * FROM scrubbed
    WHERE estado IS DISTINCT FROM 'DEAC' AND vendedor IS DISTINCT FROM 'SERVICIO_GENERAL1'
), company AS (
    SELECT * FROM base WHERE tipodoc IS NULL OR tipodoc = 'RUC'
)
SELECT line_no, contrato, vendedor, razon_social FROM base
WHERE tipodoc IS NULL AND NOT coalesce(contains(plan_tarifario, 'Prepago'), false)
