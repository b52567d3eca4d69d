-- All sales findings stacked with their check label.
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
),
check_missing_document AS (
    SELECT line_no, contrato, vendedor, razon_social FROM base
    WHERE tipodoc IS NULL AND NOT coalesce(contains(plan_tarifario, 'Prepago'), false)
),
check_missing_seller_zone AS (
    SELECT line_no, contrato, vendedor, razon_social, zona FROM company
    WHERE vendedor IS NULL OR zona IS NULL
),
check_seller_not_in_hierarchy AS (
    SELECT line_no, contrato, vendedor, razon_social FROM company c
    WHERE NOT EXISTS (
        SELECT 1 FROM (
            SELECT vendedor, gerencia2,
                   row_number() OVER (PARTITION BY vendedor ORDER BY row_no) AS rn
            FROM hierarchy) h
        WHERE h.rn = 1 AND h.gerencia2 IS NOT NULL AND h.vendedor = c.vendedor)
),
check_voice_seller_data_plan AS (
    SELECT c.line_no, c.contrato, c.vendedor, c.razon_social, e.id_empl, e.posicion_empl
    FROM company c JOIN employees e ON c.vendedor = e.codigo_inar
    WHERE coalesce(contains(c.plan_tarifario, 'M2M'), false) AND e.fecha_cese IS NULL
      AND NOT coalesce(contains(e.posicion_empl, 'SOLUCIONES DE NEGOCIO'), false)
),
check_terminated_seller AS (
    SELECT c.line_no, c.contrato, c.vendedor, c.razon_social, e.id_empl, e.fecha_cese
    FROM company c JOIN employees e ON c.vendedor = e.codigo_inar
    WHERE e.fecha_cese IS NOT NULL
)
SELECT 'check_missing_document' AS check_id, line_no, contrato, vendedor, razon_social FROM check_missing_document
UNION ALL
SELECT 'check_missing_seller_zone' AS check_id, line_no, contrato, vendedor, razon_social FROM check_missing_seller_zone
UNION ALL
SELECT 'check_seller_not_in_hierarchy' AS check_id, line_no, contrato, vendedor, razon_social FROM check_seller_not_in_hierarchy
UNION ALL
SELECT 'check_voice_seller_data_plan' AS check_id, line_no, contrato, vendedor, razon_social FROM check_voice_seller_data_plan
UNION ALL
SELECT 'check_terminated_seller' AS check_id, line_no, contrato, vendedor, razon_social FROM check_terminated_seller
