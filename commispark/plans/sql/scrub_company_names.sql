-- Company and seller names without comma, carriage return, double quote and
-- U+0091, with the broken N-tilde repaired.
SELECT line_no,
       replace(translate(razon_social, ',' || chr(13) || '"' || chr(145), ''), 'Ã', 'Ñ') AS razon_social,
       replace(translate(vendedor, ',' || chr(13) || '"' || chr(145), ''), 'Ã', 'Ñ') AS vendedor
FROM activations
