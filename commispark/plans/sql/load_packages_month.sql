-- The latest action month of package movements, text cleaned and fee rounded.
WITH m AS (SELECT max(year(action_date) * 100 + month(action_date)) AS p FROM packages)
SELECT translate(contrato, '"&' || chr(13), '') AS contrato, translate(codigo, '"&' || chr(13), '') AS codigo,
       translate(razon_social, '"&' || chr(13), '') AS razon_social, translate(service, '"&' || chr(13), '') AS service,
       round_even(accesspaquete * 100, 0) / 100 + 0.0 AS accesspaquete, action_date,
       translate(phonenumber, '"&' || chr(13), '') AS phonenumber, translate(estado, '"&' || chr(13), '') AS estado,
       translate(vendedor, '"&' || chr(13), '') AS vendedor, translate(ganadoporvoz, '"&' || chr(13), '') AS ganadoporvoz,
       fechaactivacion, translate(ruc, '"&' || chr(13), '') AS ruc, line_no, CAST(m.p AS INTEGER) AS periodo_
FROM packages, m WHERE year(action_date) * 100 + month(action_date) = m.p
