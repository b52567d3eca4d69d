-- The latest action month of add-on sales, text cleaned.
WITH m AS (SELECT max(year(action_date) * 100 + month(action_date)) AS p FROM addons)
SELECT translate(contrato, '"&' || chr(13), '') AS contrato, translate(service, '"&' || chr(13), '') AS service,
       action_date, accessreal, translate(estado, '"&' || chr(13), '') AS estado,
       translate(vendedor, '"&' || chr(13), '') AS vendedor, line_no, CAST(m.p AS INTEGER) AS periodo_
FROM addons, m WHERE year(action_date) * 100 + month(action_date) = m.p
