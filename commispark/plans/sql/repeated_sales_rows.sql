-- Sales rows delivered more than once.
SELECT line_no, count(*) AS copies FROM activations GROUP BY line_no HAVING count(*) > 1
