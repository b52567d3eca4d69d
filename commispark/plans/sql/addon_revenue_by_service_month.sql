-- Add-on fee total, rows and distinct contracts per month and service.
SELECT CAST(year(action_date) * 100 + month(action_date) AS INTEGER) AS periodo_, service,
       coalesce(sum(accessreal), 0.0) AS total, count(*) AS rows, count(DISTINCT contrato) AS contracts
FROM addons GROUP BY 1, 2
