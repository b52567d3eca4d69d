-- Spanish label of every process month present in sales.
SELECT periodo_,
       ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'set', 'oct', 'nov', 'dic'][periodo_ % 100]
       || '-' || lpad(CAST((periodo_ // 100) % 100 AS VARCHAR), 2, '0') AS etiqueta
FROM (SELECT DISTINCT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_
      FROM activations)
