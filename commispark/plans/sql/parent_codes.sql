-- Parent customer code of every sales row.
SELECT line_no, codigo,
       CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
            ELSE substr(codigo, 1, length(codigo) - 13) END AS codigo_padre
FROM activations
