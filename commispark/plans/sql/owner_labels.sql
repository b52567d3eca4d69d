-- Owner tag of each employee.
SELECT id_empl,
       CASE WHEN nombres IS NULL OR nombres = '' THEN ''
            ELSE ' (' || substr(nombres, 1, 1) || '. ' || coalesce(apellido_paterno, '') || ')' END AS etiqueta
FROM employees
