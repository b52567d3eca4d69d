-- Every panel row with the text of the December 2024 column.
SELECT file_name, sheet_name, row_no, datos, 202412 AS periodo_, dic_24 AS valor FROM kpi_panel
