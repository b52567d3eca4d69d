-- The whole panel as a long monthly series, empty cells included.
SELECT row_no, datos,
       CAST((2000 + CAST(substr(label, 5, 2) AS INTEGER)) * 100
            + list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'set', 'oct', 'nov', 'dic'],
                            substr(label, 1, 3)) AS INTEGER) AS periodo_,
       valor
FROM (SELECT row_no, datos, ene_23, feb_23, mar_23, abr_23, may_23, jun_23, jul_23, ago_23, set_23, oct_23, nov_23, dic_23, ene_24, feb_24, mar_24, abr_24, may_24, jun_24, jul_24, ago_24, set_24, oct_24, nov_24, dic_24 FROM kpi_panel)
UNPIVOT INCLUDE NULLS (valor FOR label IN (ene_23, feb_23, mar_23, abr_23, may_23, jun_23, jul_23, ago_23, set_23, oct_23, nov_23, dic_23, ene_24, feb_24, mar_24, abr_24, may_24, jun_24, jul_24, ago_24, set_24, oct_24, nov_24, dic_24))
