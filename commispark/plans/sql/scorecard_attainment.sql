-- Target, actual and their ratio per roster person, KPI slot and month: own value, else the scheme row's.
WITH slots AS (
    SELECT CAST(CAST(item AS DOUBLE) AS INTEGER) AS item, esquema, metrica, slot
    FROM (UNPIVOT (SELECT item, esquema, captura_1, captura_2, captura_3, gestion_1, gestion_2, desarrollo_1
                   FROM kpi_legend WHERE TRY_CAST(item AS DOUBLE) < 2000)
          ON captura_1, captura_2, captura_3, gestion_1, gestion_2, desarrollo_1 INTO NAME slot VALUE metrica)
    WHERE esquema IS NOT NULL AND metrica IS NOT NULL
), firsts AS (
    SELECT s.datos, s.metrica, s.tipo, p.* EXCLUDE (datos),
           row_number() OVER (PARTITION BY s.datos, s.metrica, s.tipo ORDER BY s.row_no) AS rn
    FROM ({{panel_sections}}) s JOIN kpi_panel p ON p.row_no = s.row_no
), long AS (
    UNPIVOT (SELECT * EXCLUDE (file_name, sheet_name, row_no, rn) FROM firsts WHERE rn = 1)
    ON COLUMNS(* EXCLUDE (datos, metrica, tipo)) INTO NAME label VALUE text
), vals AS (
    SELECT datos, metrica, tipo, CAST(2000 + CAST(right(label, 2) AS INTEGER) AS INTEGER) * 100
           + list_position(['ene','feb','mar','abr','may','jun','jul','ago','set','oct','nov','dic'], left(label, 3)) AS periodo_,
           TRY_CAST(text AS DOUBLE) AS valor
    FROM long
), cells AS (
    SELECT y.y * 100 + m.m AS periodo_, p.login, p.esquema, s.item, s.slot, s.metrica
    FROM (SELECT DISTINCT login, esquema FROM roster) p JOIN slots s ON p.esquema = s.esquema,
         (VALUES (2023), (2024)) y(y), range(1, 13) m(m)
), both_kinds AS (
    SELECT c.*, coalesce(t.valor, ts.valor) AS target, coalesce(a.valor, sa.valor) AS actual
    FROM cells c
    LEFT JOIN vals t ON t.datos = c.login AND t.metrica = c.metrica AND t.tipo = 'target' AND t.periodo_ = c.periodo_
    LEFT JOIN vals ts ON ts.datos = c.esquema AND ts.metrica = c.metrica AND ts.tipo = 'target' AND ts.periodo_ = c.periodo_
    LEFT JOIN vals a ON a.datos = c.login AND a.metrica = c.metrica AND a.tipo = 'actual' AND a.periodo_ = c.periodo_
    LEFT JOIN vals sa ON sa.datos = c.esquema AND sa.metrica = c.metrica AND sa.tipo = 'actual' AND sa.periodo_ = c.periodo_
)
SELECT CAST(periodo_ AS INTEGER) AS periodo_, login, esquema, item, slot, metrica, target, actual,
       CASE WHEN target <> 0 THEN actual / target END AS attainment FROM both_kinds
