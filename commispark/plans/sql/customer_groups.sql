-- Parent codes that share a contract or a document number, directly or over others.
WITH RECURSIVE rows_ AS (
    SELECT codigo, contrato, documento FROM activations UNION ALL SELECT codigo, contrato, documento FROM deactivations
), parents AS (
    SELECT DISTINCT CASE WHEN codigo LIKE '1%' THEN codigo ELSE substr(codigo, 1, length(codigo) - 13) END AS code, contrato, documento
    FROM rows_ WHERE codigo IS NOT NULL AND (length(codigo) > 13 OR codigo LIKE '1%')
), keys AS (
    SELECT code, 'c' || contrato AS k FROM parents WHERE contrato IS NOT NULL
    UNION SELECT code, 'd' || documento FROM parents WHERE trim(documento) <> ''
), links AS (
    SELECT DISTINCT a.code AS a, b.code AS b FROM keys a JOIN keys b ON a.k = b.k
), reached AS (
    SELECT DISTINCT code AS a, code AS b FROM parents
    UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), grouped AS (
    SELECT a AS codigo_padre, min(b) AS grupo, count(*) AS codes FROM reached GROUP BY 1
)
SELECT codigo_padre, grupo, codes FROM grouped
