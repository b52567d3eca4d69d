-- Clawback charged per month of sale, carried on by how earlier months' clawbacks grew with age.
WITH sold AS (
    SELECT DISTINCT line_no, year(fec_activ) * 100 + month(fec_activ) AS cohorte FROM deactivations
), span AS (
    SELECT min(periodo_) AS f, max(periodo_) AS l FROM deactivations
), months AS (
    SELECT s.cohorte, (span.l // 100 * 12 + span.l % 100) - (s.cohorte // 100 * 12 + s.cohorte % 100) AS k,
           (span.l // 100 * 12 + span.l % 100) - (span.f // 100 * 12 + span.f % 100) AS k_first,
           greatest(0, (c.periodo_ // 100 * 12 + c.periodo_ % 100) - (s.cohorte // 100 * 12 + s.cohorte % 100)) AS age,
           -coalesce(c.reversion, 0) AS amount
    FROM ({{clawbacks}}) c JOIN sold s ON s.line_no = c.line_no, span
    WHERE s.cohorte BETWEEN span.f AND span.l
), cohorts AS (
    SELECT DISTINCT cohorte, k, k_first FROM months
), paid AS (
    SELECT h.cohorte, h.k, a.age, coalesce(sum(m.amount), 0) AS paid
    FROM cohorts h JOIN range(0, 1200) a(age) ON a.age <= h.k LEFT JOIN months m ON m.cohorte = h.cohorte AND m.age <= a.age
    GROUP BY ALL
), growth AS (
    SELECT p.age, CASE WHEN sum(q.paid) = 0 THEN 1 ELSE sum(p.paid) / sum(q.paid) END AS g
    FROM paid p JOIN paid q ON q.cohorte = p.cohorte AND q.age = p.age - 1 GROUP BY p.age
)
SELECT CAST(h.cohorte AS INTEGER) AS cohorte, p.paid AS charged,
       p.paid * coalesce((SELECT product(g) FROM growth WHERE age > h.k AND age <= h.k_first), 1) AS expected
FROM cohorts h JOIN paid p ON p.cohorte = h.cohorte AND p.age = h.k
