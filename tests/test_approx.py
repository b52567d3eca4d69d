"""Approximate aggregates checked against exact brute-force answers."""

import bisect

import pytest

from commispark.operators import sales_metrics
from commispark.plans import report_jobs
from commispark.testing import run_reference

EXACT_CUSTOMERS = """
SELECT CAST(year(fecha_proceso) * 100 + month(fecha_proceso) AS INTEGER) AS periodo_, vendedor,
       count(DISTINCT CASE WHEN codigo LIKE '1%' OR length(codigo) <= 13 THEN codigo
                           ELSE substr(codigo, 1, length(codigo) - 13) END) AS customers
FROM activations WHERE vendedor IS NOT NULL GROUP BY 1, 2
"""

FEES = """
SELECT plan_tarifario, list(access ORDER BY access) AS fees
FROM activations WHERE plan_tarifario IS NOT NULL AND access IS NOT NULL GROUP BY 1
"""


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_customers_within_tolerance(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    got = {(r.periodo_, r.vendedor): r.customers
           for r in report_jobs.approx_customers_by_seller_month(spark, root).collect()}
    exact = run_reference(EXACT_CUSTOMERS, root)
    assert len(got) == len(exact)
    for r in exact.itertuples(index=False):
        est = got[(r.periodo_, r.vendedor)]
        assert abs(est - r.customers) <= max(2, 0.05 * r.customers)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fee_quantiles_have_close_ranks(spark, small_root, odd_root, which):
    root = small_root if which == "small" else odd_root
    got = {r.plan_tarifario: r for r in report_jobs.approx_access_quantiles_by_plan(spark, root).collect()}
    exact = run_reference(FEES, root)
    assert len(got) == len(exact)
    for plan, fees in exact.itertuples(index=False):
        fees = list(fees)
        n = len(fees)
        row = got[plan]
        assert row.n == n
        for value, q in ((row.p50, 0.5), (row.p90, 0.9)):
            assert value in fees
            lo, hi = bisect.bisect_left(fees, value), bisect.bisect_right(fees, value)
            # Some position of the value lies within 1% of n (at least one row) of q * n.
            slack = max(1.0, 0.01 * n)
            assert lo - slack <= q * n <= hi + slack


def test_small_groups_have_small_sketches(spark):
    rows = spark.range(2000).selectExpr("timestamp_ntz'2024-05-01 00:00:00' AS fecha_proceso", "concat('s', id) AS vendedor",
                                        "CASE WHEN id > 0 THEN '' END AS codigo")
    found = sales_metrics.approx_customers_by_seller_month(rows)
    assert {(r.vendedor == "s0", r.customers) for r in found.collect()} == {(True, 0), (False, 1)}
