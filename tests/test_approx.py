"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest

from tillroll import jobs
from tillroll.plans import approx, reports
from tillroll.plans.load import prepare
from tillroll.sources.export import read_export


@pytest.fixture(scope="module")
def small_tables(spark, sf_small):
    return prepare(read_export(spark, sf_small)).tables


def test_monthly_active_customers_within_two_percent(spark, sf_small):
    exact = {r.month: (r.active_customers, r.invoices) for r in jobs.monthly_active_customers(spark, sf_small).collect()}
    est = {r.month: (r.active_customers_est, r.invoices) for r in jobs.approx_monthly_active_customers(spark, sf_small).collect()}
    assert set(est) == set(exact)
    for m, (n, inv) in exact.items():
        assert abs(est[m][0] - n) <= 0.02 * n
        assert est[m][1] == inv


def test_product_reach_within_five_percent(spark, sf_small):
    exact = {r.stock_code: r.buyers for r in jobs.product_sales_summary(spark, sf_small).collect()}
    est = {r.stock_code: r.buyers_est for r in jobs.approx_product_reach(spark, sf_small).collect()}
    assert set(est) == set(exact)
    for code, n in exact.items():
        if n == 0:
            assert est[code] == 0
        else:
            assert abs(est[code] - n) <= 0.05 * n


def _exact_quantile(values, q):
    """Smallest v with at least q*n values <= v."""
    vs = sorted(values)
    k = max(1, math.ceil(q * len(vs) - 1e-12))
    return vs[k - 1]


def test_order_value_quantiles_within_rank_error(spark, small_tables):
    t = small_tables
    orders = (
        reports.invoice_stats(t).where("is_cancelled = 0").select("customer_id", "_total")
        .join(reports.customer_country(t), "customer_id").collect()
    )
    by_country: dict[str, list[float]] = {}
    for r in orders:
        by_country.setdefault(r.country, []).append(float(r._total))
    got = {r.country: r for r in approx.approx_order_value_quantiles(t).collect()}
    assert set(got) == set(by_country)
    for country, values in by_country.items():
        row = got[country]
        assert row.orders == len(values)
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = _exact_quantile(values, max(0.0, q - 0.01))
            hi = _exact_quantile(values, min(1.0, q + 0.01))
            exact = _exact_quantile(values, q)
            assert lo <= est <= hi or abs(est - exact) <= 0.02 * abs(exact)


def test_approx_rfm_scores_track_exact_tiles(spark, small_tables):
    exact = {r.customer_id: r for r in reports.rfm_segments_all(small_tables).collect()}
    est = {r.customer_id: r for r in approx.approx_rfm_scores(small_tables).collect()}
    assert set(est) == set(exact)
    for cid, e in exact.items():
        a = est[cid]
        assert (a.frequency, a.monetary, a.days_since_last_order) == (e.frequency, e.monetary, e.days_since_last_order)
        assert abs(a.monetary_score - e.monetary_score) <= 1
        assert abs(a.recency_score - e.recency_score) <= 1
        assert 1 <= a.frequency_score <= 5
