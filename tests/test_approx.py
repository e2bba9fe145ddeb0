"""Estimated counts have the groups of the exact ones and stay within 5 % of them."""

import pytest

from shoplake import queries


@pytest.mark.parametrize("estimate, exact, keys, estimated, counted", [
    ("approx_monthly_unique_customers", "monthly_category_metrics", ["order_month", "category"], "approx_unique_customers", "unique_customers"),
    ("approx_category_order_counts", "return_rate_category", ["category"], "approx_orders", "total_orders"),
])
def test_estimates_come_near_exact_counts(spark, sf_small, odd_dir, estimate, exact, keys, estimated, counted):
    for folder in (sf_small, odd_dir):
        told = lambda name, column: {tuple(r[k] for k in keys): r[column] for r in getattr(queries, name)(spark, folder).collect()}
        near, true = told(estimate, estimated), told(exact, counted)
        assert near.keys() == true.keys() and near
        assert all(abs(near[k] - n) <= 0.05 * n for k, n in true.items())
