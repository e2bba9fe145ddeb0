"""The hand-worked golden shop: every analytic and mart on a few rows whose answers are known."""

from datetime import date
from decimal import Decimal

import pytest

from shoplake.operators import analytics, enrichment, marts
from tests_support import NOW, RUN_ID

AS_OF = date(2024, 2, 15)


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def staged(golden):
    so = marts.stg_orders(golden["orders"])
    sc = marts.stg_customers(golden["customers"], AS_OF)
    si = marts.stg_order_items(golden["items"])
    sr = marts.stg_returns(golden["returns"], golden["orders"])
    ie = marts.int_enriched_orders(so, sc, si)
    return {"orders": so, "customers": sc, "items": si, "returns": sr, "int_enriched": ie}


@pytest.fixture(scope="module")
def snapshot_and_returns(golden):
    snap = enrichment.order_snapshot(golden["enriched"])
    return snap, analytics.returns_enriched(golden["returns"], snap)


def test_cleaning_counts_and_net_amounts(golden):
    assert golden["orders"].count() == 6
    assert golden["customers"].count() == 3
    assert golden["items"].count() == 6
    assert golden["returns"].count() == 4
    got = rows(golden["orders"], "order_id", "net_amount", "is_negative_amount")
    assert got == sorted([
        ("ord1", 90.0, False), ("ord2", 50.0, False), ("ord3", None, False),
        ("ord4", 240.0, False), ("ord5", -10.0, True), ("ord7", 40.0, False),
    ], key=repr)


def test_customer_tier_is_normalised(golden):
    assert rows(golden["customers"], "customer_id", "customer_tier") == [
        ("C1", "gold"), ("C2", "silver"), ("C3", "gold")]


def test_weekday_numbers_start_on_sunday(staged):
    got = dict(rows(staged["orders"], "order_id", "order_day_of_week"))
    assert got["ord2"] == 0
    assert got["ord1"] == 1


def test_orphans_are_lines_of_missing_orders_only(golden):
    assert rows(enrichment.orphan_items(golden["items"], golden["orders"]), "item_id") == [("I5",)]


def test_spend_ranks_tie_with_fan_out_and_split_per_order(golden):
    fanned = analytics.customer_spend_ranks(analytics.customer_lifetime_spend(golden["enriched"]))
    assert rows(fanned, "customer_id", "lifetime_net_spend", "spend_rank_in_country") == [
        ("C1", 230.0, 1), ("C2", 230.0, 1)]
    per_order = analytics.customer_spend_ranks(analytics.customer_lifetime_spend_per_order(golden["enriched"]))
    assert rows(per_order, "customer_id", "lifetime_net_spend", "spend_rank_in_country") == [
        ("C1", 140.0, 2), ("C2", 230.0, 1)]


def test_rolling_order_day_counts(golden):
    counted = analytics.rolling_7d_order_counts(analytics.customer_order_days(golden["enriched"]))
    assert rows(counted, "customer_id", "order_date", "rolling_7d_order_count") == [
        ("C1", date(2024, 1, 1), 1), ("C1", date(2024, 1, 7), 2), ("C1", date(2024, 1, 8), 2),
        ("C2", date(2024, 1, 15), 1), ("C2", date(2024, 2, 1), 1)]


def test_category_revenue_shares(golden):
    shares = analytics.category_revenue_share(analytics.category_monthly_revenue(golden["enriched"]))
    assert rows(shares, "year", "month", "category", "category_monthly_revenue", "revenue_share_pct") == sorted([
        (2024, 1, "Books", 140.0, 29.79), (2024, 1, "Toys", 330.0, 70.21),
        (2024, 1, None, None, None), (2024, 2, None, -10.0, 100.0)], key=repr)


def test_returns_enriched_flags_only_the_excess_refund(snapshot_and_returns):
    _, rets = snapshot_and_returns
    assert rets.count() == 4
    assert rows(rets.filter("refund_exceeds_order"), "return_id") == [("R1",)]


def test_return_rates(snapshot_and_returns):
    snap, rets = snapshot_and_returns
    by_cat = analytics.return_rate(snap, rets, "category")
    assert rows(by_cat, "category", "total_orders", "total_returns", "return_rate_pct") == sorted([
        ("Books", 2, 2, 100.0), ("Toys", 1, 0, 0.0), (None, 2, 0, 0.0)], key=repr)
    by_tier = analytics.return_rate(snap, rets, "customer_tier")
    assert rows(by_tier, "customer_tier", "total_orders", "total_returns", "return_rate_pct") == [
        ("gold", 3, 3, 100.0), ("silver", 2, 0, 0.0)]


def test_top_refund_customers_in_rank_order(snapshot_and_returns):
    _, rets = snapshot_and_returns
    top = analytics.top_refund_customers(analytics.customer_refund_totals(rets))
    assert [tuple(r) for r in top.select("customer_id", "total_refund_amount").collect()] == [
        ("C1", 150.0), (None, 7.0)]


def test_fact_mart_carries_order_return_measures(staged):
    fct = marts.fct_orders(staged["int_enriched"], staged["returns"])
    got = rows(fct, "order_id", "item_id", "return_count", "total_refunded", "has_anomalous_refund", "has_return")
    assert got == sorted([
        ("ord1", "I1", 1, 95.0, True, True), ("ord1", "I2", 1, 95.0, True, True),
        ("ord2", "I3", 1, 50.0, False, True), ("ord3", None, 1, 5.0, False, True),
        ("ord4", "I4", 0, 0.0, False, False), ("ord5", None, 0, 0.0, False, False)], key=repr)


def test_customer_dimension(staged):
    dim = marts.dim_customers(staged["customers"], staged["int_enriched"], staged["orders"], staged["returns"])
    got = rows(dim, "customer_id", "total_orders", "lifetime_net_spend", "categories_purchased",
               "total_returns", "total_refunded", "personal_return_rate_pct", "first_order_date")
    assert got == [
        ("C1", 3, 230.0, 2, 3, 150.0, 100.0, date(2024, 1, 1)),
        ("C2", 2, 230.0, 1, 0, 0.0, 0.0, date(2024, 1, 15)),
        ("C3", 0, 0.0, 0, 0, 0.0, 0.0, None)]


def test_monthly_revenue_mart_in_report_order(staged):
    mart = marts.agg_revenue_by_category_month(marts.monthly_category_metrics(staged["int_enriched"]))
    got = [tuple(r) for r in mart.select(
        "year", "month", "category", "order_count", "unique_customers", "total_net_revenue",
        "avg_order_value", "total_gross_revenue", "total_discount_given", "revenue_share_pct").collect()]
    assert got == [
        (2024, 2, None, 1, 1, -10.0, -10.0, -10.0, 0.0, 100.0),
        (2024, 1, "Toys", 2, 2, 330.0, 165.0, 340.0, 10.0, 70.21),
        (2024, 1, "Books", 2, 1, 140.0, 70.0, 150.0, 10.0, 29.79)]


def test_return_analysis_mart_in_report_order(staged):
    mart = marts.agg_return_analysis(staged["returns"], staged["int_enriched"])
    assert [tuple(r) for r in mart.collect()] == [
        ("category", "Books", 2, 2, 145.0, 1), ("category", "Toys", 1, 1, 95.0, 1),
        ("category", None, 1, 2, 12.0, 0), ("customer_tier", "gold", 3, 4, 245.0, 2),
        ("customer_tier", None, 0, 1, 7.0, 0)]


def test_snapshot_from_parts_on_the_golden_shop(golden):
    parts = enrichment.order_snapshot_from_parts(golden["orders"], golden["customers"], golden["items"])
    assert rows(parts, *parts.columns) == rows(enrichment.order_snapshot(golden["enriched"]), *parts.columns)


def test_lineage_and_account_age(golden, staged):
    for table in ("orders", "customers", "items", "returns"):
        assert {(r.ingested_at.replace(tzinfo=NOW.tzinfo), r.pipeline_run_id) for r in golden[table].collect()} == {(NOW, RUN_ID)}
    ages = dict(rows(staged["customers"], "customer_id", "days_since_signup"))
    assert ages == {c: (AS_OF - day).days for c, day in (("C1", date(2023, 1, 10)), ("C2", date(2023, 2, 15)), ("C3", date(2023, 3, 1)))}


def test_rolling_metrics_rows(golden):
    enriched = golden["enriched"]
    counted = analytics.rolling_7d_order_counts(analytics.customer_order_days(enriched))
    got = rows(analytics.rolling_metrics(counted, enriched, NOW), "customer_id", "metric_date", "rolling_7d_orders", "rolling_7d_spend")
    assert got == sorted([
        ("C1", date(2024, 1, 1), 1, Decimal("90.00")), ("C1", date(2024, 1, 7), 2, Decimal("140.00")), ("C1", date(2024, 1, 8), 2, Decimal("50.00")),
        ("C2", date(2024, 1, 15), 1, Decimal("240.00")), ("C2", date(2024, 2, 1), 1, Decimal("-10.00")),
    ], key=repr)


def test_category_revenue_series_rows(golden):
    shares = analytics.category_revenue_share(analytics.category_monthly_revenue(golden["enriched"]))
    got = rows(analytics.category_revenue_series(shares, golden["enriched"]), "category", "revenue_date", "total_revenue", "order_count")
    assert got == [("Books", date(2024, 1, 1), 140.0, 2), ("Toys", date(2024, 1, 1), 330.0, 2)]


def test_returns_repeat_on_every_line_of_their_order(staged):
    got = rows(marts.returns_by_item(staged["returns"], staged["int_enriched"]), "return_id", "order_id", "category")
    assert got == sorted([
        ("R1", "ord1", "Books"), ("R1", "ord1", "Toys"), ("R2", "ord2", "Books"), ("R3", "ord3", None), ("R4", None, None),
    ], key=repr)
