"""Properties over the shared test tables (and their odd copy): partitions of rows, sums, plan shape."""

import pytest
from pyspark.sql import functions as F

from shoplake import queries as q

FOLDERS = ["sf_small", "odd_dir"]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_orphans_and_valid_lines_partition_the_lines(spark, folder):
    items = q.clean_order_items(spark, folder).drop("ingested_at", "pipeline_run_id")
    orphans = q.orphan_items(spark, folder).select(*items.columns)
    valid = q.valid_items(spark, folder).select(*items.columns)
    assert multiset(orphans.unionByName(valid)) == multiset(items)


def test_rolling_counts_lie_between_one_and_seven(spark, folder):
    counted = q.rolling_7d_order_counts(spark, folder).filter(F.col("order_date").isNotNull())
    bad = counted.filter((F.col("rolling_7d_order_count") < 1) | (F.col("rolling_7d_order_count") > 7))
    assert bad.count() == 0


def test_monthly_shares_add_up_to_a_hundred(spark, folder):
    sums = q.category_revenue_share(spark, folder).groupBy("year", "month").agg(
        F.sum("revenue_share_pct").alias("total"))
    for r in sums.filter(F.col("total").isNotNull()).collect():
        assert abs(r.total - 100.0) < 0.1 * 20


def test_customer_dimension_has_one_row_per_customer_row(spark, folder):
    dim = q.dim_customers(spark, folder)
    assert dim.count() == q.stg_customers(spark, folder).count()


def test_results_do_not_depend_on_partitioning(spark, folder):
    base = multiset(q.customer_spend_ranks(spark, folder))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = multiset(q.customer_spend_ranks(spark, folder))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


PLANNED = ["enriched_orders", "customer_spend_ranks", "rolling_7d_order_counts", "category_revenue_share",
           "return_rate_category", "fct_orders", "dim_customers", "agg_return_analysis", "rolling_metrics",
           "order_snapshot", "cdc_events", "csv_quarantine"]


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_small, name):
    plan = getattr(q, name)(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"
    assert "SinglePartition" not in plan, f"{name} moves all rows into one partition"


def test_order_days_never_read_the_lines(spark, sf_small):
    plan = q.customer_order_days(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "shop_order_items" not in plan and "shop_returns" not in plan


def test_month_slice_reads_one_partition(spark, sf_small):
    from shoplake.sources import lake as lake_io
    from shoplake.sources.storage import new_work_folder

    path = new_work_folder(spark, "month_slice_test")
    orders = q.clean_orders(spark, sf_small)
    lake_io.write_monthly(orders, path)
    day = orders.filter(F.col("order_date").isNotNull()).agg(F.min("order_date")).first()[0]
    expected = orders.filter((F.year("order_date") == day.year) & (F.month("order_date") == day.month)).count()
    sliced = lake_io.read_month(spark, path, day.year, day.month)
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert sliced.count() == expected > 0


def test_snapshot_from_parts_equals_the_snapshot_of_enriched_rows(spark, folder):
    from shoplake.operators import enrichment
    whole = enrichment.order_snapshot(q.enriched_orders(spark, folder))
    assert multiset(q.order_snapshot(spark, folder)) == multiset(whole)


def test_order_level_measures_equal_those_of_enriched_rows(spark, folder):
    from shoplake.operators import analytics
    enriched = q.enriched_orders(spark, folder)
    spend = analytics.customer_lifetime_spend_per_order(enriched)
    assert multiset(q.customer_lifetime_spend_per_order(spark, folder)) == multiset(spend)
    days = analytics.rolling_7d_order_counts(analytics.customer_order_days(enriched))
    metrics = analytics.rolling_metrics(days, enriched, q.NOW)
    assert multiset(q.rolling_metrics(spark, folder)) == multiset(metrics)


def test_weighted_order_sums_equal_sums_over_enriched_rows(spark, folder):
    from shoplake.operators import analytics
    enriched = q.enriched_orders(spark, folder)
    assert multiset(q.customer_lifetime_spend(spark, folder)) == multiset(analytics.customer_lifetime_spend(enriched))
    assert multiset(q.category_monthly_revenue(spark, folder)) == multiset(
        analytics.category_monthly_revenue(enriched))
    shares = analytics.category_revenue_share(analytics.category_monthly_revenue(enriched))
    assert multiset(q.category_revenue_series(spark, folder)) == multiset(
        analytics.category_revenue_series(shares, enriched))


def test_weighted_customer_dimension_equals_the_line_level_one(spark, folder):
    from shoplake.operators import marts
    whole = marts.dim_customers(q.stg_customers(spark, folder), q.int_enriched_orders(spark, folder),
                                q.stg_orders(spark, folder), q.stg_returns(spark, folder))
    assert multiset(q.dim_customers(spark, folder)) == multiset(whole)
    stats = marts.customer_order_stats(q.int_enriched_orders(spark, folder))
    assert multiset(q.customer_order_stats(spark, folder)) == multiset(stats)


def test_weighted_return_mart_equals_the_line_level_one(spark, folder):
    from shoplake.operators import marts
    whole = marts.agg_return_analysis(q.stg_returns(spark, folder), q.int_enriched_orders(spark, folder))
    assert multiset(q.agg_return_analysis(spark, folder)) == multiset(whole)


def test_weighted_monthly_metrics_equal_the_line_level_ones(spark, folder):
    from shoplake.operators import marts
    whole = marts.monthly_category_metrics(q.int_enriched_orders(spark, folder))
    assert multiset(q.monthly_category_metrics(spark, folder)) == multiset(whole)
