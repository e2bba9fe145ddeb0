"""Rows that are written or read several times are computed once, and joins meet few rows."""

import glob
from datetime import date

import pytest
from pyspark.sql import functions as F

from shoplake import queries as q
from shoplake.operators import marts
from shoplake.sources import extracts, lake as lake_io, storage


@pytest.fixture
def shop(golden_raw, tmp_path) -> str:
    """A folder with the golden shop's extracts."""
    for table, name in extracts.EXTRACT_FILES.items():
        golden_raw[table].write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query, module, writer", [
    ("orphan_items_log", lake_io, "append_run"),
])
def test_repeated_writes_do_not_read_the_extracts_again(spark, shop, monkeypatch, query, module, writer):
    read, write = [], getattr(module, writer)

    def watched(df, *args):
        read.extend(df.inputFiles())
        write(df, *args)

    monkeypatch.setattr(module, writer, watched)
    getattr(q, query)(spark, shop).collect()
    assert read and not [name for name in read if shop in name]
    assert not glob.glob(f"{storage.shared_root(spark)}/shoplake/work-*")


def test_monthly_writes_compute_each_row_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def counted(day):
        calls.add(1)
        return day

    days = spark.range(60).select(F.udf(counted, "int")(F.col("id").cast("int")).alias("day"))
    lake_io.write_monthly(days.select(F.date_add(F.lit("2024-01-01"), "day").alias("order_date")), str(tmp_path / "lake"))
    assert calls.value == 60
    assert lake_io.read_month(spark, str(tmp_path / "lake"), 2024, 2).count() == 29


def test_daily_writes_compute_each_row_once(spark, tmp_path):
    calls = spark.sparkContext.accumulator(0)

    def counted(day):
        calls.add(1)
        return day

    days = spark.range(60).select(F.udf(counted, "int")(F.col("id").cast("int")).alias("day"), "id")
    lake_io.write_partitioned(days, str(tmp_path / "lake"), ["day"])
    assert calls.value == 60
    assert lake_io.read_partitioned(spark, str(tmp_path / "lake"), ["id", "day"]).where("id = day").count() == 60


def test_returns_join_orders_before_their_lines(spark, shop):
    fact = q.fct_orders(spark, shop)
    plan = fact._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Union") < plan.index("Join")
    joined = marts.fct_orders(q.int_enriched_orders(spark, shop), q.stg_returns(spark, shop))
    assert fact.exceptAll(joined).isEmpty() and joined.exceptAll(fact).isEmpty()


def test_return_analysis_needs_only_returned_orders(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "order_id string, line int")
    returns = spark.createDataFrame([("a",), ("a",), (None,)], "order_id string")
    assert sorted(r.line for r in marts.of_returned_orders(rows, returns).collect()) == [1, 2]


@pytest.fixture
def staged_parts(spark):
    """Staged orders, customers and lines, made up for the test: repeated keys, unknown customers, missing dates and amounts."""
    january, march = date(2024, 1, 1), date(2024, 3, 1)
    orders = [
        ("a", "c1", january, 10.0, 9.0), ("a", "c2", january, 20.0, 20.0), ("a", "c1", march, 5.0, 5.0), ("b", "c1", january, 1.0, 0.5),
        ("b", "c1", january, 1.0, 0.5), ("c", "c2", None, 7.0, 7.0), ("d", "c2", None, 8.0, None), ("e", "c9", march, 3.0, 3.0), ("f", "c2", january, 4.0, 4.0),
    ]
    people = [("c1",), ("c2",), ("c2",)]
    lines = [("a", "Books"), ("a", "Books"), ("a", "Toys"), ("b", "Books"), ("b", None), ("c", "Toys"), ("x", "Toys")]
    return (
        spark.createDataFrame(orders, "order_id string, customer_id string, order_month date, total_amount double, net_amount double"),
        spark.createDataFrame(people, "customer_id string"),
        spark.createDataFrame(lines, "order_id string, category string"),
    )


def test_monthly_metrics_count_orders_and_customers_without_repeating_rows(staged_parts):
    orders, customers, lines = staged_parts
    found = marts.monthly_category_metrics_from_parts(*staged_parts)
    whole = marts.monthly_category_metrics(orders.join(customers, "customer_id").join(lines, "order_id", "left"))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
    assert "Expand" in whole._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_revenue_shares_compute_the_metrics_once(spark):
    rows = [(date(2024, 1, 1), "Books", 30.0), (date(2024, 1, 1), None, 10.0), (None, "Toys", 5.0), (None, "Books", None), (date(2024, 2, 1), "Toys", 0.0)]
    report = marts.agg_revenue_by_category_month(spark.createDataFrame(rows, "order_month date, category string, total_net_revenue double"))
    assert [r.revenue_share_pct for r in report.collect()] == [None, 100.0, None, 75.0, 25.0]
    assert "Join" not in report._jdf.queryExecution().optimizedPlan().toString()
