"""Orders and lines are moved once to be cleaned and joined, also where one key holds most of the rows."""

from functools import partial

import pytest

from shoplake import queries as q
from shoplake import schemas
from shoplake.operators import cleaning, enrichment, joins


@pytest.fixture
def raw_shop(spark):
    """Extracts made up for the test: a huge order, a busy customer, repeated rows, missing and unknown keys, an order without lines."""
    day = "2024-06-01"
    orders = [(f"o{i}", "guest" if i % 3 else f"c{i}", day, "completed", float(i), 0.0) for i in range(30)]
    orders += [orders[1], orders[3], ("huge", "guest", day, "completed", 5.0, 0.0), ("huge", "c3", day, "open", 6.0, None), ("o1", "c6", None, None, -1.0, 0.0)]
    orders += [(None, "guest", day, "open", 1.0, 0.0), ("x", None, day, "open", 1.0, 0.0), ("y", "nobody", day, "open", 1.0, 0.0)]
    people = [(c, c.title(), None, "Kenya", "gold", day) for c in ("guest", *(f"c{i}" for i in range(0, 30, 3)))]
    people += [people[0], ("guest", "Another", None, None, None, None), (None, "Nobody", None, None, None, None)]
    lines = [(f"i{i}", "huge", "Lamp", "Office", 1, 2.5) for i in range(40)] + [(f"j{i}", f"o{i}", "Tea", None, i, None) for i in range(0, 30, 2)]
    lines += [lines[0], lines[41], ("i0", "huge", "Lamp", "Office", 2, 2.5), ("k", None, "Tea", None, 1, 1.0), ("l", "gone", "Tea", None, 1, 1.0)]
    rows = {"orders": orders, "customers": people, "order_items": lines}
    return {table: spark.createDataFrame(found, schemas.EXTRACTS[table]) for table, found in rows.items()}


@pytest.mark.parametrize("share, large", [(0.2, True), (1.0, False)])
def test_enriched_rows_are_the_same_whatever_the_size_of_an_order(raw_shop, monkeypatch, share, large):
    monkeypatch.setattr(enrichment, "large_keys", partial(joins.large_keys, share=share, least=3))
    orders, people, lines = raw_shop["orders"], raw_shop["customers"], raw_shop["order_items"]
    customers = cleaning.clean_customers(people, q.RUN_ID, q.NOW)
    found = enrichment.enriched_orders_from_extracts(orders, customers, lines, q.RUN_ID, q.NOW)
    whole = enrichment.enriched_orders(cleaning.clean_orders(orders, q.RUN_ID, q.NOW), customers, cleaning.clean_order_items(lines, q.RUN_ID, q.NOW))
    assert ("_order_part" in found._jdf.queryExecution().analyzed().toString()) == large
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_large_keys_are_those_over_the_share(raw_shop):
    assert joins.large_keys(raw_shop["order_items"], "order_id", 0.2, 3) == ["huge"]
    assert joins.large_keys(raw_shop["orders"], "customer_id", 0.2, 3) == ["guest"]
    assert joins.large_keys(raw_shop["orders"], "customer_id") == []


def test_enriched_orders_move_every_line_once(spark, raw_shop, tmp_path):
    for table, rows in raw_shop.items():
        rows.write.parquet(f"{tmp_path}/shop_{table}.parquet")
    raw_shop["orders"].selectExpr("order_id return_id", "order_id", "order_date return_date", "status reason", "total_amount refund_amount").write.parquet(
        f"{tmp_path}/shop_returns.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = q.enriched_orders(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 5  # orders by customer and by order, customers twice, lines once
