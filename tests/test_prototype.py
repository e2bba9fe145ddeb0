"""The prototype extract: the raw wide order table through catalog tables, its preview and logged count."""

import logging

from shoplake.operators import enrichment
from shoplake.plans import jobs
from shoplake.plans.layout import Lake


def _nulls_last(row):
    return tuple((x is None, x) for x in row)


def test_wide_orders_keeps_every_raw_order(golden_raw):
    wide = enrichment.wide_orders(golden_raw["orders"], golden_raw["order_items"], golden_raw["customers"])
    rows = wide.collect()
    assert len(rows) == 10
    by_order = {}
    for r in rows:
        by_order.setdefault(r.order_id, []).append(r)
    assert len(by_order["ord1"]) == 4
    assert [r.item_id for r in by_order["ord3"]] == [None]
    assert [r.name for r in by_order["ord6"]] == [None]
    assert [r.name for r in by_order["ord7"]] == [None]


def test_wide_preview_is_the_first_rows_in_order(golden_raw):
    wide = enrichment.wide_orders(golden_raw["orders"], golden_raw["order_items"], golden_raw["customers"])
    got = [(r.order_id, r.item_id) for r in enrichment.wide_orders_preview(wide).collect()]
    assert got == [("ord1", "I1"), ("ord1", "I1"), ("ord1", "I2"), ("ord1", "I2"), ("ord2", "I3")]


def test_prototype_extract_registers_tables_and_logs_sample_and_count(spark, golden_raw, tmp_path, caplog):
    lake = Lake(str(tmp_path / "lake"))
    with caplog.at_level(logging.INFO, logger="shoplake"):
        wide = jobs.prototype_extract(spark, golden_raw, lake)
    assert spark.table("landing.orders").count() == 8
    assert spark.table("landing.customers").count() == 4
    assert wide.count() == 10
    messages = [r.getMessage() for r in caplog.records if r.name == "shoplake"]
    assert "wide order table: 10 rows" in messages
    samples = [m for m in messages if m.startswith("wide order sample:")]
    assert len(samples) == 5
    assert "'order_id': 'ord1'" in samples[0] and "'item_id': 'I1'" in samples[0]


def test_prototype_extract_joins_the_wide_table_once(spark, golden_raw, tmp_path):
    wide = jobs.prototype_extract(spark, golden_raw, Lake(str(tmp_path / "lake")))
    assert "Join" not in wide._jdf.queryExecution().optimizedPlan().toString()
    joined = enrichment.wide_orders(golden_raw["orders"], golden_raw["order_items"], golden_raw["customers"])
    assert wide.exceptAll(joined).isEmpty() and joined.exceptAll(wide).isEmpty()
