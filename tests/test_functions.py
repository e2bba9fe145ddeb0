"""Column expressions: date parsing, exact money, labels and change-message decoding."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from shoplake.functions import (
    as_money, cdc_event_type, cdc_record_id, decode_change_value, line_total, month_date, net_amount, normalise_label, parse_date,
    topic_table, utc_date,
)


@pytest.mark.parametrize("text, expected", [
    ("2024-03-05", date(2024, 3, 5)),
    ("2024-3-5", date(2024, 3, 5)),
    ("05/03/2024", date(2024, 3, 5)),
    ("5/3/2024", date(2024, 3, 5)),
    ("2024-03-05 10:00:00", date(2024, 3, 5)),
    ("  2024-03-05  ", date(2024, 3, 5)),
    ("31/02/2024", None),
    ("03/25/2024", None),
    ("05/03/24", None),
    ("2024-03-05Z", date(2024, 3, 5)),
    ("5/3/2024T09:30", date(2024, 3, 5)),
    ("2024-03-051", None),
    ("5/3/20245", None),
    ("0000-01-01", None),
    ("2024-02-30", None),
    ("2024", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_date("d")).first()[0] == expected


def test_net_amount_is_exact_and_keeps_over_discounts(spark):
    df = spark.createDataFrame(
        [(100.0, 10.0), (100.0, 120.0), (0.1, 0.0), (19.99, 15.0), (None, 5.0), (10.0, None)],
        "t double, d double")
    got = [r[0] for r in df.select(net_amount("t", "d")).collect()]
    assert got == [90.0, -20.0, 0.1, 16.99, None, None]


def test_line_total(spark):
    df = spark.createDataFrame([(3, 0.1), (None, 2.0)], "q int, p double")
    assert [r[0] for r in df.select(line_total("q", "p")).collect()] == [0.3, None]


def test_normalise_label(spark):
    df = spark.createDataFrame([(" Gold ",), ("SILVER",), (None,)], "t string")
    assert [r[0] for r in df.select(normalise_label("t")).collect()] == ["gold", "silver", None]


# Change messages below are made up for the test.
@pytest.mark.parametrize("value, event_type, record_id", [
    ('{"__op":"c","order_id":"ord1","customer_id":"C1"}', "INSERT", "ord1"),
    ('{"__op":"u","item_id":"I1","order_id":"ord1"}', "UPDATE", "ord1"),
    ('{"__op":"d","return_id":"R1"}', "DELETE", "R1"),
    ('{"__op":"r","customer_id":"C1"}', "UNKNOWN", "C1"),
    ('{"__op":"C","customer_id":"C1"}', "UNKNOWN", "C1"),
    ("not json", "UNKNOWN", "unknown"),
    ('{"__op":"c","order_id":', "UNKNOWN", "unknown"),
    (None, "UNKNOWN", "unknown"),
])
def test_change_message_decoding(spark, value, event_type, record_id):
    df = spark.createDataFrame([(value,)], "v string")
    parsed = decode_change_value("v")
    got = df.select(cdc_event_type(parsed.getField("__op")), cdc_record_id(parsed)).first()
    assert tuple(got) == (event_type, record_id)


def test_topic_table(spark):
    df = spark.createDataFrame([("ecom.raw.order_items",), ("orders",)], "t string")
    assert [r[0] for r in df.select(topic_table("t")).collect()] == ["order_items", "orders"]


def test_decoding_takes_bytes(spark):
    df = spark.createDataFrame([(bytearray(b'{"__op":"d","order_id":"o9"}'),)], "v binary")
    parsed = decode_change_value(F.col("v"))
    assert tuple(df.select(cdc_event_type(parsed.getField("__op")), cdc_record_id(parsed)).first()) == (
        "DELETE", "o9")


def test_month_start_and_utc_date(spark):
    row = spark.createDataFrame([(2024, 2, datetime(2024, 2, 29, 23, 59, 59, tzinfo=timezone.utc))], "y int, m int, t timestamp")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert tuple(row.select(month_date("y", "m"), utc_date("t")).first()) == (date(2024, 2, 1), date(2024, 2, 29))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_extreme_amounts_and_discounts_stop_nothing(spark):
    nan, inf = float("nan"), float("inf")
    values = [(100.0, 1e6), (100.0, -250_000.5), (1e17, 10.0), (1e300, 0.0), (1e300, -1e300), (nan, 0.0), (1.0, inf), (1.0, 1.0)]
    df = spark.createDataFrame(values, "t double, d double")
    assert [r[0] for r in df.select(net_amount("t", "d")).collect()] == [-999_900.0, 250_100.5, 9e16, 1e300, None, None, None, 0.99]
    assert float(df.select(F.sum(as_money("t"))).first()[0]) == 1e17 + 202
