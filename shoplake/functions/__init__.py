"""Column expressions shared by the operators.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
"""

from shoplake.functions.dates import day_of_week, epoch_day, month_date, parse_date, period_start, utc_date
from shoplake.functions.money import (
    as_money,
    line_total,
    money_double,
    negative_amount_flag,
    net_amount,
    percent,
    refund_exceeds,
    rounded_quotient,
    rounded_mean,
)
from shoplake.functions.text import normalise_label
from shoplake.functions.changes import cdc_event_type, cdc_record_id, decode_change_value, read_json_object, topic_table

__all__ = [
    "as_money",
    "cdc_event_type",
    "cdc_record_id",
    "day_of_week",
    "decode_change_value",
    "epoch_day",
    "line_total",
    "money_double",
    "month_date",
    "negative_amount_flag",
    "net_amount",
    "normalise_label",
    "parse_date",
    "percent",
    "period_start",
    "read_json_object",
    "refund_exceeds",
    "rounded_mean",
    "rounded_quotient",
    "topic_table",
    "utc_date",
]
