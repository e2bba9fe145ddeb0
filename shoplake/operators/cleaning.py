"""Cleaning of the four raw extracts.

Each cleaner first drops exact repeats over the raw columns, so rows that
differ only in date text or label case both survive, then applies its key
filter, parses dates and stamps lineage. Text values are kept exactly. With
`distinct`, the rows are known to have no repeats and are not compared again.
`also` names further columns to keep; they must follow from the raw ones, so that repeats agree in them.
"""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import negative_amount_flag, net_amount, normalise_label, parse_date
from shoplake.schemas import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS, RETURN_COLUMNS


def run_clock(now: datetime) -> Column:
    """A timestamp literal for a run's clock; a naive datetime is read as UTC."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=timezone.utc)
    micros = round(now.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def drop_exact_duplicates(df: DataFrame, columns: list[str], distinct: bool = False) -> DataFrame:
    """Distinct rows over the given columns (a hash aggregate with map-side combine)."""
    return df.select(*columns) if distinct else df.select(*columns).distinct()


def require_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def stamp_lineage(df: DataFrame, run_id: str, now: datetime) -> DataFrame:
    """Add ingested_at (the run's clock) and pipeline_run_id."""
    return df.withColumns({"ingested_at": run_clock(now), "pipeline_run_id": F.lit(run_id)})


def clean_orders(raw: DataFrame, run_id: str, now: datetime, distinct: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Distinct orders with both ids, a parsed date, the negative-total flag and the net amount."""
    distinct = drop_exact_duplicates(raw, [*ORDER_COLUMNS, *also], distinct)
    keyed = require_keys(distinct, ["order_id", "customer_id"])
    typed = keyed.select(
        "order_id",
        "customer_id",
        parse_date("order_date").alias("order_date"),
        "status",
        "total_amount",
        "discount_pct",
        negative_amount_flag("total_amount").alias("is_negative_amount"),
        net_amount("total_amount", "discount_pct").alias("net_amount"),
        *also,
    )
    return stamp_lineage(typed, run_id, now)


def clean_customers(raw: DataFrame, run_id: str, now: datetime, distinct: bool = False) -> DataFrame:
    """Distinct customers with an id, a parsed signup date and a trimmed lower-case tier."""
    distinct = drop_exact_duplicates(raw, CUSTOMER_COLUMNS, distinct)
    keyed = require_keys(distinct, ["customer_id"])
    typed = keyed.select(
        "customer_id",
        "name",
        "email",
        "country",
        normalise_label("customer_tier").alias("customer_tier"),
        parse_date("signup_date").alias("signup_date"),
    )
    return stamp_lineage(typed, run_id, now)


def clean_order_items(raw: DataFrame, run_id: str, now: datetime, distinct: bool = False, also: Sequence[str] = ()) -> DataFrame:
    """Distinct order lines; lines with a missing or unknown order are kept for the orphan log."""
    return stamp_lineage(drop_exact_duplicates(raw, [*ITEM_COLUMNS, *also], distinct), run_id, now)


def clean_returns(raw: DataFrame, run_id: str, now: datetime, distinct: bool = False) -> DataFrame:
    """Distinct returns with a parsed return date; no key filter."""
    distinct = drop_exact_duplicates(raw, RETURN_COLUMNS, distinct)
    typed = distinct.select(
        "return_id",
        "order_id",
        parse_date("return_date").alias("return_date"),
        "reason",
        "refund_amount",
    )
    return stamp_lineage(typed, run_id, now)
