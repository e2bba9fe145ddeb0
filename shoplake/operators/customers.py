"""Customers over time: how many keep ordering, and who is likely to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import percent, period_start


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """By month of first order, how many customers ordered again in each later month.

    Takes orders of known customers. One row per cohort and month with an order of one of its
    customers: cohort_month, months_since (0 for the first), cohort_size, active_customers
    and retention_pct. Undated orders count nowhere. Orders shrink to distinct months per
    customer before the shuffle, so an account with a third of all orders is a few rows.
    """
    dated = orders.where("order_date IS NOT NULL").select("customer_id", period_start("order_date", "month").alias("month"))
    months = dated.groupBy("customer_id").agg(F.min("month").alias("cohort_month"), F.collect_set("month").alias("months"))
    active = months.select("cohort_month", F.explode("months").alias("month")).groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count("*").alias("active_customers"))
    sizes = active.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )
