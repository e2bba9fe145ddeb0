"""Approximate distinct counts for dashboards that need speed over exactness.

HyperLogLog++ sketches (`approx_count_distinct`) are built per task and
merged, so each group costs a fixed few kilobytes whatever its size. A
relative standard deviation of 1 % keeps estimates well inside a 5 % bound.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RELATIVE_SD = 0.01


def approx_monthly_unique_customers(enriched: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct customers per (order_month, category) over lines with a net amount.

    Takes the enriched lines or, for the same estimate without joining lines, the orders split by line category.
    """
    rows = enriched.filter(F.col("net_amount").isNotNull())
    return rows.groupBy("order_month", "category").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers")
    )


def approx_category_order_counts(snapshot: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """Estimated distinct orders per snapshot category, NULL included."""
    return snapshot.groupBy("category").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders")
    )
