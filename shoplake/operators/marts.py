"""The modelling layer: staging views, the enriched order-line base and four marts.

Staging results are cheap projections; the marts aggregate before they join
so each join meets at most one row per key on its small side.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import (
    as_money,
    day_of_week,
    line_total,
    money_double,
    percent,
    period_start,
    refund_exceeds,
    rounded_mean,
)
from shoplake.operators.enrichment import CLEAN_ORDER_COLUMNS
from shoplake.operators.joins import balanced_left_join, null_safe_join

INT_ENRICHED_COLUMNS = [
    "order_id", "order_date", "order_month", "order_year", "order_day_of_week", "status",
    "total_amount", "discount_pct", "net_amount", "is_negative_amount",
    "customer_id", "customer_name", "email", "country", "customer_tier", "signup_date", "days_since_signup",
    "item_id", "product_name", "category", "quantity", "unit_price", "line_total",
]
RETURN_MEASURES = ["return_count", "total_refunded", "has_anomalous_refund", "has_return"]


def stg_orders(orders: DataFrame) -> DataFrame:
    """Cleaned orders plus month start, year start and weekday (Sunday 0 .. Saturday 6)."""
    return orders.select(
        *CLEAN_ORDER_COLUMNS,
        period_start("order_date", "month").alias("order_month"),
        period_start("order_date", "year").alias("order_year"),
        day_of_week("order_date").alias("order_day_of_week"),
    )


def stg_customers(customers: DataFrame, as_of: date) -> DataFrame:
    """Cleaned customers with name renamed customer_name and the account's age in days at as_of."""
    return customers.select(
        "customer_id",
        F.col("name").alias("customer_name"),
        "email",
        "country",
        "customer_tier",
        "signup_date",
        F.datediff(F.lit(as_of), F.col("signup_date")).cast("int").alias("days_since_signup"),
    )


def stg_order_items(items: DataFrame) -> DataFrame:
    """Cleaned order lines with line_total = quantity x unit_price in cents."""
    return items.select(
        "item_id", "order_id", "product_name", "category", "quantity", "unit_price",
        line_total("quantity", "unit_price").alias("line_total"),
    )


def stg_returns(returns: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned returns flagged when the refund is above the net amount of a cleaned order row.

    Several order rows may share an id; the refund exceeds "at least one" of
    them exactly when it exceeds their smallest net amount, so the orders are
    reduced to one row per id before the join.
    """
    smallest_net = orders.groupBy("order_id").agg(F.min("net_amount").alias("_min_net"))
    joined = returns.join(smallest_net, "order_id", "left")
    return joined.select(
        "return_id", "order_id", "return_date", "reason", "refund_amount",
        refund_exceeds("refund_amount", "_min_net").alias("refund_exceeds_order"),
    )


def int_enriched_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Staged orders x staged customers (inner) x staged lines (left): the base of every mart.

    Takes stg_orders, stg_customers and stg_order_items. Orders of unknown
    customers drop out, repeated rows multiply and an order without lines
    keeps one row with NULL line columns. Orders may carry RETURN_MEASURES (see orders_with_returns).
    """
    carried = [c for c in RETURN_MEASURES if c in orders.columns]
    customer_side = customers.select(
        "customer_id", "customer_name", "email", "country", "customer_tier", "signup_date", "days_since_signup"
    )
    with_customers = orders.join(customer_side, "customer_id", "inner")
    lines = items.select("order_id", "item_id", "product_name", "category", "quantity", "unit_price", "line_total")
    return balanced_left_join(with_customers, lines, "order_id").select(*INT_ENRICHED_COLUMNS, *carried)


def order_return_summary(returns: DataFrame) -> DataFrame:
    """Per order_id (NULL one group) of staged returns: count, unrounded refund sum, any anomaly."""
    return returns.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("return_count"),
        F.sum(as_money("refund_amount")).cast("double").alias("total_refunded"),
        F.coalesce(F.bool_or("refund_exceeds_order"), F.lit(False)).alias("has_anomalous_refund"),
    )


def orders_with_returns(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Staged orders, or any rows with an order_id, with their order's RETURN_MEASURES.

    The per-order summary has one row per order, so no row is repeated.
    """
    summary = order_return_summary(returns).filter(F.col("order_id").isNotNull())
    joined = orders.join(summary, "order_id", "left")
    return joined.select(
        *orders.columns,
        F.coalesce(F.col("return_count"), F.lit(0).cast("long")).alias("return_count"),
        F.coalesce(F.col("total_refunded"), F.lit(0.0)).alias("total_refunded"),
        F.coalesce(F.col("has_anomalous_refund"), F.lit(False)).alias("has_anomalous_refund"),
        F.col("return_count").isNotNull().alias("has_return"),
    )


def fct_orders(int_enriched: DataFrame, returns: DataFrame | None = None) -> DataFrame:
    """Each enriched order line with its order's return count, refunded total and flags.

    The grain is the line, not the order. Without `returns`, the lines were built from orders_with_returns
    and carry these measures, so the wide lines needn't be joined once more.
    """
    lines = int_enriched if returns is None else orders_with_returns(int_enriched, returns)
    return lines.select(*INT_ENRICHED_COLUMNS, *RETURN_MEASURES)


def weighted_order_categories(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Staged orders of known customers split by line category, with `_lines` per (order row, category).

    Takes stg_orders, stg_customers and stg_order_items. Each row stands for
    `_lines` rows of int_enriched_orders (an order without lines: one row,
    NULL category, weight 1), so distinct orders and categories, dates and
    weighted sums equal those over int_enriched_orders. Lines are counted per
    (order, category) first, combined map-side; no line-level join is made.
    """
    counts = items.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("_lines"))
    with_customers = orders.select(
        "customer_id", "order_id", "order_date", "order_month", "total_amount", "net_amount"
    ).join(
        customers.select("customer_id", "customer_tier"), "customer_id", "inner"
    )
    joined = with_customers.join(counts, "order_id", "left")
    return joined.withColumn("_lines", F.coalesce(F.col("_lines"), F.lit(1).cast("long")))


def customer_order_stats(int_enriched: DataFrame, weight: str | None = None) -> DataFrame:
    """Per customer: distinct orders, line-fanned net spend, first and last order date, distinct categories.

    With `weight`, each row stands for that many base rows (see weighted_order_categories).
    """
    net = as_money("net_amount")
    if weight is not None:
        net = net * F.col(weight).cast(T.DecimalType(18, 0))
    return int_enriched.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        money_double(F.sum(net)).alias("lifetime_net_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("category").alias("categories_purchased"),
    )


def customer_return_stats(orders: DataFrame, returns: DataFrame) -> DataFrame:
    """Per customer_id of staged orders: returns joined through its order rows, and their refund sum.

    Lines are not involved, so returns are not inflated by them; a repeated
    order row repeats its returns. Returns are reduced to one row per order
    (count and exact refund sum) before the join.
    """
    per_order = returns.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_returns"),
        F.sum(as_money("refund_amount")).alias("_refunded"),
    )
    joined = orders.select("customer_id", "order_id").join(per_order, "order_id", "left")
    return joined.groupBy("customer_id").agg(
        F.coalesce(F.sum("_returns"), F.lit(0)).cast("long").alias("total_returns"),
        money_double(F.coalesce(F.sum("_refunded"), F.lit(0))).alias("total_refunded"),
    )


def dim_customers(
    customers: DataFrame, int_enriched: DataFrame, orders: DataFrame, returns: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Every staged customer row with lifetime order, spend, category and return measures.

    Counts and sums default to 0, dates stay NULL, and the personal return
    rate is returns per 100 orders (0 without orders). Both statistics tables
    hold one row per customer id, so the joins never multiply rows.
    `int_enriched` may be weighted rows with `weight` (see weighted_order_categories).
    """
    stats = customer_order_stats(int_enriched, weight)
    ret = customer_return_stats(orders, returns)
    joined = customers.join(stats, "customer_id", "left").join(ret, "customer_id", "left")
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0).cast("long"))
    total_returns = F.coalesce(F.col("total_returns"), F.lit(0).cast("long"))
    return joined.select(
        "customer_id", "customer_name", "email", "country", "customer_tier", "signup_date", "days_since_signup",
        total_orders.alias("total_orders"),
        F.coalesce(F.col("lifetime_net_spend"), F.lit(0.0)).alias("lifetime_net_spend"),
        "first_order_date",
        "last_order_date",
        F.coalesce(F.col("categories_purchased"), F.lit(0).cast("long")).alias("categories_purchased"),
        total_returns.alias("total_returns"),
        F.coalesce(F.col("total_refunded"), F.lit(0.0)).alias("total_refunded"),
        F.when(total_orders == 0, F.lit(0.0)).otherwise(percent(total_returns, total_orders)).alias(
            "personal_return_rate_pct"
        ),
    )


def _category_month_report(measures: DataFrame) -> DataFrame:
    return measures.select(
        "order_month",
        F.year("order_month").alias("year"),
        F.month("order_month").alias("month"),
        "category",
        "order_count",
        "unique_customers",
        money_double(F.col("_net")).alias("total_net_revenue"),
        rounded_mean(F.col("_net"), F.col("_lines")).alias("avg_order_value"),
        money_double(F.col("_gross")).alias("total_gross_revenue"),
        money_double(F.col("_discount")).alias("total_discount_given"),
    )


def monthly_category_metrics(int_enriched: DataFrame) -> DataFrame:
    """Monthly measures per category over lines with a net amount (line fan-out kept).

    Distinct orders and customers; net sum, mean net per line, gross sum and
    discount given, all exact before rounding to cents.
    """
    net, gross = as_money("net_amount"), as_money("total_amount")
    return _category_month_report(int_enriched.filter(F.col("net_amount").isNotNull()).groupBy("order_month", "category").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum(net).alias("_net"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum(gross).alias("_gross"),
        F.sum(gross - net).alias("_discount"),
    ))


def monthly_category_metrics_from_parts(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """monthly_category_metrics(int_enriched_orders(orders, customers, items)), without building the enriched lines.

    Order rows are summed per order and month before they meet the line counts of their categories. So each
    joined row is a different order of its month and category: orders are counted without being compared, and
    no task keeps them all in memory. Customers are counted from rows of three columns.
    """
    net, gross = as_money("net_amount"), as_money("total_amount")
    known = orders.filter(F.col("net_amount").isNotNull()).join(customers.select("customer_id"), "customer_id")
    lines = items.groupBy("order_id", "category").agg(F.count(F.lit(1)).alias("_lines"))
    per_order = known.groupBy("order_id", "order_month").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(net).alias("_net"), F.sum(gross).alias("_gross"), F.sum(gross - net).alias("_discount")
    )
    repeats = F.coalesce(F.col("_lines"), F.lit(1).cast("long"))
    fanned = {c: F.sum(F.col(c) * repeats.cast(T.DecimalType(18, 0))).alias(c) for c in ("_net", "_gross", "_discount")}
    measures = per_order.join(lines, "order_id", "left").groupBy("order_month", "category").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum(F.col("_rows") * repeats).alias("_lines"), *fanned.values()
    )
    buyers = known.select("order_id", "order_month", "customer_id").join(lines.drop("_lines"), "order_id", "left")
    unique = buyers.select("order_month", "category", "customer_id").distinct().groupBy("order_month", "category").agg(
        F.count(F.lit(1)).alias("unique_customers")
    )
    return _category_month_report(null_safe_join(measures, unique, ["order_month", "category"]))


def agg_revenue_by_category_month(metrics: DataFrame) -> DataFrame:
    """Monthly category metrics with each category's share of its month's net revenue, sorted for reporting.

    Sorted by order_month descending then total_net_revenue descending, NULLs
    first in both. The month total is a window over the month's few categories, so the
    metrics are computed once; joining totals back would compute them twice.
    """
    net = as_money("total_net_revenue")
    month_net = F.sum(net).over(Window.partitionBy("order_month"))
    shared = metrics.withColumn("_month_net", month_net).select(
        *metrics.columns, percent(net, F.col("_month_net")).alias("revenue_share_pct")
    )
    return shared.orderBy(
        F.col("order_month").desc_nulls_first(), F.col("total_net_revenue").desc_nulls_first()
    )


def returns_by_item(returns: DataFrame, int_enriched: DataFrame) -> DataFrame:
    """Each staged return repeated on every enriched line of its order; unmatched returns kept once.

    order_id comes from the enriched side, so it is NULL for a return that
    matched nothing. The join is the skew-balanced left join: a return of a
    huge order fans out over many tasks.
    """
    enriched = int_enriched.select(
        F.col("order_id").alias("_order_key"), "order_id", "category", "customer_tier", "country", "net_amount"
    )
    returned = returns.select(
        F.col("order_id").alias("_order_key"), "return_id", "reason", "refund_amount", "refund_exceeds_order"
    )
    joined = balanced_left_join(returned, enriched, "_order_key")
    return joined.select(
        "category", "customer_tier", "country", "return_id", "reason", "refund_amount", "refund_exceeds_order",
        "net_amount", "order_id",
    )


def of_returned_orders(rows: DataFrame, returns: DataFrame) -> DataFrame:
    """The rows whose order has a return: all that agg_return_analysis needs of orders and lines."""
    returned = returns.select("order_id").where("order_id IS NOT NULL").distinct()
    return rows.join(returned.hint("shuffle_hash"), "order_id", "left_semi")


def _return_measures(rows: DataFrame, dimension: str, weight: str) -> DataFrame:
    refunds = as_money("refund_amount") * F.col(weight)
    return rows.groupBy(F.col(dimension).alias("dimension_value")).agg(
        F.count_distinct("order_id").alias("orders_with_returns"),
        F.sum(F.when(F.col("return_id").isNotNull(), F.col(weight)).otherwise(F.lit(0))).cast("long").alias(
            "total_returns"
        ),
        money_double(F.sum(refunds)).alias("total_refunded"),
        F.sum(F.when(F.col("refund_exceeds_order"), F.col(weight)).otherwise(F.lit(0))).cast("long").alias(
            "anomalous_refunds"
        ),
    ).select(F.lit(dimension).alias("dimension_type"), "*")


def agg_return_analysis(returns: DataFrame, int_enriched: DataFrame, weight: str | None = None) -> DataFrame:
    """Returns, refunds and anomalies by category and by customer tier, stacked and sorted.

    Measures count rows of returns_by_item (a return once per line of its
    order), but that fan-out is never materialised: the enriched lines are
    reduced once to (order, category, tier) line counts, combined map-side,
    so the line table is read and shuffled a single time; the (order,
    category) and (order, tier) counts are summed from that small table.
    Each return is joined to those few rows and weighted by the line count.
    Returns that match no order fall into the NULL value with weight 1.
    Sorted by dimension_type, then total_refunded descending with NULLs first.
    `int_enriched` may be weighted rows with `weight` (see weighted_order_categories).
    """
    staged = returns.select(
        F.col("order_id").alias("_order_key"), "return_id", "refund_amount", "refund_exceeds_order"
    )
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    per_order = int_enriched.groupBy(F.col("order_id").alias("_order_key"), "category", "customer_tier").agg(
        rows.alias("_lines")
    )
    stacked = None
    for dimension in ("category", "customer_tier"):
        lines = per_order.groupBy("_order_key", dimension).agg(
            F.sum("_lines").alias("_lines")
        ).withColumn("order_id", F.col("_order_key"))
        weighted = balanced_left_join(staged, lines, "_order_key").withColumn(
            "_lines", F.coalesce(F.col("_lines"), F.lit(1).cast("long"))
        )
        part = _return_measures(weighted, dimension, "_lines")
        stacked = part if stacked is None else stacked.unionByName(part)
    return stacked.orderBy(F.col("dimension_type").asc(), F.col("total_refunded").desc_nulls_first())


def return_analysis_from_rows(by_item: DataFrame) -> DataFrame:
    """The same mart aggregated directly over materialised returns_by_item rows (weight 1 each)."""
    rows = by_item.withColumn("_one", F.lit(1).cast("long"))
    stacked = _return_measures(rows, "category", "_one").unionByName(_return_measures(rows, "customer_tier", "_one"))
    return stacked.orderBy(F.col("dimension_type").asc(), F.col("total_refunded").desc_nulls_first())
