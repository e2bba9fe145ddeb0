"""Where the money of the raw orders ends up: by outcome of the cleaning, and by product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.functions import as_money, money_double, period_start
from shoplake.schemas import ORDER_COLUMNS

OUTCOMES = ["repeat", "missing_key", "unknown_customer", "enriched"]


def order_dates(orders: DataFrame) -> DataFrame:
    """(order_id, order_date): the earliest known date of every order, NULL if no row of it has one."""
    return orders.groupBy("order_id").agg(F.min("order_date").alias("order_date"))


def order_reconciliation(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Rows and total amount of the raw orders by what becomes of them; all four outcomes always appear.

    repeat: an exact copy of a row that was counted before. missing_key: no order or customer id.
    unknown_customer: the customer isn't in the customer extract. enriched: the rest, which
    the enriched table holds. The rows are grouped once, with their number of copies; the first
    copy has its own outcome and the others are repeats.
    """
    rows = raw_orders.groupBy(*ORDER_COLUMNS).agg(F.count("*").alias("copies"))
    known = raw_customers.where("customer_id IS NOT NULL").select("customer_id", F.lit(True).alias("known")).distinct()
    outcome = (
        F.when(F.col("order_id").isNull() | F.col("customer_id").isNull(), "missing_key")
        .when(F.col("known").isNull(), "unknown_customer").otherwise("enriched")
    )
    told = rows.join(known, "customer_id", "left").select(outcome.alias("own"), "copies", as_money("total_amount").alias("amount"))
    others = F.col("copies") - 1
    sums = []
    for name in OUTCOMES:
        counted = others if name == "repeat" else F.when(F.col("own") == name, 1)
        sums += [F.sum(counted).alias(f"{name}_rows"), F.sum(F.col("amount") * counted).alias(f"{name}_amount")]
    each = [
        F.struct(
            F.lit(name).alias("outcome"), F.coalesce(F.col(f"{name}_rows"), F.lit(0)).cast("long").alias("order_rows"),
            F.coalesce(money_double(F.col(f"{name}_amount")), F.lit(0.0)).alias("total_amount"),
        ) for name in OUTCOMES
    ]
    return told.agg(*sums).select(F.inline(F.array(*each)))


def product_revenue(snapshot: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """What each product earned per month, every order's net amount being split over its lines.

    A line's share is in proportion to quantity x unit price; a line without a positive, finite
    value gets nothing unless all lines of its order are like that, in which case they share equally.
    An order without lines counts whole under NULL category and product. The shares of all rows add up to the
    net amount of `snapshot` (one row per order; those without a net amount are left out). Columns: order_month,
    category, product_name, orders (distinct, those with a share of 0 included) and net_revenue.

    Lines are summed per order and product first, so a huge order is one row for each of its products.
    """
    value = F.col("quantity").cast("double") * F.col("unit_price")
    positive = F.when((value > 0) & (value < float("inf")), value).otherwise(F.lit(0.0))
    lines = items.where("order_id IS NOT NULL").groupBy("order_id", "category", "product_name").agg(F.sum(positive).alias("value"), F.count("*").alias("lines"))
    whole = lines.groupBy("order_id").agg(F.sum("value").alias("order_value"), F.sum("lines").alias("order_lines"))
    charged = snapshot.where("net_amount IS NOT NULL").select("order_id", "net_amount")
    dated = charged.join(order_dates(orders), "order_id", "left").select("order_id", "net_amount", period_start("order_date", "month").alias("order_month"))
    totals = dated.join(whole, "order_id", "left")
    share = F.when(F.col("order_value") > 0, F.col("value") / F.col("order_value")).otherwise(F.col("lines") / F.col("order_lines"))
    split = totals.where("order_lines IS NOT NULL").join(lines, "order_id").select("order_month", "category", "product_name", (F.col("net_amount") * share).alias("part"))
    alone = totals.where("order_lines IS NULL").select("order_month", F.lit(None).cast("string").alias("category"), F.lit(None).cast("string").alias("product_name"), F.col("net_amount").alias("part"))
    return split.unionByName(alone).groupBy("order_month", "category", "product_name").agg(F.count("*").alias("orders"), F.sum("part").alias("net_revenue"))
