"""Joins of cleaned orders, customers and order lines into the enriched order table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import clean_order_items, clean_orders
from shoplake.operators.joins import balanced_left_join, brought_together, in_every_part, large_keys
from shoplake.operators.ranking import first_rows
from shoplake.schemas import CUSTOMER_COLUMNS, ITEM_COLUMNS, ORDER_COLUMNS

CLEAN_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct",
    "is_negative_amount", "net_amount", "ingested_at", "pipeline_run_id",
]
CUSTOMER_ATTRIBUTES = ["name", "email", "country", "customer_tier", "signup_date"]
ITEM_ATTRIBUTES = ["item_id", "product_name", "category", "quantity", "unit_price"]
ENRICHED_COLUMNS = CLEAN_ORDER_COLUMNS + CUSTOMER_ATTRIBUTES + ITEM_ATTRIBUTES
CLEAN_ITEM_COLUMNS = ["item_id", "order_id", "product_name", "category", "quantity", "unit_price",
                      "ingested_at", "pipeline_run_id"]
WIDE_COLUMNS = [
    "customer_id", "order_id", "order_date", "status", "total_amount", "discount_pct",
    "item_id", "product_name", "category", "quantity", "unit_price",
    "name", "email", "country", "customer_tier", "signup_date",
]
# The order of the wide table's preview: order and line first, then every
# other column, so the preview is the same on every run.
WIDE_PREVIEW_ORDER = ["order_id", "item_id"] + [c for c in WIDE_COLUMNS if c not in ("order_id", "item_id")]


def orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned lines whose order_id is NULL or matches no cleaned order (exact comparison).

    Lines of orders whose customer is unknown are not orphans: the order
    itself exists. Columns: order_id first, then the other item columns.
    """
    order_ids = orders.select("order_id").distinct()
    return items.join(order_ids, "order_id", "left_anti").select(
        "order_id", "item_id", "product_name", "category", "quantity", "unit_price",
        "ingested_at", "pipeline_run_id",
    )


def valid_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned lines whose order exists, each line once even when its order id repeats."""
    return items.join(orders.select("order_id"), "order_id", "left_semi").select(*CLEAN_ITEM_COLUMNS)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each cleaned order with its cleaned customer; orders of unknown customers drop out.

    A customer present on k rows repeats each of its orders k times. No
    broadcast hint: the customer table grows with the business, so the
    planner (and adaptive execution, from runtime sizes) decides, and skew
    handling splits the guest-checkout customer's orders across tasks.
    """
    customer_side = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return orders.select(*CLEAN_ORDER_COLUMNS).join(customer_side, "customer_id", "inner").select(
        *CLEAN_ORDER_COLUMNS, *CUSTOMER_ATTRIBUTES
    )


def enriched_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """The wide enriched table: each order of a known customer with each of its lines.

    An order without lines gives one row with NULL line columns. An order's
    money repeats on each of its lines, so sums over this table count an
    order once per line. Only the order's lineage columns are kept.
    """
    owc = orders_with_customers(orders, customers)
    lines = items.select("order_id", *ITEM_ATTRIBUTES)
    return balanced_left_join(owc, lines, "order_id").select(*ENRICHED_COLUMNS)


def enriched_orders_from_extracts(raw_orders: DataFrame, customers: DataFrame, raw_items: DataFrame, run_id: str, now: datetime) -> DataFrame:
    """enriched_orders of cleaned customers and the cleaned rows of raw orders and lines, with fewer shuffles.

    Orders are brought together by customer and lines by order. Each is then cleaned of repeats and joined where it
    lies. Customers with very many orders and orders with very many lines are spread over many tasks.
    """
    busy, huge = large_keys(raw_orders, "customer_id"), large_keys(raw_items, "order_id")
    buyer, order = (["customer_id", "_buyer_part"] if busy else ["customer_id"]), (["order_id", "_order_part"] if huge else ["order_id"])
    orders = clean_orders(brought_together(raw_orders, "customer_id", "_buyer_part", "order_id", busy), run_id, now, also=buyer[1:])
    people = in_every_part(customers.select("customer_id", *CUSTOMER_ATTRIBUTES), "customer_id", "_buyer_part", busy)
    owc = in_every_part(orders.join(people, buyer, "inner").drop("_buyer_part"), "order_id", "_order_part", huge)
    items = clean_order_items(brought_together(raw_items, "order_id", "_order_part", "item_id", huge), run_id, now, also=order[1:])
    lines = items.select(*order, *ITEM_ATTRIBUTES, F.lit(True).alias("_has_line"))
    joined = owc.join(lines, order, "left")
    if huge:  # such an order has lines, though perhaps not in each of its parts
        joined = joined.where(F.col("_has_line").isNotNull() | ~F.col("order_id").isin(huge))
    return joined.select(*ENRICHED_COLUMNS)


def weighted_order_rows(orders: DataFrame, customers: DataFrame, items: DataFrame, by: list[str]) -> DataFrame:
    """Orders joined to customers, each with `_lines`: how many enriched rows it stands for.

    An order-and-customer row appears in the enriched table once per line of
    its order, or once when the order has none. With `by` (line columns such
    as category) the row is split by those values and `_lines` counts the
    order's lines with each value; an order without lines keeps one row with
    NULL values and weight 1. Lines are counted per order first (combined
    map-side, so a huge order is one row per value), which turns a sum over
    the enriched rows into a weighted sum over this order-level table.
    """
    counts = items.groupBy("order_id", *by).agg(F.count(F.lit(1)).alias("_lines"))
    joined = orders_with_customers(orders, customers).join(counts, "order_id", "left")
    return joined.withColumn("_lines", F.coalesce(F.col("_lines"), F.lit(1).cast("long")))


def wide_orders(raw_orders: DataFrame, raw_items: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Raw orders left-joined to their raw customers and to their raw lines; no order is lost.

    Nothing is cleaned: repeated rows multiply and NULL keys never match. Customers are joined
    first, while an order is still one row, so the wide lines are never shuffled.
    """
    with_customers = raw_orders.select(*ORDER_COLUMNS).join(raw_customers.select(*CUSTOMER_COLUMNS), "customer_id", "left")
    return balanced_left_join(with_customers, raw_items.select(*ITEM_COLUMNS), "order_id").select(*WIDE_COLUMNS)


def wide_orders_preview(wide: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows of the wide order table by order id, item id, then the other columns."""
    return first_rows(wide, WIDE_PREVIEW_ORDER, n)


def _first_by(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the row that is smallest in `fields` order, NULLs last in each field, as struct `first`.

    A min over a struct, which aggregates partially on the map side, so a
    key with millions of rows is reduced before the shuffle.
    """
    ordering = []
    for f in fields:
        ordering += [F.col(f).isNull().alias(f"{f}_missing"), F.col(f).alias(f)]
    return df.groupBy(key).agg(F.min(F.struct(*ordering)).alias("first"))


SNAPSHOT_LINE_FIELDS = ["item_id", "category"]
SNAPSHOT_ORDER_FIELDS = ["customer_id", "name", "customer_tier", "net_amount"]


def order_snapshot(enriched: DataFrame) -> DataFrame:
    """One row per order: customer, name, one category, tier and net amount.

    The row chosen is the order's first enriched row ordered by item_id,
    category, customer_id, name, customer_tier (code-point order) and
    net_amount, NULLs last throughout; so an order takes the category of its
    lowest item id.
    """
    first = _first_by(enriched, "order_id", SNAPSHOT_LINE_FIELDS + SNAPSHOT_ORDER_FIELDS)
    return first.select(
        "order_id",
        F.col("first.customer_id").alias("customer_id"),
        F.col("first.name").alias("name"),
        F.col("first.category").alias("category"),
        F.col("first.customer_tier").alias("customer_tier"),
        F.col("first.net_amount").alias("net_amount"),
    )


def order_snapshot_from_parts(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """order_snapshot(enriched_orders(orders, customers, items)), without building the enriched rows.

    An order's enriched rows pair each of its order-and-customer rows with
    each of its lines (or with NULL line values when it has none). In the
    snapshot order the line fields come first, so the first pairing is the
    order's first line with its first order-and-customer row. Each side is
    reduced to that first row per order and the two are joined one to one:
    the line table is aggregated, never joined line by line.
    """
    lines = _first_by(items.select("order_id", *ITEM_ATTRIBUTES), "order_id", SNAPSHOT_LINE_FIELDS)
    owc = _first_by(orders_with_customers(orders, customers), "order_id", SNAPSHOT_ORDER_FIELDS)
    joined = owc.join(lines.withColumnRenamed("first", "line"), "order_id", "left")
    return joined.select(
        "order_id",
        F.col("first.customer_id").alias("customer_id"),
        F.col("first.name").alias("name"),
        F.col("line.category").alias("category"),
        F.col("first.customer_tier").alias("customer_tier"),
        F.col("first.net_amount").alias("net_amount"),
    )
