"""Fixed schemas of the raw extracts and of change-capture messages."""

from pyspark.sql import types as T

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount", "discount_pct"]
ITEM_COLUMNS = ["item_id", "order_id", "product_name", "category", "quantity", "unit_price"]
CUSTOMER_COLUMNS = ["customer_id", "name", "email", "country", "customer_tier", "signup_date"]
RETURN_COLUMNS = ["return_id", "order_id", "return_date", "reason", "refund_amount"]
LINEAGE_COLUMNS = ["ingested_at", "pipeline_run_id"]

ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("customer_tier", T.StringType()),
    T.StructField("signup_date", T.StringType()),
])

RETURNS = T.StructType([
    T.StructField("return_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("return_date", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("refund_amount", T.DoubleType()),
])

# The four raw extracts by their table name in the raw layer.
EXTRACTS = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "customers": CUSTOMERS,
    "returns": RETURNS,
}

# Columns of a record as a Kafka source delivers it.
KAFKA_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Fields read from the JSON text of a change message; other keys are ignored.
CHANGE_VALUE = T.StructType([
    T.StructField("__op", T.StringType()),
    T.StructField("__source_table", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("return_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
])

# Change-capture topics: one per entity table.
CDC_TOPIC_PREFIX = "ecom.raw."
CDC_TABLES = ["orders", "order_items", "customers", "returns"]
