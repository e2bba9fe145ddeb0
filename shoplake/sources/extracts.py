"""Reading the raw extracts and other input tables from a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from shoplake import schemas

# Raw extract table names in a landing folder, keyed by their raw-layer name.
EXTRACT_FILES = {
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "customers": "shop_customers",
    "returns": "shop_returns",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_extract(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one raw extract ('orders', 'order_items', 'customers', 'returns') with its fixed schema."""
    return spark.read.schema(schemas.EXTRACTS[table]).parquet(f"{folder}/{EXTRACT_FILES[table]}.parquet")


def read_extracts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All four raw extracts, bound to their fixed schemas."""
    return {table: read_extract(spark, folder, table) for table in EXTRACT_FILES}


def read_prior_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The previous day's customer extract, with the customer schema."""
    return spark.read.schema(schemas.CUSTOMERS).parquet(f"{folder}/shop_customers_prior.parquet")


def read_change_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Change-capture records as a Kafka source delivers them, read as a batch."""
    return spark.read.schema(schemas.KAFKA_RECORD).parquet(f"{folder}/cdc_messages.parquet")
