"""The change log reduced to the latest event of every record.

A record is known by its table and its own id, which differs from the event log's record_id: lines and returns are
logged under their order. Deletion markers have no value, so their id comes from the message key.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import cdc_event_type, read_json_object, topic_table

# The field that holds the own id of each table's records.
OWN_IDS = {"orders": "order_id", "order_items": "item_id", "customers": "customer_id", "returns": "return_id"}
_IDS = [T.StructField(c, T.StringType()) for c in OWN_IDS.values()]
# In order of precedence: a later event has the higher offset, then the higher partition.
_STATE = ["kafka_offset", "kafka_partition", "event_type", "is_deleted", "payload", "event_ts"]


def record_events(messages: DataFrame) -> DataFrame:
    """Events of the messages that name a record, by table_name and own_id; others, such as junk, are left out."""
    read = messages.select(
        "*", topic_table("topic").alias("table_name"),
        read_json_object("value", T.StructType([T.StructField("__op", T.StringType()), *_IDS])).alias("_value"),
        read_json_object("key", T.StructType(_IDS)).alias("_key"),
    )
    own = lambda read_from: reduce(lambda rest, t: F.when(F.col("table_name") == t, F.col(f"{read_from}.{OWN_IDS[t]}")).otherwise(rest), OWN_IDS, F.lit(None).cast("string"))
    kind = cdc_event_type("_value.__op")
    return read.select(
        "table_name", F.when(F.col("value").isNull(), own("_key")).otherwise(own("_value")).alias("own_id"),
        kind.alias("event_type"), ((kind == "DELETE") | F.col("value").isNull()).alias("is_deleted"), F.col("value").cast("string").alias("payload"),
        F.col("timestamp").alias("event_ts"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
    ).where("own_id IS NOT NULL")


def compact_events(events: DataFrame) -> DataFrame:
    """The latest event of every record, deleted records included.

    Pieces of the log can be compacted on their own and their results together: the rows are the same.
    """
    latest = events.groupBy("table_name", "own_id").agg(F.max(F.struct(*_STATE)).alias("last"))
    return latest.select("table_name", "own_id", *[f"last.{c}" for c in ("event_type", "is_deleted", "payload", "event_ts", "kafka_partition", "kafka_offset")])
