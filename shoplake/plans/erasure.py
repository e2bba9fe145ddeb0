"""Erasing the names and emails of deleted customers from what is stored about them."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import read_json_object
from shoplake.schemas import CUSTOMER_COLUMNS
from shoplake.sources import history, lake
from shoplake.sources.storage import checkpointed
from shoplake.streaming.replica import latest_decisions, read_customer_changes

PERSONAL = ["name", "email"]
_PAYLOAD = T.StructType([T.StructField(c, T.StringType()) for c in ["__op", "__source_table", *CUSTOMER_COLUMNS]])
# A field of a JSON object with its value: text, or a number, true or false.
_FIELD = r'("(?:name|email)"\s*:\s*)(?:"(?:[^"\\]|\\.)*+"|[^\s",{}\[\]]++)'


def deleted_customers(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers whose latest usable change is a deletion and whom the current extract lacks."""
    decided = latest_decisions(read_customer_changes(messages).where("usable")).where("is_deleted")
    return decided.select("customer_id").join(customers.select("customer_id"), "customer_id", "left_anti")


def _holds_personal(column: str) -> Column:
    return F.col(f"{column}.name").isNotNull() | F.col(f"{column}.email").isNotNull()


def erase_payload(payload: Column) -> Column:
    """A change's JSON text with name and email set to null.

    Where the text writes them in a way that this can't set to null, only its operation, table and customer are left.
    """
    cleared = F.regexp_replace(payload, _FIELD, "$1null")
    left = read_json_object(cleared, _PAYLOAD)
    bare = F.to_json(F.struct(*[left.getField(c).alias(c) for c in ("__op", "__source_table", "customer_id")]))
    return F.when(left.getField("name").isNull() & left.getField("email").isNull(), cleared).otherwise(bare)


def erase_customers(spark: SparkSession, deleted: DataFrame, history_root: str, event_log: str) -> DataFrame:
    """Clear the names and emails of the `deleted` customers in the stored profile history and event log.

    `event_log` is a Parquet folder of event-log rows partitioned by event_date. Only days with something to
    erase are written anew. Both stored copies of the history are replaced, so no older one keeps the values.
    Returns one row per deleted customer: history_rows and event_rows that held a name or email. Running again finds nothing to erase and
    writes nothing; a run that broke off is finished by the next.
    """
    gone = checkpointed(deleted.select("customer_id").distinct().withColumn("gone", F.lit(True)))
    versions = history.read_history(spark, history_root).drop("is_current").join(gone, "customer_id", "left")
    held = F.col("gone") & (F.col("name").isNotNull() | F.col("email").isNotNull())
    in_history = checkpointed(versions.where(held).groupBy("customer_id").agg(F.count("*").alias("history_rows")))

    events = spark.read.parquet(event_log)
    columns = events.columns
    told = events.withColumn("read", read_json_object("payload", _PAYLOAD)).withColumn("customer_id", F.col("read.customer_id"))
    hit = told.where(_holds_personal("read")).join(gone, "customer_id", "left_semi")
    in_events = checkpointed(hit.groupBy("customer_id", "event_date").agg(F.count("*").alias("event_rows")))

    cleared = versions.select("customer_id", *[F.when(F.col("gone").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in history.VERSION_COLUMNS[1:]])
    if not in_history.isEmpty():
        history.replace_history(checkpointed(cleared), history_root)
    days = [r.event_date for r in in_events.select("event_date").distinct().collect()]
    if days:
        of_days = told.where(F.col("event_date").isin(days)).join(gone, "customer_id", "left")
        payload = F.when(F.col("gone") & _holds_personal("read"), erase_payload(F.col("payload"))).otherwise(F.col("payload"))
        lake.replace_partitions(checkpointed(of_days.withColumn("payload", payload).select(*columns)), event_log, ["event_date"])
    totals = in_events.groupBy("customer_id").agg(F.sum("event_rows").alias("event_rows"))
    return gone.join(in_history, "customer_id", "left").join(totals, "customer_id", "left").select(
        "customer_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("history_rows", "event_rows")]
    )
