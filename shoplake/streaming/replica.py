"""A current copy of the customer table, kept by the stream of its changes.

The copy is stored in three parts under one folder:

- `start`: the cleaned rows of the extract that the copy starts from, written once;
- `changes`: for every micro-batch, the latest message of each customer in it, deletions included;
- `decided`: the latest message of each customer over all batches up to a number, written anew every
  `fold_every` batches. Later batches lie in a folder of their own, so reading never has many to go through.

The message with the highest offset decides a customer, so a late or repeated message cannot
bring back an older state or a deleted customer, and a batch that runs again after a
failure writes the same files. A micro-batch writes only what it changed, whatever the table's
size. Messages that cannot be applied are kept in `unusable`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplake.functions import normalise_label, parse_date, read_json_object
from shoplake.schemas import CUSTOMER_COLUMNS
from shoplake.sources.serving import newest_copy, write_copy
from shoplake.sources.storage import path_exists
from shoplake.streaming.changes import snapshot_changes
from shoplake.streaming.consumer import DEFAULT_TRIGGER, start_stream

CUSTOMER_CHANGE = T.StructType([T.StructField(c, T.StringType()) for c in ["__op", *CUSTOMER_COLUMNS]])
CUSTOMER_KEY = T.StructType([T.StructField("customer_id", T.StringType())])
ROW = T.StructType([T.StructField(c, T.DateType() if c == "signup_date" else T.StringType()) for c in CUSTOMER_COLUMNS[1:]])
DECISION = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("is_deleted", T.BooleanType()), T.StructField("row", ROW),
])


def read_customer_changes(messages: DataFrame) -> DataFrame:
    """Every message with the customer and the row that it states; `usable` is false where it states none.

    The customer is named in the value or, for a deletion marker (NULL value), in the key. A message
    is usable if it names one and is a marker or has operation c, u, r or d. The row is cleaned as
    customer extracts are; fields that the value lacks are NULL.
    """
    read = messages.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        read_json_object("value", CUSTOMER_CHANGE).alias("change"), read_json_object("key", CUSTOMER_KEY).alias("named"),
    )
    marker = F.col("value").isNull()
    customer = F.when(marker, F.col("named.customer_id")).otherwise(F.col("change.customer_id"))
    operation = F.col("change.__op")
    cleaned: dict[str, Column] = {"customer_tier": normalise_label("change.customer_tier"), "signup_date": parse_date("change.signup_date")}
    return read.select(
        "topic", "partition", "offset", "timestamp", "key", "value",
        customer.alias("customer_id"),
        (marker | (operation == "d")).alias("is_deleted"),
        F.struct(*[cleaned.get(c, F.col(f"change.{c}")).alias(c) for c in CUSTOMER_COLUMNS[1:]]).alias("row"),
        (customer.isNotNull() & (marker | F.coalesce(operation.isin("c", "u", "r", "d"), F.lit(False)))).alias("usable"),
    )


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """The decision with the highest offset, then partition, of every customer.

    A `max` over structs: it combines before the shuffle, so a customer with many changes is
    one row a task. Decisions of any pieces can be put together and reduced again.
    """
    latest = decisions.groupBy("customer_id").agg(F.max(F.struct(*DECISION.fieldNames()[1:])).alias("last"))
    return latest.select("customer_id", "last.*")


def start_replica(customers: DataFrame, root: str) -> None:
    """Store cleaned customer rows as the state that changes apply to, unless the copy has been started before."""
    if not path_exists(customers.sparkSession, f"{root}/start/_SUCCESS"):
        customers.select(*CUSTOMER_COLUMNS).distinct().write.mode("overwrite").parquet(f"{root}/start")


def apply_changes(messages: DataFrame, root: str, trigger: str | None = DEFAULT_TRIGGER, fold_every: int = 100) -> StreamingQuery:
    """Keep the copy under `root` current from a stream of messages; trigger None applies what is there, then stops.

    The stream's checkpoint lies beside the tables. A restart goes on after the last finished batch.
    """

    def write_batch(batch: DataFrame, number: int) -> None:
        read = read_customer_changes(batch).persist()
        latest_decisions(read.where("usable")).write.mode("overwrite").parquet(f"{_pending(batch.sparkSession, root)}/batch={number}")
        read.where("not usable").select("topic", "partition", "offset", "timestamp", "key", "value").write.mode("overwrite").parquet(f"{root}/unusable/batch={number}")
        read.unpersist()
        if (number + 1) % fold_every == 0:
            fold_changes(batch.sparkSession, root, number)

    return start_stream(messages.writeStream.option("checkpointLocation", f"{root}/_checkpoint").foreachBatch(write_batch), trigger)


def _pending(spark: SparkSession, root: str) -> str:
    """The folder of the batches that came after the newest copy of the decisions."""
    folded = newest_copy(spark, f"{root}/decided")
    return f"{root}/changes/after={-1 if folded is None else folded.number}"


def read_decisions(spark: SparkSession, root: str) -> DataFrame:
    """The latest usable message of every customer that has one: offset, partition, is_deleted and the row it states."""
    folded, pending = newest_copy(spark, f"{root}/decided"), _pending(spark, root)
    paths = [*([folded.path] if folded else []), *([f"{pending}/*"] if path_exists(spark, pending) else [])]
    known = spark.read.schema(DECISION).parquet(*paths) if paths else spark.createDataFrame([], DECISION)
    return latest_decisions(known)


def fold_changes(spark: SparkSession, root: str, number: int) -> None:
    """Write the decisions of all batches up to `number`, so that reads need only later batches beside them."""
    folded = newest_copy(spark, f"{root}/decided")
    if folded is None or folded.number < number:
        write_copy(read_decisions(spark, root), f"{root}/decided", number)


def read_replica(spark: SparkSession, root: str) -> DataFrame:
    """The customer table as its changes leave it.

    A customer with a usable message has the row of its latest one, or none if that is a
    deletion; all others keep the rows that the copy started with.
    """
    decided = read_decisions(spark, root)
    untouched = spark.read.parquet(f"{root}/start").join(decided.select("customer_id"), "customer_id", "left_anti")
    return untouched.select(*CUSTOMER_COLUMNS).unionByName(decided.where("not is_deleted").select("customer_id", "row.*"))


def check_replica(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Customers whose rows in the copy differ from those of a cleaned extract, with the message that decided each.

    problem is 'missing' if only the extract has the customer, 'extra' if only the copy has it, else
    'different'. last_offset is NULL for a customer without a usable message.
    """
    found = snapshot_changes(read_replica(spark, root), customers.select(*CUSTOMER_COLUMNS), "customer_id", "customers")
    problem = F.when(F.col("op") == "c", "missing").when(F.col("op") == "d", "extra").otherwise("different")
    deciding = read_decisions(spark, root).select("customer_id", F.col("offset").alias("last_offset"))
    return found.select("customer_id", problem.alias("problem")).join(deciding, "customer_id", "left")
