"""Decoding change-capture messages into event-log rows, for batches and streams alike."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.functions import cdc_event_type, cdc_record_id, decode_change_value, topic_table, utc_date
from shoplake.schemas import CDC_TABLES, CDC_TOPIC_PREFIX, KAFKA_RECORD

EVENT_COLUMNS = [
    "table_name", "event_date", "event_ts", "event_type", "record_id", "payload", "kafka_partition", "kafka_offset",
]


def cdc_events(messages: DataFrame) -> DataFrame:
    """One event-log row per message; nothing is filtered.

    table_name is the topic's last segment, event_ts the record timestamp and
    event_date its UTC date; payload is the raw value text. event_type and
    record_id come from the JSON value (see the change functions); NULL or
    junk values give UNKNOWN and 'unknown'. A single projection: no shuffle,
    no Python, the same plan for a batch or a stream.
    """
    parsed = F.col("_change")
    return messages.withColumn("_change", decode_change_value("value")).select(
        topic_table("topic").alias("table_name"),
        utc_date("timestamp").alias("event_date"),
        F.col("timestamp").alias("event_ts"),
        cdc_event_type(parsed.getField("__op")).alias("event_type"),
        cdc_record_id(parsed).alias("record_id"),
        F.col("value").cast("string").alias("payload"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
    )


def change_topics(tables: list[str] = CDC_TABLES) -> list[str]:
    """The topics of the entity tables."""
    return [CDC_TOPIC_PREFIX + t for t in tables]


def kafka_source(spark: SparkSession, bootstrap_servers: str, topics: list[str] | None = None,
                 starting_offsets: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to the change topics from Kafka, tolerating lost data (expired offsets)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics or change_topics()))
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of Parquet files holding records in Kafka's columns (a landed copy of the topics)."""
    reader = spark.readStream.schema(KAFKA_RECORD)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def cdc_retention(events: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Event-log rows whose event_ts is strictly after as_of minus `days`.

    A late record is judged by its own timestamp. The extra bound on
    event_date (a partition column of the log) lets the scan skip old days.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    cutoff = as_of - timedelta(days=days)
    cutoff_micros = round(cutoff.timestamp() * 1_000_000)
    cutoff_day = cutoff.astimezone(timezone.utc).date()
    return events.filter(
        (F.col("event_date") >= F.lit(cutoff_day)) & (F.col("event_ts") > F.timestamp_micros(F.lit(cutoff_micros)))
    )
