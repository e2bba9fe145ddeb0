"""The always-on change consumer and its running per-day counts.

The consumer appends decoded events to a Parquet event log partitioned by
event_date. The file sink records each micro-batch in its own log beside the
data, and the source offsets are in the checkpoint, so a restart resumes
where it stopped and writes no message twice; an empty micro-batch writes
nothing. No watermark is needed: the stream is stateless.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoplake.sources.serving import read_serving, upsert
from shoplake.streaming.cdc import EVENT_COLUMNS, cdc_events

DEFAULT_TRIGGER = "30 seconds"


def start_stream(writer: DataStreamWriter, trigger: str | None) -> StreamingQuery:
    """Start a stream with a trigger interval; None processes what is available, then stops."""
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def cdc_consumer(messages: DataFrame, event_log: str, checkpoint: str,
                 trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Start streaming messages into the event log; trigger None processes what is available, then stops."""
    events = cdc_events(messages)
    writer = (
        events.writeStream.format("parquet")
        .outputMode("append")
        .option("path", event_log)
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
    )
    return start_stream(writer, trigger)


def read_event_log(spark: SparkSession, event_log: str) -> DataFrame:
    """The event log as written by the consumer (committed batches only), in event-log column order."""
    return spark.read.parquet(event_log).select(*EVENT_COLUMNS)


COUNT_KEYS = ["table_name", "event_date", "event_type"]


def daily_event_counts(messages: DataFrame) -> DataFrame:
    """Events per (table_name, event_date, event_type), as a running streaming aggregate.

    Without a watermark every late record still counts on its own date; the
    state holds one row per (table, day, type), which stays small.
    """
    return cdc_events(messages).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("events"))


def run_daily_event_counts(messages: DataFrame, serving_root: str, checkpoint: str,
                           trigger: str | None = DEFAULT_TRIGGER) -> StreamingQuery:
    """Keep the running counts in a keyed serving table.

    Update mode emits only the changed counts of each micro-batch; they are
    upserted by key. A replayed batch carries the same totals, so the write
    is idempotent and a restart neither loses nor double-counts.
    """
    counts = daily_event_counts(messages)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        counted = batch.persist()  # read twice: to see whether there is anything, then to write it
        if not counted.isEmpty():
            upsert(counted, serving_root, COUNT_KEYS)
        counted.unpersist()

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
    )
    return start_stream(writer, trigger)


def read_daily_event_counts(spark: SparkSession, serving_root: str) -> DataFrame:
    """The current running counts."""
    return read_serving(spark, serving_root).select(*COUNT_KEYS, "events")
