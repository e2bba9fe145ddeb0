"""The change consumer: decoded events, restart from checkpoint, running counts and retention."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.streaming import cdc, changes, consumer


def messages(spark, start, n):
    """Change records in Kafka's columns; the payloads are made up for the test."""
    rows = []
    for k in range(start, start + n):
        table = schemas.CDC_TABLES[k % 4]
        value = None if k % 7 == 0 else f'{{"__op":"{"cud"[k % 3]}","order_id":"O{k}"}}'.encode()
        ts = datetime(2024, 1, 1 + k % 3, 12, tzinfo=timezone.utc)
        rows.append((None, value, f"ecom.raw.{table}", 0, k, ts, 0))
    return spark.createDataFrame(rows, schemas.KAFKA_RECORD)


def test_events_keep_every_message(spark):
    events = cdc.cdc_events(messages(spark, 0, 30))
    assert events.count() == 30
    assert events.columns == cdc.EVENT_COLUMNS
    unknown = events.filter(F.col("payload").isNull())
    assert {tuple(r) for r in unknown.select("event_type", "record_id").collect()} == {("UNKNOWN", "unknown")}


def test_consumer_resumes_without_loss_or_repeats(spark, tmp_path):
    landing, log, ckpt = str(tmp_path / "landing"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    messages(spark, 0, 40).write.mode("append").parquet(landing)
    consumer.cdc_consumer(cdc.file_source(spark, landing), log, ckpt, trigger=None).awaitTermination()
    assert consumer.read_event_log(spark, log).count() == 40
    messages(spark, 40, 25).write.mode("append").parquet(landing)
    consumer.cdc_consumer(cdc.file_source(spark, landing), log, ckpt, trigger=None).awaitTermination()
    consumer.cdc_consumer(cdc.file_source(spark, landing), log, ckpt, trigger=None).awaitTermination()
    offsets = [r.kafka_offset for r in consumer.read_event_log(spark, log).select("kafka_offset").collect()]
    assert sorted(offsets) == list(range(65))


def test_running_daily_counts_match_a_batch_count(spark, tmp_path):
    landing, serving, ckpt = str(tmp_path / "landing"), str(tmp_path / "serving"), str(tmp_path / "ckpt")
    for start in (0, 30):
        messages(spark, start, 30).write.mode("append").parquet(landing)
        consumer.run_daily_event_counts(cdc.file_source(spark, landing, 1), serving, ckpt, None).awaitTermination()
    got = {(r.table_name, r.event_date, r.event_type): r.events
           for r in consumer.read_daily_event_counts(spark, serving).collect()}
    expected = {(r.table_name, r.event_date, r.event_type): r["count"]
                for r in cdc.cdc_events(messages(spark, 0, 60)).groupBy(*consumer.COUNT_KEYS).count().collect()}
    assert got == expected


def test_retention_keeps_the_last_thirty_days(spark):
    rows = [(datetime(2024, 3, d, tzinfo=timezone.utc),) for d in (1, 2, 3)]
    events = spark.createDataFrame(rows, "event_ts timestamp").withColumn("event_date", F.to_date("event_ts"))
    kept = cdc.cdc_retention(events, datetime(2024, 4, 1, tzinfo=timezone.utc))
    assert sorted(r.event_ts.day for r in kept.collect()) == [3]


def test_snapshot_changes_against_a_brute_force_diff(spark):
    cols = "customer_id string, name string"
    before = spark.createDataFrame([("C1", "a"), ("C2", "b"), ("C2", "b"), ("C3", "c"), ("C5", "x"), ("C5", "y")], cols)
    after = spark.createDataFrame([("C1", "a"), ("C2", "B"), ("C4", "d"), ("C5", "y"), ("C5", "x")], cols)
    got = {(r.customer_id, r.op) for r in changes.snapshot_changes(before, after, "customer_id", "customers").collect()}
    b = {}
    for k, v in before.collect():
        b.setdefault(k, set()).add(v)
    a = {}
    for k, v in after.collect():
        a.setdefault(k, set()).add(v)
    expected = set()
    for k in set(a) | set(b):
        if k not in b:
            expected.add((k, "c"))
        elif k not in a:
            expected.add((k, "d"))
        elif a[k] != b[k]:
            expected.add((k, "u"))
    assert got == expected == {("C2", "u"), ("C3", "d"), ("C4", "c")}
