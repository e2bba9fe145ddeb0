"""Jobs that change what is stored: erasing deleted customers, and adding late orders to the enriched lake."""

import json
import os
import random
from datetime import date, datetime, timezone

from shoplake import schemas
from shoplake.plans import erasure
from shoplake.sources import history, lake as lake_io
from shoplake.streaming.cdc import cdc_events
from tests_support import NOW, RUN_ID

ROW = "customer_id string, name string, email string, country string, customer_tier string, signup_date date"


def change(offset, value, key=None, day=30):
    raw = lambda x: x if x is None or isinstance(x, bytes) else json.dumps(x, separators=(",", ":")).encode()
    return (raw(key), raw(value), "ecom.raw.customers", 0, offset, datetime(2024, 12, day, tzinfo=timezone.utc), 0)


def files(root):
    return {f"{d}/{f}": os.stat(f"{d}/{f}").st_mtime_ns for d, _, names in os.walk(root) for f in names if f.startswith("part-")}


def test_names_and_emails_of_deleted_customers_are_erased(spark, tmp_path):
    # All names and addresses are made up for the test.
    person = lambda c, name: {"customer_id": c, "name": name, "email": f"{name}@example.com", "country": "KE"}
    messages = [
        change(1, {"__op": "u", **person("gone", 'An"n, {a}')}), change(2, {"__op": "u", **person("kept", "Bo")}), change(3, {"__op": "d", "customer_id": "gone"}),
        change(4, None, {"customer_id": "gone"}), change(5, {"__op": "d", "customer_id": "back"}), change(6, {"__op": "d", **person("never", "Cy")}, day=29),
        change(7, b'{"__op":"x","customer_id":"gone","note":"\\"name\\":\\"stays\\"","name" : {"first":"Ann"}}'), change(8, b"oops"), change(9, {"__op": "u", **person("kept", "Bo")}, day=28),
        change(10, {"__op": "x", "customer_id": "gone", "name": None, "age": 7}),
    ]
    stream = spark.createDataFrame(messages, schemas.KAFKA_RECORD)
    first = spark.createDataFrame([("gone", "Ann", None, "KE", None, None), ("gone", None, None, "UG", None, None), ("kept", "Bo", "b@example.com", None, None, None)], ROW)
    today = spark.createDataFrame([("kept", "Bo", "b@example.com", None, None, None), ("back", "Di", None, None, None, None)], ROW)
    root, log = str(tmp_path / "history"), str(tmp_path / "log")
    history.load_extract(first, root, date(2024, 12, 31))
    history.load_extract(today, root, date(2025, 1, 1))
    lake_io.write_partitioned(cdc_events(stream), log, ["event_date"])
    events = lambda: {r.kafka_offset: r.payload for r in spark.read.parquet(log).collect()}
    before, untouched = events(), files(f"{log}/event_date=2024-12-28")
    deleted = erasure.deleted_customers(stream, today)
    assert {tuple(r) for r in erasure.erase_customers(spark, deleted, root, log).collect()} == {("gone", 1, 2), ("never", 0, 1)}
    after = events()
    assert {k for k in before if before[k] != after[k]} == {1, 6, 7}
    assert json.loads(after[1]) == {"__op": "u", "customer_id": "gone", "name": None, "email": None, "country": "KE"}
    assert "Ann" not in after[7] and json.loads(after[7])["customer_id"] == "gone"
    assert files(f"{log}/event_date=2024-12-28") == untouched
    for copy in ("a", "b"):
        stored = {(r.customer_id, r.name, r.email, r.country) for r in spark.read.parquet(f"{root}/copy={copy}").collect()}
        assert stored == {("gone", None, None, "KE"), ("gone", None, None, "UG"), ("kept", "Bo", "b@example.com", None), ("back", "Di", None, None)}
    stored = files(str(tmp_path))
    assert {tuple(r) for r in erasure.erase_customers(spark, deleted, root, log).collect()} == {("gone", 0, 0), ("never", 0, 0)}
    assert files(str(tmp_path)) == stored
    assert not history.load_extract(today, root, date(2025, 1, 1)) and history.load_extract(today, root, date(2025, 1, 2))
