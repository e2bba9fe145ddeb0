"""Orders CSV text: typed reads by position, quarantine of malformed lines, inferred types."""

import pytest

HEADER = "order_id,customer_id,order_date,status,total_amount,discount_pct"
# Order lines made up for the test, with deliberately broken ones.
LINES = [
    HEADER,
    "o1,C1,2024-01-01,completed,100.0,10",
    "o2,C2,07/01/2024,completed,oops,0",
    "o3,C3,2024-01-02,pending,20",
    "o4,C4,2024-01-03,done,5,0,extra",
    'o5,C5,2024-01-04,"shipped, late",7.5,',
    'o6,C6,2024-01-05,"broken,1,2',
    "",
]


def lines_frame(spark):
    rows = [("orders.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_quarantine_job_writes_separate_outputs_and_audits_the_counts(spark, tmp_path):
    from shoplake.plans import jobs
    from shoplake.plans.layout import Lake
    lake = Lake(str(tmp_path / "lake"))
    for _ in range(2):
        audit = [tuple(r) for r in jobs.quarantine_csv(spark, lines_frame(spark), lake, "orders", "run_q").collect()]
        assert audit == [("orders", 2, 4, "run_q")]
    assert sorted(r.order_id for r in spark.read.parquet(lake.landing("orders")).collect()) == ["o1", "o5"]
    quarantined = spark.read.parquet(lake.quarantine("orders")).collect()
    assert sorted(r.bad_line.split(",")[0] for r in quarantined) == ["o2", "o3", "o4", "o6"]
    assert spark.read.parquet(lake.audit("quarantine")).count() == 1


# Four small CSV extracts made up for the test; three lines do not fit their schema.
CSV_EXTRACTS = {
    "orders": [
        "order_id,customer_id,order_date,status,total_amount,discount_pct",
        "o1,C1,2024-01-01,completed,100.0,10",
        "o2,C1,2024-01-02,completed,oops,0",
        "o3,C2,2024-01-03,pending,20",
    ],
    "order_items": [
        "item_id,order_id,product_name,category,quantity,unit_price",
        "I1,o1,Novel,Books,2,20.0",
        "I2,o1,Kite,Toys,two,60.0",
    ],
    "customers": [
        "customer_id,name,email,country,customer_tier,signup_date",
        "C1,Ann,ann@example.com,KE,gold,2023-01-10",
        "C2,Bo,bo@example.com,KE,silver,15/02/2023",
    ],
    "returns": [
        "return_id,order_id,return_date,reason,refund_amount",
        "R1,o1,2024-01-05,damaged,9.5",
    ],
}


def test_csv_ingest_quarantines_lines_that_do_not_fit(spark, tmp_path):
    from datetime import datetime, timezone

    from shoplake.plans import jobs
    from shoplake.plans.layout import Lake
    csv_root = tmp_path / "csv"
    for table, lines in CSV_EXTRACTS.items():
        (csv_root / table).mkdir(parents=True)
        (csv_root / table / "part-0.csv").write_text("\n".join(lines) + "\n")
    lake = Lake(str(tmp_path / "lake"))
    now = datetime(2024, 2, 1, tzinfo=timezone.utc)
    audit = {r.table_name: r.rows_cleaned for r in jobs.ingest_csv_job(spark, str(csv_root), lake, "run_csv",
                                                                       now).collect()}
    assert audit == {"orders": 1, "order_items": 1, "customers": 2, "returns": 1}
    bad = sorted(r.bad_line for r in spark.read.parquet(lake.quarantine("orders")).collect())
    assert bad == ["o2,C1,2024-01-02,completed,oops,0", "o3,C2,2024-01-03,pending,20"]
    assert [r.bad_line for r in spark.read.parquet(lake.quarantine("order_items")).collect()] == [
        "I2,o1,Kite,Toys,two,60.0"]
    counts = {r.table_name: (r.good_rows, r.bad_lines) for r in spark.read.parquet(lake.audit("quarantine")).collect()}
    assert counts == {"orders": (1, 2), "order_items": (1, 1), "customers": (2, 0), "returns": (1, 0)}
