"""The daily batch: ingest, analytics and marts jobs.

Each job reads what the previous one wrote, writes with replace semantics
(or keyed upserts and run-partitioned appends), so rerunning a day gives the
same tables. Reused intermediates are written once under the session's shared
checkpoint folder and removed when the job ends: an executor lost late in a
job reads them again rather than recomputing the joins.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake import schemas
from shoplake.operators import analytics, cleaning, enrichment, marts, quality
from shoplake.plans.layout import Lake
from shoplake.sources import bi, csv_text, lake as lake_io, serving, tables
from shoplake.sources.storage import COMPRESSION, work_tables

CLEANERS = {
    "orders": cleaning.clean_orders,
    "order_items": cleaning.clean_order_items,
    "customers": cleaning.clean_customers,
    "returns": cleaning.clean_returns,
}
CLEAN_COLUMNS = {
    "orders": enrichment.CLEAN_ORDER_COLUMNS,
    "order_items": enrichment.CLEAN_ITEM_COLUMNS,
    "customers": ["customer_id", "name", "email", "country", "customer_tier", "signup_date", "ingested_at",
                  "pipeline_run_id"],
    "returns": ["return_id", "order_id", "return_date", "reason", "refund_amount", "ingested_at", "pipeline_run_id"],
}
log = logging.getLogger("shoplake")

AUDIT_COLUMNS = ["table_name", "rows_read", "rows_distinct", "rows_rejected", "rows_cleaned", "pipeline_run_id"]
LAKE_PARTITIONS = {"orders": ["order_date"], "order_items": [], "customers": [], "returns": []}


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def read_raw_layer(spark: SparkSession, lake: Lake) -> dict[str, DataFrame]:
    """The cleaned tables the ingest job wrote, with their column order."""
    return {t: lake_io.read_partitioned(spark, lake.raw(t), CLEAN_COLUMNS[t]) for t in CLEANERS}


def ingest_job(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake, run_id: str, now: datetime,
               jdbc: tables.Jdbc | None = None) -> DataFrame:
    """Clean the four raw extracts and write the raw layer; return the run's audit.

    Cleaned orders go to Parquet partitioned by order_date, the other three
    to flat Parquet, and each replaces its raw database table (read back
    from the lake, not recomputed). Each extract is compared for repeats once:
    its distinct rows with their number of copies feed both cleaning and audit.
    The audit is kept by run in the lake, and the run's rows replace table raw.ingest_audit.
    Table raw.amount_audit tells how many amounts of the extracts sums have to leave out.
    """
    tables.ensure_database(spark, lake.named("raw"), lake.database("raw"))
    with work_tables(spark) as store:
        counted = {}
        for table, cleaner in CLEANERS.items():
            counted[table] = store(quality.count_copies(raw[table], schemas.EXTRACTS[table].fieldNames()))
            cleaned = cleaner(counted[table], run_id, now, distinct=True)
            lake_io.write_partitioned(cleaned, lake.raw(table), LAKE_PARTITIONS[table])
            written = lake_io.read_partitioned(spark, lake.raw(table), CLEAN_COLUMNS[table])
            tables.write_table(written, lake.named("raw", table), lake.table("raw", table), jdbc)
        lake_io.append_run(quality.ingest_audit(counted, run_id), lake.audit("ingest"), run_id)
        audit = lake_io.read_runs(spark, lake.audit("ingest")).filter(F.col("pipeline_run_id") == F.lit(run_id)).select(*AUDIT_COLUMNS)
        tables.write_table(audit, lake.named("raw", "ingest_audit"), lake.table("raw", "ingest_audit"), jdbc)
        tables.write_table(quality.amount_audit(counted, run_id), lake.named("raw", "amount_audit"), lake.table("raw", "amount_audit"), jdbc)
        return audit


ANALYTICS_OUTPUTS = [
    "orphaned_order_items", "enriched_orders", "enriched_orders_lake", "customer_spend_ranks",
    "rolling_order_counts", "category_revenue_share", "returns_enriched", "return_rate_category",
    "return_rate_tier", "top_refund_customers", "rolling_metrics", "category_daily_revenue",
]
EXTRACTS = [
    "enriched_orders", "customer_spend_ranks", "category_revenue_share", "return_rate_category", "return_rate_tier", "top_refund_customers",
]
# Extracts bounded by design are single files; growing ones are written in parallel parts.
SINGLE_FILE_EXTRACTS = {"category_revenue_share", "return_rate_category", "return_rate_tier", "top_refund_customers"}


def _published(spark: SparkSession, df: DataFrame, database: str, name: str, lake: Lake, jdbc: tables.Jdbc | None,
               store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace a database table with df; return its rows from the lake, never over the database connection."""
    if jdbc is not None:
        df = store(df)
        tables.write_table(df, lake.named(database, name), jdbc=jdbc)
        return df
    tables.write_table(df, lake.named(database, name), lake.table(database, name))
    return spark.table(lake.named(database, name))


def analytics_job(spark: SparkSession, lake: Lake, run_id: str, now: datetime, jdbc: tables.Jdbc | None = None,
                  store: serving.Store | None = None, layer: dict[str, DataFrame] | None = None) -> DataFrame:
    """Gate the enriched rows, then write orphans, enriched orders, analytics, serving rows and extracts.

    The quality gate runs first and raises before anything is written. The
    enriched table is written once and feeds every output. Tables go to `jdbc` and serving
    rows to `store` where given, else to the catalog and the lake. `layer` is the raw
    layer where it has been read already (see read_raw_layer). Returns one
    row per output with the rows its query gives (for the orphan log, the
    rows this run appended).
    """
    with work_tables(spark) as keep:
        raw = layer or read_raw_layer(spark, lake)
        enriched = keep(enrichment.enriched_orders(raw["orders"], raw["customers"], raw["order_items"]))
        quality.enforce_gate(quality.dq_gate(enriched))

        tables.ensure_database(spark, lake.named("staging"), lake.database("staging"))
        tables.ensure_database(spark, lake.named("analytics"), lake.database("analytics"))
        counts: dict[str, int] = {}

        orphans = enrichment.orphan_items(raw["order_items"], raw["orders"])
        lake_io.append_run(orphans.drop("pipeline_run_id"), lake.orphan_log, run_id)
        if jdbc is not None:
            tables.append_table(orphans.withColumn("pipeline_run_id", F.lit(run_id)), lake.named("raw", "orphaned_order_items"), jdbc)
        counts["orphaned_order_items"] = (
            lake_io.read_runs(spark, lake.orphan_log).filter(F.col("pipeline_run_id") == F.lit(run_id)).count()
        )

        published = {"enriched_orders": _published(spark, enriched, "staging", "enriched_orders", lake, jdbc, keep)}
        counts["enriched_orders"] = published["enriched_orders"].count()
        lake_io.write_monthly(enriched, lake.enriched)
        counts["enriched_orders_lake"] = spark.read.parquet(lake.enriched).count()

        spend_ranks = analytics.customer_spend_ranks(analytics.customer_lifetime_spend(enriched))
        days = analytics.customer_order_days(enriched)
        rolling = analytics.rolling_7d_order_counts(days)
        shares = analytics.category_revenue_share(analytics.category_monthly_revenue(enriched))
        snapshot = keep(enrichment.order_snapshot(enriched))
        rets = keep(analytics.returns_enriched(raw["returns"], snapshot))
        rate_category = analytics.return_rate(snapshot, rets, "category")
        rate_tier = analytics.return_rate(snapshot, rets, "customer_tier")
        top = analytics.top_refund_customers(analytics.customer_refund_totals(rets))
        outputs = {
            "customer_spend_ranks": spend_ranks,
            "rolling_order_counts": rolling,
            "category_revenue_share": shares,
            "returns_enriched": rets,
            "return_rate_category": rate_category,
            "return_rate_tier": rate_tier,
            "top_refund_customers": top,
        }
        for name, df in outputs.items():
            published[name] = _published(spark, df, "analytics", name, lake, jdbc, keep)
            counts[name] = published[name].count()

        metrics = analytics.rolling_metrics(rolling, enriched, now)
        series = analytics.category_revenue_series(shares, enriched)
        for name, df, keys in (
            ("rolling_metrics", metrics, ["customer_id", "metric_date"]),
            ("category_daily_revenue", series, ["category", "revenue_date"]),
        ):
            staged = keep(df)
            serving.upsert(staged, lake.serving(name), keys, store)
            counts[name] = staged.count()

        extracts = {name: published[name] for name in EXTRACTS if name != "top_refund_customers"}
        bi.write_extracts({**extracts, "top_refund_customers": top}, lake.exports, SINGLE_FILE_EXTRACTS)
        return _report(spark, [(n, counts[n]) for n in ANALYTICS_OUTPUTS], "output_name string, row_count bigint")


STAGING_VIEWS = ["stg_orders", "stg_customers", "stg_order_items", "stg_returns"]
MART_TABLES = ["fct_orders", "dim_customers", "agg_revenue_by_category_month", "agg_return_analysis"]


def staging_frames(spark: SparkSession, lake: Lake, as_of: date, layer: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The four staging results over the raw layer; `layer` is that layer where it has been read already."""
    raw = layer or read_raw_layer(spark, lake)
    return {
        "stg_orders": marts.stg_orders(raw["orders"]),
        "stg_customers": marts.stg_customers(raw["customers"], as_of),
        "stg_order_items": marts.stg_order_items(raw["order_items"]),
        "stg_returns": marts.stg_returns(raw["returns"], raw["orders"]),
    }


def publish_staging(staging: dict[str, DataFrame]) -> None:
    """Register the staging results as session views."""
    for name, df in staging.items():
        tables.publish_view(df, name)


def publish_marts(spark: SparkSession, staging: dict[str, DataFrame], lake: Lake) -> DataFrame:
    """Publish staging views and the four marts as tables; return (name, kind, row_count) per object.

    fct_orders is laid out for lookups by order_id, customer_id, order_date
    and category (range-clustered on order_date and order_id, bloom filters
    on the others); dim_customers by customer_id. The base order-line table
    is written once, with the returns of its orders, and feeds all marts.
    """
    publish_staging(staging)
    with work_tables(spark) as store:
        returns = store(staging["stg_returns"])
        base = store(marts.int_enriched_orders(
            marts.orders_with_returns(staging["stg_orders"], returns), staging["stg_customers"], staging["stg_order_items"]
        ))
        built = {
            "fct_orders": (marts.fct_orders(base), ["order_date", "order_id"], ["order_id", "customer_id",
                                                                                         "category"]),
            "dim_customers": (marts.dim_customers(staging["stg_customers"], base, staging["stg_orders"], returns),
                              ["customer_id"], ["customer_id"]),
            "agg_revenue_by_category_month": (marts.agg_revenue_by_category_month(marts.monthly_category_metrics(base)),
                                              None, []),
            "agg_return_analysis": (marts.agg_return_analysis(returns, marts.of_returned_orders(base, returns)), None, []),
        }
        tables.ensure_database(spark, lake.named("marts"), lake.database("marts"))
        rows = []
        for name in STAGING_VIEWS:
            rows.append((name, "view", spark.table(name).count()))
        for name in MART_TABLES:
            df, cluster_by, bloom = built[name]
            if cluster_by:
                tables.publish_lookup_table(df, lake.named("marts", name), lake.table("marts", name), cluster_by, bloom)
            else:
                df.coalesce(1).write.mode("overwrite").format("parquet").option(
                    "path", lake.table("marts", name)).saveAsTable(lake.named("marts", name))
            rows.append((name, "table", spark.table(lake.named("marts", name)).count()))
        return _report(spark, rows, "name string, kind string, row_count bigint")


def marts_job(spark: SparkSession, lake: Lake, as_of: date, layer: dict[str, DataFrame] | None = None) -> DataFrame:
    """Build staging views and the four marts, then write the mart assertion report.

    Assertion failures are reported in table marts.mart_assertions, not raised, and never undo the marts.
    Returns publish_marts' rows.
    """
    published = publish_marts(spark, staging_frames(spark, lake, as_of, layer), lake)
    report = quality.mart_assertions(*[spark.table(lake.named("marts", m)) for m in MART_TABLES])
    tables.write_table(report, lake.named("marts", "mart_assertions"), lake.table("marts", "mart_assertions"))
    return published


@contextmanager
def single_run(spark: SparkSession, lake: Lake, run_id: str) -> Iterator[None]:
    """Hold the lake's run marker while a batch runs, so only one batch writes the lake at a time.

    The marker file is created only if absent (one atomic file-system call),
    so of two batches started together exactly one proceeds; the other stops
    with an error naming the marker. The marker is removed when the batch
    ends, failed or not. A marker left by a crashed driver blocks later
    batches until an operator has checked that no batch runs and removed it.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(lake.run_marker)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    try:
        marker = fs.create(path, False)
    except Exception as e:
        raise RuntimeError(f"a batch is already running on this lake (marker {lake.run_marker})") from e
    marker.writeBytes(run_id)
    marker.close()
    try:
        yield
    finally:
        fs.delete(path, False)


def daily_batch(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake, run_id: str, now: datetime,
                as_of: date, jdbc: tables.Jdbc | None = None, store: serving.Store | None = None) -> DataFrame:
    """Ingest, staging, analytics, marts and checks, in order; a failing stage stops the rest.

    Runs while holding the lake's run marker (see single_run). Raw, staging and analytics tables go to `jdbc`
    and serving rows to `store` where given. Returns the stacked stage reports (stage, name, row_count).
    """
    with single_run(spark, lake, run_id):
        return _report(spark, _daily_stages(spark, raw, lake, run_id, now, as_of, jdbc, store), REPORT_SCHEMA)


REPORT_SCHEMA = "stage string, name string, row_count bigint"


def _daily_stages(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake, run_id: str, now: datetime,
                  as_of: date, jdbc: tables.Jdbc | None, store: serving.Store | None) -> list[tuple]:
    ingest = ingest_job(spark, raw, lake, run_id, now, jdbc)
    rows = [("ingest", r["table_name"], r["rows_cleaned"]) for r in ingest.collect()]
    layer = read_raw_layer(spark, lake)  # once: orders have a folder for every day, which take long to list
    publish_staging(staging_frames(spark, lake, as_of, layer))
    analytic = analytics_job(spark, lake, run_id, now, jdbc, store, layer)
    rows += [("analytics", r["output_name"], r["row_count"]) for r in analytic.collect()]
    mart = marts_job(spark, lake, as_of, layer)
    return rows + [("marts", r["name"], r["row_count"]) for r in mart.collect()]


def csv_daily_batch(spark: SparkSession, lines: dict[str, DataFrame], lake: Lake, run_id: str, now: datetime,
                    as_of: date, jdbc: tables.Jdbc | None = None, store: serving.Store | None = None) -> DataFrame:
    """The daily batch from landed CSV text: malformed lines go to quarantine, the rest through every stage.

    `lines` holds the CSV text of each extract (file_name, line_no, line; see csv_text.read_csv_lines
    for files). Fields are bound by each file's header. The report also has a row with stage
    'quarantine' per table: its malformed lines.
    """
    with single_run(spark, lake, run_id):
        quarantined = []
        for table in CLEANERS:
            audit = quarantine_csv(spark, lines[table], lake, table, run_id, by_header=True).first()
            quarantined.append(("quarantine", table, audit["bad_lines"]))
        raw = {table: spark.read.schema(schemas.EXTRACTS[table]).parquet(lake.landing(table)) for table in CLEANERS}
        return _report(spark, quarantined + _daily_stages(spark, raw, lake, run_id, now, as_of, jdbc, store), REPORT_SCHEMA)


def prototype_extract(spark: SparkSession, raw: dict[str, DataFrame], lake: Lake, sample_rows: int = 5) -> DataFrame:
    """The first look at a new extract: the wide order table, read through catalog tables.

    Raw orders and customers are saved as Parquet tables `landing.orders` and
    `landing.customers` in the catalog; the wide table joins them, as read
    from the catalog, to the raw lines. The wide table is joined once and
    written to the lake; its row count is observed meanwhile. The logged
    sample (its first `sample_rows` rows in the preview order, a
    per-partition top-n) and the result are read from there. Returns the wide table.
    """
    tables.ensure_database(spark, lake.named("landing"), lake.database("landing"))
    for table in ("orders", "customers"):
        tables.write_table(raw[table], lake.named("landing", table), lake.table("landing", table))
    wide = enrichment.wide_orders(spark.table(lake.named("landing", "orders")), raw["order_items"], spark.table(lake.named("landing", "customers")))
    rows = _write_counted(wide, lake.landing("wide_orders"), "wide_orders")
    written = spark.read.schema(wide.schema).parquet(lake.landing("wide_orders"))
    for row in enrichment.wide_orders_preview(written, sample_rows).collect():
        log.info("wide order sample: %s", row.asDict())
    log.info("wide order table: %d rows", rows)
    return written


QUARANTINE_AUDIT_COLUMNS = ["table_name", "good_rows", "bad_lines", "pipeline_run_id"]


def quarantine_csv(spark: SparkSession, lines: DataFrame, lake: Lake, table: str, run_id: str, by_header: bool = False) -> DataFrame:
    """Split one extract's CSV text into typed good rows and malformed lines, in separate folders.

    Fields are bound by position or, with `by_header`, by the header of each file.

    The flagged lines are written once, so both outputs come from the
    same parse. Good rows replace `lake.landing(table)` and bad lines
    `lake.quarantine(table)`; each output's row count is observed while it
    is written, with no extra pass. The run's audit row (table_name,
    good_rows, bad_lines) replaces its own run partition of the quarantine
    audit, so a rerun leaves one row. Returns the audit row as read back.
    """
    with work_tables(spark) as store:
        checked = store(csv_text.csv_quarantine(lines, schemas.EXTRACTS[table], by_header))
        good, bad = csv_text.split_quarantine(checked)
        good_rows = _write_counted(good, lake.landing(table), f"{table}_good_rows")
        bad_count = _write_counted(bad, lake.quarantine(table), f"{table}_bad_lines")
    return _audit_quarantine(spark, lake, table, good_rows, bad_count, run_id)


def _write_counted(df: DataFrame, path: str, name: str) -> int:
    """Replace `path` with df as Parquet; the row count is observed during the write (no extra pass)."""
    seen = Observation(name)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return seen.get["rows"]


def _audit_quarantine(spark: SparkSession, lake: Lake, table: str, good_rows: int, bad_lines: int,
                      run_id: str) -> DataFrame:
    """Replace the (table, run) partition of the quarantine audit with one row; return it as read back."""
    log.info("%s: %d good rows, %d bad lines quarantined", table, good_rows, bad_lines)
    audit = spark.createDataFrame([(table, good_rows, bad_lines, run_id)],
                                  "table_name string, good_rows bigint, bad_lines bigint, pipeline_run_id string")
    (
        audit.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("table_name", "pipeline_run_id")
        .parquet(lake.audit("quarantine"))
    )
    back = lake_io.read_runs(spark, lake.audit("quarantine"))
    mine = (F.col("table_name") == F.lit(table)) & (F.col("pipeline_run_id") == F.lit(run_id))
    return back.filter(mine).select(*QUARANTINE_AUDIT_COLUMNS)


def read_csv_extracts(spark: SparkSession, csv_root: str) -> dict[str, DataFrame]:
    """The lines of CSV extracts: `<csv_root>/<table>`, each a file or a folder of files with a header."""
    return {table: csv_text.read_csv_lines(spark, f"{csv_root}/{table}", schemas.EXTRACTS[table]) for table in CLEANERS}


def ingest_csv_job(spark: SparkSession, csv_root: str, lake: Lake, run_id: str, now: datetime,
                   jdbc: tables.Jdbc | None = None) -> DataFrame:
    """The ingest job over CSV extracts (see read_csv_extracts).

    Lines that do not fit the fixed schema go to quarantine and are counted in
    the quarantine audit, the rest are cleaned as in ingest_job. Returns ingest_job's audit.
    """
    for table, lines in read_csv_extracts(spark, csv_root).items():
        quarantine_csv(spark, lines, lake, table, run_id, by_header=True)
    raw = {table: spark.read.schema(schemas.EXTRACTS[table]).parquet(lake.landing(table)) for table in CLEANERS}
    return ingest_job(spark, raw, lake, run_id, now, jdbc)
