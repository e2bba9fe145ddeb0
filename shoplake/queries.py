"""The query catalogue: each function takes (spark, folder) and returns a DataFrame.

`folder` holds the raw extracts as Parquet (shop_orders, shop_order_items,
shop_customers, shop_returns, shop_customers_prior, cdc_messages,
orders_csv_lines, shop_csv_lines, customer_changes). Every query runs with the same fixed run parameters, so
its result is reproducible: run id `run_test`, clock 2025-01-01 00:00:00 UTC,
and as-of date 2025-01-01. Queries that write (lake, tables, serving, logs,
extracts) write to a fresh folder under the session's shared checkpoint
folder and return what they read back.
"""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import accounting, analytics, approx, baskets, cleaning, customers, enrichment, forecasts, marts
from shoplake.sources import extracts, lake as lake_io
from shoplake.streaming.cdc import cdc_events as decode_events

RUN_ID = "run_test"
NOW = datetime(2025, 1, 1, tzinfo=timezone.utc)
AS_OF = date(2025, 1, 1)


# Cleaned extracts ------------------------------------------------------------------------------

def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders with both ids, parsed date, negative flag, exact net amount and lineage."""
    return cleaning.clean_orders(extracts.read_extract(spark, folder, "orders"), RUN_ID, NOW)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers with an id, parsed signup date, normalised tier and lineage."""
    return cleaning.clean_customers(extracts.read_extract(spark, folder, "customers"), RUN_ID, NOW)


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct order lines with lineage; nothing else filtered."""
    return cleaning.clean_order_items(extracts.read_extract(spark, folder, "order_items"), RUN_ID, NOW)


def clean_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct returns with parsed return date and lineage."""
    return cleaning.clean_returns(extracts.read_extract(spark, folder, "returns"), RUN_ID, NOW)


# Joins and the enriched table ------------------------------------------------------------------

def orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines whose order is missing from the cleaned orders."""
    return enrichment.orphan_items(clean_order_items(spark, folder), clean_orders(spark, folder))


def valid_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines whose order exists, each once."""
    return enrichment.valid_items(clean_order_items(spark, folder), clean_orders(spark, folder))


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with their cleaned customer; unknown customers drop out."""
    return enrichment.orders_with_customers(clean_orders(spark, folder), clean_customers(spark, folder))


def _weighted_orders(spark: SparkSession, folder: str, by: list[str]) -> DataFrame:
    """Order-level rows weighted by how many enriched rows each stands for; sums over it equal
    sums over the enriched rows, without the line-level join."""
    return enrichment.weighted_order_rows(
        clean_orders(spark, folder), clean_customers(spark, folder), clean_order_items(spark, folder), by
    )


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of known customers with each of their lines (itemless orders once)."""
    raw = extracts.read_extracts(spark, folder)
    return enrichment.enriched_orders_from_extracts(raw["orders"], clean_customers(spark, folder), raw["order_items"], RUN_ID, NOW)


def wide_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw orders and customers saved as catalog tables, joined to raw lines; sample and count logged."""
    from shoplake.plans import jobs
    return jobs.prototype_extract(spark, extracts.read_extracts(spark, folder), _lake(spark, "wide_orders"))


def wide_orders_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five rows of the raw wide order table by order id, item id, then the other columns."""
    raw = extracts.read_extracts(spark, folder)
    return enrichment.wide_orders_preview(enrichment.wide_orders(raw["orders"], raw["order_items"], raw["customers"]))


def order_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order with customer, name, one category, tier and net amount.

    Built from each order's first line and first order-and-customer row, so
    the enriched rows are never built line by line.
    """
    return enrichment.order_snapshot_from_parts(
        clean_orders(spark, folder), clean_customers(spark, folder), clean_order_items(spark, folder)
    )


# Analytics -------------------------------------------------------------------------------------

def customer_order_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (customer, order date) pairs of the enriched rows.

    Every order of a known customer has at least one enriched row, and its
    lines add no (customer, date) pair, so the pairs are read from the
    orders joined to customers: the line table is never scanned or joined.
    """
    return analytics.customer_order_days(orders_with_customers(spark, folder))


def customer_lifetime_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime net spend per (customer, country, name), line fan-out kept."""
    return analytics.customer_lifetime_spend(_weighted_orders(spark, folder, []), weight="_lines")


def customer_lifetime_spend_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime net spend per (customer, country, name), each order's money once.

    Only distinct order- and customer-level values are summed, which the line
    join only repeats, so they are read from the orders joined to customers.
    """
    return analytics.customer_lifetime_spend_per_order(orders_with_customers(spark, folder))


def customer_spend_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Who are the top spenders in each country: rank by line-fanned lifetime spend."""
    return analytics.customer_spend_ranks(customer_lifetime_spend(spark, folder))


def customer_spend_ranks_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Rank within country by lifetime spend counting each order once."""
    return analytics.customer_spend_ranks(customer_lifetime_spend_per_order(spark, folder))


def rolling_7d_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer order day, the order days in it and the six before."""
    return analytics.rolling_7d_order_counts(customer_order_days(spark, folder))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Net revenue per (year, month, category), line fan-out kept."""
    return analytics.category_monthly_revenue(_weighted_orders(spark, folder, ["category"]), weight="_lines")


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each category's percentage of its month's net revenue."""
    return analytics.category_revenue_share(category_monthly_revenue(spark, folder))


def returns_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned return with its order snapshot and the refund-exceeds flag."""
    return analytics.returns_enriched(clean_returns(spark, folder), order_snapshot(spark, folder))


def return_rate_category(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, returns and returns per 100 orders by snapshot category."""
    snapshot = order_snapshot(spark, folder)
    rets = analytics.returns_enriched(clean_returns(spark, folder), snapshot)
    return analytics.return_rate(snapshot, rets, "category")


def return_rate_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, returns and returns per 100 orders by customer tier."""
    snapshot = order_snapshot(spark, folder)
    rets = analytics.returns_enriched(clean_returns(spark, folder), snapshot)
    return analytics.return_rate(snapshot, rets, "customer_tier")


def customer_refund_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Refund totals per (customer, name); unmatched returns form the NULL customer."""
    return analytics.customer_refund_totals(returns_enriched(spark, folder))


def top_refund_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest refund totals, in rank order."""
    return analytics.top_refund_customers(customer_refund_totals(spark, folder))


def refund_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Returns whose refund exceeds their order's net amount, with the excess."""
    return analytics.refund_anomalies(returns_enriched(spark, folder))


def rolling_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Serving rows: 7-day order-day count and 7-day net spend per customer order day.

    Both measures use distinct order-level values (customer, order, date, net
    amount), which the line join only repeats, so they are read from the
    orders joined to customers and the line table is never scanned.
    """
    orders = orders_with_customers(spark, folder)
    counted = analytics.rolling_7d_order_counts(analytics.customer_order_days(orders))
    return analytics.rolling_metrics(counted, orders, NOW)


def category_revenue_series(spark: SparkSession, folder: str) -> DataFrame:
    """Serving rows: monthly revenue and distinct orders per category and month start.

    Both come from the orders split by the categories of their lines and
    weighted by line counts: the distinct (order, category) pairs are those
    of the enriched rows, so no line-level join is made.
    """
    weighted = _weighted_orders(spark, folder, ["category"])
    shares = analytics.category_revenue_share(analytics.category_monthly_revenue(weighted, weight="_lines"))
    return analytics.category_revenue_series(shares, weighted)


# Staging and marts -----------------------------------------------------------------------------

def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders with month start, year start and weekday."""
    return marts.stg_orders(clean_orders(spark, folder))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers with customer_name and days since signup."""
    return marts.stg_customers(clean_customers(spark, folder), AS_OF)


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned order lines with line totals."""
    return marts.stg_order_items(clean_order_items(spark, folder))


def stg_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned returns flagged when the refund exceeds an order row's net."""
    return marts.stg_returns(clean_returns(spark, folder), clean_orders(spark, folder))


def int_enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The modelling layer's order-line base."""
    return marts.int_enriched_orders(
        stg_orders(spark, folder), stg_customers(spark, folder), stg_order_items(spark, folder)
    )


def order_return_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: return count, refund sum and anomaly flag."""
    return marts.order_return_summary(stg_returns(spark, folder))


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order-line fact mart; returns are joined to orders, before their lines repeat them."""
    orders = marts.orders_with_returns(stg_orders(spark, folder), stg_returns(spark, folder))
    return marts.fct_orders(marts.int_enriched_orders(orders, stg_customers(spark, folder), stg_order_items(spark, folder)))


def customer_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: orders, spend, first and last date, categories (from line-weighted order rows)."""
    return marts.customer_order_stats(_weighted_order_categories(spark, folder), weight="_lines")


def _weighted_order_categories(spark: SparkSession, folder: str) -> DataFrame:
    return marts.weighted_order_categories(
        stg_orders(spark, folder), stg_customers(spark, folder), stg_order_items(spark, folder)
    )


def customer_return_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id of staged orders: returns and refunded total."""
    return marts.customer_return_stats(stg_orders(spark, folder), stg_returns(spark, folder))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension mart; its order measures come from line-weighted order rows."""
    return marts.dim_customers(
        stg_customers(spark, folder), _weighted_order_categories(spark, folder), stg_orders(spark, folder),
        stg_returns(spark, folder), weight="_lines",
    )


def monthly_category_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue measures per category, from orders and the line counts of their categories."""
    return marts.monthly_category_metrics_from_parts(
        stg_orders(spark, folder), stg_customers(spark, folder), stg_order_items(spark, folder)
    )


def agg_revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue-by-category mart with shares, sorted."""
    return marts.agg_revenue_by_category_month(monthly_category_metrics(spark, folder))


def returns_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged return on every enriched line of its order."""
    return marts.returns_by_item(stg_returns(spark, folder), int_enriched_orders(spark, folder))


def agg_return_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """The return-analysis mart by category and by tier, sorted; line counts from line-weighted rows of returned orders."""
    returns = stg_returns(spark, folder)
    orders, items = (marts.of_returned_orders(rows(spark, folder), returns) for rows in (stg_orders, stg_order_items))
    return marts.agg_return_analysis(returns, marts.weighted_order_categories(orders, stg_customers(spark, folder), items),
                                     weight="_lines")


# Approximate counts ----------------------------------------------------------------------------

def approx_monthly_unique_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per month and category."""
    return approx.approx_monthly_unique_customers(_weighted_order_categories(spark, folder))


def approx_category_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per snapshot category."""
    return approx.approx_category_order_counts(order_snapshot(spark, folder))


# Quality ---------------------------------------------------------------------------------------


def mart_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of the four marts as the marts job built them: NULL keys, repeated keys, facts without a customer."""
    marts_job(spark, folder)
    return spark.table("marts.mart_assertions")


# CSV text --------------------------------------------------------------------------------------


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Orders CSV text split into typed good rows and quarantined bad lines, read back as one flagged table.

    The good rows and the bad lines are written to separate folders and
    their counts to the quarantine audit; the result stacks the two outputs
    as read back, a good row with is_bad false and a bad line with NULL values.
    """
    from pyspark.sql import functions as F

    from shoplake.plans import jobs
    from shoplake.schemas import ORDER_COLUMNS, ORDERS
    lake = _lake(spark, "csv_quarantine")
    jobs.quarantine_csv(spark, extracts.read_table(spark, folder, "orders_csv_lines"), lake, "orders", RUN_ID)
    good = spark.read.parquet(lake.landing("orders")).select(
        *ORDER_COLUMNS, F.lit(False).alias("is_bad"), F.lit(None).cast("string").alias("bad_line"))
    bad = spark.read.parquet(lake.quarantine("orders")).select(
        *[F.lit(None).cast(ORDERS[c].dataType).alias(c) for c in ORDER_COLUMNS],
        F.lit(True).alias("is_bad"), "bad_line")
    return good.unionByName(bad)


# Writes read back ------------------------------------------------------------------------------

def _lake(spark: SparkSession, name: str):
    from shoplake.plans.layout import Lake
    from shoplake.sources.storage import new_work_folder
    return Lake(new_work_folder(spark, name))


def raw_orders_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned orders written twice to the lake by order_date (replace semantics) and read back."""
    from shoplake.plans.jobs import CLEAN_COLUMNS
    from shoplake.sources import lake as lake_io
    lake = _lake(spark, "raw_orders_lake")
    cleaned = clean_orders(spark, folder)
    for _ in range(2):
        lake_io.write_partitioned(cleaned, lake.raw("orders"), ["order_date"])
    return lake_io.read_partitioned(spark, lake.raw("orders"), CLEAN_COLUMNS["orders"])


def enriched_orders_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows written to the lake by integer year and month, read back."""
    from shoplake.operators.enrichment import ENRICHED_COLUMNS
    from shoplake.sources import lake as lake_io
    lake = _lake(spark, "enriched_orders_lake")
    lake_io.write_monthly(enriched_orders(spark, folder), lake.enriched)
    return lake_io.read_partitioned(spark, lake.enriched, ENRICHED_COLUMNS + ["order_year", "order_month"])


def enriched_month_slice(spark: SparkSession, folder: str) -> DataFrame:
    """June 2024 of the enriched lake table, read by partition pruning."""
    from shoplake.operators.enrichment import ENRICHED_COLUMNS
    from shoplake.sources import lake as lake_io
    lake = _lake(spark, "enriched_month_slice")
    lake_io.write_monthly(enriched_orders(spark, folder), lake.enriched)
    return lake_io.read_month(spark, lake.enriched, 2024, 6).select(*ENRICHED_COLUMNS, "order_year", "order_month")


def orphan_items_log(spark: SparkSession, folder: str) -> DataFrame:
    """The orphan log after runs run_a, run_b and run_b again: each orphan once per run id."""
    from shoplake.sources import lake as lake_io
    from shoplake.sources.storage import work_tables
    lake = _lake(spark, "orphan_items_log")
    with work_tables(spark) as store:
        orphans = store(orphan_items(spark, folder))
        for run in ("run_a", "run_b", "run_b"):
            lake_io.append_run(orphans.drop("pipeline_run_id"), lake.orphan_log, run)
    return lake_io.read_runs(spark, lake.orphan_log).select(*orphans.columns)


# Jobs ------------------------------------------------------------------------------------------

def ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ingest job over the raw extracts (run twice: a rerun leaves the same output); its audit."""
    from shoplake.plans import jobs
    lake = _lake(spark, "ingest_job")
    raw = extracts.read_extracts(spark, folder)
    jobs.ingest_job(spark, raw, lake, RUN_ID, NOW)
    return jobs.ingest_job(spark, raw, lake, RUN_ID, NOW)


def analytics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then the analytics job; its per-output row counts."""
    from shoplake.plans import jobs
    lake = _lake(spark, "analytics_job")
    jobs.ingest_job(spark, extracts.read_extracts(spark, folder), lake, RUN_ID, NOW)
    return jobs.analytics_job(spark, lake, RUN_ID, NOW)


def marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then the marts job; the published objects with their row counts."""
    from shoplake.plans import jobs
    lake = _lake(spark, "marts_job")
    jobs.ingest_job(spark, extracts.read_extracts(spark, folder), lake, RUN_ID, NOW)
    return jobs.marts_job(spark, lake, AS_OF)


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then publish staging views and mart tables; the published objects with row counts."""
    from shoplake.plans import jobs
    lake = _lake(spark, "publish_marts")
    jobs.ingest_job(spark, extracts.read_extracts(spark, folder), lake, RUN_ID, NOW)
    return jobs.publish_marts(spark, jobs.staging_frames(spark, lake, AS_OF), lake)


def daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily batch from raw extracts to checked marts; the stacked stage report."""
    from shoplake.plans import jobs
    lake = _lake(spark, "daily_batch")
    return jobs.daily_batch(spark, extracts.read_extracts(spark, folder), lake, RUN_ID, NOW, AS_OF)


def csv_daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole daily batch from landed CSV text of the four extracts; the stacked stage report with quarantined lines."""
    from shoplake.plans import jobs
    landed = extracts.read_table(spark, folder, "shop_csv_lines")
    lines = {table: landed.where(landed["table_name"] == table).drop("table_name") for table in jobs.CLEANERS}
    return jobs.csv_daily_batch(spark, lines, _lake(spark, "csv_daily_batch"), RUN_ID, NOW, AS_OF)


# Customers, products and money -----------------------------------------------------------------

def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For every product, the five products most often bought in the same order."""
    return baskets.products_bought_together(valid_items(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """By month of first order, the share of customers that order again in each later month."""
    return customers.customer_cohort_retention(orders_with_customers(spark, folder))


def return_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Returns, refunds and median days to return by product category and stated reason."""
    return analytics.return_reasons(returns_enriched(spark, folder), accounting.order_dates(clean_orders(spark, folder)))


def order_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """How many raw order rows, and how much money, reach the enriched table or are dropped on the way."""
    raw = extracts.read_extracts(spark, folder)
    return accounting.order_reconciliation(raw["orders"], raw["customers"])


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earns per month, every order's net amount split over its lines."""
    return accounting.product_revenue(order_snapshot(spark, folder), clean_orders(spark, folder), clean_order_items(spark, folder))


def _profiles(raw: DataFrame) -> DataFrame:
    return cleaning.clean_customers(raw, RUN_ID, NOW).drop("ingested_at", "pipeline_run_id")


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the customer profiles in yesterday's and today's extract, with the days it was valid."""
    from shoplake.sources import history
    root = _lake(spark, "customer_history").serving("customer_history")
    history.load_extract(_profiles(extracts.read_prior_customers(spark, folder)), root, date(2024, 12, 31))
    history.load_extract(_profiles(extracts.read_extract(spark, folder, "customers")), root, date(2025, 1, 1))
    return history.read_history(spark, root)


def customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Names and emails of deleted customers erased from the stored history and change log; what was erased of each."""
    from shoplake.plans import erasure
    from shoplake.sources import history
    lake = _lake(spark, "customer_erasure")
    today = _profiles(extracts.read_extract(spark, folder, "customers"))
    changes = extracts.read_table(spark, folder, "customer_changes")
    root, log = lake.serving("customer_history"), lake.serving("events")
    history.load_extract(_profiles(extracts.read_prior_customers(spark, folder)), root, date(2024, 12, 31))
    history.load_extract(today, root, date(2025, 1, 1))
    lake_io.write_partitioned(decode_events(changes), log, ["event_date"])
    return erasure.erase_customers(spark, erasure.deleted_customers(changes, today), root, log)


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of every product expected in November 2024, beside those sold."""
    orders = clean_orders(spark, folder)
    return forecasts.demand_forecast(valid_items(spark, folder), accounting.order_dates(orders), date(2024, 11, 1))


def reorder_score(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's chance of ordering again within 90 days from 1 October 2024, and whether it did."""
    return forecasts.reorder_score(orders_with_customers(spark, folder), clean_customers(spark, folder), date(2024, 10, 1))


# Change capture --------------------------------------------------------------------------------

def cdc_event_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """The latest event of every changed record, deleted ones included."""
    from shoplake.streaming.compaction import compact_events, record_events
    return compact_events(record_events(extracts.read_change_messages(spark, folder)))


def _replica(spark: SparkSession, folder: str) -> str:
    """The root of a customer copy that starts from yesterday's extract and has taken in all changes."""
    from shoplake.streaming import replica
    from shoplake.streaming.cdc import file_source
    root = _lake(spark, "customer_replica").serving("customers")
    replica.start_replica(_profiles(extracts.read_prior_customers(spark, folder)), root)
    replica.apply_changes(file_source(spark, f"{folder}/customer_changes*.parquet"), root, trigger=None).awaitTermination()
    return root


def customer_replica(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table after a day's stream of changes to yesterday's extract."""
    from shoplake.streaming.replica import read_replica
    return read_replica(spark, _replica(spark, folder))


def customer_replica_check(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose rows in the table derived from changes differ from today's extract."""
    from shoplake.streaming.replica import check_replica
    return check_replica(spark, _replica(spark, folder), _profiles(extracts.read_extract(spark, folder, "customers")))


def cdc_events(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages decoded into event-log rows."""
    return decode_events(extracts.read_change_messages(spark, folder))


def cdc_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Event-log rows of the last 30 days before the run's clock."""
    from shoplake.streaming.cdc import cdc_retention as keep_recent
    return keep_recent(cdc_events(spark, folder), NOW, 30)


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change messages for customers from yesterday's and today's extracts."""
    from shoplake.streaming.changes import snapshot_changes as derive
    lineage = ["ingested_at", "pipeline_run_id"]
    before = cleaning.clean_customers(extracts.read_prior_customers(spark, folder), RUN_ID, NOW).drop(*lineage)
    after = clean_customers(spark, folder).drop(*lineage)
    return derive(before, after, "customer_id", "customers")


def cdc_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """The change consumer run, stopped, and restarted from its checkpoint; the event log read back."""
    from shoplake.streaming import consumer
    from shoplake.streaming.cdc import file_source
    lake = _lake(spark, "cdc_consumer")
    source = f"{folder}/cdc_messages*.parquet"
    for _ in range(2):
        query = consumer.cdc_consumer(file_source(spark, source), lake.serving("events"),
                                      lake.serving("_events_checkpoint"), trigger=None)
        query.awaitTermination()
    return consumer.read_event_log(spark, lake.serving("events"))


def cdc_daily_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts per table, day and event type kept across a stop and a restart."""
    from shoplake.streaming import consumer
    from shoplake.streaming.cdc import file_source
    lake = _lake(spark, "cdc_daily_event_counts")
    source = f"{folder}/cdc_messages*.parquet"
    for _ in range(2):
        query = consumer.run_daily_event_counts(file_source(spark, source), lake.serving("event_counts"),
                                                lake.serving("_counts_checkpoint"), trigger=None)
        query.awaitTermination()
    return consumer.read_daily_event_counts(spark, lake.serving("event_counts"))
