"""Customer, revenue and return analytics over the enriched order table.

The enriched table has one row per order line, and an order's money sits on
each of its lines. Functions documented as "line fan-out" sum money over
lines, so a three-line order counts three times; the `_per_order` variants
count each order's money once.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import as_money, epoch_day, money_double, month_date, normalise_label, percent, refund_exceeds
from shoplake.functions.money import MONEY
from shoplake.operators.cleaning import run_clock
from shoplake.operators.joins import null_safe_join
from shoplake.operators.ranking import rank_desc_within


def customer_order_days(enriched: DataFrame) -> DataFrame:
    """Distinct (customer_id, order_date) pairs; undated orders give one row with a NULL date.

    Takes the enriched rows or, for the same pairs at less cost, the orders joined to customers.
    """
    return enriched.select("customer_id", "order_date").distinct()


def _weighted_net(weight: str | None) -> Column:
    net = as_money("net_amount")
    return net if weight is None else net * F.col(weight).cast(T.DecimalType(18, 0))


def customer_lifetime_spend(enriched: DataFrame, weight: str | None = None) -> DataFrame:
    """Net spend per (customer_id, country, name), line fan-out kept, rounded to cents.

    NULL is a group value; the spend is NULL when every net amount of the
    group is NULL. With `weight`, each row stands for that many enriched rows
    (see weighted_order_rows).
    """
    return enriched.groupBy("customer_id", "country", "name").agg(
        money_double(F.sum(_weighted_net(weight))).alias("lifetime_net_spend")
    )


def customer_lifetime_spend_per_order(enriched: DataFrame) -> DataFrame:
    """Net spend per (customer_id, country, name), each distinct (order_id, net_amount) counted once.

    Takes the enriched rows or, for the same result at less cost, the orders joined to customers.
    """
    pairs = enriched.select("customer_id", "country", "name", "order_id", "net_amount").distinct()
    return pairs.groupBy("customer_id", "country", "name").agg(
        money_double(F.sum(as_money("net_amount"))).alias("lifetime_net_spend")
    )


def customer_spend_ranks(spend: DataFrame) -> DataFrame:
    """Rank each spend row within its country by lifetime_net_spend, highest first.

    Ties share a rank and leave a gap; NULL spend ranks last; a NULL country
    is one country. Computed without a per-country single-task sort.
    """
    ranked = rank_desc_within(spend, ["country"], "lifetime_net_spend", "spend_rank_in_country")
    return ranked.select("customer_id", "country", "name", "lifetime_net_spend", "spend_rank_in_country")


def rolling_7d_order_counts(days: DataFrame) -> DataFrame:
    """For each customer order day, the customer's distinct order days in it and the six before.

    Rows are days, not orders, so dated rows lie in 1..7; a NULL date gets 0.
    A customer's window holds at most one row per calendar day of the order
    history, so even the busiest customer's partition stays small.
    """
    with_day = days.withColumn("date_as_long", epoch_day("order_date"))
    frame = Window.partitionBy("customer_id").orderBy("date_as_long").rangeBetween(-6, 0)
    counted = F.count("order_date").over(frame)
    return with_day.select(
        "customer_id",
        "order_date",
        "date_as_long",
        F.when(F.col("order_date").isNull(), F.lit(0).cast("long")).otherwise(counted).alias(
            "rolling_7d_order_count"
        ),
    )


def category_monthly_revenue(enriched: DataFrame, weight: str | None = None) -> DataFrame:
    """Net revenue by (year, month, category), line fan-out kept, rounded to cents.

    With `weight`, each row stands for that many enriched rows (see weighted_order_rows).
    """
    return enriched.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        F.col("category"),
    ).agg(money_double(F.sum(_weighted_net(weight))).alias("category_monthly_revenue"))


def category_revenue_share(monthly: DataFrame) -> DataFrame:
    """Each category's revenue as a percentage of its month's total, to two places.

    The month total is an aggregate joined back (NULL-safe on year and month),
    not a window, so no month is gathered into a single task. NULL when the
    value is NULL or the month sums to zero or NULL.
    """
    cents = as_money("category_monthly_revenue")
    totals = monthly.groupBy("year", "month").agg(F.sum(cents).alias("_month_total"))
    joined = null_safe_join(monthly, totals, ["year", "month"])
    return joined.select(
        "year",
        "month",
        "category",
        "category_monthly_revenue",
        percent(cents, F.col("_month_total")).alias("revenue_share_pct"),
    )


def returns_enriched(returns: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every cleaned return with its order's snapshot row, and whether its refund exceeds the order's net.

    Returns without a snapshot row (unknown, NULL or customer-less orders)
    stay, with NULL snapshot columns. Each return is judged alone.
    """
    joined = returns.join(snapshot, "order_id", "left")
    return joined.select(
        "order_id", "return_id", "return_date", "reason", "refund_amount", "ingested_at", "pipeline_run_id",
        "customer_id", "name", "category", "customer_tier", "net_amount",
        refund_exceeds("refund_amount", "net_amount").alias("refund_exceeds_order"),
    )


def return_rate(snapshot: DataFrame, enriched_returns: DataFrame, dimension: str) -> DataFrame:
    """Orders, returns and returns per 100 orders by a snapshot dimension (category or customer_tier).

    Returns are matched to the dimension by plain equality, so the NULL value
    always shows 0 returns; returns of orders outside the snapshot count nowhere.
    """
    orders = snapshot.groupBy(dimension).agg(F.count(F.lit(1)).alias("total_orders"))
    returned = (
        enriched_returns.filter(F.col("return_id").isNotNull() & F.col(dimension).isNotNull())
        .groupBy(dimension)
        .agg(F.count(F.lit(1)).alias("total_returns"))
    )
    joined = orders.join(returned, dimension, "left")
    total_returns = F.coalesce(F.col("total_returns"), F.lit(0).cast("long"))
    return joined.select(
        dimension,
        "total_orders",
        total_returns.alias("total_returns"),
        percent(total_returns, F.col("total_orders")).alias("return_rate_pct"),
    )


def customer_refund_totals(enriched_returns: DataFrame) -> DataFrame:
    """Refunds per (customer_id, name); returns without an order snapshot form the (NULL, NULL) group."""
    return enriched_returns.groupBy("customer_id", "name").agg(
        money_double(F.sum(as_money("refund_amount"))).alias("total_refund_amount")
    )


def top_refund_customers(totals: DataFrame, k: int = 10) -> DataFrame:
    """The k largest refund totals, NULL totals last, ties by customer_id then name (NULLs last).

    Planned as a map-side top-k (TakeOrderedAndProject): each task keeps k rows.
    """
    return totals.orderBy(
        F.col("total_refund_amount").desc_nulls_last(),
        F.col("customer_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    ).limit(k)


def refund_anomalies(enriched_returns: DataFrame) -> DataFrame:
    """Returns whose single refund exceeds their order's net amount, with the excess in cents."""
    return enriched_returns.filter(F.col("refund_exceeds_order")).select(
        "return_id",
        "order_id",
        "customer_id",
        "refund_amount",
        "net_amount",
        money_double(as_money("refund_amount") - as_money("net_amount")).alias("excess_amount"),
    )


def rolling_7d_spend(enriched: DataFrame, days: DataFrame) -> DataFrame:
    """7-day net spend per (customer_id, order day): each distinct (order_id, net_amount) once.

    A pair counts for day m when any of its order dates lies in [m - 6, m].
    Each pair's dates are turned into the union of intervals [d, d + 6]; the
    union contributes +net where an interval run starts and -net the day
    after it ends, and a running sum of those changes gives every day's
    spend. Windows run per pair (a few dates) and per customer (at most two
    change days per calendar day), never over a customer's orders.
    """
    pairs = (
        enriched.filter(F.col("order_date").isNotNull() & F.col("net_amount").isNotNull())
        .select("customer_id", "order_id", "net_amount", "order_date")
        .distinct()
        .withColumn("_day", epoch_day("order_date"))
    )
    by_pair = Window.partitionBy("customer_id", "order_id", "net_amount").orderBy("_day")
    prev_day = F.lag("_day").over(by_pair)
    next_day = F.lead("_day").over(by_pair)
    amount = as_money("net_amount")
    marked = pairs.select(
        "customer_id",
        "_day",
        F.when(prev_day.isNull() | (F.col("_day") - prev_day > 7), amount).alias("_start"),
        F.when(next_day.isNull() | (next_day - F.col("_day") > 7), -amount).alias("_end"),
    )
    changes = marked.select(
        "customer_id",
        F.explode(F.array(
            F.struct(F.col("_day").alias("_day"), F.col("_start").alias("_delta")),
            F.struct((F.col("_day") + 7).alias("_day"), F.col("_end").alias("_delta")),
        )).alias("_c"),
    ).select("customer_id", "_c._day", "_c._delta").filter(F.col("_delta").isNotNull())
    metric_days = days.filter(F.col("order_date").isNotNull()).select(
        "customer_id", epoch_day("order_date").alias("_day"), F.lit(None).cast(MONEY).alias("_delta")
    )
    per_day = changes.unionByName(metric_days).groupBy("customer_id", "_day").agg(
        F.sum("_delta").alias("_delta")
    )
    running = Window.partitionBy("customer_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "customer_id",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("order_date"),
        F.coalesce(F.sum("_delta").over(running), F.lit(0).cast(MONEY)).alias("_spend"),
    )


def rolling_metrics(days_counted: DataFrame, enriched: DataFrame, now: datetime) -> DataFrame:
    """Serving rows per customer and order day: 7-day order-day count and 7-day net spend.

    rolling_7d_spend counts each distinct (order_id, net_amount) once, is 0
    when there is none and NULL when its ten integer digits can't hold it; last_updated is the run's clock. `enriched` may be the
    enriched rows or, for the same result at less cost, the orders joined to
    customers: only distinct order-level values are used.
    """
    dated = days_counted.filter(F.col("order_date").isNotNull())
    spend = rolling_7d_spend(enriched, days_counted.select("customer_id", "order_date"))
    joined = dated.join(spend, ["customer_id", "order_date"], "left")
    return joined.select(
        "customer_id",
        F.col("order_date").alias("metric_date"),
        F.col("rolling_7d_order_count").alias("rolling_7d_orders"),
        F.round(F.coalesce(F.col("_spend"), F.lit(0)), 2).try_cast(T.DecimalType(12, 2)).alias("rolling_7d_spend"),
        run_clock(now).alias("last_updated"),
    )


def category_revenue_series(shares: DataFrame, enriched: DataFrame) -> DataFrame:
    """Serving rows per category and month start: the month's revenue and its distinct orders.

    total_revenue keeps the line fan-out of category_monthly_revenue; order_count
    is the number of distinct orders with a line of exactly that category in that month.
    """
    keyed = shares.filter(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("category").isNotNull())
    orders = (
        enriched.filter(F.col("order_date").isNotNull() & F.col("category").isNotNull())
        .select(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "category", "order_id")
        .distinct()
        .groupBy("year", "month", "category")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    joined = keyed.join(orders, ["year", "month", "category"], "left")
    return joined.select(
        "category",
        month_date("year", "month").alias("revenue_date"),
        F.col("category_monthly_revenue").alias("total_revenue"),
        F.coalesce(F.col("order_count"), F.lit(0).cast("long")).alias("order_count"),
    )


def return_reasons(enriched_returns: DataFrame, dates: DataFrame) -> DataFrame:
    """Returns, refunds and the median days from order to return, by category and stated reason.

    `dates` has one order_date per order_id. Reasons are compared without letter case and outer
    spaces; a NULL category or reason is a group of its own. median_days is exact: the middle
    value or the mean of the two middle ones, over returns with both dates; NULL without any.

    Returns are counted per group and number of days first. The median then follows from
    running counts over those few values, so no group is gathered row by row.
    """
    days = F.datediff("return_date", "order_date")
    dated = enriched_returns.join(dates, "order_id", "left")
    per_day = dated.groupBy("category", normalise_label("reason").alias("reason"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("returns"), F.sum(as_money("refund_amount")).alias("refunded")
    )
    group = Window.partitionBy("category", "reason")
    known = F.when(F.col("days").isNotNull(), F.col("returns")).otherwise(F.lit(0))
    counted = per_day.withColumns({"upto": F.sum(known).over(group.orderBy(F.col("days").asc_nulls_first())), "all": F.sum(known).over(group)})
    # Of n values in order, the middle ones are numbers (n + 1) div 2 and n div 2 + 1. The first day that reaches a number holds it.
    middle = [F.min(F.when(F.col("days").isNotNull() & (F.col("upto") >= number), F.col("days"))) for number in (F.floor((F.col("all") + 1) / 2), F.floor(F.col("all") / 2) + 1)]
    return counted.groupBy("category", "reason").agg(
        F.sum("returns").alias("returns"),
        F.coalesce(money_double(F.sum("refunded")), F.lit(0.0)).alias("total_refunded"),
        ((middle[0] + middle[1]) / F.lit(2.0)).alias("median_days"),
    )
