"""Forecasts: next month's units per product, and each customer's chance of ordering again."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.sources.storage import checkpointed, new_work_folder

#: Months that a forecast looks back at most, and months that the methods are compared on.
LOOK_BACK = 12
TRIALS = 3


def _forecasts(units: Column) -> dict[str, Column]:
    """Candidate forecasts from a product's monthly units, the latest month first."""
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    mean = lambda n: total(F.slice(units, 1, n)) / n
    median = lambda n: F.array_sort(F.slice(units, 1, n))[n // 2]
    fading = total(F.transform(F.slice(units, 1, LOOK_BACK), lambda x, k: x * F.pow(F.lit(0.8), k))) / sum(0.8**k for k in range(LOOK_BACK))
    return {
        "last": units[0], "mean_3": mean(3), "mean_6": mean(6), "mean_12": mean(12), "median_5": median(5), "median_11": median(11), "fading": fading,
    }


def demand_forecast(lines: DataFrame, dates: DataFrame, month: date) -> DataFrame:
    """Units of each product expected in `month`, and the units then sold.

    `lines` are order lines, `dates` has one order_date per order_id. The method is the one of a few averages
    that would have forecast the last TRIALS months best over all products; later lines play no part in
    it or in the forecasts. One row per product with a line dated before `month`: product_name,
    forecast_units (never negative) and actual_units. Lines are summed per product and month first.
    """
    since = F.months_between(F.lit(month), F.trunc("order_date", "month")).cast("int")  # 0 is the month itself, 1 the one before
    dated = lines.where("product_name IS NOT NULL AND order_id IS NOT NULL").join(dates.where("order_date IS NOT NULL"), "order_id")
    monthly = dated.groupBy("product_name", since.alias("since")).agg(F.coalesce(F.sum(F.col("quantity").cast("long")), F.lit(0)).alias("units"))
    sold = lambda k: F.coalesce(F.sum(F.when(F.col("since") == k, F.col("units"))), F.lit(0))
    products = checkpointed(monthly.where("since >= 0").groupBy("product_name").agg(
        F.max("since").alias("oldest"), sold(0).alias("actual_units"), F.array(*[sold(k).cast("double") for k in range(1, LOOK_BACK + TRIALS + 1)]).alias("units")
    ).where("oldest > 0"))
    errors = {
        name: sum((F.sum(F.abs(F.greatest(forecast, F.lit(0.0)) - F.col("units")[k])) for k, forecast in enumerate(shifted)), F.lit(0.0))
        for name, shifted in _shifted_forecasts().items()
    }
    measured = products.agg(*[e.alias(name) for name, e in errors.items()]).first().asDict()
    best = min(measured, key=lambda name: measured[name] or 0.0)
    return products.select("product_name", F.greatest(_forecasts(F.col("units"))[best], F.lit(0.0)).alias("forecast_units"), "actual_units")


def _shifted_forecasts() -> dict[str, list[Column]]:
    """For every method, its forecasts of the last TRIALS months, each from the months before it."""
    trials = [_forecasts(F.slice("units", k + 2, LOOK_BACK)) for k in range(TRIALS)]
    return {name: [trial[name] for trial in trials] for name in trials[0]}


HABITS = ["recency", "order_days", "recent_days", "tenure", "pace", "tier_known", "tier_rank"]
TIERS = ["bronze", "silver", "gold", "platinum"]


def _habits(days: DataFrame, profiles: DataFrame, cut_off: date) -> DataFrame:
    """Per customer with an order before `cut_off`: how often and how recently it ordered until then, and its tier."""
    age = F.datediff(F.lit(cut_off), "order_date")
    seen = days.where(F.col("order_date") < F.lit(cut_off)).groupBy("customer_id").agg(
        F.min(age).alias("last"), F.max(age).alias("first"), F.count("*").alias("n"), F.count_if(age <= 90).alias("recent")
    )
    tier = F.array_position(F.array(*[F.lit(t) for t in TIERS]), F.coalesce("customer_tier", F.lit("")))
    ranks = profiles.groupBy("customer_id").agg(F.max(tier).cast("double").alias("tier_rank"))
    return seen.join(ranks, "customer_id", "left").select(
        "customer_id", F.log1p("last").alias("recency"), F.log1p("n").alias("order_days"), F.log1p("recent").alias("recent_days"), F.log1p("first").alias("tenure"),
        F.log(F.col("n") / (F.col("first") + 90)).alias("pace"), F.coalesce((F.col("tier_rank") > 0).cast("double"), F.lit(0.0)).alias("tier_known"),
        F.coalesce("tier_rank", F.lit(0.0)).alias("tier_rank"),
    )


def _ordered_within(days: DataFrame, start: date, length: int) -> DataFrame:
    inside = (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(start + timedelta(length)))
    return days.where(inside).select("customer_id", F.lit(True).alias("ordered_again")).distinct()


def reorder_score(orders: DataFrame, profiles: DataFrame, cut_off: date, length: int = 90) -> DataFrame:
    """Each customer's chance of ordering within `length` days from `cut_off`, and whether it did.

    `orders` are orders of known customers, `profiles` cleaned customers. A logistic regression
    learns from the `length` days before the cut-off: who of the customers known by then ordered in them. Orders
    from the cut-off on play no part in it. One row per customer with an earlier order: customer_id,
    probability, ordered_again. If nobody or everybody ordered in those days, that share is the chance of all.
    """
    days = checkpointed(orders.where("order_date IS NOT NULL").select("customer_id", "order_date").distinct())
    earlier = cut_off - timedelta(length)
    told = lambda start: _habits(days, profiles, start).join(_ordered_within(days, start, length), "customer_id", "left").withColumn("ordered_again", F.coalesce("ordered_again", F.lit(False)))
    lessons = checkpointed(told(earlier).withColumn("label", F.col("ordered_again").cast("double")))
    share = lessons.agg(F.avg("label")).first()[0]
    if share is None or share in (0, 1):
        return told(cut_off).select("customer_id", F.lit(0.5 if share is None else share).alias("probability"), "ordered_again")
    steps = [VectorAssembler(inputCols=HABITS, outputCol="raw"), StandardScaler(inputCol="raw", outputCol="features", withMean=True), LogisticRegression(regParam=0.001)]
    folder = new_work_folder(orders.sparkSession, "reorder_model")
    Pipeline(stages=steps).fit(lessons).save(folder)
    # A fresh model holds on to the session, which can't be sent to tasks once rows have been observed in it; a stored one doesn't.
    scored = PipelineModel.load(folder).transform(told(cut_off))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("probability"), "ordered_again")
