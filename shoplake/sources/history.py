"""The history of customer profiles, kept between daily extracts.

A version is a distinct cleaned row with the dates between which the extracts held it.
The stored history is a table that takes turns between two folders. The number of its newest copy
tells the day of the last extract loaded, so an extract that was loaded before, or is
older than the last one, changes nothing.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schemas import CUSTOMER_COLUMNS
from shoplake.sources.serving import newest_copy, write_copy

# A copy's number is the day's ordinal times this, plus the times that the day's history was replaced.
_PER_DAY = 1000
VERSION_COLUMNS = [*CUSTOMER_COLUMNS, "valid_from", "valid_to"]


def next_history(history: DataFrame | None, customers: DataFrame, day: date) -> DataFrame:
    """The history after the extract of `day`: new versions start, and open ones that the extract lacks end.

    `customers` are cleaned rows. NULLs count as equal, so one grouping by whole row finds what
    both sides have. Versions that ended stay as they are; a profile that comes back is a new version.
    """
    found = customers.select(*CUSTOMER_COLUMNS, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("held"))
    if history is not None:
        found = found.unionByName(history.where("valid_to IS NULL").select(*CUSTOMER_COLUMNS, "valid_from", F.lit(False).alias("held")))
    versions = found.groupBy(*CUSTOMER_COLUMNS).agg(F.min("valid_from").alias("since"), F.max("held").alias("held")).select(
        *CUSTOMER_COLUMNS, F.coalesce("since", F.lit(day)).alias("valid_from"), F.when(~F.col("held"), F.lit(day)).alias("valid_to")
    )
    return versions if history is None else versions.unionByName(history.where("valid_to IS NOT NULL").select(*VERSION_COLUMNS))


def load_extract(customers: DataFrame, root: str, day: date) -> bool:
    """Take the cleaned customer extract of `day` into the history stored under `root`; false if that day was loaded."""
    newest = newest_copy(customers.sparkSession, root)
    if newest is not None and day.toordinal() <= newest.number // _PER_DAY:
        return False
    history = None if newest is None else customers.sparkSession.read.parquet(newest.path)
    write_copy(next_history(history, customers, day), root, day.toordinal() * _PER_DAY)
    return True


def replace_history(versions: DataFrame, root: str) -> None:
    """Replace both stored copies of the history by `versions`, which must not read from them."""
    for _ in range(2):
        write_copy(versions.select(*VERSION_COLUMNS), root, newest_copy(versions.sparkSession, root).number + 1)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """All stored versions, with is_current for those that the last extract held."""
    newest = newest_copy(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no customer history at {root}")
    return spark.read.parquet(newest.path).select(*VERSION_COLUMNS, F.col("valid_to").isNull().alias("is_current"))
