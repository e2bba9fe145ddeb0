"""Parquet lake writes and reads.

Writes replace a folder's content (static overwrite) unless stated. Rows are
first brought together by partition value, so each task writes few partition
folders, and a value that holds a large share of the rows is written by
several tasks, not one.

Adaptive execution deals the partitions out from the sizes it sees: small ones are
written together, a large one by several tasks, and the rows are computed once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.storage import COMPRESSION


def _laid_out(df: DataFrame, partition_by: list[str]) -> DataFrame:
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace `path` with df as Parquet, partitioned by the given columns (none for a flat table)."""
    writer = _laid_out(df, partition_by) if partition_by else df
    w = writer.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path, compression=COMPRESSION)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of `path` that df has rows of; others stay untouched. df must not read from `path`'s files."""
    laid_out = _laid_out(df, partition_by)
    laid_out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def read_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a partitioned Parquet folder back with the given column order."""
    return spark.read.parquet(path).select(*columns)


def with_year_month(df: DataFrame, date_col: str) -> DataFrame:
    """Add integer order_year and order_month from a date column (NULL for a NULL date)."""
    return df.withColumns({
        "order_year": F.year(date_col).cast("int"),
        "order_month": F.month(date_col).cast("int"),
    })


def write_monthly(df: DataFrame, path: str, date_col: str = "order_date") -> None:
    """Replace `path` with df plus integer order_year and order_month, partitioned by them."""
    write_partitioned(with_year_month(df, date_col), path, ["order_year", "order_month"])


def read_month(spark: SparkSession, path: str, year: int, month: int) -> DataFrame:
    """Rows of one year and month from a folder written by write_monthly.

    The filter is on partition columns only, so the planner lists and reads
    just that month's folder (partition pruning); NULL dates never match.
    """
    df = spark.read.parquet(path)
    return df.filter((F.col("order_year") == F.lit(year)) & (F.col("order_month") == F.lit(month)))


def read_runs(spark: SparkSession, path: str, run_column: str = "pipeline_run_id") -> DataFrame:
    """A log written by `append_run`, run ids being text even where they look like numbers or dates."""
    schema = spark.read.parquet(path).schema
    as_text = T.StructType([T.StructField(f.name, T.StringType()) if f.name == run_column else f for f in schema])
    return spark.read.schema(as_text).parquet(path)


def append_run(df: DataFrame, path: str, run_id: str, run_column: str = "pipeline_run_id") -> None:
    """Append df to a log folder under its run id, replacing only that run's earlier rows.

    The log is partitioned by the run column and written with dynamic
    partition overwrite, so rerunning a run id replaces its own partition and
    leaves every other run's rows in place.
    """
    stamped = df.withColumn(run_column, F.lit(run_id))
    (
        stamped.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(run_column)
        .parquet(path)
    )
