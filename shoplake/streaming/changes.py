"""Deriving change messages by comparing two daily extracts of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import drop_exact_duplicates


def snapshot_changes(before: DataFrame, after: DataFrame, key: str, source_table: str) -> DataFrame:
    """One change message per key whose set of distinct rows differs between the two extracts.

    Both inputs are cleaned rows without lineage. op is 'c' when only the
    after extract has the key, 'd' when only the before one has it and 'u'
    when both do. value is compact JSON with keys __op, __source_table and the
    key, escaped by `to_json`. Every step is a distinct or an aggregate
    keyed by whole rows or by the key: no full outer join of whole rows.
    """
    columns = after.columns
    tagged = drop_exact_duplicates(after, columns).withColumn("_side", F.lit(1)).unionByName(
        drop_exact_duplicates(before, columns).withColumn("_side", F.lit(2))
    )
    per_row = tagged.groupBy(*columns).agg(F.bit_or("_side").alias("_sides"))
    per_key = per_row.groupBy(key).agg(
        F.max(F.when(F.col("_sides") != 3, F.lit(1)).otherwise(F.lit(0))).alias("_differs"),
        F.bit_or("_sides").alias("_present"),
    )
    changed = per_key.filter(F.col("_differs") == 1)
    op = (
        F.when(F.col("_present") == 1, F.lit("c"))
        .when(F.col("_present") == 2, F.lit("d"))
        .otherwise(F.lit("u"))
    )
    message = F.to_json(F.struct(op.alias("__op"), F.lit(source_table).alias("__source_table"), F.col(key).alias(key)))
    return changed.select(key, op.alias("op"), message.alias("value"))
