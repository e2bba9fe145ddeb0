"""Join helpers that keep hot keys from landing in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL equals NULL; the result keeps left's key columns only.

    The right side's keys are renamed first, so the two sides may share
    lineage (a table joined with its own aggregate) without ambiguity.
    """
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_right_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])


def balanced_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """left LEFT JOIN right USING (key), written so that a hot key on the right cannot stall a task.

    Adaptive execution splits skewed partitions only on the side a join
    preserves, so a plain left join whose right side holds one very large key
    (a huge order's lines) runs that key in a single task. This form is the
    same result as an inner join, which can be split on either side, plus the
    left rows whose key has no match, found by an anti join against the
    right's distinct keys (pre-aggregated map-side, so the hot key collapses).
    A NULL key never matches and keeps its left row. Output columns: all of
    left, then right's non-key columns.
    """
    right_cols = [c for c in right.columns if c != key]
    matched = left.join(right, key, "inner").select(*left.columns, *right_cols)
    right_keys = right.select(key).distinct()
    unmatched = left.join(right_keys, key, "left_anti").select(
        *left.columns,
        *[F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right_cols],
    )
    return matched.unionByName(unmatched)


PARTS = 256  # that the rows of a large key are dealt into
KEY_GROUPS = 4096


def large_keys(df: DataFrame, key: str, share: float = 0.001, least: int = 10_000) -> list:
    """The values of `key` that hold over `share` of the rows, and over `least` rows: at most 1 / share of them.

    Rows are first counted by groups of keys, and only the keys of groups that are large enough one by one,
    so hardly any keys are shuffled. Runs two small actions.
    """
    keyed = df.select(key, F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)).alias("_group")).where(F.col(key).isNotNull())
    sizes = {r["_group"]: r["count"] for r in keyed.groupBy("_group").count().collect()}
    limit = max(least, share * sum(sizes.values()))
    groups = [group for group, rows in sizes.items() if rows > limit]
    if not groups:
        return []
    counts = keyed.where(F.col("_group").isin(groups)).groupBy(key).count()
    return [r[key] for r in counts.where(F.col("count") > limit).collect()]


def brought_together(df: DataFrame, key: str, part: str, by: str, large: list) -> DataFrame:
    """df with the rows of each key in one partition, so that dropping repeats and a join on the key need no other shuffle.

    The rows of `large` keys are dealt into PARTS parts by column `by`, and column `part` tells which: equal rows
    stay together, and no task gets a large key whole. Join with in_every_part of the other side, on the key and `part`.
    """
    if not large:
        return df.repartition(key)
    dealt = F.when(F.col(key).isin(large), F.pmod(F.xxhash64(by), F.lit(PARTS))).otherwise(F.lit(0).cast("long"))
    return df.withColumn(part, dealt).repartition(key, part)


def in_every_part(df: DataFrame, key: str, part: str, large: list) -> DataFrame:
    """df with the rows of `large` keys once for each part that brought_together deals them into."""
    if not large:
        return df
    every = F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))
    return df.withColumn(part, F.explode(F.when(F.col(key).isin(large), every).otherwise(F.array(F.lit(0).cast("long")))))
