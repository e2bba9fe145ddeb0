"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, repeated up to a limit. A
document's virtual finish time is the number of words that its source has sent by then,
divided by the source's target. Taking documents in the order of these times serves all
sources in proportion to their targets, at any point. The mix ends where its total reaches
the budget.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shoplake.llm.common import cut_lineage

#: Parts of the shuffled order of a source, by hash; sums over them make running totals without one task for a source.
SLICES = 1024
_FINE = 4096


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source: the total of all sizes shared by weight, but at most `most_repeats` times a source's own size.

    What a source can't fill is shared by weight among those below their limit, until none is above it.
    """
    left, total, out = dict(sizes), float(sum(sizes.values())), {}
    while left:
        unit = total / sum(weights[s] for s in left)
        full = [s for s in left if unit * weights[s] > most_repeats * sizes[s]]
        for s in full or list(left):
            out[s] = float(most_repeats * sizes[s]) if full else unit * weights[s]
            total -= out[s] if full else 0
            del left[s]
    return out


def _cut(copies: DataFrame, budget: int) -> float:
    """The last finish time at which the sizes of all (finish, size) up to it are within the budget.

    The range of times is divided, and the part that holds the end again, until it is one time. Each step reads sums only.
    """
    low, high = copies.agg(F.min("finish"), F.max("finish")).first()
    spent, end = 0, -1.0
    while low is not None:
        width = (high - low) / _FINE
        part = F.floor((F.col("finish") - low) / width) if width else F.lit(0)
        parts = (
            copies.where(F.col("finish").between(low, high)).groupBy(part.alias("part"))
            .agg(F.sum("size").alias("size"), F.min("finish").alias("first"), F.max("finish").alias("last")).orderBy("part").collect()
        )
        over = next((k for k, total in enumerate(accumulate(p["size"] for p in parts)) if spent + total > budget), len(parts))
        spent += sum(p["size"] for p in parts[:over])
        end = parts[over - 1]["last"] if over else end
        if over == len(parts) or parts[over]["first"] == parts[over]["last"]:
            break
        low, high = parts[over]["first"], parts[over]["last"]
    return end


def mix(docs: DataFrame, size: Column, weight_cycle: tuple[float, ...], most_repeats: int = 3, seed: int = 0,
        id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Per row of `docs`: its id, size, source_size, target, `copies` (how often the mix takes it) and `finish`, its first finish time.

    Sources in code point order, null last, weigh the numbers of `weight_cycle` in turn. The
    order of a source is shuffled by a hash of id and seed, so a rerun gives the same mix.
    The budget is the total of all sizes. A row of size 0 takes nothing and is kept once.
    One row for each source comes to the driver. An empty table gives an empty result.
    Rows that repeat an id are documents of their own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))  # null is a source too
    sized = cut_lineage(docs.select(F.col(id_col).alias("id"), key.alias("source"), size.alias("size")).withColumn("spot", F.xxhash64(F.lit(seed), "id")))
    slice_of = F.shiftrightunsigned("spot", 64 - (SLICES - 1).bit_length())
    sliced = sized.withColumn("slice", slice_of)
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("in_slice"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut_lineage(sums.select("source", "slice", "in_slice", F.coalesce(F.sum("in_slice").over(before), F.lit(0)).alias("before")))

    found = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("in_slice").alias("n")).collect()}
    order = sorted(found, key=lambda s: (not s, s))
    aims = targets(found, {s: weight_cycle[i % len(weight_cycle)] for i, s in enumerate(order)}, most_repeats)
    spark = docs.sparkSession
    schema = T.StructType([T.StructField("source", T.StringType()), T.StructField("source_size", T.LongType()), T.StructField("target", T.DoubleType())])
    plan = spark.createDataFrame([(s, found[s], aims[s]) for s in order], schema)

    running = Window.partitionBy("source", "slice").orderBy("spot", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = cut_lineage(
        sliced.withColumn("sent", F.sum("size").over(running)).join(sums, ["source", "slice"]).join(plan, "source")
        .select("id", "source", "size", "source_size", "target", (F.col("sent") + F.col("before")).alias("sent"))
    )
    turns = F.array(*[F.lit(n) for n in range(most_repeats)])
    finish = lambda turn: (F.col("sent") + turn * F.col("source_size")) / F.col("target")
    end = _cut(queued.where("size > 0").select("size", F.explode(F.transform(turns, finish)).alias("finish")), sum(found.values()))
    copies = sum((F.when(finish(F.lit(n)) <= end, 1).otherwise(0) for n in range(most_repeats)), F.lit(0))
    return queued.select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.when(F.col("size") > 0, copies).otherwise(1).alias("copies"), F.when(F.col("target") > 0, finish(F.lit(0))).otherwise(0.0).alias("finish"),
    )
