"""Sharding by minimax contiguous partition: cut an ordered list of groups so that the largest shard is as small as possible.

Rows with equal text form a group that stays together. Groups are ordered by the SHA-256 of
their text, so a shard is a range of digests and a row's shard follows from its digest
alone. A binary search finds the smallest capacity with which greedy filling needs no more
than the wanted number of shards. Within that capacity, the cuts are then placed so that the shards
come out as even as they can, which matters where one large group dictates the capacity.

The groups are never gathered. The search works on sums over ranges of digests that share
their first hex digits. Where a cut could fall inside a range, and only there, the range is
replaced by the ranges with two more digits, until every cut in question lies at a group's edge.
"""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplake.llm.common import cut_lineage

#: Parts of a shard that are numbered in parallel.
NUMBERED_PARTS = 64
_FIRST_DIGITS = 3


def stored_size(text: Column, overhead: int = 8) -> Column:
    """UTF-8 bytes of a text (null: none) plus a fixed overhead a row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + overhead


def group_key(text: Column) -> Column:
    """Equal for equal texts: the hex SHA-256. Null texts are a group with a key before all others."""
    return F.coalesce(F.sha2(text, 256), F.lit("0"))


@dataclass
class _Ranges:
    """Ranges of keys in order: their first digits, the size before each range's end, and whether it is a single group."""

    digits: list[str]
    ends: list[int]
    single: list[bool]

    def fill(self, start: int, capacity: int, sure: bool) -> int:
        """How far one shard reaches from `start`: to a known group's edge if `sure`, else as far as might be possible."""
        reach = start + capacity
        k = bisect_right(self.ends, reach)
        whole = self.ends[k - 1] if k else 0
        if k == len(self.ends) or sure or self.single[k]:
            return max(whole, start)
        return reach

    def cuts(self, capacity: int, shards: int, sure: bool) -> list[int]:
        return list(accumulate(range(shards), lambda at, _: self.fill(at, capacity, sure), initial=0))[1:]

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Known edges that make shards of near equal size, none above a capacity that is known to be enough."""
        edges, latest = [0, *self.ends], [self.ends[-1]]
        for _ in range(shards - 1):  # where a shard must end for the rest to fit into those after it
            latest.append(edges[bisect_left(edges, latest[-1] - capacity)] if latest[-1] > capacity else 0)
        cuts, at = [], 0
        for k in range(1, shards):
            # Groups above the average fill a shard each; the others share what is left.
            rest, left = edges[-1] - edges[at], shards - k + 1
            for size in sorted((b - a for a, b in zip(edges[at:], edges[at + 1 :], strict=False)), reverse=True):
                if left == 1 or size * left <= rest:
                    break
                rest, left = rest - size, left - 1
            aim = edges[at] + rest / left
            near = min(bisect_left(edges, aim), len(edges) - 1)
            if near - 1 > at and aim - edges[near - 1] < edges[near] - aim:
                near -= 1
            end = max(min(edges[near], self.fill(edges[at], capacity, sure=True)), latest[shards - k])
            at = max(at, bisect_left(edges, end))
            cuts.append(edges[at])
        return cuts

    def least_capacity(self, shards: int, sure: bool) -> int:
        low, high = -1, self.ends[-1]
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.cuts(middle, shards, sure)[-1] >= self.ends[-1] else (middle, high)
        return high


def _sums(groups: DataFrame, digits: int) -> list:
    return groups.groupBy(F.substring("key", 1, digits).alias("digits")).agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("digits").collect()


def shard_starts(groups: DataFrame, shards: int) -> list[str]:
    """The keys at which shards 1, 2, ... begin, for groups (key, size) with distinct keys.

    With fewer groups than shards the last shards stay empty and have no start.
    """
    found = _sums(groups, _FIRST_DIGITS)
    if not found:
        return []
    parts = {r["digits"]: (r["size"], r["n"]) for r in found}
    while True:
        order = sorted(parts)
        ranges = _Ranges(order, list(accumulate(parts[d][0] for d in order)), [parts[d][1] == 1 for d in order])
        least, enough = ranges.least_capacity(shards, sure=False), ranges.least_capacity(shards, sure=True)
        if least == enough:
            break
        # Cut k lies between where it is with the least capacity, known edges only, and with enough capacity.
        spans = list(zip(ranges.cuts(least, shards, True), ranges.cuts(enough, shards, False), strict=True))
        starts = [0, *ranges.ends[:-1]]
        vague = [d for d, a, b, one in zip(order, starts, ranges.ends, ranges.single, strict=True) if not one and any(a <= y and x <= b for x, y in spans)]
        by_length: dict[int, list[str]] = {}
        for digits in vague:
            by_length.setdefault(len(digits), []).append(digits)
            del parts[digits]
        for length, own in by_length.items():
            parts |= {r["digits"]: (r["size"], r["n"]) for r in _sums(groups.where(F.substring("key", 1, length).isin(own)), length + 2)}
    first = [bisect_right(ranges.ends, cut) for cut in ranges.even_cuts(enough, shards)]
    return [order[k] for k in first if k < len(order)]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8) -> DataFrame:
    """`docs` with their `shard` (from 0) and `slot`, a gapless number from 0 within the shard.

    The largest shard, in bytes of text plus `overhead` a row, is as small as it can be with
    equal texts together and groups in key order. Null texts are a group of their own.
    Repeated rows get a slot each. Columns named shard or slot are replaced. An empty table
    gives an empty result.
    """
    docs = docs.drop("shard", "slot")
    groups = cut_lineage(docs.groupBy(group_key(F.col(text_col)).alias("key")).agg(F.sum(stored_size(F.col(text_col), overhead)).alias("size")))
    starts = shard_starts(groups, shards)
    key = group_key(F.col(text_col))
    shard = F.size(F.filter(F.array(*[F.lit(s) for s in starts]), lambda s: s <= key)) if starts else F.lit(0)
    part = F.pmod(F.xxhash64(id_col), F.lit(NUMBERED_PARTS))
    placed = docs.select(F.struct("*").alias("doc"), shard.cast("int").alias("shard"), part.alias("part"), F.col(id_col).alias("id"))

    counts = docs.select(shard.cast("int").alias("shard"), part.alias("part")).groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut_lineage(counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("shard", "part").orderBy("id")
    numbered = placed.withColumn("place", F.row_number().over(within) - 1)
    # Shards times parts: a fixed number of rows.
    return numbered.join(F.broadcast(offsets), ["shard", "part"]).select("doc.*", "shard", (F.col("offset") + F.col("place")).alias("slot"))
