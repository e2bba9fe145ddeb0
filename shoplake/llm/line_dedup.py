"""Removal of lines that many documents share, kept up to date as documents come and go.

Exact reference counts say in how many documents each line occurs. Adding documents adds to
the counts and deleting them subtracts, so every removal can be undone. Lines that reach the
threshold are also held in cuckoo filters, one for each shard of the line keys. The filters
take a few bytes a line and support deletion. They rule out nearly all other lines where the
text is read; what passes is checked against the exact counts.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage, fields_after

#: Shards of the line keys at least, and documents for each shard of a larger corpus. A task builds one shard's filter.
SHARDS = 64
SHARD_DOCS = 1 << 20
#: Filters of up to this size are sent to every executor at a time. More are sent in several passes over the text.
MOST_FILTER_BYTES = 64 << 20
_SPACE = b" \t\n\r\v\f"


class CuckooFilter:
    """A set of 128-bit keys in buckets of four 16-bit tags: no false negative, about 1 false positive in 8,000."""

    SLOTS = 4

    def __init__(self, expected: int) -> None:
        self.buckets = 1 << max(1, int(expected / self.SLOTS / 0.8)).bit_length()
        self.tags = np.zeros((self.buckets, self.SLOTS), np.uint16)
        self.spilled: dict[tuple[int, int], int] = {}

    def _places(self, key: bytes) -> tuple[int, int, int]:
        tag = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:8], "little") & (self.buckets - 1)
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return bucket ^ (tag * 0x5BD1E995 & (self.buckets - 1))

    def insert(self, key: bytes) -> None:
        tag, bucket, second = self._places(key)
        for place in (bucket, second):
            if len(free := np.flatnonzero(self.tags[place] == 0)):
                self.tags[place, free[0]] = tag
                return
        for turn in range(500):
            slot = turn % self.SLOTS
            tag, self.tags[bucket, slot] = int(self.tags[bucket, slot]), tag
            bucket = self._other(bucket, tag)
            if len(free := np.flatnonzero(self.tags[bucket] == 0)):
                self.tags[bucket, free[0]] = tag
                return
        held = (min(bucket, self._other(bucket, tag)), tag)  # too full: kept beside the buckets
        self.spilled[held] = self.spilled.get(held, 0) + 1

    def delete(self, key: bytes) -> None:
        """Take out a key that was inserted."""
        tag, first, second = self._places(key)
        held = (min(first, second), tag)
        if self.spilled.get(held):
            self.spilled[held] -= 1
            return
        for place in (first, second):
            if len(there := np.flatnonzero(self.tags[place] == tag)):
                self.tags[place, there[0]] = 0
                return
        raise KeyError("not in the filter")

    def __contains__(self, key: bytes) -> bool:
        tag, first, second = self._places(key)
        return tag in self.tags[first] or tag in self.tags[second] or bool(self.spilled.get((min(first, second), tag)))

    def to_bytes(self) -> bytes:
        spilled = np.array([(b, t, n) for (b, t), n in self.spilled.items() if n], "<i8").reshape(-1, 3)
        return len(spilled).to_bytes(8, "little") + spilled.tobytes() + self.tags.astype("<u2").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        made, n = cls.__new__(cls), int.from_bytes(data[:8], "little")
        made.spilled = {(int(b), int(t)): int(k) for b, t, k in np.frombuffer(data[8 : 8 + 24 * n], "<i8").reshape(-1, 3)}
        made.tags = np.frombuffer(data[8 + 24 * n :], "<u2").reshape(-1, cls.SLOTS).copy()
        made.buckets = len(made.tags)
        return made


def line_key(line: bytes, least_chars: int = 1) -> bytes | None:
    """A 128-bit key of the line without outer white space and ASCII case, or None if it is shorter than `least_chars`."""
    plain = line.strip(_SPACE).lower()
    if len(plain) < least_chars or least_chars > 1 and len(plain.decode()) < least_chars:
        return None
    return xxhash.xxh3_128_digest(plain)


def _shard(key: bytes, shards: int) -> int:
    return int.from_bytes(key[12:], "little") % shards


def line_keys(docs: DataFrame, least_chars: int = 1, text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """(shard, key) of every distinct line of every row of `docs`."""

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [k for t in batch.column(0) for k in {line_key(x, least_chars) for x in (t.as_py() or "").encode().split(b"\n")} if k]
            yield pa.record_batch([pa.array([_shard(k, shards) for k in found], pa.int32()), pa.array(found, pa.binary())], names=["shard", "key"])

    return docs.select(text_col).mapInArrow(told, "shard int, key binary")


def count_references(docs: DataFrame, before: DataFrame | None = None, deleted: bool = False, least_chars: int = 1, text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Reference counts (shard, key, n_docs) after `docs` are added to those in `before`, or deleted from them.

    `shards` must be the same for all counts that are put together, and where lines are dropped by them.
    Every row of `docs` counts as a document. Lines that no document has any more disappear.
    """
    change = line_keys(docs, least_chars, text_col, shards).groupBy("shard", "key").agg(F.count("*").alias("n_docs"))
    if deleted:
        change = change.withColumn("n_docs", -F.col("n_docs"))
    if before is None:
        return change.where("n_docs > 0")
    return before.unionByName(change).groupBy("shard", "key").agg(F.sum("n_docs").alias("n_docs")).where("n_docs > 0")


def build_filters(references: DataFrame, least_docs: int) -> DataFrame:
    """(shard, filter) over the lines of at least `least_docs` documents."""

    def build(keys: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter(len(keys))
        for key in keys["key"]:
            made.insert(key)
        return pd.DataFrame({"shard": keys["shard"][:1], "filter": [made.to_bytes()]})

    return references.where(F.col("n_docs") >= least_docs).groupBy("shard").applyInPandas(build, "shard int, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, least_docs: int) -> DataFrame:
    """The filters after reference counts changed: lines that crossed the threshold are inserted or deleted.

    A shard whose filter has become too full for its lines is built anew.
    """
    common = F.col("n_docs") >= least_docs
    crossed = (
        before.where(common).select("shard", "key", F.lit(-1).alias("step"))
        .unionByName(after.where(common).select("shard", "key", F.lit(1).alias("step")))
        .groupBy("shard", "key").agg(F.sum("step").alias("step")).where("step <> 0")
    )

    def change(held: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
        made = CuckooFilter.from_bytes(held["filter"].iloc[0]) if len(held) else CuckooFilter(len(steps))
        for key in steps["key"][steps["step"] < 0]:
            made.delete(key)
        for key in steps["key"][steps["step"] > 0]:
            made.insert(key)
        shard = held["shard"] if len(held) else steps["shard"]
        return pd.DataFrame({"shard": [shard.iloc[0]], "filter": [made.to_bytes()]})

    return filters.groupBy("shard").cogroup(crossed.groupBy("shard")).applyInPandas(change, "shard int, filter binary")


def drop_common_lines(docs: DataFrame, references: DataFrame, filters: DataFrame, least_docs: int, least_chars: int = 1,
                      id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Per row of `docs`: its id, n_lines, n_dropped and `kept`, the text without lines of `least_docs` or more documents.

    A null or empty text is one empty line. Lines shorter than `least_chars` always stay. Of
    a text that loses all its lines the empty text remains. Ids may be null or repeated. An
    empty table gives an empty result.
    """
    # Equal texts lose the same lines. The id only spreads the copies of a text.
    row = F.struct(F.col(id_col).alias("id"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest")).alias("row")

    texts = docs.select(row, text_col)

    def suspects(group: list[int]) -> DataFrame:
        """(row, key) of the lines that the filters of some shards don't rule out."""
        sent = {r.shard: r["filter"] for r in filters.where(F.col("shard").isin(group)).toLocalIterator()}
        held = docs.sparkSession.sparkContext.broadcast(sent)  # MOST_FILTER_BYTES, or one filter

        def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = {s: CuckooFilter.from_bytes(f) for s, f in held.value.items()}
            for batch in batches:
                found = [
                    (i, k) for i, t in enumerate(batch.column(1)) for k in {line_key(x, least_chars) for x in (t.as_py() or "").encode().split(b"\n")}
                    if k and (own_filter := own.get(_shard(k, shards))) is not None and k in own_filter
                ]
                yield pa.record_batch([batch.column(0).take(pa.array([i for i, _ in found], pa.int64())), pa.array([k for _, k in found], pa.binary())], names=["row", "key"])

        return texts.mapInArrow(told, fields_after(texts.schema["row"], "key binary"))

    groups: list[list[int]] = [[]]
    size = 0
    for shard, own in sorted(map(tuple, filters.select("shard", F.length("filter")).collect())):
        if groups[-1] and size + own > MOST_FILTER_BYTES:
            groups.append([])
            size = 0
        groups[-1].append(shard)
        size += own
    found = suspects(groups[0]) if len(groups) == 1 else reduce(DataFrame.unionByName, [cut_lineage(suspects(group)) for group in groups])
    common = references.where(F.col("n_docs") >= least_docs).select("key")
    drops = found.join(common, "key").groupBy("row").agg(F.collect_set("key").alias("keys"))

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, dropped, kept = [], [], []
            for text, keys in zip(batch.column(1), batch.column(2), strict=True):
                lines, gone = (text.as_py() or "").encode().split(b"\n"), set(keys.as_py() or ())
                stay = [x for x in lines if line_key(x, least_chars) not in gone] if gone else lines
                n.append(len(lines))
                dropped.append(len(lines) - len(stay))
                kept.append(b"\n".join(stay))
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], names=[id_col, "n_lines", "n_dropped", "kept"])

    whole = docs.select(row, F.col(text_col).alias("text")).join(drops, "row", "left").select("row.id", "text", "keys")
    return whole.mapInArrow(told, fields_after(docs.schema[id_col], "n_lines long, n_dropped long, kept string"))


def dedup_lines(docs: DataFrame, least_docs: int, least_chars: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`drop_common_lines` for a corpus that is counted for the first time."""
    shards = max(SHARDS, docs.count() // SHARD_DOCS)
    references = cut_lineage(count_references(docs, least_chars=least_chars, text_col=text_col, shards=shards).where(F.col("n_docs") >= least_docs))
    return drop_common_lines(docs, references, cut_lineage(build_filters(references, least_docs)), least_docs, least_chars, id_col, text_col, shards)
