"""Near-duplicates by SimHash: fingerprints of word shingles that differ in few bits.

Comparing all pairs of fingerprints is avoided by an embedding that keeps distances small.
A fingerprint is cut into two-bit segments, and each segment is replaced by its number of
set bits. Changing one bit changes one count by one, so the Manhattan distance of two
count vectors never exceeds the number of differing bits. Within the allowed distance, one
half of the vector therefore changes by at most half of it. The count vectors of each half
form a grid: every fingerprint looks in its own cell and, where one step is allowed, in the
cells one step away. Pairs that meet are held against the Manhattan bound of the whole
vector and then against the exact bit distance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.common import cut_lineage, fields_after
from shoplake.llm.components import connected_components

_BLOCK = 1 << 15
#: The low bit of every two-bit segment.
_LOW = 0x5555555555555555


def text_fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of a text's shingles as a signed number: a bit is set if it is in over half the XXH64 hashes.

    ASCII letters are lower-cased and words are split at ASCII white space. A text of fewer
    words than a shingle is one shingle; a text without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle + 1, 1)
    ends = ends[min(shingle, len(words)) - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, last, _BLOCK):
        pairs = zip(starts[k : min(k + _BLOCK, last)].tolist(), ends[k : k + _BLOCK].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], seed) for a, b in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id and `bits`, the SimHash as a signed long. Null texts count as empty."""

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = pa.array([text_fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.record_batch([batch.column(0), bits], names=[id_col, "bits"])

    return docs.select(id_col, text_col).mapInArrow(told, fields_after(docs.schema[id_col], "bits long"))


def _segment_counts(bits: Column) -> Column:
    """Each two-bit segment's number of set bits in unary (00, 01, 11), so that Manhattan distance is a bit distance."""
    shifted = F.shiftrightunsigned(bits, 1)
    both = bits.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW))
    return bits.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW)).bitwiseOR(F.shiftleft(both, 1))


def _halves(counts: Column) -> Column:
    """(half, cell): the count vectors of both halves."""
    low = F.lit(0xFFFFFFFF)
    return F.array(F.struct(F.lit(0).alias("half"), counts.bitwiseAND(low).alias("cell")), F.struct(F.lit(1).alias("half"), F.shiftrightunsigned(counts, 32).alias("cell")))


def _cells_within_one(cell: Column) -> Column:
    """The cell itself and, if its total count is odd, the cells one step away.

    One step changes the total by one, so of two neighbours just one is odd and looks for the other.
    """
    low = F.lit(_LOW & 0xFFFFFFFF)
    upper = F.shiftrightunsigned(cell, 1).bitwiseAND(low)
    # A segment's lower unary bit may change while the upper is clear, the upper one while the lower is set.
    free = upper.bitwiseXOR(low).bitwiseOR(F.shiftleft(cell.bitwiseAND(low), 1))
    steps = F.array(*[F.lit(1 << k) for k in range(32)])
    near = F.transform(F.filter(steps, lambda s: free.bitwiseAND(s) != 0), lambda s: cell.bitwiseXOR(s))
    return F.when(F.bit_count(cell) % 2 == 1, F.concat(F.array(cell), near)).otherwise(F.array(cell))


def similar_pairs(distinct: DataFrame, most_bits: int = 3) -> DataFrame:
    """Pairs (a, b) with a < b of the distinct fingerprints in column `bits` that differ in at most `most_bits` bits."""
    if not 0 <= most_bits <= 3:
        raise ValueError("one half may change by one step at most, so up to 3 differing bits are found")
    counted = distinct.select("bits", F.inline(_halves(_segment_counts(F.col("bits")))))
    looking = counted.select(F.col("bits").alias("other"), "half", F.explode(_cells_within_one(F.col("cell"))).alias("cell"))
    a, b = F.col("bits"), F.col("other")
    pairs = counted.join(looking, ["half", "cell"]).where(
        (a != b)
        & (F.bit_count(_segment_counts(a).bitwiseXOR(_segment_counts(b))) <= most_bits)
        & (F.bit_count(a.bitwiseXOR(b)) <= most_bits)
    )
    return pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, most_bits: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id, `bits` (its SimHash) and `component_id`, the smallest id that links reach.

    Fingerprints link at `most_bits` or fewer differing bits; equal ones always do. Texts
    without words share fingerprint 0 and so one group. An empty table gives an empty result.
    """
    marked = cut_lineage(fingerprints(docs, shingle, id_col, text_col))
    distinct = cut_lineage(marked.groupBy("bits").agg(F.min(id_col).alias("first"), F.count("*").alias("n")))
    reached = connected_components(similar_pairs(distinct, most_bits))  # only fingerprints with a link
    smallest = reached.join(distinct, reached.node == distinct.bits).groupBy("root").agg(F.min("first").alias("smallest"))
    linked = reached.join(smallest, "root").select(F.col("node").alias("bits"), "smallest")
    # Most fingerprints are alone; only the others need a look-up.
    alone = distinct.where("n > 1").join(linked, "bits", "left_anti").select("bits", F.col("first").alias("smallest"))
    groups = linked.unionByName(alone)
    return marked.join(groups, "bits", "left").select(id_col, "bits", F.coalesce("smallest", id_col).alias("component_id"))
