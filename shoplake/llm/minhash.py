"""Document fingerprints: one-permutation MinHash with optimal densification, in SQL functions only.

Each shingle is hashed once. The top bits of the hash choose a bin and every bin keeps its
smallest hash. An empty bin borrows from a filled bin that a hash of the empty bin's own
number picks, so equal sets borrow alike and lenders are spread evenly. The fingerprint
packs the lowest byte of every bin. Two fingerprints agree in a byte by chance once in 256,
which the estimate of the Jaccard likeness corrects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 128
_SHIFT = 64 - (BINS - 1).bit_length()
#: The hash that marks an empty bin: larger than any real one in its bin.
_EMPTY = (1 << _SHIFT) - 1
_PROBES = 8


def _at(array: Column, index: Column) -> Column:
    return F.get(array, index)


def with_signature(docs: DataFrame, text: Column, name: str, shingle: int = 5) -> DataFrame:
    """`docs` with the packed fingerprint of `text` in column `name`: 16 longs of eight bins each, or null without words.

    Words are split at ASCII white space and compared as they are. A text of fewer words than
    a shingle is one shingle.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    w, s, m, r, d = (f"_{name}_{x}" for x in ("words", "hashes", "bins", "real", "full"))
    docs = docs.withColumn(w, F.transform(words, lambda x: F.xxhash64(x)))
    several = F.transform(F.sequence(F.lit(0), F.size(w) - shingle), lambda i: F.xxhash64(*[_at(F.col(w), i + k) for k in range(shingle)]))
    hashes = F.when(F.size(w) >= shingle, several).otherwise(F.array(F.xxhash64(w)))
    markers = F.array(*[F.lit(((b << _SHIFT) | _EMPTY) - ((1 << 64) if b >= BINS // 2 else 0)) for b in range(BINS)])
    # In sorted order a bin's hashes follow each other; its first is the smallest, or the marker.
    docs = docs.withColumn(s, F.sort_array(F.concat(hashes, markers)))
    bin_of = lambda h: F.shiftright(h, _SHIFT)
    docs = docs.withColumn(m, F.filter(F.col(s), lambda h, i: (i == 0) | (bin_of(h) != bin_of(_at(F.col(s), i - 1)))))
    docs = docs.withColumn(r, F.filter(m, lambda h: h.bitwiseAND(F.lit(_EMPTY)) != _EMPTY))
    filled = lambda h: F.when(h.bitwiseAND(F.lit(_EMPTY)) != _EMPTY, h)
    probe = lambda i, turn: F.xxhash64(i, F.lit(turn)).bitwiseAND(F.lit(BINS - 1)).cast("int")
    # The rank's lowest bits are replaced by the lender's place in the list, so that the smallest rank tells it.
    rank = lambda i: lambda h, place: F.xxhash64(i, bin_of(h)).bitwiseAND(F.lit(-BINS)).bitwiseOR(place.cast("long"))
    ranked = lambda i: _at(F.col(r), F.array_min(F.transform(r, rank(i))).bitwiseAND(F.lit(BINS - 1)).cast("int"))
    docs = docs.withColumn(d, F.transform(F.col(m), lambda h, i: F.coalesce(filled(h), *[filled(_at(F.col(m), probe(i, t))) for t in range(_PROBES)], ranked(i))))
    packed = F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(8)), lambda k: F.aggregate(F.slice(d, k, 8), F.lit(0).cast("long"), lambda held, h: F.shiftleft(held, 8).bitwiseOR(h.bitwiseAND(F.lit(255)))))
    return docs.withColumn(name, F.when(F.size(w) > 0, packed)).drop(w, s, m, r, d)


def as_text(signature: Column) -> Column:
    """The fingerprint in lowercase hex; empty for a text without words."""
    return F.coalesce(F.lower(F.array_join(F.transform(signature, lambda x: F.lpad(F.hex(x), 16, "0")), "")), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated Jaccard likeness of two packed fingerprints, 0 to 1. Texts without words are like each other only."""
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        for step in (4, 2, 1):
            bits = bits.bitwiseOR(F.shiftrightunsigned(bits, step))
        return F.bit_count(bits.bitwiseAND(F.lit(0x0101010101010101)))

    other = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda x, y: x + y)
    chance = 1 / 256
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(F.greatest((1 - other / BINS - chance) / (1 - chance), F.lit(0.0)))
