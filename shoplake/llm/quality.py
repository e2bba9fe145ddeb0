"""Text quality from document statistics: ridge regression over random Fourier features, calibrated to a probability.

Every text becomes a few statistics, such as the share of distinct words or of symbols. Random
Fourier features of them stand for a Gaussian kernel, so a linear fit can draw curved limits.
The fit needs only sums over documents (the normal equations), which each partition forms on
its own. They are summed by fold as well. Leaving a fold out gives scores that its documents had no
part in, and an isotonic regression turns such scores into probabilities.
"""

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import cut_lineage, runs, word_pieces

#: Labelled documents that a model is fitted on at most; of more, those with the lowest hash of their id are taken.
MOST_LABELLED = 20_000
FEATURES = 256
FOLDS = 4
_PARTITIONS = 8

STATISTICS = [
    "log_words", "word_length", "distinct_words", "commonest_word", "capitals", "digits", "sentence_ends", "commas", "symbols",
    "other_marks", "non_ascii", "lines_per_word", "repeated_lines",
]


def _byte_kinds() -> np.ndarray:
    """For each byte value, its kind: one of the character statistics, or 0."""
    kinds = np.zeros(256, np.uint8)
    for kind, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".!?", b",;:", b"#$%&*|@\\^_~`<>{}[]=+/", b"\"'()-"), 1):
        kinds[list(members)] = kind
    kinds[0xC0:] = 7  # the first byte of every non-ASCII character
    kinds[0x80:0xC0] = 8  # the bytes after it
    kinds[0x0A] = 9
    return kinds


_KINDS = _byte_kinds()


def statistics(data: bytes) -> list[float]:
    """The STATISTICS of a UTF-8 text. Text without words gives zeros."""
    kinds = np.zeros(10, np.int64)
    words: Counter[bytes] = Counter()
    for piece in word_pieces(data):
        kinds += np.bincount(_KINDS[np.frombuffer(piece, np.uint8)], minlength=10)
        words.update(piece.split())
    n = words.total()
    if not n:
        return [0.0] * len(STATISTICS)
    chars = len(data) - int(kinds[8])
    spaces = sum(data.count(s) for s in (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r"))
    lines = [line for line in data.split(b"\n") if line]
    return [
        float(np.log(n)), (chars - spaces) / n, len(words) / n, max(words.values()) / n, *(kinds[1:8] / chars).tolist(),
        float(kinds[9]) / n, 1 - len(set(lines)) / len(lines),
    ]


@dataclass(frozen=True)
class QualityModel:
    """mean, spread: of each statistic; waves, shift: of the Fourier features; weights: one each and a constant; raw, chance: the calibration."""

    mean: np.ndarray
    spread: np.ndarray
    waves: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    chance: np.ndarray

    def features(self, found: np.ndarray) -> np.ndarray:
        scaled = np.clip((found - self.mean) / self.spread, -6, 6)
        return np.column_stack([np.cos(scaled @ self.waves + self.shift) * np.sqrt(2 / len(self.shift)), np.ones(len(found))])

    def score(self, found: np.ndarray) -> np.ndarray:
        return np.interp(self.features(found) @ self.weights, self.raw, self.chance)


def _constant(chance: float) -> QualityModel:
    n = len(STATISTICS)
    return QualityModel(np.zeros(n), np.ones(n), np.zeros((n, 1)), np.zeros(1), np.zeros(2), np.zeros(1), np.array([chance]))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = MOST_LABELLED, width: float = 4.0, ridge: float = 1e-3) -> QualityModel:
    """Fit a model to the labels (1 good, 0 not) of at most `most` documents; `width` is the kernel's, in standard deviations.

    Null labels are left out; of several labels of an id the smallest counts. If all labels
    agree, every text scores their value; without any labelled document it is 0.5.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull()).groupBy(id_col).agg(F.min(label_col).cast("double").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col).limit(most)
    )

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
            yield pa.record_batch([
                pa.array([statistics(t) for t in texts], pa.list_(pa.float64())), pa.array([zlib.crc32(t) % FOLDS for t in texts], pa.int32()), batch.column(1),
            ], names=["found", "fold", "label"])

    sample = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col).select("text", "label")
    rows = cut_lineage(sample.mapInArrow(measured, "found array<double>, fold int, label double").repartition(_PARTITIONS))
    each = [F.col("found")[k] for k in range(len(STATISTICS))]
    sums = rows.agg(F.avg("label"), *[F.avg(c) for c in each], *[F.stddev_pop(c) for c in each]).first()
    if sums[0] is None or sums[0] in (0, 1):
        return _constant(0.5 if sums[0] is None else sums[0])
    mean, spread = np.array(sums[1 : 1 + len(each)]), np.array(sums[1 + len(each) :])
    draw = np.random.default_rng(0)
    waves, shift = draw.normal(size=(len(each), FEATURES)) / width, draw.uniform(0, 2 * np.pi, FEATURES)
    blank = QualityModel(mean, np.where(spread > 1e-9, spread, 1.0), waves, shift, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            features, fold, label = blank.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False))), batch.column(1).to_numpy(), batch.column(2).to_numpy()
            for k in range(FOLDS):
                own = features[fold == k]
                sums[k] += own.T @ np.column_stack([own, label[fold == k]])
        yield pa.record_batch([pa.array([sums.tobytes()])], names=["sums"])

    parts = rows.mapInArrow(summed, "sums binary").collect()  # _PARTITIONS rows of one size at most
    by_fold = sum(np.frombuffer(p.sums).reshape(FOLDS, FEATURES + 1, FEATURES + 2) for p in parts)
    total = by_fold.sum(0)
    fit = lambda s: np.linalg.solve(s[:, :-1] + ridge * s[-1, -2] * np.eye(len(s)), s[:, -1])
    left_out = np.stack([fit(total - own) for own in by_fold])

    def unseen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = blank.features(np.stack(batch.column(0).to_numpy(zero_copy_only=False)))
            yield pa.record_batch([pa.array((features * left_out[batch.column(1).to_numpy()]).sum(1)), batch.column(2)], names=["raw", "label"])

    scored = rows.mapInArrow(unseen, "raw double, label double")
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    return QualityModel(mean, blank.spread, waves, shift, fit(total), steps.boundaries.toArray(), np.clip(steps.predictions.toArray(), 0, 1))


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: its id and score, the chance from 0 to 1 that the text is good.

    Null and empty texts score alike. Every text is read to its end, a long one in pieces.
    Repeated rows stay repeated; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights for each statistic

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                found = np.array([statistics((t or "").encode()) for t in batch.column(1)[a:b].to_pylist()])
                yield pa.record_batch([batch.column(0)[a:b], pa.array(shared.value.score(found))], names=[id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(told, T.StructType([docs.schema[id_col], T.StructField("score", T.DoubleType())]))
