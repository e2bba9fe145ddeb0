"""Exact k-means over whole-number vectors, with most distances ruled out by pivots.

For points x and c and pivots p and q, Ptolemy's inequality gives
|x-c| |p-q| >= | |x-p| |c-q| - |x-q| |c-p| |. The distances of every vector to the pivots are
kept with it, so each round bounds its distance to a centroid from below with a few
products. Only centroids whose bound doesn't exceed the best distance so far are measured.
All counts and sums are whole numbers: the result doesn't depend on how rows are spread.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.common import cut_lineage

PAIRS = 4
#: Whole-number components beyond this would make squared distances overflow.
MOST = 1 << 27
_ERROR = 16 * np.finfo(float).eps


def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of whole-number rows to one point, exactly."""
    apart = points - centre
    return np.einsum("ij,ij->i", apart, apart)


@dataclass(frozen=True)
class Pivots:
    """Pairs of points (2 * pairs rows, a pair's two side by side) and the distance within each pair."""

    points: np.ndarray
    between: np.ndarray

    @staticmethod
    def among(points: np.ndarray, pairs: int = PAIRS) -> "Pivots":
        """The pairs of different points that lie farthest apart, each point used once."""
        apart = sorted(((-int(distances(points[i : i + 1], points[j])[0]), i, j) for i, j in combinations(range(len(points)), 2)))
        taken: list[int] = []
        for far, i, j in apart:
            if far and len(taken) < 2 * pairs and i not in taken and j not in taken:
                taken += [i, j]
        chosen = points[taken]
        return Pivots(chosen, np.sqrt(np.array([distances(chosen[k : k + 1], chosen[k + 1])[0] for k in range(0, len(taken), 2)], float)))

    def to(self, points: np.ndarray) -> np.ndarray:
        """(points, pivots) distances."""
        return np.sqrt(np.stack([distances(points, p) for p in self.points], 1).astype(float)) if len(self.points) else np.zeros((len(points), 0))

    def least(self, known: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Lower bounds of squared distances between points and a centre, from the distances of both to the pivots.

        Rounded down by more than the error of the arithmetic, so a bound never exceeds the true distance.
        """
        if not len(self.between):
            return np.zeros(len(known))
        one, other = known[:, ::2] * centre[1::2], known[:, 1::2] * centre[::2]
        bound = ((np.abs(one - other) - _ERROR * (one + other)) / self.between).max(1)
        return np.maximum(bound, 0) ** 2 * (1 - _ERROR)


def nearest(points: np.ndarray, known: np.ndarray, centres: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """The number of every point's nearest centre (the smaller of equals), its squared distance, and how many distances were measured."""
    least = np.stack([pivots.least(known, c) for c in pivots.to(centres)], 1)
    best = least.argmin(1)
    apart = points - centres[best]
    near = np.einsum("ij,ij->i", apart, apart)
    measured = len(points)
    for k, centre in enumerate(centres):
        open_ = np.flatnonzero((least[:, k] <= near) & (best != k))
        found = distances(points[open_], centre)
        better = (found < near[open_]) | (found == near[open_]) & (k < best[open_])
        best[open_[better]], near[open_[better]] = k, found[better]
        measured += len(open_)
    return best, near, measured


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, point): vectors of `dimensions` finite components, each turned into floor(scale * component).

    Others are left out: null vectors, those of another length, and those with a component that is
    null, NaN, infinite or so large that its whole number exceeds MOST in size.
    """
    usable = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < MOST, F.lit(False)))
    kept = vectors.where((F.size(vector_col) == dimensions) & usable)
    return kept.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("point"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per usable vector (see `whole_vectors`): its id, cluster, squared distance to the centroid, and its cluster's figures.

    Centroids start as the vectors with the smallest SHA-256 of `<seed>:<id>`; of fewer vectors
    than `clusters`, all are taken. Each round assigns every vector and moves the centroids to the
    floored mean of their vectors; one without vectors stays. Ties go to the smaller number.

    Columns: the id, cluster, distance, cluster_inertia and inertia (distances summed over the
    cluster and over all), centroid_sha256 (of the centroid's components, comma-joined).
    Repeated rows count each time. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    points = whole_vectors(vectors, dimensions, scale, id_col, vector_col)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    starts = [r.point for r in points.orderBy(digest, "point").limit(clusters).select("point").collect()]
    centres = np.array(starts, np.int64).reshape(-1, dimensions)
    pivots = Pivots.among(centres)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = pivots.to(_matrix(batch.column(1)))
            lists = pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * known.shape[1], known.ravel())
            yield pa.record_batch([*batch.columns, lists], names=["id", "point", "known"])

    with_known = T.StructType([*points.schema.fields, T.StructField("known", T.ArrayType(T.DoubleType()))])
    table = cut_lineage(points.mapInArrow(measured, with_known))

    def assigned(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column("point"))
        known = _matrix(batch.column("known")) if len(pivots.between) else np.zeros((len(own), 0))
        return own, *nearest(own, known, centres, pivots)[:2]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centres), dimensions + 1), np.int64)
        for batch in batches:
            own, best, _ = assigned(batch)
            np.add.at(sums, best, np.column_stack([own, np.ones(len(own), np.int64)]))
        filled = np.flatnonzero(sums[:, -1])
        yield pa.record_batch([pa.array(filled), pa.array(list(sums[filled]), pa.list_(pa.int64()))], names=["cluster", "sums"])

    for _ in range(rounds if len(centres) else 0):
        sums = table.mapInArrow(summed, "cluster long, sums array<long>").groupBy("cluster").agg(*[F.sum(F.col("sums")[k]) for k in range(dimensions + 1)]).collect()
        moved = centres.copy()
        for number, *total, n in sums:
            moved[number] = [int(s) // int(n) for s in total]
        centres = moved

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, best, near = assigned(batch)
            yield pa.record_batch([batch.column("id"), pa.array(best, pa.int32()), pa.array(near, pa.int64())], names=[id_col, "cluster", "distance"])

    out = T.StructType([T.StructField(id_col, points.schema["id"].dataType), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    found = cut_lineage(table.mapInArrow(placed, out))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    figures = [
        (k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centres[k].tolist())).encode()).hexdigest()) for k in sorted(inertia)
    ]
    named = spark.createDataFrame(figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select(id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
