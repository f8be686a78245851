"""Centroid clustering of integer vectors, with Ptolemaic bounds in place of most distances.

Ptolemy's inequality bounds the distance of a vector from a centroid from below
by their distances to two pivots p and s:

    d(v, c) >= |d(v, p) d(c, s) - d(v, s) d(c, p)| / d(p, s)

Every vector keeps its distances to a few pivots beside it.  In each round the
centroid of the least bound is measured exactly, and after it only centroids
whose bound does not exclude them.  Bounds are rounded down, so the clusters
are those that measuring every distance would give.

A round is one pass over the vectors that sends a sum per cluster, component and
partition.  Only centroids and their sums reach the driver, so their number,
not that of the vectors, decides what it holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import materialize

LARGEST = 2**27         # components up to this have squared distances that fit 64 bits, to 127 dimensions
PIVOT_ROUNDS = (0, 3)   # rounds whose centroids become the pivots; later ones lie closer to the final centroids
ROUNDING = 2.0**-20     # more than the relative error of products of 32-bit distances
ROWS = 16_384           # vectors handled at a time


def whole_components(vector: str, scale: int, size: int) -> Column:
    """Integers floor(scale * x) of a vector column.

    Null where the vector has not exactly ``size`` components, or one that is
    null, not finite or beyond LARGEST.
    """
    good = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    return F.when((F.size(vector) == size) & good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int")))


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of integer vectors from one point."""
    apart = vectors.astype(np.int64) - point
    return np.einsum("ij,ij->i", apart, apart)


@dataclass
class Bounds:
    """Lower bounds of distances from fixed pairs of pivots."""

    pivots: np.ndarray

    def cache(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector from each pivot, as kept beside the vectors."""
        return np.sqrt(np.stack([distances(vectors, p) for p in self.pivots], axis=1)).astype(np.float32)

    def below(self, cached: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """A number no larger than the distance of each vector (rows) from each centroid (columns)."""
        to_pivots, gaps = self.cache(centroids).astype(float), self.cache(self.pivots).astype(float)
        low = np.zeros((len(cached), len(centroids)))
        for p in range(0, len(self.pivots) - 1, 2):
            s = p + 1
            if gaps[p, s]:
                left, right = cached[:, [p]] * to_pivots[:, s], cached[:, [s]] * to_pivots[:, p]
                np.maximum(low, (np.abs(left - right) - (left + right) * ROUNDING) / (gaps[p, s] * (1 + ROUNDING)), out=low)
        return low


def nearest(vectors: np.ndarray, low: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the first), its squared distance, and how many distances were measured."""
    cluster = low.argmin(axis=1)
    apart = vectors.astype(np.int64) - centroids[cluster]
    best = np.einsum("ij,ij->i", apart, apart)
    first, measured = cluster.copy(), len(vectors)
    for c, centroid in enumerate(centroids):
        rows = np.flatnonzero((low[:, c] <= np.sqrt(best) * (1 + ROUNDING)) & (first != c))
        found = distances(vectors[rows], centroid)
        closer = (found < best[rows]) | (found == best[rows]) & (c < cluster[rows])
        best[rows[closer]], cluster[rows[closer]] = found[closer], c
        measured += len(rows)
    return cluster, best, measured


def _matrix(lists: pa.ListArray, kind: type) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(lists), -1)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


def _with_pivots(vectors: DataFrame, bounds: Bounds) -> DataFrame:
    """The vectors with their distances to the pivots, written once for the rounds that follow."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            cached = bounds.cache(_matrix(batch.column(1), np.int32))
            ends = np.arange(len(cached) + 1, dtype=np.int32) * cached.shape[1]
            yield pa.record_batch({"vec_id": batch.column(0), "weights": batch.column(1),
                                   "to_pivots": pa.ListArray.from_arrays(pa.array(ends), pa.array(cached.reshape(-1)))})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return materialize(vectors.select("vec_id", "weights").mapInArrow(
        add, f"vec_id {kind}, weights array<int>, to_pivots array<float>"), "pivots")


def _sums(cached: DataFrame, bounds: Bounds, centroids: np.ndarray) -> DataFrame:
    """For each cluster and component: the number of its vectors and their sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in _slices(batches):
            vectors = _matrix(batch.column(0), np.int32)
            cluster, _, _ = nearest(vectors, bounds.below(_matrix(batch.column(1), np.float32), centroids), centroids)
            n += np.bincount(cluster, minlength=len(n))
            for c in range(len(n)):
                sums[c] += vectors[cluster == c].sum(axis=0, dtype=np.int64)
        which, component = np.divmod(np.arange(sums.size), sums.shape[1])
        yield pa.record_batch({"cluster": pa.array(which), "component": pa.array(component),
                               "n": pa.array(n[which]), "total": pa.array(sums.reshape(-1))})

    return (cached.select("weights", "to_pivots").mapInArrow(add, "cluster long, component long, n long, total long")
            .groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))


def _assign(cached: DataFrame, bounds: Bounds, centroids: np.ndarray) -> DataFrame:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            low = bounds.below(_matrix(batch.column(2), np.float32), centroids)
            cluster, distance, _ = nearest(_matrix(batch.column(1), np.int32), low, centroids)
            yield pa.record_batch({"vec_id": batch.column(0), "cluster": pa.array(cluster.astype(np.int32)),
                                   "distance": pa.array(distance)})

    kind = cached.schema["vec_id"].dataType.simpleString()
    return cached.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Nearest of ``clusters`` centroids for each vector, after ``rounds`` rounds of moving them.

    ``vectors`` has vec_id and weights (arrays of integers of one length); rows
    with null weights take no part.  The first centroids are the vectors with
    the smallest SHA-256 of ``seed:vec_id``; a null id comes last, and equal ids
    are taken in the order of their weights.  A round replaces each centroid by the
    floor of its vectors' mean; one without vectors stays.

    One row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances added up over the cluster and over all) and
    centroid_sha256 (of the centroid's components, joined by commas).  With
    fewer vectors than clusters, each vector starts a cluster.
    """
    kept = vectors.select("vec_id", "weights").filter("weights IS NOT NULL")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "weights").limit(clusters).select("weights").collect()
    spark, kind = vectors.sparkSession, vectors.schema["vec_id"].dataType.simpleString()
    if not first:
        return spark.createDataFrame([], f"vec_id {kind}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([r["weights"] for r in first], np.int64)
    cached = kept
    for i in range(rounds):
        if i in PIVOT_ROUNDS:
            bounds = Bounds(centroids.copy())
            cached = _with_pivots(cached, bounds)
        for row in _sums(cached, bounds, centroids).filter("n > 0").collect():
            centroids[row["cluster"], row["component"]] = row["total"] // row["n"]
    found = materialize(_assign(cached, bounds, centroids), "clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    totals = spark.createDataFrame([(c, n, sum(sums.values()), names[c]) for c, n in sums.items()],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
