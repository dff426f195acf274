"""Clustering of vectors around centroids, in whole numbers, with a table of distances to fixed pivots.

Distances to a few fixed pivots are computed once and stored with every vector.  In each round the pivots' distances to
the centroids are known as well, and by the triangle inequality a centroid is at least as far from a vector as their
distances to any pivot differ.  So the centroid with the least such bound is measured first, and then only those
whose bound does not exceed what it gave.  Measured distances are exact: the result does not depend on the order of
rows, tasks or additions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import Intermediates

PIVOTS = 8
#: Vectors measured at once.
ROWS = 4096
#: Components must stay below this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 26


def _matrix(packed: pa.Array, kind: type, width: int) -> np.ndarray:
    """Packed binary values as the rows of a matrix."""
    return np.frombuffer(b"".join(packed.to_pylist()), kind).reshape(-1, width)


def _packed(rows: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in rows], pa.binary())


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and those of ``b``, pair by pair."""
    apart = a.astype(np.int64) - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of every vector, the first of equals, and its squared distance."""
    of_centroids = np.sqrt([_distances(pivots, c) for c in centroids])
    bounds = np.zeros((len(vectors), len(centroids)))
    for p in range(len(pivots)):
        np.maximum(bounds, np.abs(to_pivots[:, p, None] - of_centroids[:, p]), out=bounds)
    first = bounds.argmin(axis=1)
    rows = np.arange(len(vectors))
    known = _distances(vectors, centroids[first])
    # Bounds are rounded, so one that exceeds the known distance by next to nothing does not rule a centroid out.
    bounds[rows, first] = np.inf
    row, other = np.nonzero(bounds <= np.sqrt(known)[:, None] * (1 + 1e-9) + 1e-6)
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances[rows, first] = known
    distances[row, other] = _distances(vectors[row], centroids[other])
    best = distances.argmin(axis=1)
    return best, distances[rows, best]


def cluster_vectors(vectors: DataFrame, count: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """Assign every vector to one of ``count`` centroids after ``rounds`` rounds of moving them to their vectors' mean.

    Reads ``vec_id`` and ``embedding``.  Vectors with another number of components than ``width``, or with one that is NULL or not
    finite, are left out, and so are NULL vectors.  A component ``x`` becomes the whole number ``floor(scale * x)``; one beyond
    ``LARGEST`` raises an error, as its distances would not fit into 64 bits.  The centroids start as the vectors whose SHA-256 of
    ``seed:vec_id`` is smallest, those without an id last.  Means are rounded down, equal distances go to the smaller number, and a
    centroid without vectors stays where it is.

    Returns per vector ``vec_id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (sums of ``distance`` over the
    cluster and over all) and ``centroid_sha256``, a digest of the centroid's components.  Repeated rows are vectors of
    their own.  Without any vector there are no rows.
    """
    store = Intermediates(vectors.sparkSession)
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            kept = np.flatnonzero(lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == width)
            values = lists.take(pa.array(kept)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            finite = np.isfinite(values).all(axis=1)
            whole = np.floor(values[finite] * scale)
            if (np.abs(whole) > LARGEST).any():
                raise ValueError(f"a component of a vector exceeds {LARGEST} / {scale}")
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(kept[finite])), _packed(whole.astype(np.int32))], names=["vec_id", "vector"])

    whole = store.save(vectors.select("vec_id", "embedding").mapInArrow(read, f"vec_id {id_type}, vector binary"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    starts = whole.orderBy(digest.asc_nulls_last(), "vector").limit(count).collect()
    schema = f"vec_id {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not starts:
        return vectors.sparkSession.createDataFrame([], schema)
    centroids = np.array([np.frombuffer(r.vector, np.int32) for r in starts], np.int64)
    pivots = centroids[:PIVOTS]

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("vector"), np.int32, width)
            table = np.sqrt(np.column_stack([_distances(own, p) for p in pivots]))
            yield pa.RecordBatch.from_arrays([*batch.columns, _packed(table)], names=["vec_id", "vector", "pivots"])

    table = store.save(whole.mapInArrow(measure, f"vec_id {id_type}, vector binary, pivots binary"))
    store.free(whole)

    def assigned(batches: Iterable[pa.RecordBatch], to: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in (batch.slice(k, ROWS) for k in range(0, batch.num_rows, ROWS)):
                own = _matrix(part.column("vector"), np.int32, width)
                yield part, own, *nearest(own, _matrix(part.column("pivots"), np.float64, len(pivots)), to, pivots)

    def sums(to: np.ndarray):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # A row per centroid: the sum of each component and the number of vectors.
            total = np.zeros((len(to), width + 1), np.int64)
            for _, own, cluster, _ in assigned(batches, to):
                np.add.at(total, cluster, np.column_stack([own, np.ones(len(own), np.int64)]))
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel()[cells])], names=["cell", "total"])

        return run

    for _ in range(rounds):
        # At most one row per centroid and component comes back, however many vectors there are.
        total = np.zeros(len(centroids) * (width + 1), np.int64)
        for cell, value in table.mapInArrow(sums(centroids), "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
            total[cell] = value
        total = total.reshape(-1, width + 1)
        filled = total[:, width] > 0
        centroids = centroids.copy()
        centroids[filled] = total[filled, :width] // total[filled, width:]

    def last(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    result = store.save(table.mapInArrow(last, f"vec_id {id_type}, cluster int, distance long"))
    store.free(table)
    inertia = {r.cluster: r.inertia for r in result.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = [(k, inertia[k], sum(inertia.values()), digests[k]) for k in sorted(inertia)]
    # One row per centroid.
    summary = F.broadcast(vectors.sparkSession.createDataFrame(of_cluster, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"))
    return result.join(summary, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
