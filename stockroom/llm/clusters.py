"""Exact clustering of whole-number vectors, screened in rotated coordinates.

The vectors are rotated to their principal axes.  The first coordinates and
the length of the rest give a lower bound of the distance to any centroid:
the rests differ by at least the difference of their lengths.  Only
centroids whose bound reaches the best distance found so far are compared in
whole numbers, so clusters, ties and sums are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read, stored

# Rotated coordinates that are kept.
LEADING = 12
# Components beyond this could give distances that don't fit into 64 bits.
LARGEST = 2**26


def _matrix(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and ``whole``: floor(scale * x) of each component.

    Vectors of another length and those with NULL, non-finite or huge components are left out.
    """
    x = F.col("embedding").cast("array<double>")
    usable = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * scale) < LARGEST)
    fits = (F.size(x) == dimensions) & F.forall(x, usable)
    return vectors.where(fits).select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("whole"))


def principal_axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Orthonormal axes, the widest first.

    Each task sends the sums of its vectors and their products, so what
    reaches the driver grows with the square of ``dimensions`` only.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1, dimensions + 1))
        for batch in batches:
            x = _matrix(batch.column(0), np.float64)
            x = np.hstack([x, np.ones((len(x), 1))])
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    sums = vectors.select("whole").mapInArrow(moments, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    total = np.zeros((dimensions + 1) ** 2)
    for cell, value in sums.collect():
        total[cell] = value
    total = total.reshape(dimensions + 1, dimensions + 1)
    count = max(total[-1, -1], 1)
    mean = total[-1, :-1] / count
    return np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))[1][:, ::-1]


def _rotated(x: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leading rotated coordinates and the length of the rest."""
    turned = x.astype(np.float64) @ axes
    return turned[:, :LEADING], np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))


def _exact(x: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    return ((x.astype(np.int64) - centroid) ** 2).sum(axis=1)


def nearest(x: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row of ``x`` (the first on ties) and the squared distance."""
    centre_lead, centre_rest = _rotated(centroids, axes)
    bound = ((lead[:, None, :] - centre_lead[None]) ** 2).sum(axis=2) + (rest[:, None] - centre_rest) ** 2
    # Rounding in the rotation may raise a bound by far less than this.
    size = (lead**2).sum(axis=1) + rest**2
    bound -= 1e-9 * (size[:, None] + (centre_lead**2).sum(axis=1) + centre_rest**2) + 1e-6
    guess = bound.argmin(axis=1)
    best = ((x.astype(np.int64) - centroids[guess]) ** 2).sum(axis=1)
    number = guess.copy()
    for k in range(len(centroids)):
        rows = np.flatnonzero((bound[:, k] <= best) & (guess != k))
        distance = _exact(x[rows], centroids[k])
        better = (distance < best[rows]) | ((distance == best[rows]) & (k < number[rows]))
        best[rows[better]], number[rows[better]] = distance[better], k
    return number, best


def _assigner(centroids: np.ndarray, axes: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            if len(batch):
                x, lead = _matrix(batch["whole"], np.int32), _matrix(batch["lead"], np.float64)
                yield batch, x, *nearest(x, lead, batch["rest"].to_numpy(), centroids, axes)

    return assign


def _moved(vectors: DataFrame, centroids: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floor of the exact mean; empty ones stay."""
    assign, (k, dimensions) = _assigner(centroids, axes), centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, dimensions + 1), dtype=np.int64)
        for _, x, number, _ in assign(batches):
            for cluster in np.unique(number):
                members = x[number == cluster]
                total[cluster, :-1] += members.sum(axis=0, dtype=np.int64)
                total[cluster, -1] += len(members)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "value": total.ravel()})

    found = vectors.mapInArrow(sums, "cell bigint, value bigint").groupBy("cell").agg(F.sum(F.col("value").cast("decimal(38,0)")))
    total = [0] * (k * (dimensions + 1))
    for cell, value in found.collect():
        total[cell] = int(value)
    rows = [total[at : at + dimensions + 1] for at in range(0, len(total), dimensions + 1)]
    return np.array([[v // row[-1] for v in row[:-1]] if row[-1] else old for row, old in zip(rows, centroids.tolist())], dtype=np.int64)


def clustered(
    vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1
) -> tuple[DataFrame, list[list[int]]]:
    """Assign vectors (vec_id, embedding) to ``k`` centroids after ``rounds`` of moving them.

    The first centroids are the vectors with the smallest digests of seed and
    vec_id.  Returns one row for each usable vector with ``cluster`` and the
    squared ``distance`` in whole numbers, and the centroids; a table without
    usable vectors gives no rows and no centroids.  Repeated rows count as
    often as they occur, and fewer than ``k`` vectors give fewer centroids.
    """
    whole = stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(digest, "whole").limit(k).select("whole").collect()
    if not first:
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), []
    centroids = np.array([row["whole"] for row in first], dtype=np.int64)
    axes = principal_axes(whole, dimensions)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                lead, rest = _rotated(_matrix(batch["whole"], np.int32), axes)
                ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * lead.shape[1])
                columns = [batch["vec_id"], batch["whole"], pa.ListArray.from_arrays(ends, pa.array(lead.ravel())), pa.array(rest)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "whole", "lead", "rest"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    turned = stored(whole.mapInArrow(rotate, f"vec_id {kind}, whole array<int>, lead array<double>, rest double"), "rotated-vectors")
    for _ in range(rounds):
        centroids = _moved(turned, centroids, axes)
    assign = _assigner(centroids, axes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, number, distance in assign(batches):
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return stored(turned.mapInArrow(place, f"vec_id {kind}, cluster int, distance bigint"), "clustered-vectors"), centroids.tolist()


def _by_cluster(values: list, kind: str) -> Column:
    return F.lit(values or [None]).cast(f"array<{kind}>")[F.col("cluster")]


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding, with the distance to its centroid, the sums of distances, and a digest of the centroid."""
    rows, centroids = clustered(read(spark, root, "embeddings"))
    sums = {row["cluster"]: row["distance"] for row in rows.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids]
    return rows.select(
        "vec_id", "cluster", "distance",
        _by_cluster([sums.get(k, 0) for k in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("bigint").alias("inertia"),
        _by_cluster(digests, "string").alias("centroid_sha256"),
    )
