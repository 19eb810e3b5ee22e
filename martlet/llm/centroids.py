"""K-means over integer vectors, with blocks of near vectors that rule out centroids.

Vectors are sorted along a Hilbert curve and cut into blocks, each with the lowest and highest
value of every component. The distances from such a box to the centroids bound those of all its
vectors and so name the block's candidates, which are then compared exactly. A block with a single
candidate adds its stored sums and reads no vector. All arithmetic is on whole numbers, so
results do not depend on the order or place of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import stored
from martlet.llm.vectors import (SUMS, add_groups, all_finite, group_sums, lists, matrix, scaled,
                                 sums_row)

# Vectors of one block.
BLOCK = 256
# Bits of each component that place a vector on the curve.
CURVE_BITS = 4
# Blocks that are compared with the centroids at once.
BLOCKS_AT_ONCE = 256


def curve_places(values: np.ndarray, low: np.ndarray, high: np.ndarray,
                 bits: int = CURVE_BITS) -> list[bytes]:
    """Places of vectors on a Hilbert curve through the box from ``low`` to ``high``.

    Components become cells of ``2 ** bits`` steps, which are turned into the bits of the place
    (Skilling, "Programming the Hilbert curve", 2004).
    """
    steps = np.maximum(high - low, 1)
    cells = ((values - low) * ((1 << bits) - 1) // steps).astype(np.uint32).T.copy()
    dims = len(cells)
    for bit in range(bits - 1, 0, -1):
        below = np.uint32((1 << bit) - 1)
        for i in range(dims):
            inverted = (cells[i] >> np.uint32(bit)) & np.uint32(1) == 1
            swapped = np.where(inverted, np.uint32(0), (cells[0] ^ cells[i]) & below)
            cells[0] ^= np.where(inverted, below, swapped)
            cells[i] ^= swapped
    for i in range(1, dims):
        cells[i] ^= cells[i - 1]
    turned = np.zeros_like(cells[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((cells[-1] >> np.uint32(bit)) & np.uint32(1) == 1,
                           np.uint32((1 << bit) - 1), np.uint32(0))
    cells ^= turned
    planes = [(cells >> np.uint32(bit)) & np.uint32(1) for bit in range(bits - 1, -1, -1)]
    return [place.tobytes() for place in np.packbits(np.concatenate(planes).T.astype(np.uint8),
                                                     axis=1)]


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    peak = max(int(np.abs(rows).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * peak * peak * rows.shape[1] < 1 << 53:  # floats then hold every sum exactly
        rows, centroids = rows.astype(float), centroids.astype(float)
    found = ((rows * rows).sum(axis=1)[:, None] + (centroids * centroids).sum(axis=1)
             - 2 * (rows @ centroids.T))
    return found.astype(np.int64)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be nearest to a vector of each block, from the blocks' boxes.

    All are compared with the centroid nearest to the box's middle. How much farther another
    one is changes linearly through the box, so its least value lies in a corner. A centroid
    that is farther even there is left out.
    """
    middle = (low + high) / 2
    near = np.argmin((middle ** 2).sum(axis=1)[:, None] - 2 * (middle @ centroids.T)
                     + (centroids.astype(float) ** 2).sum(axis=1), axis=1)
    lengths = (centroids * centroids).sum(axis=1)
    apart = centroids - centroids[near][:, None, :]
    corner = np.maximum(apart * low[:, None, :], apart * high[:, None, :]).sum(axis=2)
    return lengths - lengths[near][:, None] - 2 * corner <= 0


def assign(block: np.ndarray, possible: np.ndarray, centroids: np.ndarray
           ) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equals the first."""
    numbers = np.flatnonzero(possible)
    distances = squared_distances(block, centroids[numbers])
    near = distances.argmin(axis=1)
    return numbers[near], distances[np.arange(len(block)), near]


def _cut_into_blocks(size: int):
    """Blocks of neighbouring vectors, with their boxes and sums."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, values = batch.column(0), matrix(batch.column(1))
            starts = np.arange(0, len(values), size)
            if not len(starts):
                continue
            offsets = pa.array(np.append(starts, len(values)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(offsets, ids),
                 pa.ListArray.from_arrays(offsets, batch.column(1)),
                 lists(np.minimum.reduceat(values, starts)),
                 lists(np.maximum.reduceat(values, starts)),
                 lists(np.add.reduceat(values, starts))], ["ids", "rows", "low", "high", "total"])

    return cut


def _blocks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """Each block of a task: its row of the batch, its vectors and its possible centroids."""
    for whole in batches:
        for start in range(0, whole.num_rows, BLOCKS_AT_ONCE):
            batch = whole.slice(start, BLOCKS_AT_ONCE)
            low, high = (matrix(batch.column(name)) for name in ("low", "high"))
            yield batch, candidates(low, high, centroids)


def _sum_clusters(centroids: np.ndarray):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, dtype=np.int64)
        counts = np.zeros(len(centroids), dtype=np.int64)
        for batch, possible in _blocks(batches, centroids):
            totals, rows = matrix(batch.column("total")), batch.column("rows")
            sizes = rows.value_lengths().to_numpy()
            alone = possible.sum(axis=1) == 1
            np.add.at(sums, possible[alone].argmax(axis=1), totals[alone])
            np.add.at(counts, possible[alone].argmax(axis=1), sizes[alone])
            for i in np.flatnonzero(~alone):
                values = matrix(rows[i].values)
                clusters, _ = assign(values, possible[i], centroids)
                add_groups(clusters, values, counts, sums)
        yield sums_row(counts, sums)

    return add


def _label_rows(centroids: np.ndarray):
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, possible in _blocks(batches, centroids):
            found = [assign(matrix(rows.values), mask, centroids)
                     for rows, mask in zip(batch.column("rows"), possible)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").flatten(),
                 pa.array(np.concatenate([c for c, _ in found]).astype(np.int32)),
                 pa.array(np.concatenate([d for _, d in found]))], ["id", "cluster", "distance"])

    return label


@dataclass(frozen=True)
class Clustering:
    """``rows`` with id, ``cluster`` and squared ``distance``, and the final centroids."""

    rows: DataFrame
    centroids: list[list[int]]


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, first: Column,
                    id_column: str = "vec_id", vector_column: str = "embedding",
                    dimensions: int = 64, scale: int = 1024) -> Clustering:
    """Assign every vector to the nearest of ``clusters`` centroids, moved ``rounds`` times.

    Vectors of other lengths than ``dimensions`` and those with NULL or non-finite components
    are left out. Components count as whole numbers: times ``scale`` and rounded down. Numbers
    too large for exact distances (2**27 and more at 64 dimensions) count as the largest that
    is not. The centroids start as the vectors with the
    smallest values of ``first``, and each moves to the mean of its vectors, rounded down; one
    without vectors stays. Of equally near centroids the first wins. Repeated rows count each.
    With fewer vectors than clusters there are fewer centroids, and an empty table has none.
    """
    limit = int((2 ** 60 / dimensions) ** 0.5)
    vector = F.col(vector_column)
    kept = stored(vectors.where(all_finite(vector) & (F.size(vector) == dimensions)).select(
        F.col(id_column).alias("id"), scaled(vector, scale, limit).alias("row"),
        first.alias("first")), "whole-vectors")
    start = kept.orderBy("first", "id", "row").limit(clusters).collect()
    id_type = kept.schema["id"].dataType.simpleString()
    centroids = np.array([r.row for r in start], dtype=np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return Clustering(kept.select("id", F.lit(0).alias("cluster"),
                                      F.lit(0).cast("long").alias("distance")
                                      ).withColumnRenamed("id", id_column), [])

    ends = kept.agg(*[F.array(*[end(F.col("row")[i]) for i in range(dimensions)])
                      for end in (F.min, F.max)]).first()
    low, high = map(np.array, ends)

    @F.arrow_udf("binary")
    def place(rows: pa.Array) -> pa.Array:
        return pa.array(curve_places(matrix(rows), low, high), pa.binary())

    # Copies of one vector are told apart by their ids, so that they may fill many partitions.
    blocks = stored(
        kept.select("id", "row", place("row").alias("place")).repartitionByRange("place", "id").sortWithinPartitions("place", "id")
        .select("id", "row").mapInArrow(
            _cut_into_blocks(BLOCK),
            f"ids array<{id_type}>, rows array<array<long>>, low array<long>, high array<long>, "
            "total array<long>"), "vector-blocks")
    for _ in range(rounds):
        moved = group_sums(blocks.mapInArrow(_sum_clusters(centroids), SUMS))
        for number, (count, sums) in moved.items():
            centroids[number] = [total // count for total in sums]
    rows = blocks.select("ids", "rows", "low", "high").mapInArrow(
        _label_rows(centroids), f"id {id_type}, cluster int, distance long")
    return Clustering(rows.withColumnRenamed("id", id_column), centroids.tolist())
