"""Short codes for vectors: each part of a vector becomes the number of its codebook's nearest entry.

Parts and entries are compared by their Walsh-Hadamard coefficients, which keep squared
distances up to a constant factor. The first coefficients, in order of their sign changes, carry
most of a smooth part's size, so adding squared differences in that order soon rules out most
entries: one whose sum so far exceeds the whole distance of another cannot be nearest. Everything
is computed in whole numbers, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import stored
from martlet.llm.vectors import (SUMS, add_groups, all_finite, group_sums, lists, matrix, scaled,
                                 sums_row)

# Parts that are compared at once.
BLOCK = 1 << 14


def sequency_matrix(width: int) -> np.ndarray:
    """Walsh-Hadamard matrix of a power of two, its rows ordered by their sign changes."""
    rows = np.ones((1, 1), dtype=np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows, axis=1) != 0).sum(axis=1))]


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; of equals the first.

    Both are given by their coefficients in order of sign changes.
    """
    width = parts.shape[1]
    every = np.arange(len(parts))
    # The entry nearest in the first coefficients gives a distance that others must not exceed.
    lead = max(width // 4, 1)
    sums = np.zeros((len(parts), len(entries)), dtype=np.int64)
    for i in range(lead):
        sums += (parts[:, i, None] - entries[:, i]) ** 2
    guess = sums.argmin(axis=1)
    bound = ((parts - entries[guess]) ** 2).sum(axis=1)
    rows, numbers = np.nonzero(sums <= bound[:, None])
    found = sums[rows, numbers]
    for i in range(lead, width):
        found += (parts[rows, i] - entries[numbers, i]) ** 2
        left = found <= bound[rows]
        rows, numbers, found = rows[left], numbers[left], found[left]
    distances = np.full(sums.shape, np.iinfo(np.int64).max)
    distances[rows, numbers] = found
    near = distances.argmin(axis=1)
    return near, distances[every, near] // width


def _nearest(rows: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers and squared distances of all parts of some vectors."""
    cut = rows.reshape(len(rows), len(books), -1)
    found = [nearest_entries(cut[:, i], book) for i, book in enumerate(books)]
    return np.stack([n for n, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    step = max(BLOCK // parts, 1)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def _sum_entries(books: np.ndarray):
    parts, entries, width = books.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(parts * entries, dtype=np.int64)
        sums = np.zeros((parts * entries, width), dtype=np.int64)
        for batch in _slices(batches, parts):
            rows = matrix(batch.column(0))
            numbers, _ = _nearest(rows, books)
            add_groups((numbers + np.arange(parts) * entries).ravel(), rows.reshape(-1, width),
                       counts, sums)
        yield sums_row(counts, sums)

    return add


@dataclass(frozen=True)
class Codes:
    """``rows`` with id, label, ``code`` and ``error``; codebooks by part, entry, position."""

    rows: DataFrame
    books: list[list[list[int]]]


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                   scale: int = 4096, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label") -> Codes:
    """Learn a codebook for each of ``parts`` equal parts and encode every vector.

    ``code`` has two hexadecimal digits for each part, in order, and ``error`` is the squared
    distance of the vector to what the code stands for. Vectors that are NULL or have NULL or
    non-finite components are left out. Components count as whole numbers: times ``scale`` and
    rounded down; numbers too large for exact distances (2**27 and more with parts of up to 8
    components) count as the largest that is not. Vectors whose length is not that of the
    longest, or no multiple of ``parts``, count as followed by zeros. The codebooks start from
    the vectors with the smallest ids; each of the ``rounds`` moves their entries to the mean of
    their parts, rounded down, and leaves those without parts. Repeated rows count each. With
    fewer vectors than entries the codebooks are shorter, and an empty table has none.
    """
    kept = vectors.where(all_finite(F.col(vector_column))).select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"),
        F.col(vector_column).alias("vector"))
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(-(-longest // parts), 1)
    width = 1 << (length - 1).bit_length()
    turn = sequency_matrix(width)
    limit = (1 << 30) // width
    kept = kept.select("id", "label", scaled(F.col("vector"), scale, limit).alias("row"))

    @F.arrow_udf("array<long>")
    def coefficients(rows: pa.Array) -> pa.Array:
        sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
        padded = np.zeros((len(rows), parts * length), dtype=np.int64)
        padded[np.arange(parts * length) < sizes[:, None]] = rows.flatten().to_numpy()
        cut = padded.reshape(-1, length) @ turn[:, :length].T
        return lists(cut.reshape(len(rows), parts * width))

    start = kept.orderBy("id", "row").limit(entries).select(coefficients("row").alias("row"))
    books = np.array([r.row for r in start.collect()], dtype=np.int64)
    books = books.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    turned = stored(kept.select("id", "label", coefficients("row").alias("row")), "coefficients")
    for _ in range(rounds):
        moved = group_sums(turned.select("row").mapInArrow(_sum_entries(books), SUMS))
        for number, (count, sums) in moved.items():
            # The transform is its own inverse, up to the factor of its width.
            plain = [int(x) // width // count for x in turn.T.astype(object) @ sums]
            books[divmod(number, books.shape[1])] = turn[:, :length] @ np.array(plain[:length])

    @F.arrow_udf("struct<code: string, error: long>")
    def code(rows: pa.Array) -> pa.Array:
        found = [_nearest(matrix(b.column(0)), books) for b in _slices(
            [pa.RecordBatch.from_arrays([rows], ["row"])], parts)]
        digits = [bytes(row).hex() for n, _ in found for row in n.astype(np.uint8)]
        errors = np.concatenate([np.zeros(0, np.int64), *(d.sum(axis=1) for _, d in found)])
        return pa.StructArray.from_arrays([pa.array(digits, pa.string()), pa.array(errors)],
                                          ["code", "error"])

    plain = (books @ turn)[:, :, :length] // width
    return Codes(turned.select(F.col("id").alias(id_column), F.col("label").alias(label_column),
                               code("row").alias("found"))
                 .select(id_column, label_column, "found.code", "found.error"), plain.tolist())
