"""Embeddings as exact integer vectors, and exact sums over groups of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_finite(vector: Column) -> Column:
    """Whether a vector is set and has neither NULL nor non-finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                    & (F.abs(x) != F.lit(float("inf"))))
    return vector.isNotNull() & F.coalesce(fine, F.lit(False))


def scaled(vector: Column, scale: int, limit: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers from -limit to limit."""
    return F.transform(vector.cast("array<double>"), lambda x: F.greatest(F.least(
        F.floor(F.greatest(F.least(x * scale, F.lit(2.0 ** 62)), F.lit(-2.0 ** 62))),
        F.lit(limit)), F.lit(-limit)))


def matrix(lists: pa.Array) -> np.ndarray:
    """Rows of an array column whose lists all have the same length."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def add_groups(groups: np.ndarray, rows: np.ndarray, counts: np.ndarray, sums: np.ndarray
               ) -> None:
    """Add rows to the counts and sums of their groups."""
    order = np.argsort(groups, kind="stable")
    found, starts = np.unique(groups[order], return_index=True)
    if len(found):
        counts[found] += np.diff(np.append(starts, len(groups)))
        sums[found] += np.add.reduceat(rows[order], starts, axis=0)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as an array column."""
    return pa.FixedSizeListArray.from_arrays(
        pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.from_numpy_dtype(rows.dtype)))


SUMS = "grp long, n long, sums array<long>"


def group_sums(partial: DataFrame) -> dict[int, tuple[int, list[int]]]:
    """Count and component sums of each group, from the ``grp, n, sums`` of every task.

    Groups and components are few, so their totals fit on the driver.
    """
    total = (partial.select("grp", "n", F.posexplode("sums").alias("at", "part"))
             .groupBy("grp", "at").agg(F.sum("n").alias("n"),
                                       F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")))
    found: dict[int, tuple[int, list[int]]] = {}
    for row in total.orderBy("grp", "at").collect():
        found.setdefault(row.grp, (row.n, []))[1].append(int(row.sum))
    return found


def sums_row(counts: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    """What a task adds to ``group_sums``, from the count and sums of every group."""
    used = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[used]), lists(sums[used])], ["grp", "n", "sums"])
