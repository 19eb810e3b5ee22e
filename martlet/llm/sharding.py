"""Assign records to weighted shards by rendezvous hashing.

A record's key is hashed with every shard number and the best-scoring shard wins, so a
record's place depends on its key and the shards alone. A further shard only takes the
records for which it scores best; no record moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a shard that are numbered separately and then lined up.
RANGE_BITS = 12


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the winning shard; a shard's expected share follows its weight.

    Scores are ``-weight / ln(u)`` with ``u`` uniform in (0, 1) from the hash of key and
    shard number. NULL keys count as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("shards need weights above zero")
    known = F.coalesce(key.cast("string"), F.lit("\0null"))

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(known, F.lit(shard)), 12)
        uniform = (bits + F.lit(0.5)) / F.lit(float(2 ** 52))
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"),
                        F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def number_within(rows: DataFrame, group: str, spread: Column, name: str = "slot"
                  ) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of a hash.

    ``spread`` is a 64-bit hash of the row. Its leading bits cut each group into ranges that
    are counted first and numbered side by side, so that a group of any size is spread over
    many tasks.
    """
    ranged = rows.withColumns({"_spread": spread}).withColumn(
        "_range", F.shiftrightunsigned("_spread", 64 - RANGE_BITS))
    earlier = Window.partitionBy(group).orderBy("_range") \
                    .rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select(group, "_range",
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_range").orderBy("_spread")
    return (ranged.join(starts, [group, "_range"])
            .withColumn(name, (F.col("_start") + F.row_number().over(inside) - 1).cast("long"))
            .drop("_spread", "_range", "_start"))


def assign_shards(docs: DataFrame, weights: Sequence[float], key_column: str = "doc_id",
                  text_column: str = "text", added_weight: float = 1.0) -> DataFrame:
    """Place every record in a shard and number it there.

    Returns the key column, ``size`` (UTF-8 bytes of the text plus 16 for the record's
    frame), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard if one of
    ``added_weight`` were added. Other columns are left out. NULL texts have no bytes. Rows
    with the same key share a shard; NULL keys count as one key. An empty table gives an
    empty result.
    """
    key, text = F.col(key_column), F.col(text_column)
    rows = docs.select(
        key.alias(key_column),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, added_weight]).alias("grown_shard"))
    return number_within(rows, "shard", F.xxhash64(F.col(key_column), "text_crc32", "size"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float],
                 key_column: str = "doc_id", files_per_shard: int = 8) -> None:
    """Write the documents as Parquet, one ``shard=N`` folder for each shard.

    ``files_per_shard`` tasks share a shard; fails if the path exists.
    """
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]), F.lit(files_per_shard))
    (docs.withColumn("shard", rendezvous_shard(F.col(key_column), weights))
     .repartition(len(weights) * files_per_shard, "shard", part)
     .write.partitionBy("shard").parquet(path))
