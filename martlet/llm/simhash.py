"""SimHash near-duplicates: fingerprints that differ in at most two bits are linked.

Fingerprints are compared through an embedding: the number of set bits in each of 32
two-bit segments. One differing bit changes one count by one, so the Manhattan distance of
two count vectors is a lower bound of the fingerprints' bit distance. The counts are laid
on a grid: 32 segments form six blocks, and vectors within distance two agree on at least
four of them. A fingerprint that shares no such cell with another has no near-duplicate;
for the rest, the exact check asks for a common value one bit away, which two fingerprints
have if and only if they differ in at most two bits. At most 65 fingerprints lie around one
value, so even a dense group of near copies never expands into all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlet.llm.common import put_back, set_aside, stored
from martlet.llm.components import connected_components

MAX_BITS = 2
HASH_SEED = 42
# Shingles that are hashed and counted at once; bounds the memory for very long texts.
BLOCK = 1 << 16
# Segments (of two bits) in each block of the grid.
BLOCK_SEGMENTS = (5, 5, 5, 5, 6, 6)


def text_fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    counts, total = np.zeros(64, dtype=np.int64), len(words) - width + 1
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + width - 1]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                           for shingle in zip(*(part[i:] for i in range(width)))],
                          dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of each whole text: a bit is set when most of its shingles' hashes set it.

    Lower-cases A to Z. A text shorter than a shingle is one shingle; a text without words,
    or NULL, has fingerprint 0.
    """
    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t, shingle_words) for t in texts.to_pylist()],
                        type=pa.int64())

    return of_texts(text.cast("binary"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def segment_counts(fp: Column) -> Column:
    """Bit counts of the 32 two-bit segments, packed in place into one 64-bit number."""
    low = F.lit(0x5555555555555555)
    odd, even = F.shiftrightunsigned(fp, 1).bitwiseAND(low), fp.bitwiseAND(low)
    return F.shiftleft(odd.bitwiseAND(even), 1).bitwiseOR(odd.bitwiseXOR(even))


def _grid_masks() -> list[int]:
    """Bits of every choice of four blocks."""
    blocks, start = [], 0
    for segments in BLOCK_SEGMENTS:
        blocks.append(((1 << 2 * segments) - 1) << start)
        start += 2 * segments
    return [_signed(sum(chosen)) for chosen in combinations(blocks, len(blocks) - MAX_BITS)]


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs within two bits.

    ``fingerprints`` has distinct numbers ``fp``. Instead of every pair around a common
    value, each member is linked with the smallest one.
    """
    counts = segment_counts(F.col("fp"))
    cells = fingerprints.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), counts.bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(_grid_masks())])).alias("at")).select("fp", "at.*")
    shared = (cells.groupBy("part", "cell")
              .agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
              .where("low != high").select("part", "cell"))
    close = cells.join(shared, ["part", "cell"], "left_semi").select("fp").distinct()
    around = close.select("fp", F.explode(F.array(
        F.col("fp"), *[F.col("fp").bitwiseXOR(F.lit(_signed(1 << bit))) for bit in range(64)]
    )).alias("middle"))
    groups = (around.groupBy("middle").agg(F.collect_list("fp").alias("members"))
              .where(F.size("members") > 1))
    return (groups.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
            .where("a != b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns the id column, ``text_hash``, ``fp``, ``component_id``, the smallest id among the
    documents that links of at most two bits reach, itself included, and ``component_fp``, the
    smallest fingerprint among them. The latter tells groups apart that share an id. Texts without words
    share fingerprint 0 and are linked like any other. Repeated rows each give a row; a NULL
    id never names a group unless all its ids are NULL. An empty table gives an empty result.
    """
    rows = stored(docs.select(F.col(id_column).alias("id"),
                              F.xxhash64(text_column).alias("text_hash"),
                              fingerprint(F.col(text_column), shingle_words).alias("fp")),
                  "fingerprints")
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct.select("fp")))
    linked = distinct.join(roots, F.col("fp") == F.col("node"))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    # Stored, so that the last join reads both sides plainly and Spark can split a
    # fingerprint that very many copies share.
    groups = stored(distinct.join(linked.join(lowest, "root").select("fp", "root", "group_id"), "fp",
                                  "left")
                    .select("fp", F.coalesce("group_id", "first_id").alias("component_id"),
                            F.coalesce("root", "fp").alias("component_fp")),
                    "groups")
    return rows.join(groups, "fp").select(F.col("id").alias(id_column), "text_hash", "fp",
                                          "component_id", "component_fp")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """Keep one document of each group: the one with the smallest id.

    Unrelated documents that share an id all stay. Of rows that repeat both id and text one
    stays. Columns stay as they are.
    """
    found = near_duplicates(docs, id_column, text_column, shingle_words)
    first = F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"),
                     F.col("text_hash").alias("hash"))
    chosen = found.groupBy("component_fp").agg(F.min(first).alias("_kept")).select("_kept.id", "_kept.hash")
    rows, (own_id, text) = set_aside(docs, id_column, text_column)
    rows = rows.withColumns({"own_id": F.col(own_id), "own_hash": F.xxhash64(text)})
    kept = rows.join(chosen, F.col("own_id").eqNullSafe(F.col("id"))
                     & (F.col("own_hash") == F.col("hash")), "left_semi")
    same = Window.partitionBy("own_id", "own_hash").orderBy("own_hash")
    return put_back(kept.withColumn("copy", F.row_number().over(same)).where("copy = 1"),
                    docs.columns)
