"""Quality score by nearest-neighbour voting in a latent-semantic space.

Terms are words, three-character patterns of a text's shape (letters, digits, white space and each
kind of punctuation) and words that repeat the one before. All terms count: words and patterns are
hashed into columns of their own, and a column's terms share its weight. A bounded sample of labelled
documents gives the term weights, a truncated singular value decomposition and the labelled
vectors, which are broadcast. Every document is then compared with all of them, in blocks of
exact cosine products, and its nearest neighbours vote with a power of their similarity.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import put_back, set_aside

# Most labelled documents that are fitted and broadcast.
SAMPLE_ROWS = 6000
PATTERN_COLUMNS = 2048
WORD_COLUMNS = 2048
# Weight of words beside patterns. Words tell topics apart too, which are no sign of quality.
WORD_WEIGHT = 0.5
DIMENSIONS = 64
NEIGHBOURS = 15
# Votes are similarities to this power, so that a rare kind of document is not outvoted by many
# that resemble it less. Both numbers come from cross-validation over labelled documents.
SHARPNESS = 8
# Documents compared at once, and characters whose patterns are counted at once.
BLOCK_DOCS = 512
BLOCK_CHARS = 1 << 20


def _character_kinds() -> np.ndarray:
    """Kind of each byte: letters, digits and non-ASCII share one, the rest stand alone."""
    kinds = np.zeros(256, dtype=np.int32)
    alone = 4
    for byte in range(128):
        char = chr(byte)
        if char.islower():
            kinds[byte] = 0
        elif char.isupper():
            kinds[byte] = 1
        elif char.isdigit():
            kinds[byte] = 2
        elif char.isprintable() or char == "\n":
            kinds[byte] = alone
            alone += 1
        else:
            kinds[byte] = 3
    return kinds


KINDS = _character_kinds()
N_KINDS = int(KINDS.max()) + 1
PATTERNS = N_KINDS ** 3
# Column of each pattern, then of words, then of repeated words.
PATTERN_COLUMN = np.arange(PATTERNS) * 2_654_435_761 % (1 << 32) * PATTERN_COLUMNS >> 32
REPEATED_WORD = PATTERN_COLUMNS + WORD_COLUMNS
COLUMNS = REPEATED_WORD + 1


def term_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Columns of a whole text's terms in ascending order, and how many terms each has."""
    text = text or b""
    patterns_seen = np.zeros(PATTERNS, dtype=np.int64)
    for start in range(0, max(len(text) - 2, 0), BLOCK_CHARS):
        kinds = KINDS[np.frombuffer(text[start:start + BLOCK_CHARS + 2], dtype=np.uint8)]
        patterns = (kinds[:-2] * N_KINDS + kinds[1:-1]) * N_KINDS + kinds[2:]
        patterns_seen += np.bincount(patterns, minlength=PATTERNS)
    total = np.zeros(COLUMNS, dtype=np.int64)
    used = np.flatnonzero(patterns_seen)
    np.add.at(total, PATTERN_COLUMN[used], patterns_seen[used])
    words = text.lower().split()
    for word, count in Counter(words).items():
        total[PATTERN_COLUMNS + zlib.crc32(word) % WORD_COLUMNS] += count
    total[REPEATED_WORD] = sum(map(eq, words, words[1:]))
    terms = np.flatnonzero(total)
    return terms, total[terms]


@dataclass
class NeighbourModel:
    """Term weights, latent axes and the labelled vectors."""

    weights: np.ndarray   # inverse document frequency of each column
    axes: np.ndarray      # columns by dimensions
    vectors: np.ndarray   # labelled documents by dimensions, unit length
    labels: np.ndarray
    prior: float          # share of label 1, the score of a text without known terms

    def rows(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Weighted term rows of unit length."""
        out = np.zeros((len(counted), len(self.weights)), dtype=np.float32)
        for row, (columns, counts) in zip(out, counted):
            row[columns] = np.log1p(counts)
        out *= self.weights
        length = np.linalg.norm(out, axis=1, keepdims=True)
        out /= np.where(length > 0, length, 1)
        return out

    def scores(self, texts: list[bytes | None], neighbours: int) -> np.ndarray:
        """Share of the nearest neighbours' votes that falls on label 1."""
        out = np.full(len(texts), self.prior)
        k = min(neighbours, len(self.labels))
        for start in range(0, len(texts) if k else 0, BLOCK_DOCS):
            counted = [term_counts(t) for t in texts[start:start + BLOCK_DOCS]]
            cosines = _unit(self.rows(counted) @ self.axes) @ self.vectors.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 0).astype(float)
            votes **= SHARPNESS
            total = votes.sum(axis=1)
            share = (votes * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1)
            out[start:start + BLOCK_DOCS] = np.where(total > 0, share, self.prior)
        return np.clip(out, 0.0, 1.0)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _latent_axes(blocks: Callable[[], Iterable[np.ndarray]], n_rows: int) -> np.ndarray:
    """The main right singular vectors, by repeated multiplication of a fixed random start.

    ``blocks`` gives the rows block by block, anew for each pass.
    """
    size = min(DIMENSIONS, n_rows, COLUMNS)
    found = np.random.default_rng(0).standard_normal((COLUMNS, 2 * size))
    for _ in range(8):
        found, _ = np.linalg.qr(sum(b.T @ (b @ found) for b in blocks()))
    _, _, turned = np.linalg.svd(np.concatenate([b @ found for b in blocks()]), full_matrices=False)
    return np.ascontiguousarray((found @ turned.T)[:, :size], dtype=np.float32)


def fit(counted: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> NeighbourModel:
    """Fit the latent space on labelled documents.

    Only a block of documents at a time has a number for every column; together they would take
    hundreds of megabytes.
    """
    in_docs = np.zeros(COLUMNS, dtype=np.int64)
    for columns, _ in counted:
        in_docs[columns] += 1
    weights = (np.log((1 + len(labels)) / (1 + in_docs)) + 1).astype(np.float32)
    weights[PATTERN_COLUMNS:REPEATED_WORD] *= WORD_WEIGHT
    known = np.array(labels, dtype=float)
    model = NeighbourModel(weights, np.zeros((COLUMNS, 0), np.float32),
                           np.zeros((len(labels), 0), np.float32), known,
                           float(known.mean()) if len(known) else 0.5)

    def blocks() -> Iterator[np.ndarray]:
        for start in range(0, len(counted), BLOCK_DOCS):
            yield model.rows(counted[start:start + BLOCK_DOCS])

    if len(labels):
        model.axes = _latent_axes(blocks, len(counted))
        model.vectors = _unit(np.concatenate([b @ model.axes for b in blocks()]))
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
          text_column: str = "text", label_column: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> NeighbourModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has the id and a 0/1 label; rows with a NULL in either are left out. Without
    any labelled document every score is 0.5.
    """
    chosen = (labels.select(F.col(id_column).alias("_id"),
                            F.col(label_column).cast("int").alias("_label"))
              .dropna().orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows))

    @F.arrow_udf("struct<terms: array<int>, counts: array<long>>")
    def terms_of(texts: pa.Array) -> pa.Array:
        found = [term_counts(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([t.astype(np.int32) for t, _ in found], pa.list_(pa.int32())),
             pa.array([c for _, c in found], pa.list_(pa.int64()))], ["terms", "counts"])

    # The sample's ids and labels are bounded by sample_rows.
    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
            .join(F.broadcast(chosen), "_id")
            .select("_id", "_label", terms_of(F.col("_text").cast("binary")).alias("found"))
            .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample_rows)
            .select("_label", "found.terms", "found.counts").toArrow().combine_chunks())
    # Arrow keeps the numbers packed; as Python objects they would take several times the memory.
    counted = [(r.values.to_numpy(), n.values.to_numpy())
               for terms, counts in zip(rows["terms"].chunks, rows["counts"].chunks)
               for r, n in zip(terms, counts)]
    return fit(counted, rows["_label"].to_pylist())


def quality_score(text: Column, model: NeighbourModel, spark,
                  neighbours: int = NEIGHBOURS) -> Column:
    """Score of each whole text from 0 to 1; NULL and empty texts get the labels' mean.

    The model is broadcast; its size is bounded by the sample's rows times the dimensions.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts.to_pylist(), neighbours), type=pa.float64())

    return scores.asNondeterministic()(text.cast("binary"))  # so that a filter reuses it


def drop_poor(docs: DataFrame, model: NeighbourModel, least: float, text_column: str = "text"
              ) -> DataFrame:
    """The documents that score ``least`` or more; columns stay as they are."""
    rows, (text,) = set_aside(docs, text_column)
    scored = rows.withColumn("score", quality_score(F.col(text), model, docs.sparkSession))
    return put_back(scored.where(F.col("score") >= least), docs.columns)
