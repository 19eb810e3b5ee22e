"""Clusters and codes of vectors and subword ids against plain one-row-at-a-time versions."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from martlet.llm import centroids, codes, subwords
from martlet.llm.packing import SPLIT_PATTERN
from tests.llm.rows import DOC_COLUMNS, documents, odd_documents

VECTORS = "vec_id long, embedding array<float>, label int, id string, row string"


def vectors(spark, dims: int, count: int = 400):
    """Vectors around a few points, with copies, ties and unusable rows."""
    rng = np.random.default_rng(dims)
    points = rng.normal(size=(5, dims))
    rows = [(i, (points[i % 5] + rng.normal(scale=0.3, size=dims)).tolist(), i % 3 or None)
            for i in range(count)]
    rows += [(1000 + i, [0.5] * dims, 1) for i in range(60)]  # copies of one vector
    rows += [(1000, [0.5] * dims, 1), (None, [0.25] * dims, None), (2000, None, 1),
             (2001, [float("nan")] + [0.0] * (dims - 1), 1),
             (2002, [float("-inf")] + [0.0] * (dims - 1), 1), (2003, [None] * dims, 2),
             (2004, [3e38] + [0.0] * (dims - 1), 2)]
    return spark.createDataFrame([(*row, "x", "y") for row in rows], VECTORS)


def plain_rows(df, scale: int, limit: int):
    rows = [(r.vec_id, r.label, r.embedding) for r in df.collect()]
    good = [r for r in rows if r[2] and all(x is not None and np.isfinite(x) for x in r[2])]
    return good, np.array([[max(min(int(np.floor(scale * x)), limit), -limit) for x in r[2]]
                           for r in good], dtype=np.int64)


def nearest(rows, centres):
    distances = ((rows[:, None, :] - centres[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def moved(rows, centres, rounds):
    for _ in range(rounds):
        own, _ = nearest(rows, centres)
        for c in set(own.tolist()):
            centres[c] = [int(x) // int((own == c).sum()) for x in rows[own == c].sum(axis=0)]
    return centres


@pytest.mark.parametrize("dims", [1, 6, 64])
def test_clusters_equal_plain_k_means(spark, dims):
    df = vectors(spark, dims).repartition(5)
    found = centroids.cluster_vectors(df, 4, 3, F.col("vec_id") % 7, dimensions=dims)
    limit = int((2 ** 60 / dims) ** 0.5)
    good, rows = plain_rows(df, 1024, limit)
    first = sorted(range(len(good)), key=lambda i: (
        good[i][0] is not None, (good[i][0] or 0) % 7, good[i][0] or 0, rows[i].tolist()))[:4]
    centres = moved(rows, rows[first].copy(), 3)
    own, distances = nearest(rows, centres)
    assert found.centroids == centres.tolist()
    key = lambda r: (r[0] is not None, r)
    assert (sorted(map(tuple, found.rows.collect()), key=key)
            == sorted(((g[0], int(c), int(d)) for g, c, d in zip(good, own, distances)), key=key))


def test_boxes_rule_out_centroids_but_never_the_nearest():
    rng = np.random.default_rng(5)
    centres = rng.integers(-4000, 4000, size=(9, 3))
    rows = np.repeat(rng.integers(-4000, 4000, size=(40, 3)), 25, axis=0) + rng.integers(
        -200, 200, size=(1000, 3))
    starts = np.arange(0, 1000, 25)
    possible = centroids.candidates(np.minimum.reduceat(rows, starts),
                                    np.maximum.reduceat(rows, starts), centres)
    own, _ = nearest(rows, centres)
    assert possible[np.arange(1000) // 25, own].all()
    assert possible.sum() < 2 * len(starts)


def test_curve_visits_neighbouring_cells():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    places = centroids.curve_places(grid, np.zeros(3, int), np.full(3, 7), bits=3)
    assert len(set(places)) == 512
    walk = grid[np.argsort(np.array(places, dtype=object))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("dims", [8, 20, 64])
def test_codes_equal_plain_codebooks(spark, dims):
    df = vectors(spark, dims).repartition(5)
    found = codes.encode_vectors(df, parts=4, entries=6, rounds=3)
    length = dims // 4
    width = 1 << (length - 1).bit_length()
    good, rows = plain_rows(df, 4096, (1 << 30) // width)
    first = sorted(range(len(good)), key=lambda i: (good[i][0] is not None, good[i][0] or 0,
                                                    rows[i].tolist()))[:6]
    digits, errors = [""] * len(good), np.zeros(len(good), dtype=np.int64)
    for part in range(4):
        own_rows = rows[:, part * length:(part + 1) * length]
        book = moved(own_rows, own_rows[first].copy(), 3)
        assert found.books[part] == book.tolist()
        own, distances = nearest(own_rows, book)
        digits = [d + f"{c:02x}" for d, c in zip(digits, own)]
        errors += distances
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, found.rows.collect()), key=key) == sorted(
        ((g[0], g[1], d, int(e)) for g, d, e in zip(good, digits, errors)), key=key)


def test_short_vectors_count_as_followed_by_zeros(spark):
    rows = [(1, [1.0] * 4), (2, [1.0] * 3), (3, []), (4, [1.0] * 3 + [0.0])]
    df = spark.createDataFrame([(*r, None, "", "") for r in rows], VECTORS)
    found = {r.vec_id: r.code for r in codes.encode_vectors(df, parts=2, entries=4).rows.collect()}
    assert found[2] == found[4] and len(set(found.values())) == 3


def test_empty_tables_give_empty_results(spark):
    none = vectors(spark, 8).limit(0)
    clustered = centroids.cluster_vectors(none, 4, 2, F.col("vec_id"), dimensions=8)
    encoded = codes.encode_vectors(none)
    assert clustered.centroids == [] and clustered.rows.count() == 0
    assert encoded.rows.count() == 0 and encoded.rows.columns == ["vec_id", "label", "code",
                                                                  "error"]
    assert subwords.encode_texts(documents(spark, 5).limit(0)).collect() == []


def plain_encoder() -> tiktoken.Encoding:
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY)
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks=subwords.token_ranks(path))


def test_ids_equal_the_encoders_and_decode_to_the_text(spark):
    docs = documents(spark, 60).union(odd_documents(spark)).repartition(4)
    ids = subwords.encode_texts(docs, chunk_chars=3000, slice_chars=800, part_words=200)
    found = ids.withColumn("bytes", subwords.decoded_bytes(F.col("ids"))).collect()
    plain = plain_encoder()
    texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
    order = lambda row: (row[0] is not None, row)
    assert sorted(((r.doc_id, r.ids, bytes(r["bytes"])) for r in found), key=order) == sorted(
        ((i, plain.encode_ordinary(t), t.encode()) for i, t in texts), key=order)


def test_words_are_cut_as_the_split_pattern_cuts_them():
    rng = random.Random(7)
    pieces = [" ", "  ", "\n", "\t", "'", "'s", "'re", "'v", "'ll", "l", "s", "a", "é", "中", "1",
              "٣", "!", "?", " ", "\x1c", "\xa0", "\U0001f600", "࢏", "ǅ", "'S"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(20_000)]
    path = os.path.join(os.environ["TOKENIZER_DIR"], subwords.VOCABULARY)
    words, lengths = subwords.split_texts(texts, path)
    plain, whole = plain_encoder(), subwords._word_encoder(path)
    ids = [whole.encode_ordinary(word.decode()) for word in words.to_pylist()]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    for text, start, end in zip(texts, starts, starts[1:]):
        assert [i for word in ids[start:end] for i in word] == plain.encode_ordinary(text)


def test_a_million_spaces_are_encoded(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000 + "x"), (2, "a" * 300_000)],
                                 DOC_COLUMNS.split(", lang")[0])
    found = subwords.encode_texts(docs).withColumn(
        "size", F.length(subwords.decoded_bytes(F.col("ids"))))
    assert {r.doc_id: r.size for r in found.collect()} == {1: 1_000_001, 2: 300_000}
