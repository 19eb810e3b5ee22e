"""Near-duplicates, source mix, shards, packing: small built rows against brute force."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.llm import (components, extraction, hosts, mixing, packing, quality, rules, sharding,
                         simhash)
from tests.llm.rows import DOC_COLUMNS, documents, odd_documents


def _groups(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (7, 7)]
    found = {r.node: r.root for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 90, 90: 90}


def test_near_links_match_all_pairs_within_two_bits(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(200)}
    for seed in list(prints)[:60]:  # chains and dense groups around some of them
        for _ in range(rng.randint(1, 6)):
            seed ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(seed)
    nodes = [int(np.uint64(p).astype(np.int64)) for p in prints]
    rows = spark.createDataFrame([(n,) for n in nodes], "fp long")
    links = [(r.a, r.b) for r in simhash.near_links(rows).collect()]
    bits = lambda a, b: ((a ^ b) & (2 ** 64 - 1)).bit_count()
    expected = [(a, b) for a in nodes for b in nodes if a < b and bits(a, b) <= 2]
    assert all(0 < bits(a, b) <= 2 for a, b in links)
    assert _groups(links, nodes) == _groups(expected, nodes)


def test_near_duplicates_keep_one_document_of_a_group(spark):
    docs = odd_documents(spark)
    rows = simhash.near_duplicates(docs).collect()
    found = {(r.doc_id, r.component_id) for r in rows}
    assert {(1, 1), (2, 1), (4, 4), (5, 4), (6, 4)} <= found  # copies; NULL, empty and blank
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(7) == 2  # two texts with nothing in common under one id
    own = {fp: [r.doc_id for r in rows if r.component_fp == fp and r.doc_id is not None]
           for fp in {r.component_fp for r in rows}}
    assert sorted(i for i in ids if i is not None) == sorted(min(g) for g in own.values() if g)


def test_fingerprint_of_blocks_equals_one_pass(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(500)).encode()
    whole = simhash.text_fingerprint(text)
    monkeypatch.setattr(simhash, "BLOCK", 64)
    assert simhash.text_fingerprint(text) == whole != 0
    assert simhash.text_fingerprint(b"One TWO") == simhash.text_fingerprint(b" one\ttwo\n")


def test_targets_share_by_weight_up_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 600), ("b", 10), ("c", 300), (None, 90)],
                                  "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # b stops at 30; a, c and NULL share the other 970 by 1 : 3 : 1, where NULL stops at 270.
    assert found["b"] == 30
    assert found["a"] * 3 == pytest.approx(found["c"])
    assert found[None] == pytest.approx(found["a"])
    assert sum(found.values()) == pytest.approx(1000)


def test_mix_meets_each_budget_to_the_word(spark):
    docs = documents(spark, 300).unionByName(odd_documents(spark))
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    taken, target = {}, {}
    for r in rows:
        assert r.size == len((r.text or "").encode().split())
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 for s in taken)
    copies = mixing.mixed_documents(docs)
    assert copies.columns == docs.columns


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = documents(spark, 2000).unionByName(odd_documents(spark))
    rows = sharding.assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert 0.1 < sum(r.grown_shard == 3 for r in rows) / len(rows) < 0.3
    assert 0.4 < sum(r.shard == 2 for r in rows) / len(rows) < 0.6
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_open_sequences_close_the_fullest_first():
    room = packing.OpenSequences(capacity=10, limit=2)
    assert [room.place(n) for n in (4, 7, 5)] == [(0, 0), (1, 0), (0, 4)]
    assert room.place(8) == (2, 0)   # three open: the one with one place left closes
    assert room.place(3) == (1, 7)
    assert room.place(1) == (2, 8)


def test_packed_pieces_restore_every_document(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    docs = documents(spark, 60).unionByName(odd_documents(spark)).where("doc_id is not null") \
        .dropDuplicates(["doc_id"])
    pieces = packing.pack_documents(docs, folder, capacity=64, with_ids=True).collect()
    restored, places = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(restored.setdefault(p.doc_id, [])) and p.length == len(p.ids) <= 64
        assert p.piece == 0 or p.length == 64
        restored[p.doc_id] += p.ids
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert restored == {r.doc_id: own.encode(r.text or "", add_special_tokens=False).ids + [2]
                        for r in docs.collect()}
    for used in places.values():
        end = 0
        for offset, length in sorted(used):
            assert offset == end
            end += length
        assert end <= 64


# Names that the operators use for columns of their own.
TAKEN_NAMES = """id hash fp own_id own_hash copy copies component_id text_hash size source_size target
    taken repeats range key kept n_words host path rule verdict score _row _id _c _lang _source
    _host _path _of _rule _key _0 _1 _score symbols_per_word_low host_bound last_key a.b""".split()


def test_columns_of_any_name_stay_as_they_are(spark):
    plain = documents(spark, 40).select("doc_id", "text", "lang", "source")
    docs = plain.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name)
                               for name in TAKEN_NAMES])
    model = quality.train(docs, spark.createDataFrame([(1000, 1)], "doc_id long, quality int"))
    for step in (simhash.drop_near_duplicates, mixing.mixed_documents,
                 lambda d: rules.drop_rejected(d, min_words=10),
                 lambda d: quality.drop_poor(d, model, 0.3)):
        kept = step(docs)
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in TAKEN_NAMES)
    pages = docs.withColumnsRenamed({"text": "html", "source": "url"})
    for judged, added in ((mixing.mix_sources(docs), "taken"), (rules.apply_rules(docs), "kept"),
                          (hosts.judge_urls(pages, []), "verdict"),
                          (extraction.extract_text(pages), "text")):
        assert judged.columns.count(added) == 1
        assert all(r["_id"] == f"_id{r.doc_id}" for r in judged.collect())


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOC_COLUMNS)
    for result in (simhash.near_duplicates(none), simhash.drop_near_duplicates(none),
                   mixing.mix_sources(none), mixing.mixed_documents(none),
                   sharding.assign_shards(none, [1.0]), packing.pack_documents(none)):
        assert result.count() == 0
