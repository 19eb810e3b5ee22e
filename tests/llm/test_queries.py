"""Every query on a small copy of the tables with NULLs, repeated rows and odd values."""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from martlet.llm import queries, rules
from martlet.llm.common import read


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    return [(r.doc_id, r.text or "") for r in read(spark, odd_dir, "documents").collect()]


def crc(value) -> int:
    return zlib.crc32(str(value if value is not None else "").encode())


def test_near_duplicate_groups(spark, odd_dir, docs):
    rows = queries.near_duplicate_groups(spark, odd_dir).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in docs)
    assert all(len(r.fingerprint) == 16 and r.component_id <= r.doc_id for r in rows)
    of_text = defaultdict(set)
    groups = dict((r.doc_id, r.component_id) for r in rows)
    for i, text in docs:
        of_text[text.lower()].add(groups[i])
    assert all(len(found) == 1 for found in of_text.values())


def test_source_mix(spark, odd_dir, docs):
    rows = queries.source_mix(spark, odd_dir).collect()
    assert len(rows) == len(docs) and all(0 <= r.taken <= 3 * r.size for r in rows)
    sources = {(r.source_size, r.target): 0 for r in rows}
    for r in rows:
        sources[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in sources.items())
    assert sum(target for _, target in sources) == pytest.approx(sum(r.size for r in rows))


def test_quality_scores(spark, odd_dir, docs):
    rows = queries.quality_scores(spark, odd_dir).collect()
    labels = {r.doc_id: r.quality for r in read(spark, odd_dir, "labels").collect()}
    assert len(rows) == len(docs)
    assert all(r.held_out == (crc(r.doc_id) % 5 == 0) and 0 <= r.score <= 1
               and r.predicted == int(r.score >= 0.3) for r in rows)
    judged = [(labels[r.doc_id], r.score) for r in rows
              if r.held_out and labels.get(r.doc_id) is not None]
    good, poor = ([s for label, s in judged if label == k] for k in (1, 0))
    assert sum(g > p for g in good for p in poor) > 0.9 * len(good) * len(poor)


def test_language_model_scores(spark, odd_dir, docs):
    rows = queries.language_model_scores(spark, odd_dir).collect()
    lines = [(i, [*t.encode().lower().split(), b"\n"]) for i, t in docs]
    counts = Counter(w for i, line in lines if crc(i) % 10 for w in line)
    total = sum(counts.values())
    share = lambda word: math.log10((counts[word] + 0.1) / (total + 0.1 * (len(counts) + 1)))
    expected = sorted((str(i), len(line), sum(w in counts for w in line), sum(map(share, line)))
                      for i, line in lines)
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, r.base_score) for r in rows)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert [f[3] for f in found] == pytest.approx([e[3] for e in expected])
    assert all(r.held_out == (crc(r.doc_id) % 10 == 0) and r.train_tokens == total
               and r.score < 0 for r in rows)


def test_document_shards(spark, odd_dir, docs):
    rows = queries.document_shards(spark, odd_dir).collect()
    assert len(rows) == len(docs) and {r.shard for r in rows} <= set(range(40))
    assert all(r.grown_shard in (r.shard, 40) for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_rule_verdicts(spark, odd_dir, docs):
    rows = queries.rule_verdicts(spark, odd_dir).collect()
    counts = lambda text: rules.text_counts(text.encode())
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                    r.n_repeat_words) for r in rows) == Counter((i, *counts(t)) for i, t in docs)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
               and not (r.base_failed and r.kept) for r in rows)
    assert sorted(rows) == sorted(queries.rule_verdicts(spark, odd_dir).collect())


def test_url_verdicts(spark, odd_dir):
    pages = read(spark, odd_dir, "pages").collect()
    rows = queries.url_verdicts(spark, odd_dir).collect()
    assert len(rows) == len(pages) and {r.verdict for r in rows} <= {"allow", "block"}
    verdicts = {rule: verdict for verdict, rule in queries.URL_RULES}
    for r in rows:
        place = lambda rule: rule.partition("/")
        fits = [rule for rule in verdicts if ("." + r.host).endswith("." + place(rule)[0])
                and r.path.startswith("/" + place(rule)[2])]
        assert r.rule == (max(fits, key=len) if fits else None)
        assert r.rule is None or r.verdict == verdicts[r.rule]


def test_packed_sequences(spark, odd_dir, docs):
    rows = queries.packed_sequences(spark, odd_dir).collect()
    assert {r.doc_id for r in rows} == {i for i, _ in docs}
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024


def test_main_texts(spark, odd_dir):
    rows = queries.main_texts(spark, odd_dir).collect()
    pages = read(spark, odd_dir, "pages").collect()
    assert Counter((r.page_id, r.url) for r in rows) == Counter((p.page_id, p.url) for p in pages)
    assert all(r.n_chars == len(r.text) and "  " not in r.text for r in rows)


def test_subword_round_trip(spark, odd_dir, docs):
    rows = queries.subword_round_trip(spark, odd_dir).collect()
    assert Counter((r.doc_id, r.decoded_sha256) for r in rows) == Counter(
        (i, hashlib.sha256(t.encode()).hexdigest()) for i, t in docs)


def test_pipeline_keeps_columns_and_drops_copies(spark, odd_dir):
    given = read(spark, odd_dir, "documents")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert len(names) == 5
    kept = given
    for name, stage in corpus_pipeline.STAGES[:3]:
        fewer = stage(spark, kept, odd_dir)
        assert fewer.columns == given.columns and 0 < fewer.count() <= kept.count(), name
        kept = fewer
    texts = [r.text for r in kept.select("text").collect()]
    assert len(texts) == len(set(texts))
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
