"""Quality, fingerprints, language model, rules, urls and extraction on small built rows."""

from __future__ import annotations

import math
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from martlet.llm import extraction, fingerprints, hosts, ngrams, packing, quality, rules
from tests.llm.rows import DOC_COLUMNS, documents, odd_documents, text


def test_quality_votes_tell_noise_from_prose(spark):
    rng = random.Random(3)
    rows = [(i, text(rng, 60) if i % 3 else " ".join(w + "$$#" for w in text(rng, 60).split()))
            for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(5000, 1), (3, None)],
                                   "doc_id long, quality int")
    model = quality.train(docs, labels)
    found = {r.doc_id: r.s for r in docs.select(
        "doc_id", quality.quality_score(F.col("text"), model, spark).alias("s")).collect()}
    assert all((found[i] > 0.5) == (i % 3 > 0) for i in range(150, 300))
    assert found[900] == found[901] == pytest.approx(model.prior)
    unlearned = quality.train(docs, labels.where("false"))
    assert docs.select(quality.quality_score(F.col("text"), unlearned, spark)).first()[0] == 0.5


def test_fingerprints_see_order_and_repeats(spark):
    words = text(random.Random(8), 400).split()
    halves = words[200:] + words[:200]
    near = words[:390] + ["other"] * 10
    rows = [(" ".join(words), " ".join(w), name) for name, w in
            [("same", words), ("near", near), ("moved", halves), ("reversed", words[::-1]),
             ("twice", words + words)]]
    table = spark.createDataFrame(rows, "a string, b string, name string")
    found = {r.name: r.near for r in table.select("name", fingerprints.likeness(
        fingerprints.order_minhash(F.col("a")), fingerprints.order_minhash(F.col("b"))
    ).alias("near")).collect()}
    assert found["same"] == 1.0 and found["reversed"] < 0.05
    assert found["near"] > found["moved"] > 0.3 > 0 and found["near"] > 0.8
    assert found["twice"] < 0.8  # repeats are k-mers of their own


def test_short_texts_keep_their_order(spark):
    rng = random.Random(6)
    rows = [(f"{a} {b}", f"{b} {a}") for a, b in (text(rng, 2).split() for _ in range(300))
            if a != b]
    own, moved = (fingerprints.order_minhash(F.col(c), kmer_words=1) for c in "ab")
    found = spark.createDataFrame(rows, "a string, b string").select(
        F.size(own).alias("sketches"), fingerprints.likeness(own, moved).alias("near")).collect()
    assert all(r.sketches == 64 and r.near == 0 for r in found)


def test_repeated_kmers_are_numbered_in_text_order(spark):
    hashes = [5, 9, 5, 5, 7, 9]
    found = spark.range(1).select(
        fingerprints._numbered(F.array(*[F.lit(h).cast("long") for h in hashes])).alias("a"),
        F.array(*[fingerprints._item(F.lit(h).cast("long"), F.lit(hashes[:i].count(h)), F.lit(i))
                  for i, h in enumerate(hashes)]).alias("b")).first()
    assert sorted(found.a) == sorted(found.b)


def test_halves_are_swapped_with_the_next_id(spark):
    docs = documents(spark, 80).unionByName(odd_documents(spark))
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    ids = sorted({i for i, _ in rows}, key=lambda i: (i is not None, i))
    after = dict(zip(ids, ids[1:] + ids[:1]))
    found = fingerprints.halves_swapped(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.next_id == after[r.id]
        half = len(r.text) // 2
        assert r.edited in {r.text[:len(r.text) - half] + t[:half]
                            for i, t in rows if i == after[r.id]}


def test_halves_are_swapped_with_one_shuffle_of_the_starts(spark):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # join as large tables do
    try:
        found = fingerprints.halves_swapped(documents(spark, 80))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # The texts for either join, the next documents and the starts.
    assert plan.count("Exchange hashpartitioning") == 4, plan


def test_fitting_quality_never_holds_a_number_for_every_column():
    draw = np.random.default_rng(1)
    counted = [(np.sort(draw.choice(quality.COLUMNS, 20, replace=False)), np.ones(20, dtype=int))
               for _ in range(6000)]
    tracemalloc.start()
    model = quality.fit(counted, [i % 2 for i in range(6000)])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert model.vectors.shape == (6000, quality.DIMENSIONS)
    assert peak < 6000 * quality.COLUMNS * 4


def test_language_model_matches_counting_by_hand(spark):
    texts = ["the cat sat", "The cat ran on", "a dog sat", None, "the dog ran ran ran", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    model = ngrams.train(docs)
    lines = [(t or "").lower().split() + ["\n"] for t in texts]
    runs = Counter(r for w in lines for r in zip(["\n", "\n"] + w, ["\n"] + w, w))
    # Different words before each pair; nothing stands before a text, so its starts are counted.
    pairs = Counter()
    for (_, before, word), n in runs.items():
        pairs[before, word] += n if before == "\n" else 1
    words = Counter(w for line in lines for w in line)
    follows = Counter(w for _, w in pairs)
    discount = lambda counts: (0, *ngrams.discounts(*(list(counts).count(k) for k in (1, 2, 3, 4))))
    high, low = discount(pairs.values()), discount(follows.values())

    def probability(before: str, word: str) -> float:
        spare = sum(low[min(n, 3)] for n in follows.values()) / len(pairs)
        lower = (follows[word] - low[min(follows[word], 3)]) / len(pairs) + spare / (len(words) + 1)
        after = {w: n for (b, w), n in pairs.items() if b == before}
        if not after:
            return lower
        total, n = sum(after.values()), after.get(word, 0)
        return (n - high[min(n, 3)] + sum(high[min(m, 3)] for m in after.values()) * lower) / total

    top = discount(runs.values())

    def after_two(earlier: str, before: str, word: str) -> float:
        after = {w: n for (a, b, w), n in runs.items() if (a, b) == (earlier, before)}
        if not after:
            return probability(before, word)
        n, rest = after.get(word, 0), sum(top[min(m, 3)] for m in after.values())
        return (n - top[min(n, 3)] + rest * probability(before, word)) / sum(after.values())

    assert sum(probability("the", w) for w in [*words, "unseen"]) == pytest.approx(1)
    assert sum(after_two("\n", "the", w) for w in [*words, "unseen"]) == pytest.approx(1)
    asked = [*texts, "a new dog sat"]
    found = spark.createDataFrame([(t,) for t in asked], "text string").select(
        "text", ngrams.text_scores(F.col("text"), model).alias("s")).collect()
    for r in found:
        line = (r.text or "").lower().split() + ["\n"]
        assert r.s.n_tokens == len(line) and r.s.n_known == sum(w in words for w in line)
        assert r.s.score == pytest.approx(sum(
            math.log10(after_two(a, b, w))
            for a, b, w in zip(["\n", "\n"] + line, ["\n"] + line, line)))


def test_frequent_words_change_no_score(spark, monkeypatch):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefgh", [40, 20, 9, 5, 3, 2, 1, 1], k=draw.randrange(40)))
             for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    found = []
    for share, part in ((1.0, 10**9), (0.02, 500), (0.0, 500)):  # no word, some, and all of them
        monkeypatch.setattr(ngrams, "FREQUENT", share)
        monkeypatch.setattr(ngrams, "PART_BYTES", part)
        model = ngrams.train(docs.repartition(3))
        scores = docs.select("id", ngrams.text_scores(F.col("text"), model).alias("s"))
        found.append([r.s.score for r in scores.orderBy("id").collect()])
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def test_counts_of_any_size_are_kept(tmp_path):
    store, draw = ngrams.Store(str(tmp_path), 1), np.random.default_rng(3)
    keys = draw.integers(0, 1 << 63, 5000, dtype=np.uint64)
    counts = draw.choice([1, 2, 254, 255, 256, 5_000_000_000], len(keys))
    store.save_table("pairs", 0, keys, ngrams._small_counts(counts), counts)
    parts = np.zeros(len(keys), np.int32)
    assert (store.find("pairs", parts, keys, 1)[:, 0] == counts).all()
    assert not store.find("pairs", parts, keys + np.uint64(1), 1).any()


def test_tokens_are_words_and_ends():
    texts = ["One  TWO\x0bone", None, "", " \n ", "\u00c9a\u00a0b\x1cc\u2003d \r\n", "x\x00 "]
    tokens, words, lengths = ngrams.tokenize(pa.array(texts))
    expected = [[*(t or "").encode().lower().split(), b""] for t in texts]
    assert [words[i] for i in tokens] == sum(expected, [])
    assert lengths.tolist() == [len(e) for e in expected]
    blocks = ngrams._blocks(iter([pa.array(texts), pa.array([], pa.string()), pa.array(texts)]), 9)
    assert pa.concat_arrays(list(blocks)).to_pylist() == texts * 2


def test_runs_of_a_large_vocabulary_are_counted_alike():
    tokens = np.random.default_rng(1).integers(0, 5, 400).astype(np.int32)
    packed, sorted_ = (ngrams.distinct_runs(tokens, 0, n) for n in (5, ngrams.PACKED_WORDS + 1))
    assert all((a == b).all() for a, b in zip(packed, sorted_))


def test_text_counts():
    assert rules.text_counts(b"a b c a b c\n\nsame\nsame\n*x* | \xc3\xa9") == (11, 19, 3, 1, 6)
    assert rules.text_counts(None) == rules.text_counts(b" \n ") == (0, 0, 0, 0, 0)


def test_thresholds_adapt_to_the_group(spark):
    rng = random.Random(2)
    prose = [(i, text(rng, 90), "en", "books") for i in range(300)]
    code = [(1000 + i, " ".join(w + " |" for w in text(rng, 90).split()), "en", "tables")
            for i in range(300)]
    odd = [(5000, code[0][1], "en", "books"), (5001, None, None, None), (5002, prose[0][1], None, None)]
    docs = spark.createDataFrame(prose + code + odd, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in rules.apply_rules(docs).collect()}
    assert all(found[i].kept for i in [*range(300), *range(1000, 1300), 5002])
    assert not found[5000].kept and not found[5000].base_failed  # usual among tables only
    assert found[5001].base_failed and not found[5001].kept


def test_small_sources_have_thresholds_of_their_own(spark):
    rng = random.Random(4)
    prose = [(i, text(rng, 90), "en", "books") for i in range(300)]
    tables = [(1000 + i, " ".join(w + " |" for w in text(rng, 90).split()), "en", "tables")
              for i in range(20)]
    docs = spark.createDataFrame(prose + tables,
                                 "doc_id long, text string, lang string, source string")
    assert rules.drop_rejected(docs).where("source = 'tables'").count() == len(tables)


def test_longest_rule_wins_and_covers_subdomains(spark):
    listed = [("allow", "org/"), ("block", "example.org/en/1")]
    urls = ["http://a.Example.ORG/en/12?x", "https://example.org/en/2", "http://notexample.org",
            "no scheme", None, "http://x.net/a#b", "http://org/en"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in hosts.judge_urls(pages, listed).collect()}
    assert found == {
        0: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        1: ("example.org", "/en/2", "org/", "allow"), 2: ("notexample.org", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("x.net", "/a", None, "allow"),
        6: ("org", "/en", "org/", "allow")}


def test_hosts_take_after_their_domain(spark):
    rows = ([("bad.one.com", True)] * 40 + [("new.one.com", None)] + [("www.two.com", False)] * 40
            + [("x.shop.co.uk", True)] * 5 + [("shop.co.uk:80", None), ("a.org", None)])
    outcomes = spark.createDataFrame(rows, "host string, bad boolean")
    found = {r.host: r for r in hosts.host_reputation(outcomes, ["co.uk"]).collect()}
    assert found["bad.one.com"].bound > 0.75 > found["a.org"].bound
    assert found["new.one.com"].mean > found["www.two.com"].mean
    assert found["shop.co.uk:80"].mean > 0.5


PAGE = """<!doctype html><html><head><title>T</title></head><body class="page-7 comment-open">
<header><h1>Site</h1></header><nav><ul><li>Menu<li>More</ul></nav><div class="wrap"><div
 class="post post-{n}"><h2>Head &amp; line</h2><p>First <b>bold<br>part</b>, long enough to win the
 vote.<p>Second&nbsp;part &lt;here&gt; {n}<script>var t = "</p>";</script><aside>Side</aside></div>
<div class="comments"><p>A reader says something that is quite long, longer than the text</div>
</div><div id="cookie-notice">Accept</div><form>Mail</form><footer>End</footer>"""


def test_main_text_follows_the_hosts_vote(spark):
    pages = [(i, "http://h.com/a", PAGE.replace("{n}", str(i))) for i in range(5)]
    pages += [(10, "http://h.com/b", None), (11, None, "<p>Only <i>this</i></p> tail"),
              (12, "http://h.com/c", ""), (13, "http://h.com/d", "<div>other <a title='>'>form</a>")]
    table = spark.createDataFrame(pages, "page_id int, url string, html string")
    found = {r.page_id: r for r in extraction.extract_text(table).collect()}
    assert found[3].text == ("Head & line\nFirst bold part, long enough to win the vote.\n"
                             "Second part <here> 3")
    assert [found[i].text for i in (10, 11, 12, 13)] == ["", "Only this\ntail", "", "other form"]
    assert found[3].n_chars == len(found[3].text)


def test_the_whole_article_is_kept():
    body = "<p>" + "Long body. " * 50 + "</p>"
    html = ("<body><nav>Menu</nav><div class='content has-sidebar'><article><h1>Headline</h1>"
            f"<p>Lead</p><div class='body'>{body}</div></article></div><div class=ad>Buy</div>")
    expected = "Headline\nLead\n" + ("Long body. " * 50).strip()
    path, size = extraction.content_path(html)
    assert path.endswith("/article") and size == len(expected) - 2
    assert extraction.text_at(html, path) == extraction.text_at(html, None) == expected
    assert extraction.text_at(html, path + "/div.body") == expected


def test_odd_rows_and_empty_tables(spark):
    odd, none = odd_documents(spark), spark.createDataFrame([], DOC_COLUMNS)
    assert rules.apply_rules(odd).count() == odd.count()
    model = ngrams.train(odd)
    assert odd.select(ngrams.text_scores(F.col("text"), model).alias("s")).where(
        "s.score < 0").count() == odd.count()
    assert rules.apply_rules(none).count() == fingerprints.halves_swapped(none).count() == 0
    assert ngrams.train(none).totals["tokens"] == 0
    pages = spark.createDataFrame([], "url string, html string, host string")
    assert hosts.judge_urls(pages, []).count() == extraction.extract_text(pages).count() == 0


def test_broken_tags_leave_no_markup():
    for end in ("<a class='x", '<a href="y', "</artic", "<!-- note", ""):
        html = f"<article><p title='it's' b=\"2 > 1\">One <i>two</i></p><p>three{end}"
        assert extraction.text_at(html, None) == "One two\nthree"
    assert extraction.text_at("<p>1 < 2 and 3 > 2", None) == "1 < 2 and 3 > 2"


WORDS = "word " * 60


@pytest.mark.parametrize("html, lines", [
    (f"<body><div class=post><h1>Head</h1><p>lead</p><div class=body><p>{WORDS}</p></div></div>", 3),
    (f"<body><form><h1>Head</h1><p>{WORDS}</p><form class=search><p>find</p></form></form>", 2),
    (f"<div class='search'><article><h1>Head</h1><p>{WORDS}</p></article></div>"
     "<div class=search><p>find</p></div>", 2),
    (f"<main><p>{WORDS}</p><form><p>Send</p></form></main>", 1)])
def test_what_holds_the_text_is_kept_and_small_forms_are_not(html, lines):
    found = extraction.text_at(html, None)
    assert found.count("\n") + 1 == lines and "find" not in found and "Send" not in found


def test_unclosed_tags_are_read_in_good_time():
    start = time.monotonic()
    assert extraction.text_at("<div>x" * 16_000 + "</section>" * 16_000, None).count("x") == 16_000
    assert time.monotonic() - start < 10


@pytest.mark.parametrize("run", [" ", "\n"])
def test_a_million_white_characters_are_packed(spark, run):
    docs = spark.createDataFrame([(1, run * 1_000_000 + "x")], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.PATIENT_VOCABULARY)
    want = tokenizers.Tokenizer.from_file(path).encode(run * 1_000_000 + "x",
                                                       add_special_tokens=False).ids
    pieces = packing.pack_documents(docs, with_ids=True).orderBy("piece").collect()
    assert [i for piece in pieces for i in piece.ids] == [*want, 2]


def test_thresholds_do_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(4)
    rows = [("en", "s", *(rng.random() ** 2 for _ in rules.SIGNALS)) for _ in range(20_000)]
    names = ", ".join(f"{name} double" for name in rules.SIGNALS)
    table = spark.createDataFrame(rows, f"lang string, source string, {names}")
    first, again = (rules.group_thresholds(t).collect()
                    for t in (table, table.repartition(7, "symbols_per_word")))
    assert first == again and len(first) == 1
    low, high = np.quantile([r[2] for r in rows], [0.25, 0.75])
    assert first[0].symbols_per_word_high == pytest.approx(high + 4 * (high - low), rel=0.03)


def test_quality_tells_vocabularies_apart(spark):
    rng = random.Random(8)
    words = [["buy", "cheap", "pills", "now", "win", "deal"], ["the", "grand", "hotel", "was", "old",
                                                               "too"]]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=40))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    model = quality.train(docs, labels)
    scores = model.scores([t.encode() for _, t in rows[100:]], quality.NEIGHBOURS)
    assert all((score > 0.5) == (i % 2 == 1) for (i, _), score in zip(rows[100:], scores))
