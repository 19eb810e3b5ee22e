"""Interpolated modified Kneser-Ney language model over runs of three words.

A word's probability after the two words before it falls back on the number of different words
before the last two, and this on the number of different words before the last.

Counting runs in Spark. Words are counted first and numbered by their place in sorted hash
arrays. Runs of three words then meet in parts by their middle word, so that one part sees all
that precedes and all that follows it. The runs of frequent words are spread over all parts, and
a second, much smaller shuffle adds up what they have in common. Every part is written to the
shared folder as sorted hash arrays. Workers map these files into memory to score texts, so the
model may exceed any worker's memory and all workers of a machine share one copy.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.session import scratch_path

# Bytes of text that a task counts at once, and that it scores at once.
COUNT_BYTES = 24_000_000
SCORE_BYTES = 4_000_000
# Bytes of text whose runs make up one part of the model.
PART_BYTES = 32_000_000
# Words with more tokens than this for each byte of text are frequent; at most 3,000 can be.
FREQUENT = 1 / 6000
# Ends a text, and stands before its first word.
END = b""
# Distinct words of a block up to which three of them fit into one 64-bit number.
PACKED_WORDS = 1 << 21
# What follows a word or a pair: all counts, and how many of them are one, two or higher.
FOLLOWERS = ("after", "once", "twice", "more")
# Stored in a byte in place of a value that needs more room.
ESCAPE = 255
CONTEXTS, PAIRS, WORDS, TOTALS = range(4)


def tokenize(texts: pa.Array) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Index of every token among the distinct ones, these, and each text's number of tokens.

    Tokens are the words of a text, A to Z in lower case, and its end.
    """
    plain = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ended = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(plain, "", " "))
    lists = pc.ascii_split_whitespace(ended)
    tokens = lists.flatten().dictionary_encode()
    return (tokens.indices.to_numpy(), tokens.dictionary.cast(pa.binary()).to_pylist(),
            pc.list_value_length(lists).to_numpy().astype(np.int64))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One 64-bit key for two numbers; keys can be mixed again."""
    key = (first * np.uint64(0x9E3779B97F4A7C15)) ^ second
    key = (key ^ (key >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ (key >> np.uint64(32))


def _before(tokens: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The two tokens before each one; ends stand before a text's first word."""
    last = np.concatenate([[end], tokens[:-1]]).astype(tokens.dtype)
    earlier = np.concatenate([[end], last[:-1]]).astype(tokens.dtype)
    return np.where(last == end, last, earlier), last


def _blocks(texts: Iterator[pa.Array], most: int) -> Iterator[pa.Array]:
    """The same texts, in arrays of about ``most`` bytes."""
    held, size = [], 0
    for array in texts:
        lengths = pc.fill_null(pc.binary_length(array), 0).to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lengths.astype(np.int64) + 1)])
        start = 0
        while start < len(array):
            stop = min(int(np.searchsorted(ends, ends[start] + most - size)), len(array))
            held.append(array[start:stop])
            size += ends[stop] - ends[start]
            start = stop
            if size >= most:
                yield pa.concat_arrays(held)
                held, size = [], 0
    if held:
        yield pa.concat_arrays(held)


def distinct_runs(tokens: np.ndarray, end: int, words: int) -> tuple[np.ndarray, ...]:
    """Distinct runs of three tokens by their middle one: first, middle, last and count."""
    first, middle = _before(tokens, end)
    if words <= PACKED_WORDS:
        bits, mask = np.uint64(21), np.uint64(PACKED_WORDS - 1)
        runs = middle.astype(np.uint64)
        for part in (first, tokens):
            runs = (runs << bits) | part.astype(np.uint64)
        runs, counts = np.unique(runs, return_counts=True)
        return (runs >> bits) & mask, runs >> (bits + bits), runs & mask, counts
    order = np.lexsort((tokens, first, middle))
    runs = np.stack([first[order], middle[order], tokens[order]])
    starts = np.flatnonzero(np.concatenate([[True], (runs[:, 1:] != runs[:, :-1]).any(axis=0)]))
    return *runs[:, starts], np.diff(np.append(starts, len(tokens)))


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each distinct key stands first, in the order of keys, and the sums of its values."""
    if not len(keys):
        return np.zeros(0, np.int64), *values
    order = np.argsort(keys)
    ordered = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return order[starts], *(np.add.reduceat(v[order], starts) for v in values)


def _followers(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What each count adds to the FOLLOWERS of its context."""
    return counts, *(found.astype(np.int64) for found in (counts == 1, counts == 2, counts > 2))


def _exact(counts: np.ndarray) -> list[int]:
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _packed(kind: int, parts: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One compressed row for each part, with its share of the columns."""
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    edges = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])) if len(parts) else []
    table = pa.table([pa.array(c[order]) for c in columns], [str(i) for i in range(len(columns))])
    rows = []
    for start, stop in zip(edges, [*edges[1:], len(parts)]):
        sink = pa.BufferOutputStream()
        pq.write_table(table.slice(start, stop - start), sink, compression="zstd",
                       use_dictionary=False, write_statistics=False,
                       column_encoding=dict.fromkeys(table.column_names, "BYTE_STREAM_SPLIT"))
        rows.append(sink.getvalue().to_pybytes())
    return pa.record_batch([pa.array(parts[edges] if len(parts) else [], pa.int32()),
                            pa.array([kind] * len(rows), pa.int32()), pa.array(rows, pa.binary())],
                           ["part", "kind", "data"])


PACKED = "part int, kind int, data binary"


def _unpacked(table: pa.Table, kind: int, width: int) -> list[np.ndarray]:
    """The columns of all rows of a kind."""
    rows = table.filter(pc.equal(table["kind"], kind))["data"]
    found = [pq.read_table(pa.BufferReader(row.as_buffer())) for row in rows]
    if not found:
        return [np.zeros(0, np.int64)] * width
    whole = pa.concat_tables(found)
    return [column.to_numpy() for column in whole.columns]


@dataclass(frozen=True)
class Store:
    """Where the arrays of a model are; the leading bits of a hash name its part."""

    folder: str
    bits: int

    def part(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self.bits)).astype(np.int32)

    def path(self, name: str, part: int) -> str:
        return os.path.join(self.folder, f"{name}-{part:06d}.npy")

    def save(self, name: str, part: int, values: np.ndarray) -> None:
        """Write a file whole or not at all; a repeated task writes the same again.

        Numbers take the least room that holds them all.
        """
        task = TaskContext.get()
        draft = f"{self.path(name, part)}.{task.taskAttemptId() if task else 0}"
        with open(draft, "wb") as out:
            np.save(out, values.astype(np.min_scalar_type(int(values.max(initial=0)))))
        os.replace(draft, self.path(name, part))

    def _slots(self, keys: np.ndarray, bits: int) -> np.ndarray:
        """The bits of each key after those that name its part."""
        return (keys << np.uint64(self.bits)) >> np.uint64(64 - bits)

    def save_table(self, name: str, part: int, keys: np.ndarray, small: np.ndarray,
                   *values: np.ndarray) -> None:
        """Write sorted keys with one byte each, and in full the values that need more.

        A key keeps its last 32 bits; the bits after its part lead to its slot of about four.
        """
        bits = max(1, len(keys).bit_length() - 2)
        slots = self._slots(keys, bits)
        order = np.argsort((slots << np.uint64(32)) | (keys & np.uint64(0xFFFFFFFF)))
        small = small[order].astype(np.uint8)
        wide = np.flatnonzero(small == ESCAPE)
        self.save(f"{name}-slots", part, np.concatenate(
            [[0], np.cumsum(np.bincount(slots.astype(np.int64), minlength=1 << bits))]))
        for label, array in (("keys", keys[order].astype(np.uint32)), ("small", small),
                             ("wide", wide)):
            self.save(f"{name}-{label}", part, array)
        self.save(f"{name}-values", part, np.stack([v[order[wide]] for v in values], axis=1))

    def find(self, name: str, parts: np.ndarray, keys: np.ndarray, width: int) -> np.ndarray:
        """Stored values of the keys, one row each; zeros for those that are absent."""
        found = np.zeros((len(keys), width))
        for part, rows in _by_part(parts):
            files = [_mapped(self.path(f"{name}-{label}", part))
                     for label in ("slots", "keys", "small", "wide", "values")]
            if files[0] is None or not len(files[1]):
                continue
            slots, known, small, wide, values = files
            asked = keys[rows]
            at = self._slots(asked, (len(slots) - 1).bit_length() - 1).astype(np.int64)
            low, high = slots[at].astype(np.int64), slots[at + 1].astype(np.int64)
            asked, stop = asked.astype(np.uint32), high
            for _ in range(int((high - low).max()).bit_length()):
                middle = np.minimum((low + high) >> 1, len(known) - 1)
                less = (known[middle] < asked) & (low < high)
                low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
            at = np.minimum(low, len(known) - 1)
            hit = np.flatnonzero((low < stop) & (known[at] == asked))
            rows, at = rows[hit], at[hit]
            code = small[at]
            found[rows] = _decoded(code, width)
            large = code == ESCAPE
            found[rows[large]] = values[np.searchsorted(wide, at[large])]
        return found


def _small_counts(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, ESCAPE)


def _small_followers(after: np.ndarray, once: np.ndarray, twice: np.ndarray, more: np.ndarray
                     ) -> np.ndarray:
    """FOLLOWERS in a byte, if none was seen more than twice and few were seen."""
    return np.where((more == 0) & (once < 16) & (twice < 15), once + 16 * twice, ESCAPE)


def _decoded(code: np.ndarray, width: int) -> np.ndarray:
    if width == 1:
        return code[:, None]
    once, twice = code & 15, code >> 4
    return np.stack([once + 2 * twice, once, twice, np.zeros_like(once)], axis=1)


def _by_part(parts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part and the rows that belong to it."""
    if len(parts):
        order = np.argsort(parts.astype(np.min_scalar_type(int(parts.max()))), kind="stable")
        edges = np.flatnonzero(np.diff(parts[order])) + 1
        for rows in np.split(order, edges):
            yield int(parts[rows[0]]), rows


@cache
def _mapped(path: str) -> np.ndarray | None:
    """An array of the shared folder, mapped into memory; None if its part is empty."""
    return np.asarray(np.load(path, mmap_mode="r")) if os.path.exists(path) else None


@dataclass(frozen=True)
class Vocabulary:
    """Numbers of all words: places in the sorted hash arrays, one part after the other."""

    store: Store
    starts: np.ndarray      # number of the first word of each part, and of all words
    frequent: np.ndarray    # numbers of frequent words and of the end, in order
    tokens: int

    @property
    def size(self) -> int:
        return int(self.starts[-1])

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word; unknown ones have the number after the last."""
        hashes = _hashes(words)
        numbers, counts = np.full(len(words), self.size, np.uint64), np.zeros(len(words), np.int64)
        for part, rows in _by_part(self.store.part(hashes)):
            known = _mapped(self.store.path("word-hashes", part))
            if known is not None:
                at = np.minimum(np.searchsorted(known, hashes[rows]), len(known) - 1)
                hit = known[at] == hashes[rows]
                numbers[rows[hit]] = self.starts[part] + at[hit]
                counts[rows[hit]] = _mapped(self.store.path("word-counts", part))[at[hit]]
        return numbers, counts

    def part(self, numbers: np.ndarray) -> np.ndarray:
        return (np.searchsorted(self.starts[:-1], numbers.astype(np.int64), "right") - 1
                ).astype(np.int32)

    def often(self, numbers: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return np.zeros(len(numbers), bool)
        at = np.minimum(np.searchsorted(self.frequent, numbers), len(self.frequent) - 1)
        return self.frequent[at] == numbers

    def places(self, first_often: np.ndarray, often: np.ndarray, middle: np.ndarray,
               context: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Part of each run, by which of its first two words are frequent.

        The middle word decides; if it is frequent the first two do, and if both are, all three.
        """
        alone = _mixed(middle, np.uint64(0))
        return self.store.part(np.where(often, np.where(first_often, run, context), alone))


def _count_words(store: Store):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _blocks((b.column(0) for b in batches), COUNT_BYTES):
            tokens, words, _ = tokenize(texts)
            hashes = _hashes(words)
            order = np.argsort(hashes)
            counts = np.bincount(tokens, minlength=len(words))
            yield _packed(WORDS, store.part(hashes[order]), hashes[order], counts[order])

    return count


def _merge_words(store: Store, frequent: float):
    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        hashes, counts = _unpacked(table, WORDS, 2)
        at, counts = _sums(hashes, counts)
        hashes = hashes[at]
        store.save("word-hashes", part, hashes)
        store.save("word-counts", part, counts)
        often = np.flatnonzero((counts > frequent) | (hashes == _hashes([END])[0]))
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(counts)],
                         "tokens": [int(counts.sum())],
                         "often": pa.array([often.tolist()], pa.list_(pa.int64()))})

    return merge


def _count_runs(vocabulary: Vocabulary):
    kind = np.min_scalar_type(vocabulary.size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _blocks((b.column(0) for b in batches), COUNT_BYTES):
            tokens, words, _ = tokenize(texts)
            numbers, _ = vocabulary.numbers(words)
            order = np.argsort(numbers)  # neighbours in order are packed more tightly
            rank = np.empty(len(words), np.int32)
            rank[order] = np.arange(len(words), dtype=np.int32)
            *runs, counts = distinct_runs(rank[tokens], rank[words.index(END)], len(words))
            numbers = numbers[order].astype(kind)
            first, middle, last = (numbers[r.astype(np.int64)] for r in runs)
            often = vocabulary.often(numbers)
            context = _mixed(first, middle)
            parts = vocabulary.places(*(often[r.astype(np.int64)] for r in runs[:2]), middle,
                                      context, _mixed(context, last))
            del runs, context
            yield _packed(0, parts, first, middle, last, counts)

    return count


def _merge_runs(vocabulary: Vocabulary, end: int):
    store = vocabulary.store

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        first, middle, last, counts = _unpacked(table, 0, 4)
        at, counts = _sums(_mixed(_mixed(first, middle), last), counts)
        first, middle, last = first[at], middle[at], last[at]
        context = _mixed(first, middle)
        store.save_table("runs", part, _mixed(context, last), _small_counts(counts), counts)
        totals = [_exact(counts)]
        # What follows the first two words.
        common = vocabulary.often(middle) & vocabulary.often(first)
        at, *fields = _sums(context[~common], *_followers(counts[~common]))
        store.save_table("contexts", part, context[~common][at], _small_followers(*fields), *fields)
        at, *fields = _sums(context[common], *_followers(counts[common]))
        shared = context[common][at]
        rows = [_packed(CONTEXTS, store.part(shared), shared, *fields)]
        # Different words before the last two. Nothing precedes a text: its starts are counted.
        pairs = _mixed(middle, last)
        at, before = _sums(pairs, np.where(middle == end, counts, 1))
        pairs, middle, last = pairs[at], middle[at], last[at]
        often = vocabulary.often(middle)
        rows.append(_packed(PAIRS, vocabulary.part(last[often]), middle[often], last[often],
                            before[often]))
        pairs, middle, last, before = (c[~often] for c in (pairs, middle, last, before))
        store.save_table("pairs", part, pairs, _small_counts(before), before)
        totals.append(_exact(before))
        none = np.zeros_like(before)
        words = np.concatenate([last, middle])
        at, *fields = _sums(words, np.concatenate([none + 1, none]),
                            *(np.concatenate([none, f]) for f in _followers(before)))
        rows.append(_packed(WORDS, vocabulary.part(words[at]), words[at], *fields))
        # The totals travel with any part that the next step sees for sure.
        some = vocabulary.part(np.array([end], np.uint64))
        rows.append(_packed(TOTALS, np.repeat(some, 2), *np.array(totals).T))
        return pa.Table.from_batches(rows)

    return merge


def _merge_shared(vocabulary: Vocabulary):
    """Add up what the parts know of the same contexts, pairs and words."""
    store = vocabulary.store

    def merge(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        contexts, *fields = _unpacked(table, CONTEXTS, 5)
        at, *fields = _sums(contexts, *fields)
        store.save_table("common-contexts", part, contexts[at].astype(np.uint64),
                         _small_followers(*fields), *fields)
        middle, last, before = _unpacked(table, PAIRS, 3)
        pairs = _mixed(middle.astype(np.uint64), last.astype(np.uint64))
        at, before = _sums(pairs, before)
        middle, last = middle[at], last[at]
        store.save_table("common-pairs", part, pairs[at], _small_counts(before), before)
        start, stop = vocabulary.starts[part:part + 2]
        words, *fields = _unpacked(table, WORDS, 1 + 1 + len(FOLLOWERS))
        sums = np.zeros((1 + len(FOLLOWERS), stop - start), np.int64)
        for row, values in zip(sums, fields):
            row[words.astype(np.int64) - start] = 0
            np.add.at(row, words.astype(np.int64) - start, values)
        np.add.at(sums[0], last.astype(np.int64) - start, 1)
        for name, values in zip(("contexts", *FOLLOWERS), sums):
            store.save(f"word-{name}", part, values)
        totals = np.stack(_unpacked(table, TOTALS, 4), axis=1).reshape(-1, 2, 4).sum(axis=0)
        seen = sums[0]
        named = dict(zip(TOTAL_NAMES, [
            *totals[0], *(totals[1] + _exact(before)), *_exact(seen), (seen > 2).sum(), seen.sum()]))
        at, *fields = _sums(middle, *_followers(before))
        found = [(-1, name, int(n)) for name, n in named.items()]
        for name, values in zip(FOLLOWERS, fields):
            found += [(int(w), name, int(n)) for w, n in zip(middle[at], values)]
        return pa.table([pa.array(c) for c in zip(*found)], ["word", "name", "n"])

    return merge


# Runs, pairs and words by how often they were counted: once to four times, and words more than
# twice; at last all pairs.
TOTAL_NAMES = ("r1", "r2", "r3", "r4", "p1", "p2", "p3", "p4", "w1", "w2", "w3", "w4", "w_more",
               "pairs")


def discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """Discounts for counts of one, two and more; fixed ones where a count is missing."""
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
        if all(0 < d < k for k, d in enumerate(found, 1)):
            return found
    return 0.5, 1.0, 1.5


def _interpolated(counts: np.ndarray, followers: np.ndarray, found: tuple[float, ...],
                  lower: np.ndarray) -> np.ndarray:
    """Discounted share of each count, and what the discounts leave for the ``lower`` level."""
    taken = np.array([0, *found])
    after = np.maximum(followers[:, 0], 1)
    rest = np.where(followers[:, 0] > 0, followers[:, 1:] @ taken[1:] / after, 1.0)
    return (counts - taken[np.minimum(counts, 3).astype(np.int8)]) / after + rest * lower


@dataclass(frozen=True)
class RunModel:
    """A trained model: where its arrays are, its totals, and what follows frequent words."""

    vocabulary: Vocabulary
    totals: dict[str, int]
    frequent: np.ndarray = field(repr=False)

    def _words(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Different words before each word, and its FOLLOWERS."""
        words = self.vocabulary
        found = np.zeros((len(numbers), 1 + len(FOLLOWERS)))
        known = np.flatnonzero(numbers < words.size)
        for part, rows in _by_part(words.part(numbers[known])):
            at = numbers[known[rows]].astype(np.int64) - words.starts[part]
            for i, name in enumerate(("contexts", *FOLLOWERS)):
                found[known[rows], i] = _mapped(words.store.path(f"word-{name}", part))[at]
        often = words.often(numbers)
        found[often, 1:] = self.frequent[np.searchsorted(words.frequent, numbers[often])]
        return found[:, 0], found[:, 1:]

    def score(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Tokens, known tokens, smoothed word score and model score (log10) of each text."""
        t, words, store = self.totals, self.vocabulary, self.vocabulary.store
        tokens, distinct, lengths = tokenize(texts)
        numbers, counts = words.numbers(distinct)
        base = np.log10((counts + 0.1) / (t["tokens"] + 0.1 * (words.size + 1)))
        # Probability of a word by the number of different words before it.
        contexts, followers = self._words(numbers)
        kinds = np.array([[t["pairs"], t["w1"], t["w2"], t["w_more"]]], float)
        lower = _interpolated(contexts, kinds, discounts(t["w1"], t["w2"], t["w3"], t["w4"]),
                              np.float64(1 / (words.size + 1)))
        # After the word before.
        earlier, before = _before(tokens, distinct.index(END))
        first, middle, last = numbers[earlier], numbers[before], numbers[tokens]
        pairs, context = _mixed(middle, last), _mixed(first, middle)
        frequent = words.often(numbers)
        often = frequent[before]
        found = np.zeros(len(tokens))
        found[~often] = store.find("pairs", store.part(_mixed(middle[~often], np.uint64(0))),
                                   pairs[~often], 1)[:, 0]
        found[often] = store.find("common-pairs", words.part(last[often]), pairs[often], 1)[:, 0]
        lower = _interpolated(found, followers[before],
                              discounts(t["p1"], t["p2"], t["p3"], t["p4"]), lower[tokens])
        # After the two words before.
        runs = _mixed(context, last)
        common = often & frequent[earlier]
        parts = words.places(common, often, middle, context, runs)
        found = store.find("runs", parts, runs, 1)[:, 0]
        followers = np.zeros((len(tokens), len(FOLLOWERS)))
        followers[~common] = store.find("contexts", parts[~common], context[~common], 4)
        followers[common] = store.find("common-contexts", store.part(context[common]),
                                       context[common], 4)
        model = _interpolated(found, followers, discounts(t["r1"], t["r2"], t["r3"], t["r4"]),
                              lower)
        starts = np.cumsum(lengths) - lengths
        return (lengths, np.add.reduceat((counts > 0).astype(np.int64)[tokens], starts),
                np.add.reduceat(base[tokens], starts), np.add.reduceat(np.log10(model), starts))


def train(docs: DataFrame, text_column: str = "text", folder: str | None = None) -> RunModel:
    """Count all texts and write the model's arrays.

    ``folder`` must be reachable under the same path on every machine; it defaults to a new
    one under the session's ``spark.checkpoint.dir``. NULL texts count as empty, repeated rows
    each count, and an empty table gives a model that knows no word.
    """
    place = urlparse(folder or scratch_path(docs.sparkSession, "language-model"))
    if place.scheme not in ("", "file"):
        raise ValueError("the model's folder must be mounted on every machine, as its files "
                         "are mapped into memory")
    os.makedirs(place.path, exist_ok=True)
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + F.lit(1))).first()[0] or 0
    store = Store(place.path, max(1, (size // PART_BYTES).bit_length()))
    found = (texts.mapInArrow(_count_words(store), PACKED).groupBy("part")
             .applyInArrow(_merge_words(store, size * FREQUENT),
                           "part int, words long, tokens long, often array<long>").collect())
    starts = np.zeros((1 << store.bits) + 1, np.int64)
    for r in found:
        starts[r.part + 1] = r.words
    starts = np.cumsum(starts)
    frequent = np.array(sorted(int(starts[r.part]) + at for r in found for at in r.often),
                        np.uint64)
    words = Vocabulary(store, starts, frequent, sum(r.tokens for r in found))
    end = int(words.numbers([END])[0][0])
    rows = (texts.mapInArrow(_count_runs(words), PACKED)
            .groupBy("part").applyInArrow(_merge_runs(words, end), PACKED)
            .groupBy("part").applyInArrow(_merge_shared(words), "word long, name string, n long")
            .groupBy("word", "name").agg(F.sum("n").alias("n")).collect())
    totals = dict.fromkeys(TOTAL_NAMES, 0) | {r.name: r.n for r in rows if r.word < 0}
    after = np.zeros((len(frequent), len(FOLLOWERS)))
    for r in rows:
        if r.word >= 0:
            after[np.searchsorted(frequent, np.uint64(r.word)), FOLLOWERS.index(r.name)] = r.n
    return RunModel(words, totals | {"tokens": words.tokens}, after)


def text_scores(text: Column, model: RunModel) -> Column:
    """Struct of ``n_tokens, n_known, base_score, score`` for each whole text.

    Scores are log10 probabilities of all words and the end; texts without words and NULL
    have the end only. Unknown words get the share that smoothing sets aside.
    """
    names = ["n_tokens", "n_known", "base_score", "score"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def scores(texts: pa.Array) -> pa.Array:
        found = [model.score(block) for block in _blocks(iter([texts]), SCORE_BYTES)]
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0)] * 4
        return pa.StructArray.from_arrays([pa.array(c).cast(k) for c, k in zip(columns, kinds)],
                                          names)

    return scores.asNondeterministic()(text.cast("string"))
