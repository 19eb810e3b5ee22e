"""Byte-level BPE over a whole corpus, in which every distinct word is encoded once.

Tasks split texts into words (the matches of the vocabulary's split pattern) and store them by
chunk: the chunk's distinct words, and the number of each word in text order. The words of all
chunks then meet by their hash, are encoded once each and return to their chunks, where the
texts' ids are put together by position. Decoding joins ids with the table of token bytes.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlet.llm.common import stored_by

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Characters of a chunk, which has one list of words, and of the slices that it is split in. A
# longer document is a slice or chunk of its own.
CHUNK_CHARS = 8_000_000
SLICE_CHARS = 1_000_000
# Distinct words of all chunks that meet in one part.
PART_WORDS = 250_000
# Ids that are decoded at once.
SLICE_IDS = 500_000
# Bits of a chunk's number that count the chunks of one task.
TASK_CHUNKS = 33
# Kinds of characters, which words do not mix; all others are of kind 0.
LETTER, NUMBER, WHITE = 1, 2, 3
KINDS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", WHITE: r"\s"}
SPACE, APOSTROPHE = ord(" "), ord("'")
# Endings that an apostrophe splits off: of one letter, and of two.
SHORT_ENDINGS = list(map(ord, "stmd"))
LONG_ENDINGS = ("re", "ve", "ll")


@cache
def token_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file of base64 tokens; one table per process."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@cache
def _word_encoder(path: str) -> tiktoken.Encoding:
    """Encoder that takes its whole input as one word."""
    return tiktoken.Encoding("words", pat_str="(?s:.+)", mergeable_ranks=token_ranks(path),
                             special_tokens={})


@cache
def _character_kinds(path: str) -> np.ndarray:
    """Kind of every character by the encoder's own version of Unicode."""
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in KINDS.items():
        encoder = tiktoken.Encoding("kind", pat_str=pattern, mergeable_ranks=token_ranks(path),
                                    special_tokens={})
        found = encoder.decode(encoder.encode_ordinary(every))
        kinds[np.frombuffer(found.encode("utf-32-le"), "<u4")] = kind
    return kinds


def word_starts(chars: np.ndarray, text_starts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of texts begin, by the rules of the vocabulary's split pattern.

    A word is a run of letters, of numbers or of other characters, with the space before it.
    Other white space is a word of its own, and so is all but the last of several white
    characters. ``chars`` has the code points of all texts in a row.
    """
    count = len(chars)
    kind = kinds[chars]
    first = np.zeros(count + 1, dtype=bool)
    first[text_starts], first[count] = True, True
    begins = first.copy()
    begins[1:count] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(begins)
    runs, ends = runs[:-1], runs[1:]
    last = ends[(kind[runs] == WHITE) & ~first[ends]] - 1
    begins[last] = True
    begins[last[chars[last] == SPACE] + 1] = False
    # An apostrophe that begins a word takes an ending from the letters after it.
    after = ends[(chars[runs] == APOSTROPHE) & (ends - runs == 1) & begins[runs] & ~first[ends]]
    after = after[kind[after] == LETTER]
    padded = np.append(chars, 0)
    long = np.zeros(len(after), dtype=bool)
    for one, two in LONG_ENDINGS:
        long |= (padded[after] == ord(one)) & (padded[after + 1] == ord(two)) & ~first[after + 1]
    short = np.isin(padded[after], SHORT_ENDINGS)
    begins[after[short | long]] = False
    begins[after[short] + 1] = True
    begins[after[long] + 2] = True
    return np.flatnonzero(begins[:count])


def split_texts(texts: list[str], path: str) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in a row, and the number of words of each text."""
    joined = "".join(texts)
    chars = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    text_starts = np.concatenate([[0], ends])[:-1]
    begins = word_starts(chars, text_starts[text_starts < len(chars)], _character_kinds(path))
    spelled = joined.encode()
    offsets = np.append(begins, len(chars))
    if len(spelled) > len(chars):  # from places of characters to places of bytes
        sizes = 1 + (chars >= 0x80).astype(np.int8) + (chars >= 0x800) + (chars >= 0x10000)
        offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])[offsets]
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(spelled)])
    return words, np.diff(np.searchsorted(begins, ends), prepend=0)


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed by byte, as the higher bytes are mostly zero."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _packed_words(words: pa.Array) -> tuple[bytes, bytes]:
    """Sizes and bytes of the words."""
    return (_packed(pc.binary_length(words).to_numpy()),
            zlib.compress(b"".join(words.to_pylist()), 1))


def _unpacked_words(sizes: bytes, spelled: bytes) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(_unpacked(sizes), dtype=np.int64)])
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(zlib.decompress(spelled))])


def _ranges(sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places ``starts[i], starts[i] + 1, ...``, ``sizes[i]`` of them, one range after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Chunk:
    """Documents split so far: their words by slice, each slice with a list of its own."""

    def __init__(self) -> None:
        self.owners: list[pa.Array] = []
        self.lengths: list[np.ndarray] = []
        self.slices: list[pa.DictionaryArray] = []

    def add(self, owners: pa.Array, texts: list[str], path: str) -> None:
        words, lengths = split_texts(texts, path)
        self.owners.append(owners)
        self.lengths.append(lengths)
        # The copy lets go of the slice's text.
        coded = words.dictionary_encode()
        self.slices.append(pa.DictionaryArray.from_arrays(
            coded.indices, coded.dictionary.take(pa.array(np.arange(len(coded.dictionary))))))

    def row(self, number: int) -> pa.RecordBatch:
        """The whole chunk with one list of words, the commonest first.

        These get the smallest numbers, which take the least room.
        """
        merged = pa.concat_arrays([s.dictionary for s in self.slices]).dictionary_encode()
        own = np.split(merged.indices.to_numpy(),
                       np.cumsum([len(s.dictionary) for s in self.slices])[:-1])
        counts = np.zeros(len(merged.dictionary), dtype=np.int64)
        for numbers, part in zip(own, self.slices):
            counts[numbers] += np.bincount(part.indices.to_numpy(), minlength=len(numbers))
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), dtype=np.uint32)
        place[order] = np.arange(len(order))
        codes = [_packed(place[numbers][part.indices.to_numpy()])
                 for numbers, part in zip(own, self.slices)]
        sizes, spelled = _packed_words(merged.dictionary.take(pa.array(order)))
        keys, lengths = pa.concat_arrays(self.owners), np.concatenate(self.lengths)
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.ListArray.from_arrays([0, len(keys)], keys),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([codes], pa.list_(pa.binary())),
             pa.array([sizes]), pa.array([spelled]), pa.array([len(order)])],
            ["chunk", "owners", "lengths", "codes", "word_sizes", "words", "n_words"])


def _split_into_chunks(folder: str | None, chunk_chars: int, slice_chars: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = _vocabulary(folder)
        number = TaskContext.get().partitionId() << TASK_CHUNKS
        chunk, done = Chunk(), 0
        for batch in batches:
            texts, size, start = [], 0, 0
            for i in range(batch.num_rows):
                texts.append(batch.column(1)[i].as_py() or "")
                size += len(texts[-1])
                if size >= slice_chars or i == batch.num_rows - 1:
                    chunk.add(batch.column(0)[start:i + 1], texts, path)
                    done += size
                    texts, size, start = [], 0, i + 1
                    if done >= chunk_chars:
                        yield chunk.row(number)
                        chunk, done, number = Chunk(), 0, number + 1
        if chunk.owners:
            yield chunk.row(number)

    return split


def _deal_words(parts: int):
    """Send the words of each chunk to the parts that their hashes name."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = _unpacked_words(row["word_sizes"], row["words"])
                hashes = map(xxhash.xxh3_64_intdigest, words.to_pylist())
                part = np.fromiter(hashes, np.uint64, len(words)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                found, starts = np.unique(part[order], return_index=True)
                own = np.split(order, starts[1:]) if len(words) else []
                packed = [_packed_words(words.take(pa.array(codes))) for codes in own]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)),
                     pa.array([row["chunk"]] * len(own), pa.int64()),
                     pa.array([_packed(np.diff(codes, prepend=0)) for codes in own], pa.binary()),
                     pa.array([sizes for sizes, _ in packed], pa.binary()),
                     pa.array([spelled for _, spelled in packed], pa.binary())],
                    ["part", "chunk", "codes", "word_sizes", "words"])

    return deal


def _encode_part(folder: str | None):
    """Encode each distinct word of a part once and answer every chunk that has it."""
    def encode(table: pa.Table) -> pa.Table:
        encoder = _word_encoder(_vocabulary(folder))
        chunks = [_unpacked_words(*row.values())
                  for row in table.select(["word_sizes", "words"]).to_pylist()]
        coded = pa.concat_arrays(chunks).dictionary_encode()
        ids = [encoder.encode_ordinary(w.decode()) for w in coded.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = np.cumsum(sizes) - sizes
        flat = np.fromiter(chain.from_iterable(ids), np.uint32)
        own = np.split(coded.indices.to_numpy(), np.cumsum(list(map(len, chunks)))[:-1])
        return pa.Table.from_arrays(
            [table.column("chunk"), table.column("codes"),
             pa.array([_packed(sizes[at]) for at in own], pa.binary()),
             pa.array([_packed(flat[_ranges(sizes[at], starts[at])]) for at in own],
                      pa.binary())], ["chunk", "codes", "sizes", "ids"])

    return encode


def _put_together(chunks: pa.Table, answers: pa.Table) -> pa.Table:
    """Ids of each text of a chunk, by the position of its words."""
    parts = [[_unpacked(row[name]) for name in ("codes", "sizes", "ids")]
             for row in answers.select(["codes", "sizes", "ids"]).to_pylist()]
    ids = np.concatenate([np.zeros(0, np.uint32), *(found for _, _, found in parts)])
    codes = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(c, dtype=np.int64)
                                                     for c, _, _ in parts)])
    sizes, starts = np.zeros((2, len(codes)), dtype=np.int64)
    sizes[codes] = np.concatenate([np.zeros(0, np.int64), *(s for _, s, _ in parts)])
    starts[codes] = np.cumsum(sizes[codes]) - sizes[codes]
    flat, ends = [], [np.zeros(1, dtype=np.int64)]
    for packed in chunks.column("codes")[0].as_py():
        text = _unpacked(packed)
        flat.append(ids[_ranges(sizes[text], starts[text])].astype(np.int32))
        ends.append(np.cumsum(sizes[text]) + ends[-1][-1])
    lengths = chunks.column("lengths")[0].values.to_numpy()
    offsets = np.concatenate([[0], np.concatenate(ends)[np.cumsum(lengths)]])
    return pa.Table.from_arrays(
        [chunks.column("owners")[0].values,
         pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)),
                                  pa.array(np.concatenate(flat)))], ["owner", "ids"])


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", chunk_chars: int = CHUNK_CHARS,
                 slice_chars: int = SLICE_CHARS, part_words: int = PART_WORDS) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns the id column and ``ids``; other columns are left out. NULL and empty texts have no
    ids. Repeated rows and ids each give a row, a text of any length is encoded whole, and an
    empty table gives an empty result. ``tokenizer_dir`` holds the vocabulary file and defaults
    to the workers' TOKENIZER_DIR.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    chunks = stored_by(
        docs.select(F.col(id_column).alias("owner"), F.col(text_column).alias("text"))
        .mapInArrow(_split_into_chunks(tokenizer_dir, chunk_chars, slice_chars),
                    f"chunk long, owners array<{kind}>, lengths array<long>, "
                    "codes array<binary>, word_sizes binary, words binary, n_words long"),
        "chunk", "split-texts")
    words = chunks.agg(F.sum("n_words")).first()[0] or 0
    dealt = chunks.select("chunk", "word_sizes", "words").mapInArrow(
        _deal_words(-(-words // part_words) or 1),
        "part long, chunk long, codes binary, word_sizes binary, words binary")
    answers = dealt.groupBy("part").applyInArrow(
        _encode_part(tokenizer_dir), "chunk long, codes binary, sizes binary, ids binary")
    return (chunks.select("chunk", "owners", "lengths", "codes").groupBy("chunk")
            .cogroup(answers.groupBy("chunk"))
            .applyInArrow(_put_together, f"owner {kind}, ids array<int>")
            .withColumnRenamed("owner", id_column))


def decoded_bytes(ids: Column, tokenizer_dir: str | None = None) -> Column:
    """Bytes that each array of ids stands for; NULL for a NULL array.

    The ids are joined with the table of token bytes, which every worker reads from the
    vocabulary file. An id that the vocabulary lacks is an error.
    """
    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        table = _token_bytes(_vocabulary(tokenizer_dir))
        sizes = pc.fill_null(pc.list_value_length(rows), 0).to_numpy()
        done = np.cumsum(sizes) // SLICE_IDS
        edges = [*np.flatnonzero(np.diff(done, prepend=-1)), len(rows)]
        joined = [pa.array([], pa.binary())]
        for start, end in zip(edges, edges[1:]):
            offsets = np.concatenate([[0], np.cumsum(sizes[start:end])]).astype(np.int32)
            spelled = pc.take(table, rows[start:end].flatten())
            joined.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), spelled),
                                         b""))
        return pc.if_else(rows.is_valid(), pa.concat_arrays(joined), None)

    return decode(ids)


@cache
def _token_bytes(path: str) -> pa.Array:
    ranks = token_ranks(path)
    spelled: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token
    return pa.array(spelled, pa.binary())
