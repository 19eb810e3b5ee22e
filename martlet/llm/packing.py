"""Pack tokenized documents into sequences of a fixed length.

Bounded-space best-fit: a task keeps a fixed number of open sequences, found through a
bitset keyed by free space. A piece goes where it leaves the least room; when too many are
open, the fullest closes first. Tasks pack what they read, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level vocabulary.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
VOCABULARY = "byte_bpe_50k.tiktoken"
# The same vocabulary for a slower tokenizer that takes any text.
PATIENT_VOCABULARY = "byte_bpe_50k.json"
# Tokens of the vocabulary that its file of ranks leaves out.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
# Bits of a sequence id that number the sequences of one task.
TASK_SEQUENCES = 33


@cache
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """Tokenizer from a file of base64 tokens and ranks; one per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=SPECIAL_TOKENS)


@cache
def _patient_tokenizer(path: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(path)


def token_ids(text: str, folder: str) -> list[int]:
    """Ids of a text; a special token that it spells out gets its own id."""
    try:
        return load_tokenizer(os.path.join(folder, VOCABULARY)).encode(
            text, allowed_special="all")
    except ValueError:  # the split pattern gives up on very long runs of white space
        return _patient_tokenizer(os.path.join(folder, PATIENT_VOCABULARY)).encode(
            text, add_special_tokens=False).ids


class OpenSequences:
    """Sequences with room left, at most ``limit`` of them."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free = 0  # bit n is set when a sequence has n places free
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.open = self.started = 0

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.started
            self.started += 1
        left = free - length
        if left:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", end_id: int = 2, capacity: int = 1024,
                   open_sequences: int = 4096, with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents and give every piece a place in a sequence.

    A document is its text's ids and ``end_id``; a special token that a text spells out gets its
    own id. Only documents over ``capacity`` are cut: all pieces but the first are full. Returns
    per piece the id column, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``sequence_id``, ``offset`` and, if asked for, ``ids``.
    NULL texts are empty documents of one token. Repeated rows are packed each. An empty
    table gives an empty result. ``tokenizer_dir`` holds the vocabulary files and defaults to
    the workers' TOKENIZER_DIR.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    columns = ("piece int, start long, length long, ids_crc32 long, sequence_id long, "
               "offset long" + ", ids array<int>" * with_ids)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
        room = OpenSequences(capacity, open_sequences)
        first = TaskContext.get().partitionId() << TASK_SEQUENCES
        for batch in batches:
            owners, pieces = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = np.array([*token_ids(text or "", folder), end_id], dtype="<u4")
                start, end = 0, len(ids) % capacity or capacity
                while start < len(ids):
                    owners.append(row)
                    pieces.append((start, ids[start:end]))
                    start, end = end, end + capacity
            yield from _placed(batch, owners, pieces, room, first)

    def _placed(batch, owners, pieces, room, first):
        lengths = np.array([len(ids) for _, ids in pieces], dtype=np.int64)
        places = np.zeros((len(pieces), 2), dtype=np.int64)
        for i in np.argsort(-lengths, kind="stable"):  # of what is at hand, the longest first
            places[i] = room.place(int(lengths[i]))
        starts = np.array([start for start, _ in pieces], dtype=np.int64)
        arrays = [
            batch.column(0).take(pa.array(owners, type=pa.int64())),
            pa.array(-(-starts // capacity), type=pa.int32()),
            pa.array(starts), pa.array(lengths),
            pa.array([zlib.crc32(ids.tobytes()) for _, ids in pieces], type=pa.int64()),
            pa.array(places[:, 0] + first), pa.array(places[:, 1])]
        names = [id_column, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
        if with_ids:
            flat = np.concatenate([ids for _, ids in pieces]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(lengths)]), type=pa.int32()),
                pa.array(flat)))
            names.append("ids")
        yield pa.RecordBatch.from_arrays(arrays, names=names)

    return (docs.select(F.col(id_column), F.col(text_column))
            .mapInArrow(pack, f"`{id_column}` {id_type}, {columns}"))
