"""Packing tokenized documents into windows of one length with next to no padding.

Each task packs the documents it reads, a batch of a few hundred windows at a time, so no
text is shuffled and memory doesn't grow with the table. A batch is packed in two steps:

1. Karmarkar-Karp multiway differencing. Every item starts as a partition of its own, one
   window filled and the others empty. The two partitions with the largest imbalance are merged,
   the fullest windows of one with the emptiest of the other, until one is left. Its windows are
   nearly equal. If one exceeds the capacity, the batch gets more windows and is packed again.
2. The small room left in the windows is filled by taking the emptiest windows apart, whose
   documents are cut for it.

What a task has left at its end is less than one window. It is cut into windows whose lengths
are powers of two, which need no padding either.

Defined cases: a null text is empty and gives the end token alone; repeated rows are packed
separately; a row with a null doc_id keeps it; a document longer than a window is cut; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from gridspike.llm.byte_bpe import SPLIT_PATTERN
from gridspike.llm.staging import texts_as_bytes

CAPACITY = 2048
END_ID = 1
BATCH_WINDOWS = 256
# Shorter documents are balanced together, which bounds the number of items in a batch.
_LEAST_SHARE = 32
_LONG_SPACE = 10_000

_PACKED = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class Piece(NamedTuple):
    """The tokens ``start`` to ``end`` of a document, whose ids are little-endian unsigned 32-bit numbers."""

    doc_id: int | None
    ids: bytes
    start: int
    end: int


def _length(pieces: Sequence[Piece]) -> int:
    return sum([p.end - p.start for p in pieces])


class ByteTokenizer:
    """Token ids of a byte-level BPE vocabulary.

    The merges run in tiktoken, which is several times faster and gives the same ids. It can't
    split very long white space, so texts with such runs go to the tokenizers library.
    """

    def __init__(self, spec: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        # The vocabulary writes each byte as one printable character.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in tokens.items()}
        self.encode = Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.long_space = re.compile(rf"\s{{{_LONG_SPACE}}}").search

    def ids(self, text: str) -> bytes:
        if len(text) >= _LONG_SPACE and self.long_space(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.encode(text)
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> ByteTokenizer:
    """One tokenizer for each Python worker."""
    return ByteTokenizer(spec)


def differenced(lengths: Sequence[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """The window of every item, and the sum of every window.

    A partition is kept as the ascending sums of its filled windows and a group number for each.
    """
    count = len(lengths)
    heap = [(-n, i, np.array([n]), np.array([i])) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    joined: list[tuple[int, np.ndarray, np.ndarray]] = []
    groups = count
    for turn in range(count, 2 * count - 1):
        _, _, one, one_groups = heapq.heappop(heap)
        _, _, other, other_groups = heapq.heappop(heap)
        both = max(len(one) + len(other) - windows, 0)
        if both:
            joined.append((groups, one_groups[:both], other_groups[:both][::-1]))
            made = np.arange(groups, groups + both)
            groups += both
            sums = np.concatenate([one[:both] + other[:both][::-1], one[both:], other[both:]])
            names = np.concatenate([made, one_groups[both:], other_groups[both:]])
        else:
            sums, names = np.concatenate([one, other]), np.concatenate([one_groups, other_groups])
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        spread = sums[-1] - (sums[0] if len(sums) == windows else 0)
        heapq.heappush(heap, (-int(spread), turn, sums, names[order]))
    _, _, sums, names = heap[0]
    window = np.zeros(groups, dtype=np.int64)
    window[names] = np.arange(len(names))
    for first, left, right in reversed(joined):
        window[left] = window[right] = window[first:first + len(left)]
    return window[:count], sums


def balanced(items: list[list[Piece]], capacity: int) -> list[list[Piece]]:
    """Nearly equal windows of at most ``capacity`` tokens, the fullest first; no item is cut."""
    lengths = [_length(item) for item in items]
    count = -(-sum(lengths) // capacity)
    while True:
        window, sums = differenced(lengths, count)
        over = int((sums > capacity).sum())
        if not over:
            break
        count += max(1, over // 2)
    out: list[list[Piece]] = [[] for _ in sums]
    for item, at in zip(items, window.tolist()):
        out[at] += item
    return out[::-1]


class Loose:
    """Pieces in a row, from which any number of tokens can be cut."""

    def __init__(self, pieces: list[Piece]) -> None:
        self.pieces = pieces[::-1]

    def take(self, tokens: int) -> list[Piece]:
        out = []
        while tokens:
            piece = self.pieces.pop()
            cut = min(piece.end, piece.start + tokens)
            out.append(piece._replace(end=cut))
            tokens -= cut - piece.start
            if cut < piece.end:
                self.pieces.append(piece._replace(start=cut))
        return out


def full_windows(items: list[list[Piece]], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of exactly ``capacity`` tokens, and the pieces left over, which would not fill another."""
    full = sum(map(_length, items)) // capacity
    if not full:
        return [], [piece for item in items for piece in item]
    windows = balanced(items, capacity)
    loose = Loose([piece for window in windows[full:] for piece in window])
    return [window + loose.take(capacity - _length(window)) for window in windows[:full]], loose.pieces[::-1]


def last_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows whose lengths are different powers of two."""
    loose, left = Loose(pieces), _length(pieces)
    return [loose.take(1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]


class Packer:
    """Collects documents and gives out windows as batches fill up."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.items: list[list[Piece]] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> list[list[Piece]]:
        length = len(ids) // 4
        whole = length - length % self.capacity
        done = [[Piece(doc_id, ids, at, at + self.capacity)] for at in range(0, whole, self.capacity)]
        if whole < length:
            rest = Piece(doc_id, ids, whole, length)
            if self.items and _length(self.items[-1]) < self.capacity // _LEAST_SHARE and length - whole < self.capacity // _LEAST_SHARE:
                self.items[-1].append(rest)
            else:
                self.items.append([rest])
            self.tokens += length - whole
        if self.tokens > (BATCH_WINDOWS - 1) * self.capacity:
            windows, left = full_windows(self.items, self.capacity)
            self.items, self.tokens = [[piece] for piece in left], _length(left)
            done += windows
        return done

    def close(self) -> list[list[Piece]]:
        windows, left = full_windows(self.items, self.capacity)
        return windows + last_windows(left)


def _batch(windows: list[list[Piece]], first: int) -> pa.RecordBatch:
    columns: tuple[list, ...] = tuple([] for _ in range(7))
    for sequence, window in enumerate(windows, first):
        offset = 0
        for piece in window:
            length = piece.end - piece.start
            for column, value in zip(columns, (piece.doc_id, piece.start, length, piece.ids[4 * piece.start:4 * piece.end],
                                               len(piece.ids) // 4, sequence, offset)):
                column.append(value)
            offset += length
    kinds = [pa.binary() if at == 3 else pa.int64() for at in range(7)]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)],
                           names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def balanced_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with ``end_id`` and pack them; one row per piece.

    Returns doc_id, start (tokens of the document before the piece), length, ids (little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset (the piece's place in its sequence).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer = _tokenizer(spec.value), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                windows = packer.add(doc_id, tokenizer.ids(text.as_py().decode()) + end)
                if windows:
                    yield _batch(windows, sequence)
                    sequence += len(windows)
        yield _batch(packer.close(), sequence)

    return texts_as_bytes(docs).mapInArrow(rows, _PACKED)


def balanced_digests(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The packed pieces with a checksum in place of their ids."""
    packed = balanced_sequences(docs, tokenizer_file, capacity)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
