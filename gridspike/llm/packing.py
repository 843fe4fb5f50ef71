"""Packing tokenized documents into as few fixed-length sequences as possible.

Only lengths matter for packing, and there are at most ``capacity`` different ones. So
documents are tokenized and cut into pieces on the cluster, the pieces of each length are
counted, and a plan for those counts (a bounded table, however large the corpus) is worked
out once:

1. Martello-Toth reduction: a piece that fills a sequence, two pieces that fill one exactly,
   or a piece that only leaves room for one other and takes the longest that fits are placed
   for good, since no other choice can need fewer sequences.
2. What remains is packed best-fit, longest first, many equal pieces at a time.

Pieces then find their place by length and rank among the pieces of that length. Ranks come
from counts per length and hash bucket, so a very common length is spread over many tasks.

Defined cases: a null text is empty and gives the end token alone; repeated rows are packed
separately; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gridspike.llm.staging import staged, texts_as_bytes

CAPACITY = 4096
END_ID = 1
_BUCKETS = 256
_CACHED_CHUNKS, _CACHED_PIECES = 400_000, 600_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokenizer:
    """Token ids of texts whose white space is dropped, each distinct chunk encoded once.

    Chunks of Latin text are split and lower-cased here and merged by the tokenizer's own
    model; any other chunk goes through the whole tokenizer.
    """

    def __init__(self, spec: str) -> None:
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True
        self.chunks: dict[str, bytes] = {}
        self.pieces: dict[str, list[int]] = {}
        # The splitting rule of the vocabulary: contractions, letters, single digits, the rest.
        self.split = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+").findall
        self.latin = regex.compile(r"[\x21-\x7e\xa1-įı-ɏ]+").fullmatch
        self.odd_space = regex.compile(r"[\x1c-\x1f]").search
        # Byte-level vocabularies write each byte as one printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def _encoded(self, chunk: str) -> bytes:
        if self.latin(chunk):
            ids: list[int] = []
            text = chunk.lower()
            if text.isalpha():
                pieces = [text]
            elif text[-1] in ".," and text[:-1].isalpha():
                pieces = [text[:-1], text[-1]]
            else:
                pieces = self.split(text)
            for piece in pieces:
                known = self.pieces.get(piece)
                if known is None:
                    written = piece if piece.isascii() else "".join([self.letters[b] for b in piece.encode()])
                    known = self.pieces[piece] = [t.id for t in self.tokenizer.model.tokenize(written)]
                ids += known
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids."""
        if self.odd_space(text):  # separators for Python that are no white space to the tokenizer
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self.chunks) > _CACHED_CHUNKS:
            self.chunks = {}
        if len(self.pieces) > _CACHED_PIECES:
            self.pieces = {}
        known, out = self.chunks, []
        for chunk in text.split():
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self._encoded(chunk)
            out.append(ids)
        return b"".join(out)


@lru_cache(maxsize=1)
def _tokenizer(spec: str) -> WordTokenizer:
    """One tokenizer for each Python worker, with its known chunks."""
    return WordTokenizer(spec)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids, then ``end_id``, cut at ``capacity``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec.value)
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = tokenizer.ids(text.as_py().decode()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            if out:
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                      names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_as_bytes(docs).mapInArrow(rows, _PIECES)


class Placement(NamedTuple):
    """Pieces of one length, from ``rank`` on: ``each`` of them per sequence, starting at ``offset``."""

    length: int
    rank: int
    sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[list[Placement], int]:
    """Where the pieces of every length go, and how many sequences that takes."""
    left = {n: c for n, c in counts.items() if c > 0}
    used: Counter[int] = Counter()
    plan: list[Placement] = []
    sequences = 0

    def place(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        plan.append(Placement(length, used[length], sequence, each, offset))
        used[length] += count
        left[length] -= count
        if not left[length]:
            del left[length]

    def fix_pair(one: int, other: int) -> None:
        nonlocal sequences
        count = left[one] // 2 if one == other else min(left[one], left[other])
        if count:
            place(one, count, sequences, 1, 0)
            place(other, count, sequences, 1, one)
            sequences += count

    for length in sorted(left, reverse=True):
        if length == capacity:
            count = left[length]
            place(length, count, sequences, 1, 0)
            sequences += count
        elif length in left and capacity - length in left:
            fix_pair(length, capacity - length)
    lengths = sorted(left)
    while lengths:
        longest = lengths[-1]
        if longest not in left:
            lengths.pop()
            continue
        room = capacity - longest
        alone = left[longest] == 1
        small = [n for n in lengths[:3] if n in left and not (n == longest and alone)]
        if len(small) < min(2, len(left) - alone):
            lengths = [n for n in lengths if n in left]
            continue
        if not small or small[0] > room:
            count = left[longest]
            place(longest, count, sequences, 1, 0)
            sequences += count
            continue
        second = small[0] if left[small[0]] > 1 else (small[1] if len(small) > 1 else capacity)
        if small[0] + second <= room:
            break  # two more would fit, so no single choice dominates
        at = bisect_left(lengths, room + 1) - 1
        while lengths[at] not in left:
            at -= 1
        if lengths[at] == longest and left[longest] < 2:
            break
        fix_pair(longest, lengths[at])

    # Best fit: room left -> runs of sequences (first, count) that have it.
    rooms: list[int] = []
    free: dict[int, list[tuple[int, int]]] = {}

    def leave(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, count))

    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, many = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first = capacity, sequences
                many = -(-left[length] // (capacity // length))
                sequences += many
            each = room // length
            full = min(many, left[length] // each)
            rest = min(left[length] - full * each, each - 1) if full < many else 0
            if full:
                place(length, full * each, first, each, capacity - room)
                leave(room - each * length, first, full)
            if rest:
                place(length, rest, first + full, rest, capacity - room)
                leave(room - rest * length, first + full, 1)
            leave(room, first + full + bool(rest), many - full - bool(rest))
    return plan, sequences


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces`` (doc_id, piece, length, ids_crc32 and others).

    ``pieces`` is read several times and should be a stored table. Lengths are from 1 to ``capacity``.
    """
    keyed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_BUCKETS)))
    counts = keyed.groupBy("length", "_bucket").agg(F.count("*").alias("n"))
    # At most ``capacity`` rows reach the driver.
    totals = {row.length: row.n for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan, _ = plan_sequences(totals, capacity)
    plan.sort(key=lambda p: (p.length, p.rank))
    table = pieces.sparkSession.sparkContext.broadcast(np.array(plan, dtype=np.int64).reshape(-1, 5))

    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "_bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (keyed.withColumn("_row", F.row_number().over(order)).join(offsets, ["length", "_bucket"])
              .withColumn("_rank", F.col("_before") + F.col("_row") - 1)
              .select(*pieces.columns, "_rank"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = table.value
        keys = rules[:, 0] << 48 | rules[:, 1]
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            rule = rules[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
            nth = rank - rule[:, 1]
            kept = [batch[c] for c in batch.schema.names if c != "_rank"]
            yield pa.record_batch([*kept, pa.array(rule[:, 2] + nth // rule[:, 3]), pa.array(rule[:, 4] + nth % rule[:, 3] * length)],
                                  names=[*(c for c in batch.schema.names if c != "_rank"), "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(rows, f"{kinds}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack ``docs``; one row per piece with its sequence and place."""
    return pack(staged(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)
