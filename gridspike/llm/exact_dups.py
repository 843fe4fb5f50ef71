"""Exact deduplication with Patricia tries that own each distinct text.

Texts are equal when they agree after lower-casing A-Z. Every task first inserts
its documents into a compressed radix trie, whose terminal nodes keep the owner
(the largest doc_id) and a count, so that a text repeated a million times leaves
a task as one row. The remaining texts meet by length and content hash, where a
second trie compares them byte by byte. A trie over its memory limit hands its
largest subtree on and forgets it; the owners are merged downstream.

Defined cases: a null text equals the empty one; a null doc_id never owns a text
that another document has; rows with the same doc_id and text are all kept,
because doc_id names the document; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from gridspike.llm.staging import texts_as_bytes

TRIE_BYTES = 48 << 20
_OWNED = "length bigint, content_hash bigint, text binary, owner bigint, size bigint"
_GROUPS = "text_sha256 string, keep_id bigint, group_size bigint"
_BATCH_BYTES = 8 << 20


class _Node:
    __slots__ = ("edges", "owner", "size")

    def __init__(self) -> None:
        self.edges: dict[int, list] = {}  # first byte -> [label, node]
        self.owner: int | None = None
        self.size = 0  # documents that end here; 0 on inner nodes


def _shared_prefix(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of ``label`` stand in ``text`` at position ``at``."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class OwnerTrie:
    """Compressed radix trie over byte strings with an owner and a count per string."""

    def __init__(self, limit: int = TRIE_BYTES) -> None:
        self.root, self.limit = _Node(), limit
        self.held: dict[int, int] = {}  # bytes held below each first byte

    def insert(self, text: bytes, owner: int | None, size: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            edge = node.edges.get(text[at])
            if edge is None:
                leaf = _Node()
                node.edges[text[at]] = [text[at:], leaf]
                self.held[text[0]] = self.held.get(text[0], 0) + len(text) - at + 400
                node = leaf
                break
            label, child = edge
            shared = _shared_prefix(label, text, at)
            if shared < len(label):
                fork = _Node()
                fork.edges[label[shared]] = [label[shared:], child]
                edge[0], edge[1] = label[:shared], fork
                child = fork
            node, at = child, at + shared
        if owner is not None and (node.owner is None or owner > node.owner):
            node.owner = owner
        node.size += size

    def overflow(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Give up the largest subtrees until the trie is within its limit."""
        while sum(self.held.values()) > self.limit:
            first = max(self.held, key=self.held.__getitem__)
            del self.held[first]
            label, node = self.root.edges.pop(first)
            yield from self._terminals(node, label)

    def drain(self) -> Iterator[tuple[bytes, int | None, int]]:
        """All strings with their owners and counts; the trie is empty afterwards."""
        root, self.root, self.held = self.root, _Node(), {}
        yield from self._terminals(root, b"")

    @staticmethod
    def _terminals(node: _Node, prefix: bytes) -> Iterator[tuple[bytes, int | None, int]]:
        stack = [(node, prefix)]
        while stack:
            node, prefix = stack.pop()
            if node.size:
                yield prefix, node.owner, node.size
            stack += [(child, prefix + label) for label, child in node.edges.values()]


def _owned_batches(found: Iterator[tuple[bytes, int | None, int]]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    held = 0

    def batch() -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                               names=["length", "content_hash", "text", "owner", "size"])

    for text, owner, size in found:
        rows.append((len(text), xxhash.xxh3_64_intdigest(text) - 2**63, text, owner, size))
        held += len(text)
        if held >= _BATCH_BYTES:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = OwnerTrie()

    def found() -> Iterator[tuple[bytes, int | None, int]]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                trie.insert(text.as_py().lower(), doc_id)
            yield from trie.overflow()
        yield from trie.drain()

    return _owned_batches(found())


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by (length, content hash): one trie for each such key."""
    trie, key, rows = OwnerTrie(), None, []

    def settled() -> None:
        rows.extend((hashlib.sha256(text).hexdigest(), owner, size) for text, owner, size in trie.drain())

    for batch in batches:
        keys = zip(batch["length"].to_pylist(), batch["content_hash"].to_pylist())
        for now, text, owner, size in zip(keys, batch["text"], batch["owner"].to_pylist(), batch["size"].to_pylist()):
            if now != key:
                settled()
                key = now
            trie.insert(text.as_py(), owner, size)
        if rows:
            yield _group_batch(rows)
            rows = []
    settled()
    if rows:
        yield _group_batch(rows)


def _group_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64())
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                           names=["text_sha256", "keep_id", "group_size"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shas = [hashlib.sha256(text.as_py().lower()).hexdigest() for text in batch["text"]]
        yield pa.record_batch([batch["doc_id"], pa.array(shas, pa.string())], names=["doc_id", "text_sha256"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256 of the normalised text.

    ``keep_id`` is the largest doc_id among the equal texts, ``group_size`` their number.
    """
    texts = texts_as_bytes(docs)
    groups = (texts.mapInArrow(_combine, _OWNED)
              .repartition("length", "content_hash").sortWithinPartitions("length", "content_hash")
              .mapInArrow(_own, _GROUPS))
    return (texts.mapInArrow(_digests, "doc_id bigint, text_sha256 string")
            .join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
