"""Byte-level BPE encoding and decoding with Spark higher-order functions.

Documents are grouped into blocks of bounded size. A block lists its distinct
words once and, for each document, the order in which they occur. Spark's
``aggregate`` then folds the ranked merges over each distinct word, looking
ranks up in a literal hash table, and the documents' ids are put together from
the encoded words. No text is shuffled, a word is merged once per block however
often it occurs, and a lost task only repeats its own blocks.

Common words would be merged again in every block. So the same fold encodes a list of
them first, taken from a sample of documents, and every task gets that list. It only
saves time: words that are not on it are folded in their block, with the same ids.

A fold takes time with the square of a word's length. Long words are therefore folded in
overlapping stretches, which are joined at a token that both have in the same place.
Ids are right when every two neighbours are what their own bytes encode to, so the joined
ids are those of the whole word. Where two stretches share no token, as in some long runs
of one character, tiktoken encodes that word.

A null text is an empty one: no ids, and the digests of nothing. Rows are
independent, so repeated rows give repeated results. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridspike.llm.staging import texts_as_bytes

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern published with the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 16 << 20
#: Size of the sample that common words are taken from, and how many of them every task gets.
SAMPLE_BYTES, COMMON_WORDS = 64 << 20, 1 << 18
#: Words of more bytes are folded in stretches of this size, one beginning every ``_STEP`` bytes.
_STRETCH, _STEP = 256, 128
_SLOTS = 1 << 15

_BLOCK = "words array<string>, sources binary, docs array<struct<doc_id: bigint, words: binary>>"
_ENCODED = "doc_id bigint, n_tokens bigint, ids binary, decoded binary"
_DIGESTS = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a tiktoken rank file, read through Spark or from disk."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            lines = f.read().splitlines()
    else:
        lines = [row.value.encode() for row in spark.read.text(path).toLocalIterator()]
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))}


def _rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal array of small maps, indexed by the token's CRC-32.

    A plain map literal is searched from front to back; here a look-up reads one
    slot with at most a few entries. Bytes are written as Latin-1 characters.
    """
    slots: list[dict[str, int]] = [{} for _ in range(_SLOTS)]
    for token, rank in ranks.items():
        text = token.decode("latin-1")
        slots[zlib.crc32(text.encode()) % _SLOTS][text] = rank
    return F.from_json(F.lit(json.dumps(slots)), "array<map<string,int>>")


def _let(value: Column, start: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(start, value)`` with ``value`` computed once."""
    return F.aggregate(F.array(value), start, use)


def _merged(word: Column, table: Column) -> Column:
    """Ids of one word: its bytes with the best-ranked neighbours merged until none is left.

    The fold carries where each part starts (``starts``, closed by the word's end) and the
    rank of each part joined with the next (``pairs``). A merge drops one start and looks up
    only the two pairs beside it.
    """

    def rank(token: Column) -> Column:
        slot = F.crc32(token.cast("binary")).bitwiseAND(_SLOTS - 1).cast("int")
        return F.try_element_at(F.get(table, slot), token)

    def between(starts: Column, first: Column, end: Column) -> Column:
        return F.substring(word, F.get(starts, first), F.get(starts, end) - F.get(starts, first))

    def join_at(state: Column, place: Column) -> Column:
        # Pair ``place`` (from 1) joins the parts at positions place - 1 and place (from 0).
        starts, pairs = state["starts"], state["pairs"]
        none = F.array().cast("array<int>")
        before = F.when(place > 1, F.array(rank(between(starts, place - 2, place + 1)))).otherwise(none)
        after = F.when(place < F.size(pairs), F.array(rank(between(starts, place - 1, place + 2)))).otherwise(none)
        return F.struct(
            F.array_remove(starts, F.get(starts, place)).alias("starts"),
            F.concat(F.slice(pairs, F.lit(1), F.greatest(place - 2, F.lit(0))), before, after,
                     F.slice(pairs, place + 2, F.size(pairs))).alias("pairs"))

    def merge(state: Column, _step: Column) -> Column:
        # The lowest rank wins, and of equal ranks the leftmost, which array_position finds.
        best = F.array_min(state["pairs"])
        return F.when(best.isNull(), state).otherwise(
            _let(F.array_position(state["pairs"], best).cast("int"), state, join_at))

    def ids(state: Column) -> Column:
        starts = state["starts"]
        return F.transform(F.sequence(F.lit(0), F.size(starts) - 2), lambda i: rank(between(starts, i, i + 1)))

    length = F.length(word)
    letters = F.struct(
        F.sequence(F.lit(1), length + 1).alias("starts"),
        F.transform(F.sequence(F.lit(1), length - 1), lambda i: rank(F.substring(word, i, F.lit(2)))).alias("pairs"))
    whole = rank(word)
    # A word of one byte is always a token, so the fold sees two bytes or more.
    return F.when(whole.isNotNull(), F.array(whole)).otherwise(
        F.aggregate(F.sequence(F.lit(2), length), letters, merge, ids))


class CommonWords(NamedTuple):
    """Words encoded ahead: the ids of word i are ``ids[ends[i]:ends[i + 1]]``."""

    words: list[str]
    ids: np.ndarray
    ends: np.ndarray


def _folded(words: Column, table: Column) -> Column:
    """Ids of every word of an array; bound to one variable, the table is planned and sent to tasks once."""
    return F.element_at(F.transform(F.array(table), lambda t: F.transform(words, lambda w: _merged(w, t))), 1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import regex

    split = regex.compile(SPLIT_PATTERN).findall
    for batch in batches:
        counts: Counter[str] = Counter()
        for raw in batch["text"]:
            counts.update(split(raw.as_py().decode()))
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                              names=["word", "places"])


def common_words(texts: DataFrame, table: Column, sample_bytes: int = SAMPLE_BYTES, most: int = COMMON_WORDS) -> CommonWords:
    """Encode the ``most`` commonest words of a sample of about ``sample_bytes``, without those found once."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sample = texts.sample(min(1.0, sample_bytes / max(size, 1)), seed=1)
    counts = (sample.mapInArrow(_word_counts, "word string, places bigint").where(F.octet_length("word") <= _STRETCH)
              .groupBy("word").agg(F.sum("places").alias("places")).where("places > 1"))
    # The fold is slow and its rows are short, so the list is dealt over many tasks.
    chosen = counts.orderBy(F.desc("places"), "word").limit(most).select("word").repartition(64)
    letters = F.decode(F.col("word").cast("binary"), "ISO-8859-1")
    found = chosen.select("word", F.element_at(_folded(F.array(letters), table), 1).alias("ids")).toArrow().combine_chunks()
    ids = found["ids"].combine_chunks()
    lengths = ids.value_lengths().to_numpy(zero_copy_only=False)
    return CommonWords(found["word"].to_pylist(), ids.flatten().to_numpy(zero_copy_only=False).astype(np.int32),
                       np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64))


def _stretches(word: str) -> list[str]:
    """The word's bytes as Latin-1 characters, in overlapping stretches if there are many."""
    letters = word.encode().decode("latin-1")
    return [letters[at:at + _STRETCH] for at in range(0, max(len(letters) - _STRETCH + _STEP, 1), _STEP)]


def _joined(parts: list[list[int]], tokens_by_id: dict[int, bytes]) -> list[int] | None:
    """Ids of a word from those of its stretches, or None if two neighbours share no token."""
    ids: list[int] = []
    starts: list[int] = []
    for n, part in enumerate(parts):
        places = list(accumulate((len(tokens_by_id[i]) for i in part[:-1]), initial=n * _STEP))
        if n:
            first = len(starts)
            while first and starts[first - 1] >= n * _STEP:
                first -= 1
            before = {(starts[k], ids[k]): k for k in range(first, len(ids))}
            same = next((k for k, token in enumerate(zip(places, part)) if token in before), None)
            if same is None:
                return None
            end = before[places[same], part[same]]
            del ids[end:], starts[end:]
            part, places = part[same:], places[same:]
        ids += part
        starts += places
    return ids


def _whole_word(parts: list[list[int]], tokens_by_id: dict[int, bytes]) -> list[int]:
    """Ids of a long word whose stretches can't be joined."""
    from tiktoken import Encoding

    pieces = [b"".join([tokens_by_id[i] for i in part]) for part in parts]
    word = b"".join([p[:_STEP] for p in pieces[:-1]]) + pieces[-1]
    codec = Encoding("whole words", pat_str=r"(?s:.+)", mergeable_ranks={t: i for i, t in tokens_by_id.items()}, special_tokens={})
    return codec.encode_ordinary(word.decode())


def _into_blocks(block_bytes: int, common: list[str]):
    """Task function: documents to blocks of distinct words and their places.

    ``sources`` tells for every distinct word where its ids come from: its place among the common
    words, or, below 0, how many of the next entries of ``words`` are its stretches.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import regex

        split = regex.compile(SPLIT_PATTERN).findall
        # A lone space before a visible character always starts a new word, so
        # text may be cut there and equal cuts be split once.
        crowded = regex.compile(r"\s\s|^\s|\s$").search
        cuts = regex.compile(r"(?<=\S) (?=\S)").split
        known = {word: i for i, word in enumerate(common)}
        words: dict[str, int] = {}
        cached: dict[str, tuple[int, ...]] = {}
        docs: list[dict] = []
        size = 0

        def block() -> pa.RecordBatch:
            listed: list[str] = []
            sources = np.empty(len(words), dtype=np.int32)
            for i, word in enumerate(words):
                source = known.get(word)
                if source is None:
                    parts = _stretches(word)
                    listed += parts
                    source = -len(parts)
                sources[i] = source
            return pa.record_batch([pa.array([listed], pa.list_(pa.string())), pa.array([sources.tobytes()], pa.binary()),
                                    pa.array([docs], pa.list_(pa.struct([("doc_id", pa.int64()), ("words", pa.binary())])))],
                                   names=["words", "sources", "docs"])

        for batch in batches:
            for doc_id, raw in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = raw.as_py().decode()
                places: list[int] = []
                chunks = cuts(text) if crowded(text) else text.split(" ")
                for i, chunk in enumerate(chunks):
                    if i:
                        chunk = " " + chunk
                    found = cached.get(chunk)
                    if found is None:
                        found = cached[chunk] = tuple(words.setdefault(w, len(words)) for w in split(chunk))
                    places += found
                docs.append({"doc_id": doc_id, "words": np.array(places, dtype=np.int32).tobytes()})
                size += len(text)
                if size >= block_bytes:
                    yield block()
                    words, cached, docs, size = {}, {}, [], 0
        if docs:
            yield block()

    return blocks


def _documents(tokens_by_id: dict[int, bytes], common_ids: np.ndarray, common_ends: np.ndarray, digests: bool):
    """Task function: encoded blocks to one row per document."""

    def word_ids(folded: pa.ListArray, sources: list[int]) -> list[list[int]]:
        ids = folded.flatten().to_numpy(zero_copy_only=False).tolist()
        ends = [0, *np.cumsum(folded.value_lengths().to_numpy(zero_copy_only=False)).tolist()]
        out, at = [], 0
        for source in sources:
            if source >= 0:
                out.append(common_ids[common_ends[source]:common_ends[source + 1]].tolist())
            elif source == -1:
                out.append(ids[ends[at]:ends[at + 1]])
                at += 1
            else:
                parts = [ids[ends[k]:ends[k + 1]] for k in range(at, at - source)]
                out.append(_joined(parts, tokens_by_id) or _whole_word(parts, tokens_by_id))
                at -= source
        return out

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in range(batch.num_rows):
                spans = word_ids(batch["ids"][b].values, np.frombuffer(batch["sources"][b].as_py(), dtype=np.int32).tolist())
                counts = np.fromiter(map(len, spans), dtype=np.int64, count=len(spans))
                pieces = [b"".join([tokens_by_id[i] for i in span]) for span in spans]
                printed = [" ".join(map(str, span)) for span in spans] if digests else spans
                out: list[tuple] = []
                docs = batch["docs"][b].values
                for doc_id, raw in zip(docs.field("doc_id").to_pylist(), docs.field("words")):
                    places = np.frombuffer(raw.as_py(), dtype=np.int32)
                    order = places.tolist()
                    text = b"".join([pieces[i] for i in order])
                    n = int(counts[places].sum())
                    if digests:
                        line = " ".join([printed[i] for i in order]).encode()
                        out.append((doc_id, n, hashlib.sha256(line).hexdigest(), hashlib.sha256(text).hexdigest()))
                    else:
                        flat = [i for place in order for i in printed[place]]
                        out.append((doc_id, n, np.array(flat, dtype="<u4").tobytes(), text))
                names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
                kind = pa.string() if digests else pa.binary()
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), kind, kind))],
                                      names=names)

    return rows


def encode(docs: DataFrame, ranks: dict[bytes, int], digests: bool = False,
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode and decode the text of every document.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded
    (the bytes rebuilt from the ids); with ``digests`` the last two are replaced by
    ids_sha256 (of the decimal ids joined by one space) and decoded_sha256.
    """
    table, texts = _rank_table(ranks), texts_as_bytes(docs)
    common = common_words(texts, table)
    blocks = texts.mapInArrow(_into_blocks(block_bytes, common.words), _BLOCK)
    encoded = blocks.select(_folded(F.col("words"), table).alias("ids"), "sources", "docs")
    return encoded.mapInArrow(_documents({r: t for t, r in ranks.items()}, common.ids, common.ends, digests),
                              _DIGESTS if digests else _ENCODED)
