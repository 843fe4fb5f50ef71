"""Removal of long passages that occur more than once in a corpus.

A window is a fixed number of consecutive words of one document; a word goes when
any window that covers it also starts somewhere else. Work is limited to text that
can repeat:

1. Each window is assigned to its anchor, the smallest hash among its short word
   runs. Equal windows have equal anchors, so windows only need comparing within an
   anchor. Neighbouring windows with one anchor travel as a single small row.
2. Passages with an anchor of their own are unique; passages that are wholly equal
   repeat from end to end. Counts decide both.
3. What is left shares an anchor but differs in part. These reference passages are
   split by anchor into shards of bounded size. Each shard is turned into a suffix
   automaton, and passages are streamed through it for their matching statistics: a
   match at least one window long is a repeat.
4. An anchor with very many different passages is not sent to one automaton; its
   windows are counted by hash instead, which spreads over all tasks.

Defined cases: a null text has no words; documents shorter than a window lose nothing;
repeated rows repeat each other; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridspike.llm.staging import staged
from gridspike.llm.words import mixed, run_hashes, signed, word_hashes

WINDOW = 35
ANCHOR_WORDS = 16
#: Different passages with one anchor that a single automaton takes.
SHARD_PASSAGES = 2000
#: Words after which a shard's automaton is dropped and a new one begun.
SHARD_WORDS = 100_000

_RUNS = "anchor bigint, passage bigint, text_id bigint, start int, windows int"
_PARTS = "anchor bigint, window_hash bigint, text_id bigint, start int, words binary"
_SPANS = "text_id bigint, start int, windows int"


def _batch(schema: str, columns) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    return pa.record_batch([pa.array(c) if not isinstance(c, pa.Array) else c for c in columns], names=names)


def _anchored(window: int, anchor_words: int):
    """Task function: every document's windows as runs with one anchor each."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text_id, text in zip(batch["text_id"].to_pylist(), batch["text"]):
                words = text.as_py().split()
                if len(words) < window:
                    continue
                hashes = word_hashes(words)
                short, whole = run_hashes(hashes, anchor_words), run_hashes(hashes, window)
                best = np.lib.stride_tricks.sliding_window_view(short, window - anchor_words + 1).argmin(axis=1)
                place = best + np.arange(len(whole))
                first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
                last = np.concatenate([first[1:], [len(whole)]]) - 1
                count = last - first + 1
                passage = mixed(mixed(whole[first], whole[last]), count.astype(np.uint64))
                out.append((signed(short[place[first]]), signed(passage),
                            np.full(len(first), text_id, dtype=np.int64), first.astype(np.int32), count.astype(np.int32)))
            if out:
                yield _batch(_RUNS, [np.concatenate(c) for c in zip(*out)])

    return runs


def _cut_out(window: int):
    """Task function: the words of the listed passages, or hashes of their windows if many share the anchor."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text_id, text, wanted in zip(batch["text_id"].to_pylist(), batch["text"], batch["wanted"].to_pylist()):
                hashes = word_hashes(text.as_py().split())
                whole = signed(run_hashes(hashes, window)).tolist()
                for part in wanted:
                    start, count = part["start"], part["windows"]
                    if part["crowded"]:
                        out += [(part["anchor"], whole[i], text_id, i, None) for i in range(start, start + count)]
                    else:
                        words = hashes[start:start + count + window - 1].tobytes()
                        out.append((part["anchor"], None, text_id, start, words))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield _batch(_PARTS, [pa.array(c, t) for c, t in zip(zip(*out), kinds)])

    return parts


class SuffixAutomaton:
    """Suffix automaton over several word sequences that remembers where each state was first seen."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.seen = [-1], [0], [(-1, -1)]

    def _state(self, step: dict[int, int], link: int, length: int, seen: tuple[int, int]) -> int:
        self.next.append(step)
        self.link.append(link)
        self.length.append(length)
        self.seen.append(seen)
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the sequences of ``target`` that end in ``state`` and ``word`` a state of their own."""
        copy = self._state(dict(self.next[target]), self.link[target], self.length[state] + 1, self.seen[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def extend(self, last: int, word: int, seen: tuple[int, int]) -> int:
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new = self._state({}, 0, self.length[last] + 1, seen)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def add(self, words: list[int], name: int) -> None:
        last = 0
        for i, word in enumerate(words):
            last = self.extend(last, word, (name, i))

    def matches(self, words: list[int], least: int) -> Iterator[tuple[int, tuple[int, int]]]:
        """(end, end of its first occurrence) of each run of ``least`` words that was added before."""
        state = size = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            target = self.next[state].get(word)
            if target is None:
                continue
            state, size = target, size + 1
            while self.length[self.link[state]] >= least:
                state = self.link[state]
                size = self.length[state]
            if size >= least:
                yield i, self.seen[state]


def _matched(window: int, shard_words: int):
    """Task function: passages sorted by anchor to the windows they share within a shard."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, held, anchor = SuffixAutomaton(), 0, None
        places: list[tuple[int, int]] = []
        found: set[tuple[int, int]] = set()

        def settled() -> pa.RecordBatch:
            pairs = sorted(found)
            return _batch(_SPANS, [pa.array([t for t, _ in pairs], pa.int64()), pa.array([s for _, s in pairs], pa.int32()),
                                   pa.array([1] * len(pairs), pa.int32())])

        for batch in batches:
            for now, text_id, start, raw in zip(batch["anchor"].to_pylist(), batch["text_id"].to_pylist(),
                                                batch["start"].to_pylist(), batch["words"]):
                if now != anchor and held >= shard_words:
                    if found:
                        yield settled()
                    automaton, held, places, found = SuffixAutomaton(), 0, [], set()
                anchor = now
                words = np.frombuffer(raw.as_py(), dtype=np.uint64).tolist()
                for end, (name, first_end) in automaton.matches(words, window):
                    other, at = places[name]
                    found.add((text_id, start + end - window + 1))
                    found.add((other, at + first_end - window + 1))
                automaton.add(words, len(places))
                places.append((text_id, start))
                held += len(words)
        if found:
            yield settled()

    return spans


def _without_spans(window: int, keep_text: bool):
    """Task function: each document without the words that its spans cover."""

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, results = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                raw = text.as_py()
                words = raw.split()
                edges = np.zeros(len(words) + 1, dtype=np.int32)
                if spans.is_valid and len(spans.values):
                    starts = spans.values.field("start").to_numpy()
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + spans.values.field("windows").to_numpy() + window - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                totals.append(len(words))
                removed.append(int(gone.sum()))
                if keep_text and not removed[-1]:
                    results.append(raw.decode())
                    continue
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if removed[-1] else words)
                results.append(kept.decode() if keep_text else hashlib.sha256(kept).hexdigest())
            rest_of = [batch[c] for c in batch.schema.names if c not in ("text", "spans")]
            names = [c for c in batch.schema.names if c not in ("text", "spans")]
            yield pa.record_batch([*rest_of, pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(results, pa.string())],
                                  names=[*names, "n_words", "n_removed", "kept_text" if keep_text else "kept_sha256"])

    return rest


def repeated_windows(docs: DataFrame, window: int = WINDOW, anchor_words: int = ANCHOR_WORDS,
                     shard_passages: int = SHARD_PASSAGES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(text_id, start, windows) for all windows that start in more than one place.

    ``docs`` has text_id and text (bytes); ``windows`` consecutive windows start at ``start``.
    """
    every = staged(docs.mapInArrow(_anchored(window, anchor_words), _RUNS), "anchored-runs")
    # Most anchors occur once; only the others go on. They are stored first, as Spark only splits a
    # very common key in a join of plain tables.
    again = staged(every.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    runs = staged(every.join(again, "anchor", "left_semi"), "shared-runs")
    passages = runs.groupBy("anchor", "passage").agg(
        F.count("*").alias("places"), F.min(F.struct("text_id", "start", "windows")).alias("one"))
    anchors = passages.groupBy("anchor").agg(F.count("*").alias("kinds"))
    shared = staged(passages.join(anchors, "anchor"), "shared-passages")

    whole = runs.join(shared.where("places > 1").select("anchor", "passage"), ["anchor", "passage"], "left_semi")
    wanted = (shared.where("kinds > 1")
              .select("one.text_id", F.struct("anchor", "one.start", "one.windows",
                                              (F.col("kinds") > shard_passages).alias("crowded")).alias("part"))
              .groupBy("text_id").agg(F.collect_list("part").alias("wanted")))
    parts = staged(docs.join(wanted, "text_id").select("text_id", "text", "wanted")
                   .mapInArrow(_cut_out(window), _PARTS), "passage-words").distinct()
    partly = (parts.where("words is not null").repartition("anchor").sortWithinPartitions("anchor", "text_id", "start")
              .mapInArrow(_matched(window, shard_words), _SPANS))
    crowded = parts.where("words is null")
    repeated = crowded.groupBy("window_hash").agg(F.count("*").alias("places")).where("places > 1")
    counted = (crowded.join(repeated, "window_hash", "left_semi")
               .select("text_id", "start", F.lit(1).alias("windows")))
    return whole.select("text_id", "start", "windows").unionByName(partly).unionByName(counted)


def without_repeats(docs: DataFrame, keep_text: bool = False, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_sha256 of the words that stay.

    With ``keep_text`` the last column is kept_text instead: the words that stay joined by
    one space, or the text as it was if nothing went, and all other columns are kept too.
    """
    named = docs.withColumn("_text_id", F.xxhash64("doc_id", "text"))
    texts = named.select(F.col("_text_id").alias("text_id"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = (repeated_windows(texts, window).groupBy("text_id")
             .agg(F.collect_list(F.struct("start", "windows")).alias("spans")))
    others = [c for c in docs.columns if c != "text"] if keep_text else ["doc_id"]
    joined = (named.join(spans.withColumnRenamed("text_id", "_text_id"), "_text_id", "left")
              .select(*others, F.coalesce("text", F.lit("")).cast("binary").alias("text"), "spans"))
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in joined.select(*others).schema]
    result = "kept_text" if keep_text else "kept_sha256"
    return joined.mapInArrow(_without_spans(window, keep_text),
                             ", ".join([*kinds, "n_words bigint", "n_removed bigint", f"{result} string"]))
