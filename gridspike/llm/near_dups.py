"""Near-duplicate documents by SetSketch registers over word shingles.

1. Each document becomes the set of its distinct word shingles and a sketch: for every
   register the smallest of many random values of the set, kept as the exponent of a
   slowly growing power. Such registers merge by maximum, and equal registers are as
   likely as the sets are similar. Documents with the same set are one from here on.
2. Bands of registers are bucket keys. Sets that share buckets form candidate clusters.
3. Within a cluster, a maximum-likelihood estimate over both sketches picks the pairs
   worth comparing, and the full shingle sets decide. Pairs already linked through
   others are skipped, so large groups of copies cost little. Clusters over a size limit
   are split into blocks, and every two blocks meet in some task, so no link is lost.
4. Connected components of the links name each group by its smallest doc_id.

Defined cases: documents without words (or with a null text) have an empty set and link
with nothing; a null doc_id never names a group that has another id; repeated rows
belong to one group; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from gridspike.llm.components import components
from gridspike.llm.staging import staged
from gridspike.llm.words import mixed, run_hashes, signed, word_hashes

#: 40 bands of 6 registers miss a pair at a similarity of 0.8 with a chance of 5 in a million.
BANDS, BAND_REGISTERS = 40, 6
#: Members of a cluster that one task compares.
BLOCK_SETS = 1500
_BASE, _RATE, _TOP = 1.001, 20.0, 65535
_PIVOTS = 8

_SETS = "doc_id bigint, text_id bigint, n_shingles bigint, set_id bigint, registers binary"


def shingle_set(text: bytes, length: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    hashes = word_hashes(words)
    return np.unique(run_hashes(hashes, min(length, len(words))) if length > 1 or len(words) == 1 else hashes)


def sketch(shingles: np.ndarray, registers: int = BANDS * BAND_REGISTERS) -> np.ndarray:
    """SetSketch registers of a non-empty set."""
    factors = np.random.default_rng(20).integers(0, 2**31, registers, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    low, high = shingles.astype(np.uint32), (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(registers, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 512):
        values = factors[:, None] * low[None, at:at + 512]
        values += high[None, at:at + 512]
        np.minimum(smallest, values.min(axis=1), out=smallest)
    waits = -np.log1p(-(smallest + 0.5) / 2**32) / _RATE
    return np.clip(np.floor(1 - np.log(waits) / math.log(_BASE)), 0, _TOP).astype(np.uint16)


def _sets(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, registers = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), length)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                registers.append(sketch(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch([batch["doc_id"], batch["text_id"], pa.array(sizes, pa.int64()),
                                   pa.array(names, pa.int64()), pa.array(registers, pa.binary())],
                                  names=["doc_id", "text_id", "n_shingles", "set_id", "registers"])

    return rows


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), dtype=np.uint16)
        bands = registers.reshape(batch.num_rows * BANDS, BAND_REGISTERS).astype(np.uint64)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), batch.num_rows)
        for i in range(BAND_REGISTERS):
            keys = mixed(keys, bands[:, i])
        yield pa.record_batch([pa.array(signed(keys)), pa.array(np.repeat(batch["set_id"].to_numpy(), BANDS))],
                              names=["bucket", "set_id"])


def _with_shingles(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), length).tobytes() for text in batch["text"]]
            yield pa.record_batch([batch["cluster"], batch["blocks"], batch["set_id"], batch["registers"], pa.array(sets, pa.binary())],
                                  names=["cluster", "blocks", "set_id", "registers", "shingles"])

    return rows


def likely_similar(sketches: np.ndarray, sizes: np.ndarray, one: int, least: float) -> np.ndarray:
    """Whether the most likely similarity of each set with set ``one`` is ``least`` or more.

    Uses how many registers are larger, smaller and equal, together with the known set sizes.
    """
    mine, size = sketches[one], sizes[one]
    above, below = (mine > sketches).sum(axis=1), (mine < sketches).sum(axis=1)
    equal = sketches.shape[1] - above - below
    share = size / (size + sizes)
    other = 1 - share

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-x * (_BASE - 1) / _BASE) / math.log(_BASE), 1e-12)

    def likelihood(similarity: float) -> np.ndarray:
        up, down = chance(share - other * similarity), chance(other - share * similarity)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    return likelihood(least + 1e-4) >= likelihood(least)


def linked_sets(sets: list[np.ndarray], sketches: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are similar directly or through others.

    A few typical sets are compared first and gather most of a group of copies; every set outside the
    largest group is then compared with all others, so any two sets of different groups have been compared.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    known = np.bincount(places, minlength=len(names))
    typical = np.add.reduceat(known[places], ends - sizes) / sizes
    groups, todo, links = np.arange(len(sets)), np.ones(len(sets), dtype=bool), []
    marked = np.zeros(len(names), dtype=bool)
    margin = 5 * math.sqrt(percent / 100 * (1 - percent / 100) / sketches.shape[1])
    first = list(np.argsort(-typical, kind="stable")[:_PIVOTS])
    while True:
        if first:
            one = int(first.pop(0))
        else:
            largest = np.bincount(groups).argmax()
            rest = np.flatnonzero(todo & (groups != largest))
            if not len(rest):
                return links
            one = int(rest[0])
        todo[one] = False
        close = np.minimum(sizes, sizes[one]) * 100 >= percent * np.maximum(sizes, sizes[one])
        close &= (groups != groups[one]) & likely_similar(sketches, sizes, one, percent / 100 - margin)
        others = np.flatnonzero(close)
        if not len(others):
            continue
        mine = places[ends[one] - sizes[one]:ends[one]]
        marked[mine] = True
        common = np.array([np.count_nonzero(marked[places[ends[i] - sizes[i]:ends[i]]]) for i in others])
        marked[mine] = False
        for i in others[100 * common >= percent * (sizes[others] + sizes[one] - common)]:
            if groups[i] != groups[one]:
                links.append((one, int(i)))
                groups[groups == groups[i]] = groups[one]


def _links(percent: int):
    """Task function: rows sorted by unit to the links found in each unit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, members = None, {}

        def solved() -> Iterator[pa.RecordBatch]:
            if len(members) < 2:
                return
            ids = list(members)
            sketches = np.frombuffer(b"".join([r for r, _ in members.values()]), dtype=np.uint16).reshape(len(ids), -1)
            links = linked_sets([np.frombuffer(s, dtype=np.uint64) for _, s in members.values()], sketches, percent)
            yield pa.record_batch([pa.array([ids[a] for a, _ in links], pa.int64()), pa.array([ids[b] for _, b in links], pa.int64())],
                                  names=["a", "b"])

        for batch in batches:
            units = zip(*(batch[c].to_pylist() for c in ("cluster", "low", "high")))
            for now, set_id, registers, shingles in zip(units, batch["set_id"].to_pylist(), batch["registers"], batch["shingles"]):
                if now != unit:
                    yield from solved()
                    unit, members = now, {}
                members[set_id] = (registers.as_py(), shingles.as_py())
        yield from solved()

    return rows


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when 100 * shared shingles >= ``percent`` * all their shingles;
    ``component_id`` is the smallest doc_id reachable by links, ``kept`` marks that document.
    The band settings are made for a ``percent`` of 80 or more.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("text_id"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    sets = staged(texts.mapInArrow(_sets(shingle_words), _SETS), "shingle-sets")
    # One row for each distinct set, standing for all documents that have it.
    distinct = staged(sets.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.min("text_id").alias("text_id"), F.min("registers").alias("registers")), "distinct-sets")

    buckets = distinct.mapInArrow(_buckets, "bucket bigint, set_id bigint")
    hubs = buckets.groupBy("bucket").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last")).where("hub < last")
    shared = buckets.join(hubs, "bucket").where("set_id <> hub").select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()
    clusters = staged(components(shared).select(F.col("id").alias("set_id"), F.col("component_id").alias("cluster")), "clusters")
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block_sets).cast("int").alias("blocks"))

    members = clusters.join(blocks, "cluster").join(distinct.drop("doc_id"), "set_id")
    members = (texts.select("text_id", "text").join(members, "text_id")
               .mapInArrow(_with_shingles(shingle_words), "cluster bigint, blocks int, set_id bigint, registers binary, shingles binary"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    units = (members.withColumn("mine", mine)
             .withColumn("other", F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
                 F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("mine")))))
             .select("cluster", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"),
                     "set_id", "registers", "shingles"))
    links = (units.repartition("cluster", "low", "high").sortWithinPartitions("cluster", "low", "high", "set_id")
             .mapInArrow(_links(percent), "a bigint, b bigint"))

    groups = components(links).withColumnRenamed("id", "set_id")
    named = distinct.select("set_id", "doc_id").join(groups, "set_id", "left").withColumn("component", F.coalesce("component_id", "set_id"))
    named = named.join(named.groupBy("component").agg(F.min("doc_id").alias("first_id")), "component").select("set_id", "first_id")
    return (sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
