"""Toxicity scores by compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary text, and one that
also holds the words and phrases that set toxic text apart. A phrase may consist of words that
are ordinary by themselves, as in a threat. A window that shrinks further with the second speaks
like toxic text. The score of a document comes from the gains of all its windows, calibrated
with logistic regression on labelled documents that did not build the dictionaries.

The model is fitted on a bounded sample (``SAMPLE`` documents of each label); every whole
text is scored, window by window. Nothing but the text enters a score.

Defined cases: null and empty texts have no window and get the score of a text without any
gain; repeated rows get equal scores; labels that are null or lack one of the two classes
are no training data, and without both classes every score is 0.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, functions as F

from gridspike.llm.staging import texts_as_bytes
from gridspike.llm.words import run_hashes, word_hashes

#: Labelled documents of each class that a model is fitted on, and the longest of them in characters.
SAMPLE, SAMPLE_CHARS = 3000, 20_000
WINDOW_WORDS = 10
ORDINARY_BYTES = 60_000
TOXIC_BYTES = 16_000
#: A run of up to so many words is distinctive if it stands between different neighbours this many
#: times as often in toxic text as in ordinary text, and chance explains that with a probability
#: below exp(-LEAST_EVIDENCE), whatever the size of the sample. Copies of one document count once this way.
LONGEST_RUN, LEAST_RATIO, LEAST_EVIDENCE = 3, 20, 10
#: Toxic documents in ordinary input; clean documents are only rejected on clear evidence.
TOXIC_SHARE = 0.2
_LEVEL = 3


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionary contents and the weights of the gains' summary."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _windows(text: bytes) -> list[bytes]:
    words = text.lower().split()
    return [b" " + b" ".join(words[i:i + WINDOW_WORDS]) + b" " for i in range(0, len(words), WINDOW_WORDS)]


def _bare_words(text: bytes) -> list[bytes]:
    return [bare for word in text.lower().split() if (bare := word.strip(b".,;:!?\"'()"))]


def _contexts(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``length`` words, and between how many different neighbours each stands."""
    runs = np.concatenate([run_hashes(words[1:-1], length) for words in texts])
    _, first = np.unique(np.concatenate([run_hashes(words, length + 2) for words in texts]), return_index=True)
    return np.unique(runs[first], return_counts=True)


def _distinctive(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Words and phrases that set toxic text apart, the most frequent last."""
    def hashes(text: bytes) -> np.ndarray:
        return word_hashes([b"", *_bare_words(text), b""])

    ours, theirs = [hashes(t) for t in toxic], [hashes(t) for t in ordinary]
    size = sum(map(len, ours))
    share = size / (size + sum(map(len, theirs)))
    found: dict[bytes, int] = {}
    for length in range(1, LONGEST_RUN + 1):
        runs, counts = _contexts(ours, length)
        known, places = _contexts(theirs, length)
        others = np.zeros(len(runs))
        _, mine, its = np.intersect1d(runs, known, assume_unique=True, return_indices=True)
        others[mine] = places[its]
        part = counts / (counts + others)
        evidence = counts * np.log(part / share) + others * np.log(np.maximum(1 - part, 1e-12) / (1 - share))
        kept = (evidence >= LEAST_EVIDENCE) & (counts * (1 - share) >= LEAST_RATIO * share * (others + 0.5))
        often = dict(zip(runs[kept].tolist(), counts[kept].tolist()))
        for text, words in zip(toxic, ours):
            here = run_hashes(words[1:-1], length)
            places = np.flatnonzero(np.isin(here, runs[kept])).tolist()
            bare = _bare_words(text) if places else []
            for at in places:
                found[b" ".join(bare[at:at + length])] = often[int(here[at])]
    return sorted(found, key=lambda run: (found[run], run))


class _Gains:
    """Bytes that the toxic dictionary saves in each window."""

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        def compressor(content: bytes):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=_LEVEL)
            return zstandard.ZstdCompressor(dict_data=held, level=_LEVEL, write_content_size=False,
                                            write_checksum=False, write_dict_id=False).compress

        self.plain, self.other = compressor(ordinary), compressor(ordinary + toxic)

    def summary(self, text: bytes) -> list[float]:
        """A constant, the largest gain, the next ones, how many windows gain, and their share."""
        plain, other = self.plain, self.other
        gains = sorted([len(plain(w)) - len(other(w)) for w in _windows(text)], reverse=True)
        top = [max(g, 0) for g in gains[:3]] + [0] * (3 - len(gains))
        many = sum(g >= 3 for g in gains)
        return [1.0, min(top[0], 8), min(top[1], 8), min(top[2], 8), float(np.log1p(many)), many / max(len(gains), 1),
                float(np.log1p(len(gains)))]


def _logistic(rows: np.ndarray, labels: np.ndarray, rounds: int = 30, penalty: float = 0.1) -> tuple[float, ...]:
    """Weights by Newton's method, as if ``TOXIC_SHARE`` of the rows were toxic."""
    share = labels.mean()
    balance = np.where(labels == 1, TOXIC_SHARE / share, (1 - TOXIC_SHARE) / (1 - share))
    weights = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (balance * (labels - chance)) - penalty * weights
        curve = (rows * (balance * chance * (1 - chance))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return tuple(weights.tolist())


def fit(toxic: list[bytes], ordinary: list[bytes]) -> ToxicityModel | None:
    """A model from toxic and ordinary texts; None if either is missing."""
    toxic, ordinary = sorted(set(toxic)), sorted(set(ordinary))
    if len(toxic) < 2 or len(ordinary) < 2:
        return None
    shuffled = random.Random(1)
    shuffled.shuffle(toxic)
    shuffled.shuffle(ordinary)
    half, most = len(toxic) * 2 // 3, len(ordinary) * 2 // 3
    # The end of a dictionary is the cheapest to refer to, so the most frequent words come last.
    distinctive = (b" " + b" ".join(_distinctive(toxic[:half], ordinary[:most])) + b" ")[-TOXIC_BYTES:]
    windows = [w for text in ordinary[:most] for w in _windows(text)]
    shuffled.shuffle(windows)
    try:
        content = zstandard.train_dictionary(1 << 16, windows[:100_000]).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: it is its own dictionary
        content = b"".join(windows)
    content = content[-ORDINARY_BYTES:]
    gains = _Gains(content, distinctive)
    held = [(gains.summary(t), 1) for t in toxic[half:]] + [(gains.summary(t), 0) for t in ordinary[most:]]
    return ToxicityModel(content, distinctive, _logistic(np.array([r for r, _ in held]), np.array([y for _, y in held])))


def fit_on(labelled: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """Fit on up to ``sample`` documents of each class of ``labelled`` (text, toxic)."""
    usable = labelled.where((F.length("text") > 0) & (F.length("text") <= SAMPLE_CHARS) & F.col("toxic").isin(0, 1))
    texts = {}
    for label in (1, 0):
        distinct = usable.where(F.col("toxic") == label).select("text", F.xxhash64("text").alias("_hash")).dropDuplicates(["_hash"])
        chosen = distinct.orderBy("_hash").limit(sample)
        texts[label] = [row.text.encode() for row in chosen.collect()]
    return fit(texts[1], texts[0])


@lru_cache(maxsize=1)
def _gains(ordinary: bytes, toxic: bytes) -> _Gains:
    return _Gains(ordinary, toxic)


def scored(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score): from 0 to 1, higher for texts that are likelier toxic."""
    if model is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        gains, weights = _gains(held.ordinary, held.toxic), np.array(held.weights)
        for batch in batches:
            if batch.num_rows:
                found = np.array([gains.summary(text.as_py()) for text in batch["text"]]) @ weights
                yield pa.record_batch([batch["doc_id"], pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))))], names=["doc_id", "score"])

    return texts_as_bytes(docs).mapInArrow(rows, "doc_id bigint, score double")


def _fold() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def learned(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """A model of the labelled documents whose crc32(doc_id) mod 5 is not 0."""
    known = labels.select("doc_id", "toxic").where("toxic is not null").where(_fold() != 0)
    # Ids and hashes choose the sample, so that only its texts, at most two samples, are joined.
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash"))
    short = texts.where((F.length("text") > 0) & (F.length("text") <= SAMPLE_CHARS)).select("doc_id", "_hash")
    # Copies have one hash; one of them stands for all, or a large group would fill the sample.
    usable = short.join(known, "doc_id").groupBy("toxic", "_hash").agg(F.min("doc_id").alias("doc_id"))
    chosen = [usable.where(F.col("toxic") == label).orderBy("_hash").limit(sample) for label in (0, 1)]
    return fit_on(texts.join(F.broadcast(chosen[0].unionByName(chosen[1]).distinct()), ["doc_id", "_hash"]), sample)


def toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per document: doc_id, held_out, score and predicted (1 from a score of 0.5).

    ``labels`` (doc_id, toxic) are only learned from documents whose crc32(doc_id) mod 5 is not
    0; the others are held out for evaluation.
    """
    return scored(docs, learned(docs, labels, sample)).select(
        "doc_id", F.coalesce(_fold() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
