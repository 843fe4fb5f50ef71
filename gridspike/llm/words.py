"""64-bit hashes of words and of word sequences, computed over whole arrays."""

from __future__ import annotations

import numpy as np
import xxhash

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of each ordered pair of hashes."""
    both = (left * _FIRST + right) * _SECOND
    return (both ^ (both >> _HALF)) * _FIRST


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words; empty if there are fewer words."""
    if len(hashes) < length:
        return hashes[:0]
    known, size = {1: hashes}, 1
    while size * 2 <= length:
        half = known[size]
        known[size * 2] = mixed(half[:len(half) - size], half[size:])
        size *= 2
    out, done = None, 0
    count = len(hashes) - length + 1
    for part in sorted(known, reverse=True):
        while length - done >= part:
            piece = known[part][done:done + count]
            out = piece if out is None else mixed(out, piece)
            done += part
    return out


def signed(hashes: np.ndarray) -> np.ndarray:
    """The same bits as signed integers, which Spark's bigint can hold."""
    return np.ascontiguousarray(hashes).view(np.int64)
