"""Packing into balanced windows: exact ids, gapless windows and no padding, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridspike.llm import balanced_packing as packing

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(FILE)
    found.encode_special_tokens = True
    return found


def test_every_token_has_one_place(spark, tokenizer):
    rng = random.Random(5)
    bits = ["word ", "Word,", "  ", "\n", "it's ", "é", "日本 ", "12.", "\x1c", "<|endoftext|>", "a" * 50, " ."]
    texts = ["".join(rng.choices(bits, k=rng.choice([0, 1, 5, 40, 300]))) for _ in range(400)] + [None, "long " * 5000, "x" * 3000, " \n" * 600_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, length int").repartition(3)
    pieces = packing.balanced_sequences(docs, FILE, capacity=256).collect()
    found, windows = defaultdict(list), defaultdict(list)
    for p in pieces:
        found[p.doc_id].append(p)
        windows[p.sequence_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for doc_id, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        mine = sorted(found[doc_id], key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist() == ids
        assert [p.start for p in mine] == [sum(q.length for q in mine[:i]) for i in range(len(mine))]
        assert {p.doc_tokens for p in mine} == {len(ids)}
    lengths = []
    for window in windows.values():
        window.sort(key=lambda p: p.offset)
        assert [p.offset for p in window] == [sum(q.length for q in window[:i]) for i in range(len(window))]
        lengths.append(sum(p.length for p in window))
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths)
    assert sum(n < 256 for n in lengths) <= 3 * 8


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (None, "same")], "doc_id bigint, text string")
    assert sorted((p.doc_id or 0, p.start) for p in packing.balanced_digests(docs, FILE).collect()) == [(0, 0), (1, 0), (1, 0)]
    assert packing.balanced_digests(docs.limit(0), FILE).count() == 0


@pytest.mark.parametrize("lengths, windows", [([8, 7, 6, 5, 4], 2), ([5] * 12, 4), ([9], 3), ([1, 2, 3], 5)])
def test_differencing_balances(lengths, windows):
    placed, sums = packing.differenced(lengths, windows)
    assert [sum(n for n, at in zip(lengths, placed) if at == w) for w in range(len(sums))] == sums.tolist()
    assert len(sums) <= windows and max(sums) - (min(sums) if len(sums) == windows else 0) <= max(lengths)


def test_large_items_get_more_windows():
    items = [[packing.Piece(i, b"", 0, 60)] for i in range(50)]
    windows = packing.balanced(items, 100)
    assert sorted(p.doc_id for w in windows for p in w) == list(range(50)) and all(len(w) == 1 for w in windows)
    full, left = packing.full_windows(items, 100)
    assert len(full) == 30 and not left
