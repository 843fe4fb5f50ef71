"""Document operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from gridspike.llm import byte_bpe, exact_dups, licenses, near_dups, packing, repeats, toxicity

SCHEMA = "doc_id bigint, text string, text_id string, owner int"  # the last two clash with inner names


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages and odd texts; made up for the tests."""
    rng = random.Random(3)
    words = ["w" + str(i) for i in range(400)] + ["Élan", "STRASSE", "x\ny", "<b>", "don't", "42"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 160))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=60))
    copies = base[:8] + [t.upper() for t in base[8:14]]
    near = []
    for text in base[14:34]:
        changed = text.split(" ")
        for _ in range(max(1, len(changed) // 40)):
            changed[rng.randrange(len(changed))] = "changed"
        near.append(" ".join(changed))
    shared = [f"{base[i]} {passage} {base[i + 1]}" for i in range(40, 46)]
    return [*base, *copies, *near, *shared, None, "", " \n\t ", "one", "ONE", "  two  spaces ", passage + " " + passage, " wide space", "long" * 3000]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df):
    return {row.doc_id: row for row in df.collect()}


def test_exact_duplicates(docs, texts, empty):
    owner, size = {}, Counter()
    for i, t in texts:
        key = (t or "").encode().lower()
        owner[key] = max(owner.get(key, -1), i)
        size[key] += 1
    found = rows(exact_dups.exact_duplicates(docs))
    for i, t in texts:
        key = (t or "").encode().lower()
        assert tuple(found[i]) == (i, owner[key], size[key], owner[key] == i, hashlib.sha256(key).hexdigest())
    assert exact_dups.exact_duplicates(empty).count() == 0


def test_trie_gives_up_subtrees_without_losing_texts():
    trie, seen = exact_dups.OwnerTrie(limit=2000), Counter()
    for i in range(300):
        trie.insert(f"{i % 7}-{'ab' * (i % 50)}".encode(), i)
        for text, _, size in trie.overflow():
            seen[text] += size
    for text, _, size in trie.drain():
        seen[text] += size
    assert seen == Counter(f"{i % 7}-{'ab' * (i % 50)}".encode() for i in range(300))


def brute_components(texts, length, percent):
    sets = []
    for _, t in texts:
        w = (t or "").encode().lower().split()
        n = min(length, len(w))
        sets.append({tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return sets, group


@pytest.mark.parametrize("length, block", [(2, 1500), (5, 1500), (2, 2)])
def test_near_duplicates(docs, texts, empty, length, block):
    sets, group = brute_components(texts, length, 80)
    found = rows(near_dups.near_duplicates(docs, length, 80, block_sets=block))
    assert [tuple(found[i]) for i, _ in texts] == [(i, len(sets[i]), group[i], group[i] == i) for i, _ in texts]
    assert near_dups.near_duplicates(empty).count() == 0


def test_registers_merge_by_maximum_and_estimate_similarity():
    hashes = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    one, other = hashes[:2000], hashes[1000:]
    assert (near_dups.sketch(hashes) == np.maximum(near_dups.sketch(one), near_dups.sketch(other))).all()
    sketches, sizes = np.array([near_dups.sketch(one), near_dups.sketch(other)]), np.array([2000, 2000])
    assert near_dups.likely_similar(sketches, sizes, 0, 0.2)[1] and not near_dups.likely_similar(sketches, sizes, 0, 0.5)[1]


@pytest.mark.parametrize("crowd", [2000, 1])
def test_repeated_passages(spark, docs, texts, empty, crowd, monkeypatch):
    monkeypatch.setattr(repeats.repeated_windows, "__defaults__", (35, 16, crowd, 500))
    words = [(t or "").encode().split() for _, t in texts]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = rows(repeats.without_repeats(docs))
    for (i, _), w in zip(texts, words):
        gone = {k for at in range(len(w) - 34) if seen[tuple(w[at:at + 35])] > 1 for k in range(at, at + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone)
        assert tuple(found[i]) == (i, len(w), len(gone), hashlib.sha256(kept).hexdigest())
    assert repeats.without_repeats(empty).count() == 0


def best_fit(lengths, capacity):
    """Sequences that plain best-fit needs, longest first."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


def test_packing(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = packing.packed_documents(docs, path, capacity=256).collect()
    lengths = Counter()
    for row in found:
        lengths[row.doc_id] += row.length
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    ends = Counter()
    for row in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 256
    assert len(ends) <= best_fit([row.length for row in found], 256)
    assert packing.packed_documents(empty, path).count() == 0


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))


@pytest.fixture(scope="module")
def codec(ranks):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_equals_tiktoken_and_round_trips(docs, texts, empty, ranks, codec):
    found = rows(byte_bpe.encode(docs, ranks, block_bytes=4000))
    digests = rows(byte_bpe.encode(docs, ranks, digests=True))
    for i, t in texts:
        ids = codec.encode_ordinary(t or "")
        assert np.frombuffer(found[i].ids, dtype="<u4").tolist() == ids
        assert bytes(found[i].decoded) == (t or "").encode()
        assert tuple(digests[i]) == (i, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                     hashlib.sha256((t or "").encode()).hexdigest())
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_byte_bpe_of_very_long_words(spark, ranks, codec):
    rng = random.Random(8)
    letters = "".join(rng.choices("etaoinshrdlu", k=100_000))
    cases = [letters, "é漢ñ" * 700, "-" * 1001, " " * 777 + "x", "a" * 5003, "=-" * 400, "\n" * 300, "x" * 256, "y" * 257]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(cases)], SCHEMA)
    found = rows(byte_bpe.encode(docs, ranks))
    for i, t in enumerate(cases):
        assert np.frombuffer(found[i].ids, dtype="<u4").tolist() == codec.encode_ordinary(t)


def test_license_mentions(spark, empty):
    cases = {
        "Used under the MIT License, see file": ("mit", "mit"),
        "Apache License, Version 2.0; and CC BY-NC": ("apache-2,cc-by-nc", "apache-2,cc-by-nc"),
        "GNU Lesser General Public License v2.1": ("", "lgpl-2.1"),
        "GNU General Public License version 3 or later": ("", "gpl-3"),
        "under the MIT License\u00a0and mit\u3000license": ("", ""),  # these blanks belong to words
        "limits and permits": ("", ""), "": ("", ""), None: ("", ""),
    }
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(cases)], SCHEMA)
    found = rows(licenses.license_mentions(docs))
    assert [(found[i].base_labels, found[i].labels) for i in range(len(cases))] == list(cases.values())
    assert (found[0].n_words, found[0].n_base, found[0].first_word) == (7, 1, 1)
    assert licenses.license_mentions(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    # Made-up words: "zorg" and "blarf" stand for insults.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(600)]

    def text(toxic: int) -> str:
        out = rng.choices(words, k=60)
        for at in rng.sample(range(60), 4 * toxic):
            out[at] = rng.choice(["zorgface", "blarfhead"])
        return " ".join(out)

    cases = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t, _ in cases] + [(-1, None, "x", 1), (-2, "", "x", 1)], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in cases] + [(5000, None)], "doc_id bigint, toxic int")
    found = rows(toxicity.toxicity(docs, labels))
    held = [(found[i].predicted, y) for i, _, y in cases if found[i].held_out]
    assert len(held) > 100 and sum(p == y for p, y in held) >= 0.97 * len(held)
    assert found[-1].score == found[-2].score and found[-1].predicted == 0
    assert toxicity.toxicity(empty, labels).count() == 0
    assert {r.score for r in toxicity.toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxicity_learns_from_distinct_texts_among_many_copies(spark):
    # Made-up words: "zorgface" stands for an insult.
    rng = random.Random(7)
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=40) + ["zorgface", *rng.choices(words, k=9), "zorgface"] * (i % 2)) for i in range(80)]
    docs = spark.createDataFrame([(i, texts[i % 80], "x", 1) for i in range(4000)], SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(4000)], "doc_id bigint, toxic int")
    found = toxicity.toxicity(docs, labels, sample=30).collect()
    assert sum(r.predicted == r.doc_id % 2 for r in found) >= 0.95 * len(found)


def test_toxicity_finds_threats_made_of_ordinary_words():
    # Made-up words: "we find you" stands for a threat; each of its words is common in ordinary text too.
    rng = random.Random(9)
    words = ["we", "find", "you", *("".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(60))]

    def text(toxic: int) -> bytes:
        return " ".join(w for _ in range(5) for w in [*rng.choices(words, k=12), *["we", "find", "you"] * toxic]).encode()

    model = toxicity.fit([text(1) for _ in range(60)], [text(0) for _ in range(300)])
    assert b" we find you " in model.toxic
    gains = toxicity._Gains(model.ordinary, model.toxic)
    found = [(np.dot(gains.summary(text(y)), model.weights) >= 0) == y for y in (0, 1) for _ in range(100)]
    assert sum(found) >= 180


def test_toxicity_learns_insults_from_few_texts():
    # Made-up words: the five ending in "face" stand for insults, each in few of the texts.
    rng = random.Random(11)
    words = ["".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 9))) for _ in range(300)]
    toxic = [" ".join([*rng.choices(words, k=30), f"{'abcde'[i % 5]}orgface", *rng.choices(words, k=30)]).encode() for i in range(60)]
    model = toxicity.fit(toxic, [" ".join(rng.choices(words, k=60)).encode() for _ in range(600)])
    assert all(f"{c}orgface".encode() in model.toxic for c in "abcde")
