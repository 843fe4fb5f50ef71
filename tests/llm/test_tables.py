"""Pages, embeddings, conversations and the corpus pipeline on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np

import corpus_pipeline
from gridspike.llm import chat, vector_dups, warc
from gridspike.llm.components import components


def test_archives_round_trip(spark):
    long = "<p>é</p>" * 400
    hostile = "WARC/1.1\r\nWARC-Type: response\r\n\r\n" * 5  # made up: looks like a record
    pages = [(1, "http://a/ b\r\nX: 1", long), (2, None, long), (3, "u", hostile), (4, "u", None), (5, "u", ""),
             (6, "u", "small"), (7, "u", "small"), (8, "u", hostile), (9, "u", "WARC/1.1\r\n"),
             (10, "http://a/WARC/1.1", "WARC/1.1"), (11, "WARC/1.1", "x" * 93 + "WARC/1.1" + "y" * 50)]
    want = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first = min(p for p, _, h in pages if (h or "") == (html or ""))
        again = len(payload) >= 100 and first != page_id
        want.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first if again else None))
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    for chunk in (1 << 20, 101):
        assert sorted(map(tuple, warc.archived(frame, chunk).collect())) == want
    assert warc.archived(frame.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    points = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.08, base[:5], base[:5] * 3])
    cases = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [1.0, None], 1), (905, [], 0)]
    frame = spark.createDataFrame(cases + odd, "vec_id bigint, embedding array<double>, label int")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    labels = np.arange(len(points)) % 2
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    groups = np.arange(len(points))
    for _ in points:
        groups = np.array([groups[row].min() for row in linked])
    for block in (4000, 3):
        found = {r.vec_id: r for r in vector_dups.near_duplicate_vectors(frame, block_vectors=block).collect()}
        assert [(found[i].n_links, found[i].component_id) for i in range(len(points))] == list(zip(linked.sum(1) - 1, groups))
        assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)
    assert vector_dups.near_duplicate_vectors(frame.limit(0)).count() == 0


def test_uneven_vectors_of_several_widths(spark):
    # Made-up vectors whose near copies differ in a few directions only.
    rng = np.random.default_rng(3)
    cases = []
    for width, count in ((768, 150), (12, 20), (1, 3)):
        base = rng.normal(size=(count, width))
        shift = np.zeros((count, width))
        shift[:, :2] = rng.normal(size=(count, min(width, 2))) * 0.13 * np.sqrt(width)
        cases += [*base, *(base + shift)]
    frame = spark.createDataFrame([(i, p.tolist(), "a") for i, p in enumerate(cases)], "vec_id bigint, embedding array<double>, label string")
    unit = [p / np.linalg.norm(p) for p in cases]
    links = [sum(len(q) == len(p) and q @ p >= 0.98 for q in unit) - 1 for p in unit]
    assert [r.n_links for r in vector_dups.near_duplicate_vectors(frame).orderBy("vec_id").collect()] == links
    assert sum(links[:300]) > 100 and sum(links[300:340]) > 5


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1000, 1200)] + [(7, i) for i in range(2000, 2100)] + [(5, 5)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    assert found == {i: 1000 for i in range(1000, 1201)} | {7: 7} | {i: 7 for i in range(2000, 2100)}


def test_conversations_read_back(spark):
    # Made-up chat turns, some with text that looks like the template's marks.
    rng = random.Random(1)
    marks = ["### assistant: ", "</turn>\n", "\\", "#", "<", ":", "hi", "é", None, ""]
    turns = [(c, t, rng.choice(["user", "assistant", None]), "".join(filter(None, rng.choices(marks, k=4))) or None)
             for c, n in ((1, 3), (2, 200), (3, 1)) for t in range(n)]
    found = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()}
    for c in (1, 2, 3):
        mine = [(r or "", x or "") for k, _, r, x in turns if k == c]
        learned = "".join(x for r, x in mine if r == "assistant")
        assert found[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in mine).encode()).hexdigest()
        assert (found[c].loss_chars, found[c].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert found[c].formatted_chars == len(chat.marked_turns(mine))


def test_rewritten_history_is_detected():
    def forgetful(turns):  # shows only the last text in full
        return "".join(f"{r}:{x[:1]};" for r, x in turns[:-1]) + "".join(f"{r}:{x};" for r, x in turns[-1:])

    renderer = chat.IncrementalRenderer(forgetful)
    assert [renderer.add("user", text).rewritten for text in ("a", "long", "b")] == [False, False, True]


def test_late_rewrites_of_old_turns_are_detected():
    def counted(turns):  # the first turn tells when a conversation has become long
        return ("long:" if len(turns) > 150 else "short:") + "".join(f"{r}:{x};" for r, x in turns)

    renderer = chat.IncrementalRenderer(counted)
    assert [i for i in range(200) if renderer.add("user", f"turn {i}").rewritten] == [150]


def test_pipeline_keeps_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = corpus_pipeline.staged(stage(spark, docs, root), "stage")
        assert left.columns == docs.columns and 0.5 * docs.count() < left.count() <= docs.count()
        docs = left
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.count()
