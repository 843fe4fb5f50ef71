"""Document proofs against a plain tree built in one process, on made-up rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from gridspike.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 8]) for i in range(0, len(out[-1]), 8)])
    return out


def plain_manifest(rows, changed):
    """(doc_id, leaf, subroot, root, hash of the other nodes, root of the changed copy) of every row."""
    def leaf(doc_id, source, lang, chars, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, chars, text)])

    trees = {}
    for row in rows:
        values = row[:5]
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(*values), leaf(*values[:4], changed(row[4])), row[0]))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: levels([leaf for _, _, leaf, _, _ in sorted(trees[lang])]) for lang in order}
    top = levels([built[lang][-1][0] for lang in order])
    out = []
    for number, lang in enumerate(order):
        for place, (_, _, leaf, node, doc_id) in enumerate(sorted(trees[lang])):
            others = []
            for tree, at in ((built[lang], place), (top, number)):
                for nodes in tree[:-1]:
                    before, after = nodes[at - at % 8:at], nodes[at + 1:at - at % 8 + 8]
                    others += before + after
                    node, at = digest(*before, node, *after), at // 8
            out.append((doc_id, leaf, built[lang][-1][0], top[-1][0], digest(*others), node))
    return out


def check(spark, rows):
    received = F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    digests = manifest.verified_digests(frame, received).collect()
    expected = {r[0]: r for r in plain_manifest(rows, lambda text: text and text.upper())}
    plain = {r[0]: r for r in plain_manifest(rows, lambda text: text)}
    want = [expected[r[0]] if r[0] is not None and r[0] % 3 == 0 else plain[r[0]] for r in rows]
    assert sorted([tuple(r)[:-1] for r in digests], key=str) == sorted(want, key=str)
    assert all(r.verified == (r.folded_root == r.root) for r in digests)


def test_small_trees(spark):
    langs = [None, "", "de", "en", "é", "z", "日本", "a1", "a2", "a3", "a4"]
    rows = [(i, f"s{i % 5}", langs[i % 11], i, text, "x") for i, text in enumerate(["Text", "", None, "é:1"] * 30)]
    check(spark, [*rows, (None, None, "en", None, "no id", None)])
    check(spark, rows[:1])


def test_more_leaves_than_a_superblock(spark):
    check(spark, [(i, None, "en" if i % 50 else "fr", i, str(i), None) for i in range(2 * manifest.BLOCK + 700)])


def test_repeated_rows_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "s", "en", 4, "same", None)] * 9, SCHEMA)
    found = manifest.verified_documents(frame).collect()
    assert len(found) == 9 and all(r.verified and manifest.folded(r.leaf, r.proof) == r.root for r in found)
    assert manifest.verified_documents(frame.limit(0)).count() == 0
