"""A Merkle manifest of a document table: one root hash, and for every document a proof that leads to it.

Leaves are hashed in Spark and numbered by one range sort of the hashes, so texts are never
shuffled. The documents of a language form a tree: every 8 consecutive nodes become one, until
one is left. These language roots, in order, form a tree in the same way.

Work is split into superblocks of 4096 consecutive leaves. A first pass hashes each superblock to
its top node. The few top nodes are treated like leaves in turn, until one root is left. On the
way back, the leaves of each superblock are cogrouped with its top node's own proof, which holds
the outer nodes it needs. One function then reduces the leaves again, joins their proofs with
the outer one and folds the leaf of the delivered copy up to the root.

A proof is text with one line per level. It lists the hashes of a run of nodes, with ``*`` in
place of the node to prove: put the hash in, hash the line, and go on with the next.

Defined cases: a null field counts as ``-``, which no value gives; documents with a null language
come first; those that share a doc_id are ordered by their hashes; equal rows are separate leaves;
clashing columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from gridspike.llm.staging import staged

FAN_OUT = 8
BLOCK_LEVELS = 4
BLOCK = FAN_OUT ** BLOCK_LEVELS
OWN = "*"

_BLOCK_KEY = ["tree", "block"]
_NODES = "tree string, place bigint, size bigint, node string"
_PROVEN = "tree string, place bigint, doc_id bigint, node string, proof string, subroot string, root string, folded_root string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(node: str, proof: str) -> str:
    """The root that ``node`` leads to."""
    for level in proof.splitlines():
        node = digest(level.replace(OWN, node))
    return node


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each written as its length in bytes, a colon and the value."""
    written = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written]), 256)


def reduced(nodes: list[str], alone: bool) -> list[list[str]]:
    """All levels of a superblock, the leaves first.

    A superblock that is a tree ``alone`` ends with its root, any other one after the same number of levels.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or not alone and len(levels) <= BLOCK_LEVELS:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + FAN_OUT])) for i in range(0, len(last), FAN_OUT)])
    return levels


def proofs(levels: list[list[str]], outer: str) -> Iterator[str]:
    """The proof of every leaf, which ends with the ``outer`` one of the top node."""
    above = [outer]
    for nodes in reversed(levels[:-1]):
        above = [f"{''.join(nodes[i - i % FAN_OUT:i])}{OWN}{''.join(nodes[i + 1:i - i % FAN_OUT + FAN_OUT])}\n{above[i // FAN_OUT]}"
                 for i in range(len(nodes))]
    yield from above


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``place`` in its tree, from 0, and the tree's ``size``; ``nodes`` sorts by tree, then ``order``.

    Equal rows are told apart by their place in the input, so that many of them still spread over all tasks.
    """
    order = ("tree", *order, "_row")
    rows = nodes.withColumn("_row", F.monotonically_increasing_id())
    # The upper bits of the new number are the task's own number, the lower ones count its rows.
    ranked = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_row")
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_task", F.shiftright("_at", 33)), "sorted-nodes")
    runs = ranked.groupBy("tree", "_task").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_rows")
    runs = runs.select("tree", "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return ranked.join(runs, ["tree", "_task"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_task", "_shift")


def _with_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / BLOCK))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top node of every superblock, in the shape of ``nodes``."""
    def top(part: pd.DataFrame) -> pd.DataFrame:
        tree, block, size = part["tree"].iloc[0], part["block"].iloc[0], part["size"].iloc[0]
        levels = reduced(part.sort_values("place")["node"].tolist(), size <= BLOCK)
        return pd.DataFrame({"tree": [tree], "place": [block], "size": [-(-size // BLOCK)], "node": levels[-1]})

    return _with_blocks(nodes.select("tree", "place", "size", "node")).groupBy(*_BLOCK_KEY).applyInPandas(top, _NODES)


def _with_proofs(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Proofs for ``nodes``, given those of the top nodes of their superblocks."""
    def prove(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        inner, top = inner.sort_values("place"), outer.iloc[0]
        levels = reduced(inner["node"].tolist(), inner["size"].iloc[0] <= BLOCK)
        inner = inner.assign(proof=list(proofs(levels, top["proof"])), subroot=top["subroot"], root=top["root"])
        inner["folded_root"] = [folded(copy, proof) for copy, proof in zip(inner["copy"], inner["proof"])]
        return inner[["tree", "place", "doc_id", "node", "proof", "subroot", "root", "folded_root"]]

    tops = above.select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    return _with_blocks(nodes).groupBy(*_BLOCK_KEY).cogroup(tops.groupBy(*_BLOCK_KEY)).applyInPandas(prove, _PROVEN)


def _proven(leaves: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Proofs for ``leaves`` (tree, place, size, node, doc_id, copy); ``above`` gives those of the trees' roots."""
    tiers = [leaves]
    while True:
        tops = staged(_tops(tiers[-1]), "top-nodes")
        if tops.where("size > 1").isEmpty():
            break
        tiers.append(tops.withColumns({"doc_id": F.lit(None).cast("long"), "copy": F.col("node")}))
    found = above(tops)
    for tier in reversed(tiers):
        found = _with_proofs(tier, found)
    return found


def _one_root(roots: DataFrame) -> DataFrame:
    return roots.select("tree", "place", F.lit("").alias("proof"), F.col("node").alias("subroot"), F.col("node").alias("root"))


def _joined_roots(roots: DataFrame) -> DataFrame:
    """Proofs for the roots of all languages, which are the leaves of one more tree."""
    languages = staged(_numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("language"), "node"), "language"), "languages")
    leaves = languages.select("tree", "place", "size", "node", F.lit(None).cast("long").alias("doc_id"), F.col("node").alias("copy"))
    return (_proven(leaves, _one_root).join(languages.select("place", "language"), "place")
            .select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("node").alias("subroot"), "root"))


def verified_documents(docs: DataFrame, received_text: Column | None = None) -> DataFrame:
    """Prove every row of ``docs`` and check a copy of it against the manifest.

    ``received_text`` is the text as a receiver has it; by default, the text itself. Returns doc_id, leaf,
    subroot (of its language), root, proof, folded_root (to which the received copy leads) and verified.
    """
    def leaf(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text = F.col("text")
    hashed = docs.select(F.coalesce(F.concat(F.lit(":"), "lang"), F.lit("-")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                         leaf(text).alias("node"), leaf(text if received_text is None else received_text).alias("copy"))
    leaves = staged(_numbered(hashed, "doc_id", "node", "copy"), "leaves")
    return _proven(leaves, _joined_roots).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def verified_digests(docs: DataFrame, received_text: Column | None = None) -> DataFrame:
    """:func:`verified_documents` with a hash over the other nodes of each proof, in order, in its place."""
    others = F.regexp_replace("proof", r"[*\n]", "")
    return verified_documents(docs, received_text).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(others, 256).alias("proof_sha256"), "folded_root", "verified")
