"""Repairing the turn structure of damaged conversations with the fewest edits.

A sound conversation is empty or has an optional system turn and then user and assistant turns by
turns, the assistant last. Roles are told by their first letter. Every turn is kept (K), given the
other role of user and assistant (R), or deleted (D), and empty turns may be inserted (I). Blank
turns and turns that repeat an earlier one must go; keeping a truncated turn costs extra.

The cheapest edits follow the Four-Russians method. Only four states matter after any turn: nothing
kept yet, or the last turn kept is a system, user or assistant turn. The costs to finish from each
state form a vector. Less their minimum, few different vectors exist, so a table gives, for every vector
and every block of four turns, the vector before the block. A conversation is solved from its end,
one lookup a block. Then the edits are read off from the start: each block is expanded backward
again, and among equally cheap edits the first in the alphabet is taken.

Turns stream through their task in order. It keeps a hash and a symbol for each turn of the current
conversation, never its texts, so texts pass twice: once to be judged, once to be repaired.

Defined cases: a null role or text counts as one space; turns with equal numbers are ordered by role
and text, null numbers first; turns with a null conv_id form one conversation; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from gridspike.llm.staging import staged

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
BLOCK = 4
# Edits of this many turns travel together.
_STRETCH = 4096

_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: State after one more turn of a role; a missing entry is not allowed.
_NEXT = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
#: State after a turn that was inserted or given another role: the only one of user and assistant that fits.
_FITTING = (_USER, _USER, _ASSISTANT, _USER)
_NEVER = 10 ** 6

#: What matters about a turn: (role letter, truncated), or None if it must go.
_SYMBOLS = [None, *product("sua?", (False, True))]
_NUMBER = {symbol: i for i, symbol in enumerate(_SYMBOLS)}

_SOUND_PAIRS = {"su", "ua", "au"}
_LAST = re.compile(r"[^ \t-\r](?=[ \t-\r]*\Z)")

_JUDGED = "conv_id bigint, place bigint, edits string, role string, text string, counts array<bigint>"
_REPAIRED = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
             "audit string, repaired_sha256 string")

Costs = tuple[int, int, int, int]


def _with_inserts(costs: list[int]) -> Costs:
    for _ in range(3):
        costs = [min(c, INSERT + costs[_FITTING[q]]) for q, c in enumerate(costs)]
    return tuple(costs)


#: Costs to finish when no turn is left.
END = _with_inserts([0, _NEVER, _NEVER, 0])


def _edits(symbol: int, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """(letter, cost to finish, next state) for every edit of a turn, by letter."""
    yield "D", DELETE + after[state], state
    if _SYMBOLS[symbol]:
        role, truncated = _SYMBOLS[symbol]
        extra = TRUNCATED * truncated
        kept = _NEXT.get(role, {}).get(state)
        if kept is not None:
            yield "K", KEEP + extra + after[kept], kept
        yield "R", REROLE + extra + after[_FITTING[state]], _FITTING[state]


def costs_before(symbol: int, after: Costs) -> Costs:
    """The costs to finish before a turn, given those after it."""
    return _with_inserts([min(cost for _, cost, _ in _edits(symbol, q, after)) for q in range(4)])


class BlockTables(NamedTuple):
    """For a vector and a turn or a block of turns: the vector before it, and what its minimum grows by."""

    vectors: list[Costs]
    turn: np.ndarray
    turn_cost: np.ndarray
    block: np.ndarray
    block_cost: np.ndarray


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    vectors, numbers = [END], {END: 0}
    turn, cost = [], []
    for vector in vectors:  # grows while it is read
        for symbol in range(len(_SYMBOLS)):
            before = costs_before(symbol, vector)
            low = min(before)
            plain = tuple(c - low for c in before)
            if plain not in numbers:
                numbers[plain] = len(vectors)
                vectors.append(plain)
            turn.append(numbers[plain])
            cost.append(low)
    turns, costs = (np.array(x).reshape(len(vectors), -1) for x in (turn, cost))
    block, total = turns, costs
    for _ in range(BLOCK - 1):  # one more turn in front of the block
        total = (total[:, None, :] + costs[block].transpose(0, 2, 1)).reshape(len(vectors), -1)
        block = turns[block].transpose(0, 2, 1).reshape(len(vectors), -1)
    return BlockTables(vectors, turns, costs, block, total)


@lru_cache(maxsize=1 << 16)
def _traced(symbols: bytes, end: Costs, state: int) -> tuple[tuple[str, ...], int]:
    """The edits of each turn of a block, with the inserts before it, and the state after the block."""
    costs = [end]
    for symbol in reversed(symbols):
        costs.append(costs_before(symbol, costs[-1]))
    costs.reverse()
    out = []
    for symbol, before, after in zip(symbols, costs, costs[1:]):
        letters = ""
        while True:
            insert = [("I", INSERT + before[_FITTING[state]], _FITTING[state])]
            letter, _, state = min(e for e in [*_edits(symbol, state, after), *insert] if e[1] == before[state])
            letters += letter
            if letter != "I":
                break
        out.append(letters)
    return tuple(out), state


def cheapest_edits(symbols: bytes) -> tuple[int, list[str]]:
    """The least cost, and the edits of each turn; those after the last turn form one more entry."""
    tables = block_tables()
    whole = len(symbols) - len(symbols) % BLOCK
    vector, cost = 0, 0
    for symbol in reversed(symbols[whole:]):
        vector, cost = tables.turn[vector, symbol], cost + tables.turn_cost[vector, symbol]
    codes = np.frombuffer(symbols[:whole], np.uint8).reshape(-1, BLOCK) @ (len(_SYMBOLS) ** np.arange(BLOCK)[::-1])
    ends = [vector]
    for code in codes[::-1].tolist():
        cost += tables.block_cost[vector, code]
        vector = tables.block[vector, code]
        ends.append(vector)
    cost += tables.vectors[vector][_START]
    edits, state = [], _START
    for at, end in zip(range(0, whole, BLOCK), ends[-2::-1]):
        letters, state = _traced(symbols[at:at + BLOCK], tables.vectors[end], state)
        edits += letters
    letters, state = _traced(symbols[whole:], END, state)
    return int(cost), [*edits, *letters, "I" * (END[state] // INSERT)]


class Judge:
    """Judges the turns of one conversation in order."""

    def __init__(self) -> None:
        self.seen: set[bytes] = set()
        self.symbols = bytearray()
        self.blank = self.duplicate = self.truncated = self.illegal = self.numbers = 0
        self.first = self.turn = self.role = None

    def add(self, turn: int | None, role: str, text: str) -> None:
        name = blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        last = _LAST.search(text)
        symbol = None
        if not last:
            self.blank += 1
        elif name in self.seen:
            self.duplicate += 1
        else:
            cut = last[0] not in ".!?"
            self.truncated += cut
            symbol = role[:1] if role[:1] in _NEXT else "?", cut
        self.seen.add(name)
        self.symbols.append(_NUMBER[symbol])
        self.illegal += self.role is not None and self.role + role[:1] not in _SOUND_PAIRS
        self.role = role[:1]
        if turn is not None and turn != self.turn:
            self.numbers += 1
            self.first = turn if self.first is None else self.first
            self.turn = turn

    def close(self) -> tuple[list[int], list[str]]:
        """The counts of the result, cost last, and the edits."""
        cost, edits = cheapest_edits(bytes(self.symbols))
        gaps = self.turn - self.first + 1 - self.numbers if self.numbers else 0
        return [gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost], edits


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn with its place, and after each conversation its edits and counts."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edits", pa.string()), ("role", pa.string()),
                        ("text", pa.string()), ("counts", pa.list_(pa.int64()))])
    judge, current = None, None

    def closed() -> list[tuple]:
        if judge is None:
            return []
        counts, edits = judge.close()
        rows = [(current, at, "".join(edits[at:at + _STRETCH]), None, None, None) for at in range(0, len(edits), _STRETCH)]
        return [(current, -1, "", None, None, counts), *rows]

    for batch in batches:
        out = []
        for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if judge is None or conv_id != current:
                out += closed()
                judge, current = Judge(), conv_id
            if role is not None:
                out.append((conv_id, len(judge.symbols), None, role, text, None))
                judge.add(turn, role, text)
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
    if judge is not None:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*closed()), schema)], schema=schema)


class Repairer:
    """Writes the repaired conversation into a hash, turn by turn."""

    def __init__(self, counts: list[int]) -> None:
        self.counts, self.hash = counts, sha256()
        self.audit: list[str] = []
        self.edits: Iterator[str] = iter("")
        self.last = ""

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) if self.last else ''}{role}:{text}".encode())
        self.last = role[:1]

    def _fitting(self) -> str:
        return "assistant" if self.last == "u" else "user"

    def plan(self, edits: str) -> None:
        """The next edits; those left of the stretch before are inserts."""
        self.finish()
        self.audit.append(edits)
        self.edits = iter(edits)

    def add(self, role: str, text: str) -> None:
        for letter in self.edits:
            if letter == "I":
                self._write(self._fitting(), "")
                continue
            if letter != "D":
                self._write(role if letter == "K" else self._fitting(), text)
            break

    def finish(self) -> None:
        for _ in self.edits:
            self._write(self._fitting(), "")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [*[pa.int64()] * 7, pa.string(), pa.string()]
    repairer, current, done = None, None, []

    def close() -> None:
        if repairer is not None:
            repairer.finish()
            done.append((current, *repairer.counts, "".join(repairer.audit), repairer.hash.hexdigest()))

    for batch in batches:
        for conv_id, place, edits, role, text, counts in zip(*(column.to_pylist() for column in batch.columns)):
            if place < 0:
                close()
                repairer, current = Repairer(counts), conv_id
            elif edits is not None:
                repairer.plan(edits)
            else:
                repairer.add(role, text)
        if len(done) >= 1000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)
            done.clear()
    close()
    if done:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)


def repaired_conversations(turns: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """Judge and repair every conversation of ``turns`` (conv_id, turn, role, text).

    ``listed`` may name conversations (conv_id) that lost all their turns and still belong in the result.
    Returns conv_id, gaps (missing turn numbers), blank, duplicate and truncated turns (each turn counts
    for its first fault), illegal (neighbours whose roles don't follow each other), cost, audit (the
    letters of all edits) and repaired_sha256 (of the repaired turns as ``role:text`` lines).
    """
    number = F.col("conv_id").cast("long").alias("conv_id")
    rows = turns.select(number, F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    if listed is not None:
        none = F.lit(None)
        rows = rows.unionByName(listed.select(number).distinct().select("conv_id", none.cast("long").alias("turn"),
                                                                         none.cast("string").alias("role"), none.cast("string").alias("text")))
    judged = staged(rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_judged, _JUDGED), "judged-turns")
    # Edits come before the turns they are for.
    return (judged.repartition("conv_id").sortWithinPartitions("conv_id", "place", F.col("edits").isNull())
            .mapInArrow(_repaired, _REPAIRED))
