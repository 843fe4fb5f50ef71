"""Conversation repair against a search over all edits, on made-up turns."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

from gridspike.llm import chat_repair

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """(cost, edits) for turns (role letter, must go, truncated): the first in the alphabet among the cheapest."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        other = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, other))
        if at < len(turns):
            role, must_go, truncated = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if not must_go:
                heapq.heappush(heap, (cost + 3 + 3 * truncated, edits + "R", at + 1, other))
                if role and role in NEXT[last]:
                    heapq.heappush(heap, (cost + 3 * truncated, edits + "K", at + 1, role))


def repaired(turns):
    """The result row of one conversation, by plain rules."""
    seen, judged, counts = set(), [], [0, 0, 0]
    for _, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        faults = [not bare, (role, text) in seen, bare[-1:] not in tuple(".!?")]
        if True in faults:
            counts[faults.index(True)] += 1
        judged.append((role[:1], faults[0] or faults[1], faults[2]))
        seen.add((role, text))
    cost, edits = cheapest(judged)
    left, lines = iter(turns), []
    for edit in edits:
        last = lines[-1][:1] if lines else ""
        role, text = "assistant" if last == "u" else "user", ""
        if edit != "I":
            _, own, text = next(left)
            role = own if edit == "K" else role
        if edit != "D":
            lines.append(f"{role}:{text}")
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *counts, illegal, cost, edits, sha256("\n".join(lines).encode()).hexdigest()


def test_conversations_match_a_full_search(spark):
    rng = random.Random(8)
    roles = ["user", "assistant", "system", "tool", "User", "", None]
    texts = ["Fine.", "Cut", "really?! \n", " \t", "", None, "é", "One more.", "And more!", "Yes. "]
    rows = [(conv, rng.choice([None, turn, turn, turn + 3]), rng.choices(roles, [6, 6, 2, 1, 1, 1, 1])[0], rng.choice(texts), 0)
            for conv in range(300) for turn in range(rng.randrange(12))]
    schema = "conv_id int, turn int, role string, text string, cost int"
    listed = spark.createDataFrame([(c,) for c in range(300)] * 2, "conv_id int")
    found = {r.conv_id: tuple(r)[1:] for r in chat_repair.repaired_conversations(spark.createDataFrame(rows, schema), listed).collect()}
    assert len(found) == 300
    for conv in range(300):
        mine = [(t, " " if r is None else r, " " if x is None else x) for c, t, r, x, _ in rows if c == conv]
        mine.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        assert found[conv] == repaired(mine)


def test_long_conversation(spark):
    turns = [(t, ("user", "assistant")[t % 2], f"Turn {t}." if t % 7 else "") for t in range(10_000)]
    frame = spark.createDataFrame([(None, *t) for t in turns], "conv_id bigint, turn int, role string, text string")
    assert [tuple(r)[1:] for r in chat_repair.repaired_conversations(frame).collect()] == [repaired(turns)]
    assert chat_repair.repaired_conversations(frame.limit(0)).count() == 0
