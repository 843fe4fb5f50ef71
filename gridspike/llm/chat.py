"""Chat formatting with a template that is only known by its output.

A template turns a list of (role, text) turns into one string. Rendering one turn more and
comparing with the output before shows where that turn stands, and whether the template has
rewritten what came earlier. Rendering a turn once more without its text shows where the text
stands inside it, which is what a loss mask needs.

The result has one row per turn, in order, so a conversation of any length streams through
its task. Whole prefixes are rendered, which takes time with the square of a conversation's
length but shows every late rewrite. For a template declared ``independent``, which writes each
turn alike whatever came before, long conversations are rendered in overlapping stretches.

Defined cases: a null role or text is empty; repeated turns are formatted one after the other,
ordered by role and text; turns with a null conv_id form one conversation; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

STRETCH = 64
_TURNS = "conv_id bigint, turn bigint, formatted string, text_start int, text_end int, learned boolean, rewritten boolean"
_DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
            "formatted_chars bigint")

# Turns look like "### Role: text </turn>"; the characters that could start a control string are escaped in texts.
_SPECIAL = re.compile(r"[\\#<:]")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*): (.*)</turn>\n", re.DOTALL)


def escaped(text: str) -> str:
    return _SPECIAL.sub(r"\\\g<0>", text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def marked_turns(turns: Sequence[Turn]) -> str:
    """The built-in template."""
    return "".join([f"### {escaped(role)}: {escaped(text)}</turn>\n" for role, text in turns])


def _common(one: str, other: str) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        if one[low:middle] == other[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Rendered(NamedTuple):
    formatted: str
    text_start: int
    text_end: int
    rewritten: bool


class IncrementalRenderer:
    """Feeds turns to a template one by one and tells what each adds.

    ``independent`` declares that the template writes a turn alike whatever came before it.
    """

    def __init__(self, template: Template, independent: bool = False) -> None:
        self.template, self.independent = template, independent
        self.turns: list[Turn] = []
        self.output = ""

    def add(self, role: str, text: str) -> Rendered:
        if self.independent and len(self.turns) == STRETCH:
            self.turns = self.turns[-1:]
            self.output = self.template(self.turns)
        before = self.output
        self.turns.append((role, text))
        self.output = self.template(self.turns)
        same = len(before) if self.output.startswith(before) else _common(before, self.output)
        added = self.output[same:]
        bare = self.template([*self.turns[:-1], (role, "")])[same:]
        start = _common(bare, added)
        return Rendered(added, start, len(added) - (len(bare) - start), same < len(before))


def _formatted(template: Template, learned_role: str, independent: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        renderer, current = None, None
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.bool_(), pa.bool_())
        for batch in batches:
            out = []
            for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                if renderer is None or conv_id != current:
                    renderer, current = IncrementalRenderer(template, independent), conv_id
                new = renderer.add(role, text)
                out.append((conv_id, turn, new.formatted, new.text_start, new.text_end, role == learned_role, new.rewritten))
            if out:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), kinds)],
                                      names=["conv_id", "turn", "formatted", "text_start", "text_end", "learned", "rewritten"])

    return rows


def format_turns(turns: DataFrame, template: Template = marked_turns, learned_role: str = "assistant",
                 independent: bool = False) -> DataFrame:
    """What ``template`` writes for every turn, in conversation order within each partition.

    ``text_start`` and ``text_end`` bound the turn's text in ``formatted``; ``learned`` marks turns that
    count for the loss; ``rewritten`` marks turns for which the template changed earlier output, which
    such a row then repeats from the first change on. ``independent`` declares that the template writes a turn
    alike whatever came before it, which keeps long conversations fast.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(_formatted(template, learned_role, independent), _TURNS))


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
    current, state, done = None, None, []

    def close() -> None:
        if state is not None:
            turns, whole, chars, loss, length = state
            done.append((current, turns, whole.hexdigest(), chars, loss.hexdigest(), length))

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("conv_id", "formatted", "text_start", "text_end", "learned"))
        for conv_id, formatted, start, end, learned in zip(*columns):
            if state is None or conv_id != current:
                close()
                current, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            role, text = map(unescaped, _TURN.fullmatch(formatted).groups())
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[4] += len(formatted)
            if learned:
                under_mask = unescaped(formatted[start:end])
                state[2] += len(under_mask)
                state[3].update(under_mask.encode())
        if len(done) >= 1000:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)
            done = []
    close()
    if done:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done), kinds)], names=names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format with the built-in template, read the output back and digest each conversation.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break per turn), loss_chars
    and loss_sha256 (of the assistant's texts under the loss mask) and formatted_chars.
    """
    return format_turns(turns, independent=True).mapInArrow(_read_back, _DIGESTS)
